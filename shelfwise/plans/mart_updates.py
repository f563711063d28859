"""Figures kept per day, so that a new day or another period needs no earlier listings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import day_totals, period_stats
from shelfwise.plans.inputs import MartInputs, write_once
from shelfwise.session import new_work_folder
from shelfwise.sources.dated import DatedTable, in_dates
from shelfwise.sources.lake import replace_table


def add_day(raw: DataFrame, rules: DataFrame, path: str, load_date: dt.date) -> DataFrame:
    """Adds one lake date to the stored figures under `path` and returns what it changed.

    Only that date's listings are read, and those of earlier dates that were never added. Adding
    a date again replaces its totals, so it changes nothing. `<path>/products` holds the product
    figures after the change; dates after `load_date` play no part in them.
    """
    spark = raw.sparkSession
    totals = DatedTable(spark, f"{path}/day-totals", day_totals.DAY_TOTALS)
    known = [date for date in totals.batches() if date is None or date < load_date]
    new = raw.where((F.col("ingest_date") <= load_date) & ~in_dates("ingest_date", known))
    totals.replace(day_totals.day_totals(new, rules), [load_date])
    earlier = [date for date in totals.batches() if date is None or date < load_date]
    before = day_totals.product_figures(totals.read(earlier))
    after = day_totals.product_figures(totals.read([*earlier, load_date]))
    current, _ = replace_table(after, f"{path}/products")
    return day_totals.figure_changes(before, spark.read.schema(after.schema).parquet(current))


def add_day_to_marts(spark: SparkSession, root: str, load_date: dt.date | None = None,
                     path: str | None = None) -> DataFrame:
    """What the newest lake date (or `load_date`) changed in the figures of each product.

    Give `path` for lasting figures; without it they are built anew.
    """
    m = MartInputs(spark, root)
    date = load_date or m.raw.agg(F.max("ingest_date")).first()[0]
    return add_day(m.raw, m.rules, path or new_work_folder(spark, "day-marts"), date)


def market_stats_any_period(spark: SparkSession, root: str, days: int = 30,
                            path: str | None = None) -> DataFrame:
    """Listings, sellers and price quartiles per category over every period of `days` days.

    Days without a stored summary under `path` are summarized first; all periods are then
    answered from the summaries alone.
    """
    summaries = DatedTable(spark, path or new_work_folder(spark, "day-summaries"),
                           period_stats.DAY_SUMMARY, "snapshot_date")
    fact = MartInputs(spark, root).fact
    summaries.replace(period_stats.summarize_days(
        fact.where(~in_dates("snapshot_date", summaries.batches()))))
    return write_once(period_stats.period_stats(summaries.read(), days),
                      new_work_folder(spark, "period-stats"))
