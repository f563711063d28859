"""The scheduled daily run, from cached search responses to published forecasts.

All its tables lie under one folder and last from run to run: `lake` and `searched` (landed and
loaded search results), `load_log`, `marts`, `quality_report`, `models` and `published` forecasts.
A run adds to them what is new, and models are fitted on Sundays only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import checks
from shelfwise.plans.inputs import MartInputs
from shelfwise.plans.jobs import AS_OF_DATE, accepted_lists, build_marts_from
from shelfwise.plans.stored_forecasts import (
    forecast_from_store,
    last_sunday_before,
    model_store,
    train_and_store,
)
from shelfwise.schemas import RAW_COLUMNS
from shelfwise.session import new_work_folder
from shelfwise.sources import lake, loads, search
from shelfwise.sources.tables import read_table

CHECKED_TABLES = ["clean_listings", "product_dimension", "store_dimension", "price_fact",
                  "daily_price_changes", "series_features"]


def _as_raw_listings(parsed: DataFrame) -> DataFrame:
    """Parsed search results as raw listings, each with a record_id of its own."""
    record = F.substring(F.md5(F.concat_ws("-", "response_id", "result_index")), 1, 16)
    return parsed.withColumns({"record_id": record, "landed_at": F.col("ingested_at")}).select(
        *RAW_COLUMNS)


def daily_refresh(spark: SparkSession, root: str, as_of: dt.date = AS_OF_DATE,
                  path: str | None = None) -> DataFrame:
    """Ingests, loads, expires, rebuilds the marts and checks them. Only if all checks pass does
    it forecast with the stored models and, on Sundays, train new ones. Returns (step, rows).

    Give `path` for lasting tables; without it the run starts from nothing.
    """
    m, work = MartInputs(spark, root), path or new_work_folder(spark, "daily-run")
    midnight, steps = dt.datetime.combine(as_of, dt.time(0, 0)), []

    parsed = search.ingest_search_responses(m.tables.search_responses, m.basket)
    steps.append(("ingest", lake.land_partition(_as_raw_listings(parsed), f"{work}/lake").count()))

    log = f"{work}/load_log"
    if not lake.path_exists(spark, log):
        read_table(spark, root, "load_log").write.parquet(log)
    loaded = loads.backfill(lake.read_partitions(spark, f"{work}/lake"), f"{work}/searched", log,
                            midnight + dt.timedelta(hours=8))
    steps.append(("load", loaded.agg(F.sum("rows_loaded")).first()[0] or 0))

    searched = loads.warehouse(spark, f"{work}/searched")
    loads.expire_listings(searched, midnight)
    raw = loads.apply_retention(m.raw, midnight).unionByName(searched.read())
    steps.append(("expire", raw.count()))

    report = build_marts_from(raw, m.rules, f"{work}/marts")
    steps.append(("build_marts", report.agg(F.sum("row_count")).first()[0]))

    built = {name: lake.read_current(spark, f"{work}/marts/{name}") for name in CHECKED_TABLES}
    quality, _ = lake.replace_table(checks.quality_report(built, accepted_lists(m)),
                                    f"{work}/quality_report")
    failed = spark.read.parquet(quality).where(~F.col("passed")).count()
    steps.append(("checks", failed))

    forecasts = trainings = 0
    if not failed:
        features, store = built["series_features"], model_store(spark, f"{work}/models")
        if not any(day < as_of for day in store.batches()):
            train_and_store(features, m.series_rules, store, last_sunday_before(as_of))
            trainings += 1
        forecasts = forecast_from_store(features, m.series_rules, store, as_of,
                                        f"{work}/published").count()
        if as_of.isoweekday() == 7:
            train_and_store(features, m.series_rules, store, as_of)
            trainings += 1
    steps += [("forecast", forecasts), ("retrain", trainings)]
    return spark.createDataFrame([(step, int(rows)) for step, rows in steps], "step string, rows bigint")
