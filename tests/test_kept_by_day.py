"""Figures kept per day: adding a day, periods from summaries, and cheapest sellers."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import analytics, arrivals, period_stats
from shelfwise.plans import mart_updates
from shelfwise.plans.inputs import MartInputs
from tests.rows import raw_df, raw_row


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.mark.parametrize("root", ["small_root", "odd_root"])
def test_a_new_day_gives_the_same_figures_as_a_rebuild(spark, request, root):
    m, path = MartInputs(spark, request.getfixturevalue(root)), fresh()
    last = m.raw.agg(F.max("ingest_date")).first()[0]
    first = mart_updates.add_day(m.raw, m.rules, path, last).collect()
    expected = m.summary.join(m.fact.groupBy("product_name", "category").count(),
                              ["product_name", "category"]).select(
        "product_name", "category", F.col("count"), "seller_count", "avg_price", "cheapest_seller",
        "cheapest_price").collect()
    after = [name for name in first[0].asDict() if not name.endswith("_before")]
    assert sorted((tuple(r[c] for c in after) for r in first if r["listings_after"]), key=repr) == (
        sorted(map(tuple, expected), key=repr))
    # Again, and with nothing but the listings of that day: the earlier ones are not needed.
    again = mart_updates.add_day(m.raw.where(F.col("ingest_date") == last), m.rules, path, last)
    assert sorted(again.collect(), key=repr) == sorted(first, key=repr)


def test_a_new_day_may_shut_out_older_listings(spark):
    from tests.rows import rules_df
    path, days = fresh(), [dt.date(2026, 4, 1), dt.date(2026, 4, 2)]
    old = [raw_row(ingest_date=days[0], price=p) for p in (500, 900, 900, 1300)]
    new = [raw_row(ingest_date=days[1], price=900, seller="Shop B") for _ in range(20)]
    rules = rules_df(spark)
    assert mart_updates.add_day(raw_df(spark, old), rules, path, days[0]).count() == 1
    row = mart_updates.add_day(raw_df(spark, new), rules, path, days[1]).first()
    assert (row["listings_before"], row["listings_after"]) == (4, 22)
    assert (row["sellers_before"], row["sellers_after"]) == (1, 2)


def test_periods_are_answered_from_daily_summaries(spark, small_root):
    path = fresh()
    stats = mart_updates.market_stats_any_period(spark, small_root, 30, path).collect()
    fact = [r for r in MartInputs(spark, small_root).fact.select(
        "category", "snapshot_date", "seller", "price").collect() if r["snapshot_date"]]
    first, last = min(r["snapshot_date"] for r in fact), max(r["snapshot_date"] for r in fact)
    expected = 0
    found = {(r["category"], r["period_end"]): r for r in stats}
    for category in {r["category"] for r in fact}:
        for i in range((last - first).days + 1):
            end = first + dt.timedelta(days=i)
            rows = [r for r in fact if r["category"] == category
                    and end - dt.timedelta(days=30) < r["snapshot_date"] <= end]
            if not rows:
                continue
            expected += 1
            row, prices = found[category, end], sorted(r["price"] for r in rows)
            sellers = len({r["seller"] for r in rows})
            assert row["listings"] == len(rows)
            assert abs(row["sellers_estimate"] - sellers) <= max(1, 0.05 * sellers)
            for name, share in period_stats.QUARTILES.items():
                ranks = [rank for rank, price in enumerate(prices, 1) if price == row[name]]
                assert min(abs(rank - share * len(rows)) for rank in ranks) <= 1 + 0.005 * len(rows)
    assert len(stats) == expected


def test_a_new_day_leaves_older_summaries_alone(spark):
    from shelfwise.sources.dated import DatedTable
    table = DatedTable(spark, fresh(), period_stats.DAY_SUMMARY, "snapshot_date")

    def add(day):
        fact = spark.createDataFrame([(day, "phone", "Shop A", 10.0)],
                                     "snapshot_date date, category string, seller string, price double")
        table.replace(period_stats.summarize_days(fact))

    add(dt.date(2026, 4, 1))
    before = table.batches()
    add(dt.date(2026, 4, 2))
    assert before.items() < table.batches().items()
    assert {r["sellers_estimate"] for r in period_stats.period_stats(table.read(), 2).collect()} == {1}


def test_cheapest_seller_days(spark):
    """Ties count for all, days without offers are skipped, days of others end a lead."""
    days = [dt.date(2026, 4, d) for d in (1, 2, 7, 8)]
    rows = [("P", "A", days[0], 10), ("P", "A", days[1], 10), ("P", "A", days[2], 12),
            ("P", "B", days[0], 11), ("P", "B", days[1], 10), ("P", "B", days[2], 11),
            ("P", "C", days[3], 9), ("P", "C", None, 1), ("Q", "A", days[0], 5)]
    daily = spark.createDataFrame(rows, "product_name string, seller string, snapshot_date date, "
                                        "price int").withColumn("price", F.col("price").cast("decimal(18,2)"))
    found = {tuple(r)[:2]: tuple(r)[2:] for r in analytics.cheapest_seller_days(daily).collect()}
    assert {k: v[:3] for k, v in found.items()} == {
        ("P", "A"): (3, 2, 2), ("P", "B"): (3, 2, 2), ("P", "C"): (1, 1, 1), ("Q", "A"): (1, 1, 1)}
    assert found["P", "A"][3] == pytest.approx((12 - 11) / 11 * 100 / 3)


def test_arrival_calendar(spark):
    home = dt.datetime(2026, 4, 10, 0, 0)  # noon at home
    rows = [raw_row(ingest_date=home.date(), product_name=" ZEPHYR one ", landed_at=home + dt.timedelta(days=d))
            for d in [0] * 98 + [2, 5]]
    rows += [dict(rows[0]), raw_row(ingest_date=dt.date(2026, 4, 12), product_name=None, landed_at=home)]
    basket = spark.createDataFrame(
        [("Zephyr One", True, dt.date(2026, 1, 1)), ("Nimbus Cam 3", True, dt.date(2026, 4, 11)),
         ("Orla Book 13", False, dt.date(2026, 1, 1))], "name string, active boolean, added_on date")
    found = [tuple(r) for r in arrivals.arrival_calendar(raw_df(spark, rows), basket)
             .orderBy("ingest_date").collect()]
    both = ["Nimbus Cam 3", "Zephyr One"]
    assert found == [(dt.date(2026, 4, 10), 101, 100, 2, 2, []),
                     (dt.date(2026, 4, 11), 0, 0, 0, None, both),
                     (dt.date(2026, 4, 12), 1, 1, 0, 0, both)]
