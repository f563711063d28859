"""Landing, loading, retention, export and the load stream on made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfwise.plans.jobs import replace_forecasts
from shelfwise.schemas import LOAD_LOG, RAW_LISTINGS
from shelfwise.sources import dated, lake, loads, search
from shelfwise.streaming.stream_load import run_until_caught_up
from tests.rows import raw_df, raw_row


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_land_twice_adds_nothing(spark):
    d1, d2 = dt.date(2026, 4, 1), dt.date(2026, 4, 2)
    rows = raw_df(spark, [raw_row(ingest_date=d1), raw_row(ingest_date=d2)])
    path = os.path.join(fresh(), "lake")
    lake.land_partition(rows, path)
    lake.land_partition(rows, path)
    assert spark.read.schema(RAW_LISTINGS).parquet(path).count() == 2


def test_load_increment_once_and_log(spark):
    d1, d2 = dt.date(2026, 4, 1), dt.date(2026, 4, 2)
    a = raw_row(ingest_date=d2)
    rows = raw_df(spark, [raw_row(ingest_date=d1), a, dict(a)])
    work = fresh()
    log = os.path.join(work, "log")
    spark.createDataFrame([(1, d1, dt.datetime(2026, 4, 1, 9), "ok", "scheduled"),
                           (2, d2, dt.datetime(2026, 4, 2, 9), "failed", "scheduled")],
                          LOAD_LOG).write.parquet(log)
    wh = os.path.join(work, "raw")
    first = loads.load_increment(rows, wh, log, d2, dt.datetime(2026, 4, 2, 10))
    assert first.count() == 1
    second = loads.load_increment(rows, wh, log, d2, dt.datetime(2026, 4, 2, 11))
    assert second.count() == 0
    assert loads.load_increment(rows, wh, log, d1, dt.datetime(2026, 4, 2, 11)).count() == 0
    assert loads.warehouse(spark, wh).read().count() == 1


def test_load_again_after_a_stop_before_the_log_entry(spark):
    day, work = dt.date(2026, 4, 2), fresh()
    rows = raw_df(spark, [raw_row(ingest_date=day), raw_row(ingest_date=day)])
    table = loads.warehouse(spark, os.path.join(work, "raw"))
    table.replace(rows.limit(1))
    log = os.path.join(work, "log")
    spark.createDataFrame([], LOAD_LOG).write.parquet(log)
    loads.load_increment(rows, table.path, log, day, dt.datetime(2026, 4, 2, 10))
    loaded = table.read()
    assert loaded.count() == loaded.select("record_id").distinct().count() == 2
    assert [r["ingest_date"] for r in spark.read.parquet(log).collect()] == [day]


def test_repair_adds_missing_rows_and_removes_repeated_ones(spark):
    days = [dt.date(2026, 4, day) for day in (1, 2, 3)]
    on_time, late, twice = (raw_row(ingest_date=day) for day in (days[0], days[0], days[1]))
    never, sound = raw_row(ingest_date=days[2], price=None, title=" "), raw_row(ingest_date=None)
    lake_rows = raw_df(spark, [on_time, late, dict(late), twice, never, sound])
    log = spark.createDataFrame(
        [(1, days[0], dt.datetime(2026, 4, 1, 9), "ok", "scheduled"),
         (2, days[1], dt.datetime(2026, 4, 2, 9), "ok", "scheduled"),
         (3, days[1], dt.datetime(2026, 4, 2, 10), "ok", "manual"),
         (4, dt.date(2026, 3, 1), dt.datetime(2026, 4, 2, 10), "failed", "manual")], LOAD_LOG)
    table = loads.warehouse(spark, os.path.join(fresh(), "raw"))
    table.replace(raw_df(spark, [on_time, twice, dict(twice), sound]))
    untouched = table.batches()[None]

    def report():
        found = loads.repair_loads(lake_rows, log, table.path).collect()
        return {r["ingest_date"]: tuple(r)[1:] for r in found}

    # rows in the lake, successful loads, missing, repeated
    assert report() == {days[0]: (2, 1, 1, 0), days[1]: (1, 2, 0, 1), days[2]: (1, 0, 1, 0),
                        None: (1, 0, 0, 0), dt.date(2026, 3, 1): (0, 0, 0, 0)}
    assert table.batches()[None] == untouched
    assert sorted(table.read().collect(), key=repr) == sorted(
        lake_rows.dropDuplicates(["record_id"]).collect(), key=repr)
    assert {counts[2:] for counts in report().values()} == {(0, 0)}


def test_repair_keeps_records_that_the_lake_lacks(spark):
    day = dt.date(2026, 4, 1)
    kept, twice, late = (raw_row(ingest_date=day) for _ in range(3))
    table = loads.warehouse(spark, os.path.join(fresh(), "raw"))
    table.replace(raw_df(spark, [kept, twice, dict(twice)]))
    report = loads.repair_loads(raw_df(spark, [twice, late]), spark.createDataFrame([], LOAD_LOG), table.path)
    assert [tuple(r) for r in report.collect()] == [(day, 2, 0, 1, 1)]
    assert sorted(r["record_id"] for r in table.read().collect()) == sorted(
        r["record_id"] for r in (kept, twice, late))


def test_rows_move_once_on_their_way_into_a_table_kept_by_date(spark, monkeypatch):
    """Finding copies and gathering each date must share one shuffle, also if a date has many parts."""
    monkeypatch.setattr(dated, "ROWS_PER_PART", 5)
    rows = [raw_row(ingest_date=dt.date(2026, 4, day)) for day in (1, 2) for _ in range(20)]
    once = dated.gather_dates(raw_df(spark, rows + [dict(r) for r in rows]), ["record_id"], 40, "title")
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert sorted(r["record_id"] for r in once.collect()) == sorted(r["record_id"] for r in rows)


def test_expiry_touches_old_dates_only(spark):
    as_of = dt.datetime(2026, 6, 29)
    limit = as_of - dt.timedelta(days=90)  # 2026-03-31 in UTC and at home
    gone = [raw_row(ingested_at=limit - dt.timedelta(days=3), ingest_date=dt.date(2026, 3, 28)),
            raw_row(ingested_at=limit - dt.timedelta(hours=1), ingest_date=dt.date(2026, 3, 31))]
    stay = [raw_row(ingested_at=limit, ingest_date=dt.date(2026, 3, 31)),
            raw_row(ingested_at=None, ingest_date=dt.date(2026, 3, 20)),
            raw_row(ingested_at=as_of, ingest_date=dt.date(2026, 6, 29))]
    table = loads.warehouse(spark, os.path.join(fresh(), "raw"))
    table.replace(raw_df(spark, gone + stay))
    before = table.batches()
    assert set(loads.expire_listings(table, as_of)) == {dt.date(2026, 3, 28), dt.date(2026, 3, 31)}
    after = table.batches()
    assert set(before) - set(after) == {dt.date(2026, 3, 28)}
    assert {day for day in after if after[day] != before[day]} == {dt.date(2026, 3, 31)}
    assert {r["record_id"] for r in table.read().collect()} == {r["record_id"] for r in stay}
    assert loads.expire_listings(table, as_of) == []


def test_forecasts_replace_earlier_ones_unless_empty_or_failed(spark):
    path = os.path.join(fresh(), "forecasts")
    good = spark.createDataFrame([("ok",)] * 9 + [("failed",)], "status string")
    bad = spark.createDataFrame([("ok",)] * 4 + [("failed",)], "status string")

    def rows(*prices):
        return spark.createDataFrame([(p,) for p in prices], "yhat int")

    def published():
        return [r["yhat"] for r in lake.read_current(spark, path).collect()]

    replace_forecasts(rows(1), good, path)
    replace_forecasts(rows(2), good, path)
    assert published() == [2]
    replace_forecasts(rows(), good, path)
    assert published() == [2]
    with pytest.raises(RuntimeError, match="20%"):
        replace_forecasts(rows(3), bad, path)
    assert published() == [2]


def test_retention_boundary(spark):
    as_of = dt.datetime(2026, 6, 29)
    edge = as_of - dt.timedelta(days=90)
    rows = raw_df(spark, [raw_row(ingested_at=edge),
                          raw_row(ingested_at=edge - dt.timedelta(microseconds=1)),
                          raw_row(ingested_at=None)])
    kept = loads.apply_retention(rows, as_of).collect()
    assert len(kept) == 2
    assert {r["ingested_at"] for r in kept} == {edge, None}


def test_replace_table_keeps_previous_on_empty(spark):
    path = os.path.join(fresh(), "t")
    lake.replace_table(spark.createDataFrame([(1,)], "x int"), path)
    lake.replace_table(spark.createDataFrame([], "x int"), path, keep_previous_if_empty=True)
    assert lake.read_current(spark, path).collect()[0]["x"] == 1


def test_export_keeps_nulls(spark):
    df = spark.createDataFrame([("a", None, float("nan"))], "k string, v int, f double")
    out = lake.export_table(df, os.path.join(fresh(), "json"), "json")
    lines = [json.loads(r[0]) for r in spark.read.text(out).collect()]
    assert lines == [{"k": "a", "v": None, "f": None}]


def test_search_parsing(spark):
    # A made-up cached response: a quoted price, zero rating and reviews, a missing seller.
    payload = json.dumps({"search_metadata": {}, "shopping_results": [
        {"position": 1, "title": "Zephyr One", "source": "Shop A", "extracted_price": "99.5",
         "rating": 0, "reviews": 0},
        {"position": 2, "title": "Zephyr One", "extracted_price": 0},
    ]})
    responses = spark.createDataFrame(
        [(1, 7, "q", dt.datetime(2026, 4, 4, 11, 30), payload),
         (2, 7, "q", dt.datetime(2026, 4, 4, 11, 30), None),
         (3, 7, "q", dt.datetime(2026, 4, 4, 11, 30), '{"error": "none"}')],
        "response_id long, basket_id long, query string, fetched_at timestamp, payload string")
    basket = spark.createDataFrame([(7, "Zephyr One", "q", "phone", True, dt.date(2026, 1, 1))],
                                   "basket_id long, name string, query string, category string, "
                                   "active boolean, added_on date")
    out = search.ingest_search_responses(responses, basket).orderBy("result_index").collect()
    assert len(out) == 2
    assert out[0]["price"] == 99.5 and out[0]["rating"] is None and out[0]["reviews"] is None
    assert out[1]["price"] == 0.0 and out[1]["seller"] is None
    assert out[0]["multiple_sources"] is False
    assert out[0]["ingest_date"] == dt.date(2026, 4, 5)


def test_odd_search_results_lose_nothing_else(spark):
    # Made-up results: a text and a number instead of an object, and a review count beyond a long.
    payload = json.dumps({"shopping_results": [
        "sold out", 7, {"title": "Zephyr One", "extracted_price": 5, "reviews": 1e30, "position": 3}]})
    responses = spark.createDataFrame(
        [(1, 7, "q", dt.datetime(2026, 4, 4), payload)],
        "response_id long, basket_id long, query string, fetched_at timestamp, payload string")
    basket = spark.createDataFrame([(7, "Zephyr One", "phone")], "basket_id long, name string, category string")
    rows = search.ingest_search_responses(responses, basket).orderBy("result_index").collect()
    assert [(r["title"], r["price"], r["reviews"], r["position"]) for r in rows] == [
        (None, None, None, None), (None, None, None, None), ("Zephyr One", 5.0, None, 3)]


def test_landing_again_after_rows_without_a_date(spark):
    path = os.path.join(fresh(), "lake")
    undated, dated = raw_row(ingest_date=None), raw_row()
    lake.land_partition(raw_df(spark, [undated]), path)
    lake.land_partition(raw_df(spark, [undated, dated]), path)
    assert lake.read_partitions(spark, path).count() == 2
    assert [r["record_id"] for r in lake.read_partitions(spark, path, "latest").collect()] == [dated["record_id"]]


def test_stream_meets_replays_without_a_date(spark):
    work, row = fresh(), raw_row(ingest_date=None)
    lake_path, target, ckpt = (os.path.join(work, x) for x in ("lake", "raw", "ckpt"))
    for _ in range(2):
        raw_df(spark, [row]).write.mode("append").parquet(lake_path)
        run_until_caught_up(spark, lake_path, target, ckpt)
    assert spark.read.schema(RAW_LISTINGS).parquet(target).count() == 1


def test_stream_restart_equals_one_run(spark):
    work = fresh()
    lake_path, target, ckpt = (os.path.join(work, x) for x in ("lake", "raw", "ckpt"))
    first = [raw_row(ingest_date=dt.date(2026, 4, 1)) for _ in range(3)]
    late = raw_row(ingest_date=dt.date(2026, 4, 1))
    raw_df(spark, first).write.parquet(lake_path)
    run_until_caught_up(spark, lake_path, target, ckpt)
    # A replay of an already loaded row and a late row for the same old date.
    raw_df(spark, [dict(first[0]), late]).write.mode("append").parquet(lake_path)
    run_until_caught_up(spark, lake_path, target, ckpt)
    run_until_caught_up(spark, lake_path, target, ckpt)
    loaded = spark.read.schema(RAW_LISTINGS).parquet(target)
    assert loaded.count() == 4
    assert loaded.select(F.count_distinct("record_id")).first()[0] == 4
