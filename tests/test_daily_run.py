"""The daily run and the mart build over lasting tables."""

from __future__ import annotations

import datetime as dt
import tempfile

from shelfwise.plans import daily_run, jobs
from shelfwise.plans.inputs import MartInputs
from shelfwise.sources import lake


def steps_of(df):
    return {row["step"]: row["rows"] for row in df.collect()}


def test_a_second_run_finds_nothing_new(spark, small_root):
    path, sunday = tempfile.mkdtemp(prefix="run-", dir="/tmp"), dt.date(2026, 6, 28)
    first = steps_of(daily_run.daily_refresh(spark, small_root, sunday, path))
    assert list(first) == ["ingest", "load", "expire", "build_marts", "checks", "forecast", "retrain"]
    assert first["ingest"] > 0 and first["expire"] > 0 and first["build_marts"] > 0
    second = steps_of(daily_run.daily_refresh(spark, small_root, sunday, path))
    assert (second["ingest"], second["load"]) == (0, 0)
    assert all(second[step] == first[step] for step in ("expire", "build_marts", "checks"))


def test_built_marts_equal_their_definitions(spark, small_root):
    m, path = MartInputs(spark, small_root), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    report = {row["table_name"]: row["row_count"]
              for row in jobs.build_marts_from(m.raw, m.rules, path).collect()}
    assert list(report) == jobs.MART_ORDER
    for name, df in {"price_fact": m.fact, "product_summary": m.summary,
                     "series_features": m.features}.items():
        stored = lake.read_current(spark, f"{path}/{name}")
        assert stored.count() == report[name] == df.count()
        assert stored.exceptAll(df).isEmpty()
