"""Publication of listings and forecasts, and forecasts from stored models."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import cleaning, forecast
from shelfwise.plans import checked_publication, jobs, stored_forecasts
from shelfwise.plans.inputs import MartInputs
from shelfwise.sources import lake
from tests import rows as made
from tests.test_forecast import features_df, planted_series, rules_df

BASKET = "basket_id long, name string, category string"


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_listings_are_published_or_set_aside(spark, small_root):
    m, path = MartInputs(spark, small_root), fresh()
    aside = checked_publication.publish_checked_listings(spark, small_root, path)
    published = lake.read_current(spark, f"{path}/listings")
    held = aside.select("record_id")
    clean = m.clean.join(held, "record_id", "left_anti")
    assert sorted(published.collect(), key=repr) == sorted(clean.collect(), key=repr)
    assert published.count() + held.count() == m.raw.select("record_id").distinct().count()


def test_a_failed_check_leaves_the_published_listings(spark):
    path, rules = fresh(), made.rules_df(spark)
    basket = spark.createDataFrame([(1, "Zephyr One", "phone")], BASKET)

    def publish(rows, accepted):
        judged = checked_publication.listing_reasons(made.raw_df(spark, rows), rules, basket)
        return checked_publication.publish(judged, accepted, basket, path)

    first = [made.raw_row(), made.raw_row(price=None, title=None)]
    assert [r["reasons"] for r in publish(first, rules).collect()] == [["no_price", "unmatched_title"]]
    with pytest.raises(RuntimeError, match="product_name is not accepted"):
        publish([made.raw_row(), made.raw_row()], rules.where("rule_id = 3"))
    current = lake.read_current(spark, f"{path}/listings").collect()
    assert [r["record_id"] for r in current] == [first[0]["record_id"]]
    assert set(current[0].asDict()) == set(cleaning.CLEAN_COLUMNS)


def test_forecasts_between_trainings_fit_nothing(spark, monkeypatch):
    series = {("Zephyr One", f"Shop {i}"): planted_series(50, seed=i) for i in range(6)}
    series["Zephyr One", "New Shop"] = planted_series(50, seed=9)[19:]  # too short on the Sunday
    features, rules = features_df(spark, series), rules_df(spark)
    run_date = dt.date(2026, 4, 19)  # a Sunday, on which the models of the week before are used
    trained_on = stored_forecasts.last_sunday_before(run_date)
    assert trained_on == dt.date(2026, 4, 12)
    store, path = stored_forecasts.model_store(spark, fresh()), fresh()
    stored_forecasts.train_and_store(features, rules, store, trained_on)

    def fail(*_):
        raise AssertionError("nothing is fitted between trainings")

    for name in ("fit_series", "fit_models", "fit_with_holdout"):
        monkeypatch.setattr(forecast, name, fail)
    rows = stored_forecasts.forecast_from_store(features, rules, store, run_date, path)
    found = rows.groupBy("seller").agg(F.count("*"), F.min("forecast_date"), F.max("forecast_date"))
    assert {tuple(r) for r in found.collect()} == {
        (f"Shop {i}", 14, run_date, dt.date(2026, 5, 2)) for i in range(6)}
    assert rows.where("yhat < yhat_lower or yhat > yhat_upper or mape is null").count() == 0
    assert lake.read_current(spark, f"{path}/forecasts").count() == 84

    # With most series unknown to the store the run fails, and the published rows stay.
    many = {("Nimbus Cam 3", f"Shop {i}"): planted_series(40) for i in range(3)}
    more = features.unionByName(features_df(spark, many))
    stored_forecasts.forecast_from_store(more, rules, store, run_date + dt.timedelta(days=1), path)
    runs = spark.read.parquet(f"{path}/runs").orderBy("forecast_run_date").collect()
    assert [(r["series"], r["failed"], r["passed"]) for r in runs] == [(7, 1, True), (10, 4, False)]
    dates = lake.read_current(spark, f"{path}/forecasts").select("forecast_run_date").distinct()
    assert [r[0] for r in dates.collect()] == [run_date]


def test_one_pass_gives_both_models(spark):
    features, rules = features_df(spark, {("Zephyr One", "Shop A"): planted_series(60)}), rules_df(spark)
    eligible = forecast.eligible_series(features, rules)
    split = forecast.holdout_split(features, eligible)
    fits = forecast.fit_with_holdout(features, eligible, rules)
    single = forecast.train_series_models(features, rules).collect()
    assert fits.where("not holdout").drop("holdout").collect() == single
    scored = forecast.holdout_scores(fits, split).first()
    expected = forecast.backtest(split, eligible, rules).first()
    assert (scored["mae"], scored["mape"]) == (expected["mae"], expected["mape"])


def test_replay_of_past_trainings(spark):
    """The model follows the trend; repeating the last price falls ever further behind."""
    features = features_df(spark, {("Zephyr One", f"Shop {i}"): planted_series(70, trend=8, seed=i)
                                   for i in range(3)})
    dates = [dt.date(2026, 3, 29), dt.date(2026, 4, 5), dt.date(2026, 4, 19)]
    found = forecast.replay_trainings(features, rules_df(spark), dates).collect()
    # On the first date the series have 29 rows, too few.
    assert {(r["trained_on"], r["lead_days"], r["series"]) for r in found} == {
        (date, lead, 3) for date in dates[1:] for lead in range(1, 15)}
    late = [r for r in found if r["lead_days"] == 14]
    assert all(r["model_mape"] < r["repeat_mape"] for r in late)
    y = {i: planted_series(70, trend=8, seed=i) for i in range(3)}
    at = (dates[2] - dt.date(2026, 3, 1)).days
    expected = sum(abs(y[i][at + 14][1] - y[i][at][1]) / y[i][at + 14][1] * 100 for i in range(3)) / 3
    [row] = [r for r in late if r["trained_on"] == dates[2]]
    assert row["repeat_mape"] == pytest.approx(expected)


def test_a_failed_run_is_reported(spark, small_root, monkeypatch):
    features = features_df(spark, {("Zephyr One", f"Shop {i}"): planted_series(40) for i in range(4)})
    monkeypatch.setattr(jobs.ForecastInputs, "features", features)
    monkeypatch.setattr(MartInputs, "series_rules", rules_df(spark))
    monkeypatch.setattr(forecast, "MIN_FIT_ROWS", 41)
    report = {r["run"]: r for r in jobs.forecast_run_report(spark, small_root).collect()}
    assert not report["train"]["passed"] and not report["predict"]["passed"]
    assert report["predict"]["failure_share"] == 1.0
    assert report["predict"]["failed_series"] == [f"Zephyr One | Shop {i}" for i in range(4)]
