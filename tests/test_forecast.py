"""Forecasting: eligibility, splits, scoring rules and recovery of planted effects."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from shelfwise.operators import forecast

D0 = dt.date(2026, 3, 1)


def planted_series(n=70, trend=2.0, weekday=25.0, sale=-60.0, seed=0):
    """y = 1000 + trend x day + weekday bump on Saturdays + sale effect + small noise."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        d = D0 + dt.timedelta(days=i)
        on_sale = 1 if i % 9 == 4 else 0
        y = 1000 + trend * i + (weekday if d.weekday() == 5 else 0) + sale * on_sale
        rows.append((d, float(round(y + rng.normal(0, 1.0), 2)), on_sale))
    return rows


def features_df(spark, series: dict):
    data = []
    for (product, seller), rows in series.items():
        for d, y, s in rows:
            data.append((product, seller, d, Decimal(str(y)), s))
    df = spark.createDataFrame(
        data, "product_name string, seller string, ds date, y decimal(18,2), is_on_sale int")
    return (df.withColumn("product_id", F.md5("product_name"))
              .withColumn("store_id", F.md5("seller")))


def rules_df(spark, rows=()):
    return spark.createDataFrame(
        list(rows) or [(1, None, "Blocked Imports", "block_seller", None, "made up")],
        "rule_id long, product_name string, seller string, action string, "
        "changepoint_scale double, note string")


def test_eligibility_thresholds_and_blocks(spark):
    feats = features_df(spark, {
        ("Zephyr One", "Shop A"): planted_series(30),
        ("Zephyr One", "Shop B"): planted_series(31),
        ("Zephyr One", "Blocked Imports"): planted_series(40),
        ("Zephyr One", "Shop C"): planted_series(40),
    })
    rules = rules_df(spark, [(1, None, "Blocked Imports", "block_seller", None, "x"),
                             (2, "Zephyr One", "Shop C", "block_series", None, "x")])
    got = {r["seller"] for r in forecast.eligible_series(feats, rules).collect()}
    assert got == {"Shop B"}


def test_fit_recovers_planted_effects(spark):
    rows = planted_series(84)
    feats = features_df(spark, {("Zephyr One", "Shop A"): rows})
    models = forecast.train_series_models(feats, rules_df(spark)).collect()
    assert models[0]["status"] == "ok"
    m = models[0].asDict()
    sale_effect = m["beta_sale"] * m["y_scale"]
    assert abs(sale_effect - (-60.0)) < 6.0
    frame = feats.select("product_id", "store_id", "ds", "y", "is_on_sale")
    pred = forecast.predict(spark.createDataFrame([models[0]], forecast.MODEL_SCHEMA), frame)
    err = pred.select(F.avg(F.abs(F.col("y").cast("double") - F.col("yhat")))).first()[0]
    assert err < 5.0
    bounds = pred.where(~((F.col("yhat_lower") <= F.col("yhat")) &
                          (F.col("yhat") <= F.col("yhat_upper")))).count()
    assert bounds == 0


def test_short_series_fails_alone(spark):
    feats = features_df(spark, {("Zephyr One", "Shop A"): planted_series(40),
                                ("Zephyr One", "Shop B"): planted_series(15)})
    eligible = forecast.eligible_series(feats, rules_df(spark), min_obs=10)
    rows = forecast.changepoint_scales(forecast.model_input(feats, eligible), rules_df(spark))
    status = {r["seller"]: r["status"] for r in forecast.fit_models(rows).collect()}
    assert status == {"Shop A": "ok", "Shop B": "failed"}


def test_holdout_and_backtest(spark):
    feats = features_df(spark, {("Zephyr One", "Shop A"): planted_series(60)})
    rules = rules_df(spark)
    eligible = forecast.eligible_series(feats, rules)
    split = forecast.holdout_split(feats, eligible)
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"train": 46, "test": 14}
    scores = forecast.backtest(split, eligible, rules).first()
    assert scores["n_train"] == 46 and scores["n_test"] == 14
    assert scores["mape"] < 2.0


def test_mae_and_mape_definition(spark):
    pred = spark.createDataFrame([("p", "s", 100.0, 110.0), ("p", "s", 200.0, 180.0)],
                                 "product_id string, store_id string, y double, yhat double")
    r = forecast._scores(pred, ["product_id", "store_id"]).first()
    assert r["mae"] == 15.0 and r["mape"] == 10.0


def test_confidence_tiers(spark):
    df = spark.createDataFrame([(4.99,), (5.0,), (15.0,), (None,)], "mape double")
    got = [r[0] for r in df.select(forecast.confidence_tier(F.col("mape"))).collect()]
    assert got == ["A", "B", "C", "C"]


def test_prediction_run_fails_at_one_in_five(spark):
    train = spark.createDataFrame([("p", f"s{i}", False) for i in range(5)],
                                  "product_name string, seller string, failed boolean")
    pred = spark.createDataFrame([("p", f"s{i}", i == 0) for i in range(5)],
                                 "product_name string, seller string, failed boolean")
    out = {r["run"]: r for r in forecast.run_report(train, pred).collect()}
    assert out["train"]["passed"] is True
    assert out["predict"]["passed"] is False
    assert out["predict"]["failed_series"] == ["p | s0"]
