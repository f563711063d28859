"""Forecasts from stored models: trained on Sundays, used on the days between.

The models of a training day are kept together with each series' backtest error, as that day's
rows of one table. A forecast reads the newest training before its own day and fits nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators import forecast
from shelfwise.plans.inputs import write_once
from shelfwise.plans.jobs import ForecastInputs
from shelfwise.session import new_work_folder
from shelfwise.sources.dated import DatedTable
from shelfwise.sources.lake import replace_table

STORED_MODELS = T.StructType([
    T.StructField("trained_on", T.DateType()), *forecast.MODEL_SCHEMA.fields,
    T.StructField("mape", T.DoubleType())])


def last_sunday_before(day: dt.date) -> dt.date:
    return day - dt.timedelta(days=day.isoweekday() % 7 or 7)


def model_store(spark: SparkSession, path: str) -> DatedTable:
    """The models of all series, by training day."""
    return DatedTable(spark, path, STORED_MODELS, "trained_on")


def train_and_store(features: DataFrame, series_rules: DataFrame, store: DatedTable,
                    trained_on: dt.date) -> None:
    """Fits all series that are eligible by `trained_on`, from rows up to that day."""
    seen = features.where(F.col("ds") <= trained_on)
    eligible = forecast.eligible_series(seen, series_rules)
    fits = write_once(forecast.fit_with_holdout(seen, eligible, series_rules),
                      new_work_folder(store.spark, "models"))
    scores = forecast.holdout_scores(fits, forecast.holdout_split(seen, eligible))
    store.replace(fits.where("not holdout").join(
        scores.select(*forecast.SERIES, "mape"), forecast.SERIES, "left")
        .withColumn("trained_on", F.lit(trained_on)))


def forecast_from_store(features: DataFrame, series_rules: DataFrame, store: DatedTable,
                        run_date: dt.date, table_path: str) -> DataFrame:
    """Forecasts of all eligible series from `run_date` on, from the newest earlier models.

    A series without a model gets no rows and counts as failed. The rows replace the forecasts
    published under `table_path`, unless there are none or a fifth or more of the series failed.
    `<table_path>/runs` keeps one line for each run, failed ones included.
    """
    spark = store.spark
    trained_on = max((day for day in store.batches() if day < run_date), default=None)
    models = store.read([trained_on])
    eligible = forecast.eligible_series(features, series_rules)
    frame = forecast.future_frame(features, eligible, run_date)
    scores = models.select(*forecast.SERIES, "mape")
    rows = forecast.forecast_rows(models.drop("mape", "trained_on"), frame, scores, run_date)
    rows = write_once(rows.select("product_name", "seller", "forecast_date", "forecast_run_date",
                                  F.lit(trained_on).cast("date").alias("trained_on"), "yhat", "yhat_lower",
                                  "yhat_upper", "mape", "confidence_tier"),
                      new_work_folder(spark, "forecast-rows"))
    known = models.where("status = 'ok'").select(*forecast.SERIES, F.lit(1).alias("known"))
    series, failed = eligible.join(known, forecast.SERIES, "left").agg(
        F.count("*"), F.count_if(F.col("known").isNull())).first()
    passed = not series or failed < forecast.MAX_FAILED_SHARE * series
    spark.createDataFrame([(run_date, trained_on, series, failed, passed)],
                          "forecast_run_date date, trained_on date, series long, failed long, "
                          "passed boolean").write.mode("append").parquet(f"{table_path}/runs")
    if passed:
        replace_table(rows, f"{table_path}/forecasts", keep_previous_if_empty=True)
    return rows


def forecast_with_stored_models(spark: SparkSession, root: str, models_path: str | None = None,
                                table_path: str | None = None) -> DataFrame:
    """The forecast of the newest day, from the models of the Sunday before it.

    Give both paths for lasting tables; without them each run has fresh ones. A training that is
    missing from the stored models is made up for first.
    """
    inputs = ForecastInputs(spark, root)
    features, rules = inputs.features, inputs.m.series_rules
    run_date = features.agg(F.max("ds")).first()[0]
    store = model_store(spark, models_path or new_work_folder(spark, "stored-models"))
    trained_on = last_sunday_before(run_date)
    if trained_on not in store.batches():
        train_and_store(features, rules, store, trained_on)
    return forecast_from_store(features, rules, store, run_date,
                               table_path or new_work_folder(spark, "forecasts"))


def replay_weekly_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """How well the forecast of each past Sunday met the prices of the two weeks after it, beside
    a forecast that repeats the last price."""
    inputs = ForecastInputs(spark, root)
    first, last = inputs.features.agg(F.min("ds"), F.max("ds")).first()
    sundays, day = [], last_sunday_before(last - dt.timedelta(days=forecast.HORIZON_DAYS - 1))
    while day >= first:
        sundays.append(day)
        day -= dt.timedelta(days=7)
    return forecast.replay_trainings(inputs.features, inputs.m.series_rules, sundays)
