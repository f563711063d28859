"""Per-series price forecasting on Spark.

Model (the additive family of Taylor and Letham, "Forecasting at Scale", 2018):

    y(t) = trend(t) + weekly(t) + beta_sale * is_on_sale

with a piecewise-linear trend whose slope may change at up to 25 changepoints spread
over the first 80% of the history (Laplace prior, scale = changepoint_scale), weekly
Fourier terms of order 3 and a linear sale effect (Gaussian priors, scale 10). Time is
scaled to [0, 1] over the history and y by its greatest absolute value.

Execution: one shuffle groups each series' rows; `applyInPandas` fits the MAP estimate
with a bounded number of reweighted least-squares steps (NumPy, one small matrix per
series) and emits one coefficient row. Predictions and intervals are column
expressions over that coefficient table, so scoring never leaves the JVM.
"""

from __future__ import annotations

import datetime as dt
import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.columns import money

SERIES = ["product_id", "store_id"]

DEFAULT_CHANGEPOINT_SCALE = 0.05
MIN_OBSERVATIONS = 31
MIN_FIT_ROWS = 20
HOLDOUT_DAYS = 14
HORIZON_DAYS = 14
MAX_FAILED_SHARE = 0.2  # a prediction run in which so many series fail is not published
TUNING_GRID = (0.01, 0.05, 0.1, 0.2, 0.3)
TUNE_MIN_MAPE, TUNE_MAX_MAPE, ADOPT_MIN_GAIN = 5.0, 15.0, 1.0
TIER_A_BELOW, TIER_B_BELOW = 5.0, 15.0

# Model settings (public defaults of the additive model family).
N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
WEEKLY_ORDER = 3
SEASONALITY_PRIOR = 10.0
REGRESSOR_PRIOR = 10.0
TREND_PRIOR = 5.0
INTERVAL_Z = 1.2815515655446004  # two-sided 80% normal interval
FIT_ITERATIONS = 40
FIT_TOLERANCE = 1e-7
SIGMA_FLOOR = 1e-3

MODEL_SCHEMA = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("seller", T.StringType()),
    T.StructField("changepoint_scale", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("error", T.StringType()),
    T.StructField("t0", T.LongType()),
    T.StructField("t_span", T.DoubleType()),
    T.StructField("y_scale", T.DoubleType()),
    T.StructField("k", T.DoubleType()),
    T.StructField("m", T.DoubleType()),
    T.StructField("beta_sale", T.DoubleType()),
    T.StructField("seasonal", T.ArrayType(T.DoubleType())),
    T.StructField("changepoints", T.ArrayType(T.DoubleType())),
    T.StructField("deltas", T.ArrayType(T.DoubleType())),
    T.StructField("sigma", T.DoubleType()),
    T.StructField("cp_rate", T.DoubleType()),
    T.StructField("delta_scale", T.DoubleType()),
    T.StructField("settled", T.BooleanType()),  # false: the fit still moved when it ended
])


# --- series selection ----------------------------------------------------------------------

def blocked_series_rules(series_rules: DataFrame):
    sellers = (series_rules.where(F.col("action") == "block_seller")
               .select("seller").distinct())
    pairs = (series_rules.where(F.col("action") == "block_series")
             .select("product_name", "seller").distinct())
    return sellers, pairs


def eligible_series(features: DataFrame, series_rules: DataFrame,
                    min_obs: int = MIN_OBSERVATIONS) -> DataFrame:
    """Series not from a blocked seller, not blocked themselves, with >= min_obs rows."""
    sellers, pairs = blocked_series_rules(series_rules)
    kept = (features.join(sellers, "seller", "left_anti")
            .join(pairs, ["product_name", "seller"], "left_anti"))
    return (kept.groupBy(*SERIES).agg(
                F.min("product_name").alias("product_name"), F.min("seller").alias("seller"),
                F.count(F.lit(1)).alias("n_rows"), F.min("ds").alias("first_ds"),
                F.max("ds").alias("last_ds"))
            .where(F.col("n_rows") >= min_obs))


def model_input(features: DataFrame, eligible: DataFrame) -> DataFrame:
    """(ds, y, is_on_sale) rows of the eligible series, one per date."""
    return (features.where(F.col("ds").isNotNull())
            .join(eligible.select(*SERIES), SERIES, "left_semi")
            .select(*SERIES, "product_name", "seller", "ds", "y", "is_on_sale"))


def holdout_split(features: DataFrame, eligible: DataFrame,
                  days: int = HOLDOUT_DAYS) -> DataFrame:
    """Train rows up to last_ds - days, test rows after it, per eligible series."""
    rows = (features.where(F.col("ds").isNotNull())
            .join(eligible.select(*SERIES, "last_ds"), SERIES, "inner"))
    cutoff = F.date_sub(F.col("last_ds"), days)
    return rows.select(
        *SERIES, "ds", "y", "is_on_sale", cutoff.alias("cutoff"),
        F.when(F.col("ds") <= cutoff, "train").otherwise("test").alias("split"))


def changepoint_scales(series: DataFrame, series_rules: DataFrame,
                       default: float = DEFAULT_CHANGEPOINT_SCALE) -> DataFrame:
    """Per series the override scale of its exact (product_name, seller), else default."""
    overrides = (series_rules.where(F.col("action") == "override")
                 .groupBy("product_name", "seller")
                 .agg(F.first("changepoint_scale").alias("_o")))
    return (series.join(overrides, ["product_name", "seller"], "left")
            .withColumn("changepoint_scale", F.coalesce(F.col("_o"), F.lit(default)))
            .drop("_o"))


# --- the fit ---------------------------------------------------------------------------------

def _fourier(days: np.ndarray, order: int = WEEKLY_ORDER) -> np.ndarray:
    cols = []
    for k in range(1, order + 1):
        a = 2.0 * np.pi * k * days / 7.0
        cols += [np.sin(a), np.cos(a)]
    return np.column_stack(cols) if cols else np.zeros((len(days), 0))


def fit_series(days: np.ndarray, y: np.ndarray, sale: np.ndarray, scale: float) -> dict:
    """MAP fit of one series. `days` are integer days since 1970-01-01."""
    order = np.argsort(days, kind="stable")
    days, y, sale = days[order].astype(float), y[order].astype(float), sale[order].astype(float)
    n = len(y)
    t0 = float(days[0])
    span = float(days[-1] - days[0]) or 1.0
    t = (days - t0) / span
    y_scale = float(np.max(np.abs(y))) or 1.0
    yy = y / y_scale
    hist = int(np.floor(n * CHANGEPOINT_RANGE))
    n_cp = max(min(N_CHANGEPOINTS, hist - 1), 0)
    if n_cp > 0:
        idx = np.unique(np.round(np.linspace(0, hist - 1, n_cp + 1)).astype(int)[1:])
        cps = t[idx]
    else:
        cps = np.zeros(0)
    A = np.maximum(t[:, None] - cps[None, :], 0.0)
    S = _fourier(days)
    X = np.column_stack([np.ones(n), t, S, sale, A])
    p_fixed = 2 + S.shape[1] + 1
    prior = np.concatenate([
        [1.0 / TREND_PRIOR ** 2] * 2,
        [1.0 / SEASONALITY_PRIOR ** 2] * S.shape[1],
        [1.0 / REGRESSOR_PRIOR ** 2],
    ])
    XtX, Xty = X.T @ X, X.T @ yy
    # Start from the Gaussian approximation of the prior (variance scale^2), then
    # reweight towards the Laplace penalty.
    delta = np.full(len(cps), scale)
    sigma2 = max(float(np.var(yy)), SIGMA_FLOOR ** 2)
    beta = np.zeros(X.shape[1])
    converged = False
    for _ in range(FIT_ITERATIONS):
        # Laplace prior as an adaptive ridge: |d| / scale ~ d^2 / (2 scale |d_prev|).
        w_delta = 1.0 / (scale * (np.abs(delta) + 1e-4))
        D = np.concatenate([prior, w_delta])
        new = np.linalg.solve(XtX / sigma2 + np.diag(D), Xty / sigma2)
        resid = yy - X @ new
        sigma2 = max(float(np.mean(resid ** 2)), SIGMA_FLOOR ** 2)
        converged = bool(np.max(np.abs(new - beta)) < FIT_TOLERANCE)
        beta = new
        delta = beta[p_fixed:]
        if converged:
            break
    if not np.all(np.isfinite(beta)):
        raise ValueError("fit did not converge")
    return {
        "t0": int(t0), "t_span": span, "y_scale": y_scale,
        "k": float(beta[1]), "m": float(beta[0]), "beta_sale": float(beta[2 + S.shape[1]]),
        "seasonal": [float(v) for v in beta[2:2 + S.shape[1]]],
        "changepoints": [float(v) for v in cps], "deltas": [float(v) for v in delta],
        "sigma": float(np.sqrt(sigma2)), "cp_rate": float(len(cps)),
        "delta_scale": float(np.mean(np.abs(delta))) if len(delta) else 0.0,
        "settled": converged,
    }


def _fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
    row = {
        "product_id": pdf["product_id"].iloc[0], "store_id": pdf["store_id"].iloc[0],
        "product_name": pdf["product_name"].min(), "seller": pdf["seller"].min(),
        "changepoint_scale": float(pdf["changepoint_scale"].iloc[0]),
        "n_rows": int(len(pdf)), "status": "ok", "error": None,
    }
    empty = {"t0": None, "t_span": None, "y_scale": None, "k": None, "m": None,
             "beta_sale": None, "seasonal": None, "changepoints": None, "deltas": None,
             "sigma": None, "cp_rate": None, "delta_scale": None, "settled": None}
    if len(pdf) < MIN_FIT_ROWS:
        row.update(status="failed", error=f"too few rows: {len(pdf)} < {MIN_FIT_ROWS}", **empty)
    else:
        try:
            days = pdf["day"].to_numpy(dtype=float)
            row.update(fit_series(days, pdf["y"].to_numpy(dtype=float),
                                  pdf["is_on_sale"].to_numpy(dtype=float),
                                  float(row["changepoint_scale"])))
        except Exception as exc:  # one failing series must not stop the others
            row.update(status="failed", error=f"{type(exc).__name__}: {exc}", **empty)
    return pd.DataFrame([row], columns=[f.name for f in MODEL_SCHEMA.fields])


def _ship_with_tasks() -> None:
    """Send this module's fitting code to the Python workers by value, so executors need
    only NumPy and pandas installed, not this package."""
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _fit_input(rows: DataFrame, group_extra=()) -> DataFrame:
    """The columns that the fit needs, as plain numbers."""
    _ship_with_tasks()
    return rows.select(*SERIES, *[c for c in group_extra if c not in SERIES],
                       "product_name", "seller", F.unix_date("ds").alias("day"),
                       F.col("y").cast("double").alias("y"),
                       F.col("is_on_sale").cast("double").alias("is_on_sale"),
                       F.col("changepoint_scale").cast("double").alias("changepoint_scale"))


def fit_models(rows: DataFrame, group_extra=()) -> DataFrame:
    """Fit one model per series (and per value of `group_extra` columns, used by tuning).

    `rows` carries product_id, store_id, product_name, seller, ds, y, is_on_sale and
    changepoint_scale. Only the needed columns cross into Python.
    """
    keys = SERIES + list(group_extra)
    slim = _fit_input(rows, group_extra)
    schema = MODEL_SCHEMA
    extra = [c for c in group_extra if c not in SERIES and c != "changepoint_scale"]
    if extra:
        schema = T.StructType(MODEL_SCHEMA.fields + [slim.schema[c] for c in extra])

        def fn(pdf):
            out = _fit_group(pdf)
            for c in extra:
                out[c] = pdf[c].iloc[0]
            return out
    else:
        fn = _fit_group
    return slim.groupBy(*keys).applyInPandas(fn, schema)


def train_series_models(features: DataFrame, series_rules: DataFrame,
                        min_obs: int = MIN_OBSERVATIONS) -> DataFrame:
    """Fit every eligible series on all its rows with its changepoint scale."""
    eligible = eligible_series(features, series_rules, min_obs)
    rows = changepoint_scales(model_input(features, eligible), series_rules)
    return fit_models(rows)


FIT_SCHEMA = T.StructType([*MODEL_SCHEMA.fields, T.StructField("holdout", T.BooleanType())])


def fit_with_holdout(features: DataFrame, eligible: DataFrame, series_rules: DataFrame,
                     days: int = HOLDOUT_DAYS) -> DataFrame:
    """Two models for each eligible series, from one reading of its rows: one of all rows, and
    one (`holdout`) without the last `days` days, by which the series is scored. Series without
    enough rows before those days, or without any in them, have no second model."""
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        early = pdf[pdf["day"] <= pdf["day"].max() - days]
        models = [_fit_group(pdf).assign(holdout=False)]
        if MIN_FIT_ROWS <= len(early) < len(pdf):
            models.append(_fit_group(early).assign(holdout=True))
        return pd.concat(models)

    rows = changepoint_scales(model_input(features, eligible), series_rules)
    return _fit_input(rows).groupBy(*SERIES).applyInPandas(fit, FIT_SCHEMA)


REPLAY_SCHEMA = T.StructType([*MODEL_SCHEMA.fields, T.StructField("trained_day", T.LongType()),
                              T.StructField("last_y", T.DoubleType())])


def fit_at_days(rows: DataFrame, days: list[int], min_obs: int = MIN_OBSERVATIONS) -> DataFrame:
    """The models that each series would have had on past training days (counted since 1970):
    one for each day by which it had `min_obs` rows, with its last value up to then."""
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        models = [pd.DataFrame(columns=REPLAY_SCHEMA.names)]
        for day in days:
            seen = pdf[pdf["day"] <= day]
            if len(seen) >= min_obs:
                models.append(_fit_group(seen).assign(trained_day=day, last_y=seen["y"].iloc[-1]))
        return pd.concat(models[1:] or models)

    return _fit_input(rows).groupBy(*SERIES).applyInPandas(fit, REPLAY_SCHEMA)


def replay_trainings(features: DataFrame, series_rules: DataFrame, dates: list[dt.date],
                     horizon: int = HORIZON_DAYS) -> DataFrame:
    """How good forecasts from past training dates would have been, per date and days ahead.

    Each eligible series is predicted for the `horizon` days after each date and scored on those
    that it has a row for, assuming that row's sale flag. Beside the model stands a forecast that
    repeats the last price. Both errors are mean absolute percentages.
    """
    eligible = eligible_series(features, series_rules)
    rows = changepoint_scales(model_input(features, eligible), series_rules)
    trained = F.date_from_unix_date(F.col("trained_day").cast("int"))
    models = fit_at_days(rows, [(date - dt.date(1970, 1, 1)).days for date in dates]).withColumn(
        "trained_on", trained)
    ahead = F.filter(F.array(*[F.lit(date) for date in dates]),
                     lambda date: (F.col("ds") > date) & (F.col("ds") <= F.date_add(date, horizon)))
    keys = [*SERIES, "trained_on"]
    later = (rows.select(*SERIES, "ds", F.col("y").cast("double").alias("y"), "is_on_sale",
                         F.explode(ahead).alias("trained_on"))
             .join(models.select(*keys, "last_y"), keys))

    def error(forecast: str) -> Column:
        return F.avg(F.abs(F.col("y") - F.col(forecast)) / F.col("y") * 100)

    return (predict(models.drop("trained_day", "last_y"), later, keys)
            .groupBy("trained_on", F.date_diff("ds", "trained_on").alias("lead_days"))
            .agg(F.count("*").alias("series"), error("yhat").alias("model_mape"),
                 error("last_y").alias("repeat_mape")))


# --- scoring ----------------------------------------------------------------------------------

def predict(models: DataFrame, frame: DataFrame, keys=None) -> DataFrame:
    """Add yhat, yhat_lower and yhat_upper (unrounded) to `frame` rows (series keys, ds,
    is_on_sale) from the coefficient table, with column expressions only."""
    keys = SERIES if keys is None else list(keys)
    ok = models.where(F.col("status") == "ok").drop(
        "product_name", "seller", "n_rows", "error", "status", "changepoint_scale")
    j = frame.join(ok, keys, "inner")
    day = F.unix_date("ds").cast("double")
    t = (day - F.col("t0")) / F.col("t_span")
    trend = F.col("k") * t + F.col("m") + F.aggregate(
        F.zip_with("changepoints", "deltas", lambda s, d: d * F.greatest(t - s, F.lit(0.0))),
        F.lit(0.0), lambda acc, x: acc + x)
    season = F.lit(0.0)
    for k in range(1, WEEKLY_ORDER + 1):
        a = F.lit(2.0 * np.pi * k / 7.0) * day
        season = (season + F.col("seasonal")[2 * (k - 1)] * F.sin(a)
                  + F.col("seasonal")[2 * (k - 1) + 1] * F.cos(a))
    sale = F.col("beta_sale") * F.col("is_on_sale").cast("double")
    yhat = F.col("y_scale") * (trend + season + sale)
    # Noise plus the variance of future slope changes: changes arrive at cp_rate per unit
    # of scaled time with Laplace scale delta_scale, so after h units the trend offset has
    # variance cp_rate * 2 * delta_scale^2 * h^3 / 3.
    h = F.greatest(t - F.lit(1.0), F.lit(0.0))
    var = (F.col("sigma") ** 2 + F.col("cp_rate") * 2 * F.col("delta_scale") ** 2 * h ** 3 / 3)
    half = F.lit(INTERVAL_Z) * F.sqrt(var) * F.col("y_scale")
    keep = [c for c in frame.columns]
    return j.select(*keep, yhat.alias("yhat"), (yhat - half).alias("yhat_lower"),
                    (yhat + half).alias("yhat_upper"))


def future_frame(features: DataFrame, eligible: DataFrame, as_of=None,
                 horizon: int = HORIZON_DAYS) -> DataFrame:
    """`horizon` dates from as_of (default: the day after the newest feature date) for
    every eligible series, with the observed sale flag on that date, else 0."""
    start = (F.date_add(features.select(F.max("ds")).scalar(), 1) if as_of is None
             else F.lit(as_of).cast("date"))
    dates = F.sequence(start, F.date_add(start, horizon - 1))
    frame = eligible.select(*SERIES, "product_name", "seller",
                            F.explode(dates).alias("ds"))
    flags = features.where(F.col("ds").isNotNull()).select(
        *SERIES, "ds", F.col("is_on_sale").alias("_s"))
    return (frame.join(flags, SERIES + ["ds"], "left")
            .select(*SERIES, "product_name", "seller", "ds",
                    F.coalesce(F.col("_s"), F.lit(0)).cast("int").alias("is_on_sale")))


def _scores(pred: DataFrame, keys) -> DataFrame:
    err = F.abs(F.col("y").cast("double") - F.col("yhat"))
    ape = F.when(F.col("y") != 0, err / F.abs(F.col("y").cast("double")) * 100)
    return pred.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.round(F.avg(err), 2).alias("mae"), F.round(F.avg(ape), 2).alias("mape"))


def holdout_scores(fits: DataFrame, split: DataFrame) -> DataFrame:
    """MAE and MAPE of the `holdout` models of fit_with_holdout on the days they did not see."""
    test = split.where(F.col("split") == "test").select(*SERIES, "ds", "y", "is_on_sale")
    return _scores(predict(fits.where("holdout").drop("holdout"), test), SERIES)


def backtest(split: DataFrame, eligible: DataFrame, series_rules: DataFrame,
             min_train: int = MIN_FIT_ROWS) -> DataFrame:
    """Fit on train rows and score every test date: MAE and MAPE (percent), 2 places.
    Series with fewer than `min_train` train rows or no test rows are skipped."""
    counts = split.groupBy(*SERIES).agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "test").alias("n_test_rows"))
    usable = counts.where((F.col("n_train") >= min_train) & (F.col("n_test_rows") > 0))
    meta = eligible.select(*SERIES, "product_name", "seller").join(usable, SERIES, "inner")
    train = split.where(F.col("split") == "train").join(meta, SERIES, "inner")
    models = fit_models(changepoint_scales(train, series_rules))
    test = split.where(F.col("split") == "test").join(meta.select(*SERIES), SERIES, "inner")
    scores = _scores(predict(models, test.select(*SERIES, "ds", "y", "is_on_sale")), SERIES)
    return meta.join(scores, SERIES, "inner").select(
        *SERIES, "product_name", "seller", F.col("n_train").cast("bigint"),
        F.col("n_test").cast("bigint"), F.col("mae").cast("double"),
        F.col("mape").cast("double"))


def tune_changepoint_scale(split: DataFrame, scores: DataFrame, grid=TUNING_GRID,
                           default: float = DEFAULT_CHANGEPOINT_SCALE,
                           lo: float = TUNE_MIN_MAPE, hi: float = TUNE_MAX_MAPE,
                           min_gain: float = ADOPT_MIN_GAIN) -> DataFrame:
    """Refit mid-accuracy series for every grid value on the same holdout. A value wins
    only with a strictly lower MAPE, scanning the grid in order from the default, and is
    adopted only for a gain above `min_gain` points.

    Each train and test row is repeated once per grid value (an explode of a literal
    array), so every (series, value) fit is its own group."""
    mid = scores.where((F.col("mape") >= lo) & (F.col("mape") < hi)).select(
        *SERIES, "product_name", "seller", F.col("mape").alias("original_mape"))
    grid_items = F.array(*[F.struct(F.lit(i).alias("grid_index"),
                                    F.lit(float(v)).alias("changepoint_scale"))
                           for i, v in enumerate(grid)])
    train = (split.where(F.col("split") == "train")
             .join(mid.select(*SERIES, "product_name", "seller"), SERIES, "inner")
             .select("*", F.inline(grid_items)))
    models = fit_models(train, group_extra=("grid_index",))
    test = (split.where(F.col("split") == "test").join(mid.select(*SERIES), SERIES, "inner")
            .select(*SERIES, "ds", "y", "is_on_sale", F.inline(grid_items)))
    keys = SERIES + ["grid_index"]
    per_value = _scores(predict(models, test, keys), keys + ["changepoint_scale"])
    # Scanning in grid order and replacing only on a strictly lower score picks the
    # lowest score, ties to the earliest value; it replaces the default only if lower.
    best = per_value.groupBy(*SERIES).agg(
        F.min(F.struct("mape", "grid_index", "changepoint_scale")).alias("_b"))
    out = mid.join(best, SERIES, "left")
    wins = F.coalesce(F.col("_b")["mape"] < F.col("original_mape"), F.lit(False))
    best_mape = F.when(wins, F.col("_b")["mape"]).otherwise(F.col("original_mape"))
    best_scale = F.when(wins, F.col("_b")["changepoint_scale"]).otherwise(F.lit(default))
    improvement = F.round(F.col("original_mape") - best_mape, 2)
    adopted = improvement > min_gain
    return out.select(
        *SERIES, "product_name", "seller", F.col("original_mape").cast("double"),
        best_mape.cast("double").alias("best_mape"), best_scale.alias("best_scale"),
        improvement.cast("double").alias("improvement"), adopted.alias("adopted"),
        F.when(adopted, best_scale).otherwise(F.lit(default)).alias("adopted_scale"),
        F.when(adopted, best_mape).otherwise(F.col("original_mape")).cast("double")
        .alias("adopted_mape"))


def confidence_tier(mape: Column) -> Column:
    """'A' below 5, 'B' below 15, else 'C' (no score is 'C')."""
    return (F.when(mape < TIER_A_BELOW, "A").when(mape < TIER_B_BELOW, "B").otherwise("C"))


def forecast_rows(models: DataFrame, frame: DataFrame, scores: DataFrame,
                  run_date) -> DataFrame:
    """Graded forecast rows for every frame row whose series has a model."""
    pred = predict(models, frame.select(*SERIES, "product_name", "seller", "ds", "is_on_sale"))
    graded = pred.join(scores.select(*SERIES, "mape"), SERIES, "left")
    mape = money(F.col("mape"))
    return graded.select(
        "product_name", "seller", F.col("ds").alias("forecast_date"),
        F.lit(run_date).cast("date").alias("forecast_run_date"),
        money("yhat").alias("yhat"), money("yhat_lower").alias("yhat_lower"),
        money("yhat_upper").alias("yhat_upper"), mape.alias("mape"),
        confidence_tier(mape).alias("confidence_tier"))


SERVED_TIERS = ("A", "B")


def served(forecasts: DataFrame) -> DataFrame:
    return forecasts.where(F.col("confidence_tier").isin(*SERVED_TIERS))


def product_forecast(forecasts: DataFrame, product: str) -> DataFrame:
    """Served forecast rows of one product by seller and date."""
    return (served(forecasts).where(F.col("product_name") == F.lit(product))
            .select("seller", "forecast_date", F.col("yhat").alias("predicted_price"),
                    F.col("yhat_lower").alias("price_lower"),
                    F.col("yhat_upper").alias("price_upper"), "mape", "confidence_tier")
            .orderBy("seller", "forecast_date"))


def forecast_summary(forecasts: DataFrame) -> DataFrame:
    """Served forecasts per (product, tier, run date, MAPE)."""
    return served(forecasts).groupBy(
        "product_name", "confidence_tier", "forecast_run_date", "mape").agg(
        F.min("forecast_date").alias("first_date"), F.max("forecast_date").alias("last_date"),
        money(F.try_divide(F.sum("yhat"), F.count("yhat"))).alias("avg_forecast"),
        F.min("yhat").alias("min_forecast"), F.max("yhat").alias("max_forecast"),
        F.count_distinct("seller").alias("sellers"))


def forecast_products(forecasts: DataFrame) -> DataFrame:
    """Distinct products with a served forecast."""
    return served(forecasts).select("product_name").distinct()


def most_reliable_forecast(forecasts: DataFrame, product: str | None = None) -> DataFrame:
    """Per product, the served seller with the lowest MAPE (ties: smaller seller)."""
    rows = served(forecasts)
    if product is not None:
        rows = rows.where(F.col("product_name") == F.lit(product))
    per_seller = rows.groupBy("product_name", "seller", "mape", "confidence_tier").agg(
        F.min("forecast_date").alias("first_date"), F.max("forecast_date").alias("last_date"),
        money(F.try_divide(F.sum("yhat"), F.count("yhat"))).alias("avg_forecast"),
        F.min("yhat").alias("min_forecast"), F.max("yhat").alias("max_forecast"))
    w = Window.partitionBy("product_name").orderBy(F.col("mape").asc_nulls_last(),
                                                   F.col("seller").asc())
    return (per_seller.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .select("product_name", "seller", "mape", "confidence_tier", "first_date",
                    "last_date", "avg_forecast", "min_forecast", "max_forecast"))


def forecast_overview(summary: DataFrame) -> DataFrame:
    """Per product: summary rows, unweighted mean of their means, last run date."""
    return summary.groupBy("product_name").agg(
        F.count(F.lit(1)).alias("summary_rows"),
        money(F.try_divide(F.sum("avg_forecast"), F.count("avg_forecast"))).alias("mean_forecast"),
        F.max("forecast_run_date").alias("last_run_date"))


MAPE_BANDS = ((None, 5.0, "under_5"), (5.0, 15.0, "from_5_to_15"),
              (15.0, 30.0, "from_15_to_30"), (30.0, None, "from_30"))


def accuracy_report(scores: DataFrame, by: str = "all") -> DataFrame:
    """Median, mean, best and worst MAPE and counts per accuracy band, overall ('all'),
    per product ('product') or per seller group ('seller_group')."""
    if by == "all":
        g = F.lit("all")
    elif by == "product":
        g = F.col("product_name")
    elif by == "seller_group":
        g = F.when(F.lower(F.col("seller")) == "marketstall", "generic").otherwise("other")
    else:
        raise ValueError("by must be 'all', 'product' or 'seller_group'")
    m = F.col("mape")
    bands = []
    for lo, hi, name in MAPE_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (m >= lo)
        if hi is not None:
            cond = cond & (m < hi)
        bands.append(F.count_if(cond).alias(name))
    return (scores.withColumn("group_value", g.cast("string")).groupBy("group_value").agg(
                F.count(F.lit(1)).alias("series"), F.median(m).alias("median_mape"),
                F.avg(m).alias("mean_mape"), F.min(m).alias("best_mape"),
                F.max(m).alias("worst_mape"), *bands)
            .select(F.lit(by).alias("grouping"), "*"))


def series_diagnostics(split: DataFrame, scores: DataFrame, thin_below: int = 30) -> DataFrame:
    """Train and test price ranges and spread per backtested series, with flags."""
    y = F.col("y")
    tr, te = F.col("split") == "train", F.col("split") == "test"
    stats = split.join(scores.select(*SERIES), SERIES, "left_semi").groupBy(*SERIES).agg(
        F.min(F.when(tr, y)).alias("train_min"), F.max(F.when(tr, y)).alias("train_max"),
        F.stddev_samp(F.when(tr, y.cast("double"))).alias("train_std"),
        F.min(F.when(te, y)).alias("test_min"), F.max(F.when(te, y)).alias("test_max"),
        F.stddev_samp(F.when(te, y.cast("double"))).alias("test_std"),
        F.count_distinct(F.when(tr, y)).alias("_train_distinct"))
    return stats.join(scores.select(*SERIES, "n_train", "mape"), SERIES, "inner").select(
        *SERIES, "train_min", "train_max", "train_std", "test_min", "test_max", "test_std",
        (F.col("n_train") < thin_below).alias("is_thin"),
        (F.col("_train_distinct") <= 1).alias("is_flat"),
        (F.col("mape") > 10).alias("mape_over_10"), (F.col("mape") > 30).alias("mape_over_30"))


def run_report(train_status: DataFrame, predict_status: DataFrame,
               max_predict_failure: float = MAX_FAILED_SHARE) -> DataFrame:
    """Succeeded and failed series per run and whether the run passes: training only
    with no failures, prediction below `max_predict_failure` of series failed.

    Both inputs have product_name, seller and a boolean `failed`."""
    def one(df, run, passes):
        label = F.concat_ws(" | ", F.col("product_name"), F.col("seller"))
        agg = df.agg(F.count_if(~F.col("failed")).alias("succeeded"),
                     F.count_if(F.col("failed")).alias("failed_n"),
                     F.sort_array(F.collect_list(F.when(F.col("failed"), label)))
                     .alias("failed_series"))
        share = F.try_divide(F.col("failed_n").cast("double"),
                             (F.col("succeeded") + F.col("failed_n")).cast("double"))
        return agg.select(F.lit(run).alias("run"), "succeeded",
                          F.col("failed_n").alias("failed"), share.alias("failure_share"),
                          passes(F.col("failed_n"), share).alias("passed"), "failed_series")
    # failed_series is a list of failed series labels; it is bounded by the failures, and
    # a run with many failures fails anyway.
    return one(train_status, "train", lambda n, s: n == 0).unionByName(
        one(predict_status, "predict", lambda n, s: F.coalesce(s, F.lit(0.0)) < max_predict_failure))
