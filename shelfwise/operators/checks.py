"""Data-quality checks. Each check returns its violations as a DataFrame; an empty
result means the check passes.

Generic checks take any table; the `listing_*`-style helpers at the end apply them to
the listing marts. `quality_report` fuses the per-row checks of a table into a single
aggregate, so a suite of checks costs one pass per table.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _as_list(x):
    if x is None:
        return []
    return [x] if isinstance(x, str) else list(x)


# --- generic checks ----------------------------------------------------------------------

def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values occurring more than once, with their counts."""
    return (df.where(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1))


def check_accepted_values(df: DataFrame, col: str, values) -> DataFrame:
    """Rows whose non-NULL value is outside the accepted list (a list or a one-column
    DataFrame of accepted values)."""
    rows = df.where(F.col(col).isNotNull())
    if isinstance(values, DataFrame):
        accepted = values.select(F.col(values.columns[0]).alias(col)).distinct()
        return rows.join(accepted, col, "left_anti")
    return rows.where(~F.col(col).isin(list(values)))


def check_rejected_values(df: DataFrame, col: str, values) -> DataFrame:
    """Distinct values found on a deny list, with their counts."""
    return (df.where(F.col(col).isin(list(values))).groupBy(col)
            .agg(F.count(F.lit(1)).alias("occurrences")))


def check_range(df: DataFrame, col: str, lo=None, hi=None, inclusive: bool = True) -> DataFrame:
    """Rows outside optional bounds; NULL passes."""
    c = F.col(col)
    ok = F.lit(True)
    if lo is not None:
        ok = ok & ((c >= lo) if inclusive else (c > lo))
    if hi is not None:
        ok = ok & ((c <= hi) if inclusive else (c < hi))
    return df.where(~F.coalesce(ok, F.lit(True)))


def check_at_least_one(df: DataFrame, col: str, by=None) -> DataFrame:
    """Groups with no non-NULL value of `col`, with their row counts. Without `by` the
    whole table is one group, and an empty table fails."""
    by = _as_list(by)
    if not by:
        return (df.agg(F.count(col).alias("filled"), F.count(F.lit(1)).alias("rows"))
                .where(F.col("filled") == 0).drop("filled"))
    return (df.groupBy(*by).agg(F.count(col).alias("filled"), F.count(F.lit(1)).alias("rows"))
            .where(F.col("filled") == 0).drop("filled"))


def check_same_frequencies(a: DataFrame, col: str, b: DataFrame, field: str | None = None,
                           count_name: str = "listings") -> DataFrame:
    """(value, count) pairs found on one side only, tagged 'a_only' or 'b_only'. NULL
    is a value of its own."""
    field = field or col
    ca = a.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias(count_name))
    cb = b.groupBy(F.col(field).alias("value")).agg(F.count(F.lit(1)).alias(count_name))
    return (ca.subtract(cb).select(F.lit("a_only").alias("side"), "*")
            .unionByName(cb.subtract(ca).select(F.lit("b_only").alias("side"), "*")))


def _counts(df: DataFrame, by, name: str) -> DataFrame:
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(name))


def check_equal_rowcount(a: DataFrame, b: DataFrame, by=None) -> DataFrame:
    """Groups present on both sides whose row counts differ, with the difference.
    A group on one side only passes."""
    by = _as_list(by)
    if not by:
        j = a.agg(F.count(F.lit(1)).alias("count_a")).withColumn(
            "count_b", b.select(F.count(F.lit(1))).scalar())
    else:
        j = _counts(a, by, "count_a").join(_counts(b, by, "count_b"), by, "inner")
    return (j.where(F.col("count_a") != F.col("count_b"))
            .withColumn("difference", F.abs(F.col("count_a") - F.col("count_b"))))


def check_fewer_rows(a: DataFrame, b: DataFrame, by=None) -> DataFrame:
    """Groups where `a` does not have strictly fewer rows than `b`: the excess, or 1 when
    equal. One-sided groups pass."""
    by = _as_list(by)
    j = _counts(a, by, "count_a").join(_counts(b, by, "count_b"), by, "inner")
    return (j.where(F.col("count_a") >= F.col("count_b"))
            .withColumn("excess", F.when(F.col("count_a") > F.col("count_b"),
                                         F.col("count_a") - F.col("count_b")).otherwise(1)))


def check_tables_equal(a: DataFrame, b: DataFrame, include=None, exclude=None,
                       precision: int | None = None) -> DataFrame:
    """Set difference both ways over the compared columns, tagged 'a_minus_b' or
    'b_minus_a'. Duplicate counts are ignored; doubles may be rounded first."""
    if include and exclude:
        raise ValueError("include and exclude are exclusive")
    cols = list(include) if include else [c for c in a.columns if c not in (exclude or [])]

    def prep(df):
        out = []
        for c in cols:
            dtype = dict(df.dtypes)[c]
            e = F.col(c)
            if precision is not None and dtype in ("double", "float") or (
                    precision is not None and dtype.startswith("decimal")):
                e = F.round(e, precision)
            out.append(e.alias(c))
        return df.select(*out)
    pa, pb = prep(a), prep(b)
    return (pa.subtract(pb).select(F.lit("a_minus_b").alias("which_diff"), *cols)
            .unionByName(pb.subtract(pa).select(F.lit("b_minus_a").alias("which_diff"), *cols)))


def check_expression(df: DataFrame, predicate) -> DataFrame:
    """Rows where the predicate is false; NULL passes."""
    p = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.where(~F.coalesce(p, F.lit(True)))


def check_disjoint_ranges(df: DataFrame, lo: str, hi: str, by=None, gaps: str = "allowed",
                          zero_length: bool = False) -> DataFrame:
    """Ranges [lo, hi) that are malformed or that overlap (or touch, or leave a gap,
    depending on `gaps`: 'allowed', 'not_allowed' or 'required') the next range of the
    same group, ordered by (lo, hi). The last range of a group is exempt from the
    next-range test; NULL bounds fail."""
    by = _as_list(by)
    w = Window.partitionBy(*by).orderBy(F.col(lo).asc_nulls_first(), F.col(hi).asc_nulls_first())
    nxt = F.lead(F.col(lo)).over(w)
    well_formed = (F.col(lo) <= F.col(hi)) if zero_length else (F.col(lo) < F.col(hi))
    if gaps == "allowed":
        follows = F.col(hi) <= F.col("next_lo")
    elif gaps == "not_allowed":
        follows = F.col(hi) == F.col("next_lo")
    elif gaps == "required":
        follows = F.col(hi) < F.col("next_lo")
    else:
        raise ValueError("gaps must be 'allowed', 'not_allowed' or 'required'")
    out = df.withColumn("next_lo", nxt).withColumn("_last", F.lead(F.lit(1)).over(w).isNull())
    ok = F.coalesce(well_formed, F.lit(False)) & (
        F.col("_last") | F.coalesce(follows, F.lit(False)))
    return out.where(~ok).drop("_last")


def check_not_constant(df: DataFrame, col: str, by=None) -> DataFrame:
    """Groups with exactly one distinct non-NULL value, with that value and the rows."""
    by = _as_list(by)
    g = df.groupBy(*by) if by else df.groupBy()
    return (g.agg(F.count_distinct(col).alias("_d"), F.min(col).alias(col),
                  F.count(F.lit(1)).alias("rows"))
            .where(F.col("_d") == 1).drop("_d"))


def blank(c: Column, trim: bool = True) -> Column:
    """Empty after removing leading and trailing spaces (U+0020 only)."""
    return (F.trim(c) if trim else c) == F.lit("")


def check_not_blank(df: DataFrame, col: str, trim: bool = True) -> DataFrame:
    """Rows whose value is the empty string, after optional trimming."""
    return df.where(F.coalesce(blank(F.col(col), trim), F.lit(False)))


def check_fill_rate(df: DataFrame, col: str, at_least: float, at_most: float = 1.0,
                    by=None) -> DataFrame:
    """Groups whose share of non-NULL values is outside [at_least, at_most]."""
    by = _as_list(by)
    g = df.groupBy(*by) if by else df.groupBy()
    rate = F.try_divide(F.count(col).cast("double"), F.count(F.lit(1)).cast("double"))
    return (g.agg(rate.alias("fill_rate"), F.count(F.lit(1)).alias("rows"))
            .where((F.col("fill_rate") < at_least) | (F.col("fill_rate") > at_most)))


def check_recency(df: DataFrame, col: str, as_of, days: int = 1, by=None,
                  date_only: bool = True) -> DataFrame:
    """Groups whose newest value is before as_of minus `days` (on dates, or instants)."""
    by = _as_list(by)
    g = df.groupBy(*by) if by else df.groupBy()
    newest = g.agg(F.max(col).alias("newest"))
    if date_only:
        limit = F.date_sub(F.lit(as_of).cast("date"), days)
        return newest.where(F.col("newest").cast("date") < limit)
    limit = F.lit(as_of).cast("timestamp") - F.make_dt_interval(F.lit(days))
    return newest.where(F.col("newest") < limit)


def check_references(child: DataFrame, col: str, parent: DataFrame, field: str,
                     child_where=None, parent_where=None) -> DataFrame:
    """Non-NULL child keys with no parent row, after optional filters on each side."""
    c = child.where(F.col(col).isNotNull())
    if child_where is not None:
        c = c.where(child_where)
    p = parent if parent_where is None else parent.where(parent_where)
    keys = p.select(F.col(field).alias(col)).where(F.col(col).isNotNull()).distinct()
    return c.join(keys, col, "left_anti")


def check_sequence(df: DataFrame, col: str, step: int = 1, unit: str | None = "day",
                   by=None) -> DataFrame:
    """Rows after the first of their group that are not the previous value plus the
    step (numbers, or dates and times by `unit`)."""
    by = _as_list(by)
    w = Window.partitionBy(*by).orderBy(F.col(col))
    prev = F.lag(col).over(w)
    out = df.where(F.col(col).isNotNull()).withColumn("prev_value", prev)
    if unit is None:
        expected = F.col("prev_value") + step
    elif unit == "day":
        expected = F.date_add(F.col("prev_value"), step)
    else:
        expected = F.timestamp_add(unit, F.lit(step), F.col("prev_value"))
    return out.where(F.col("prev_value").isNotNull() & (F.col(col) != expected))


def check_unique_combination(df: DataFrame, cols) -> DataFrame:
    """Combinations of the columns that occur more than once; NULLs group together."""
    return (df.groupBy(*_as_list(cols)).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


# --- checks over the listing tables ---------------------------------------------------------

RAW_VALUE_RANGES = (("rating", 0.0, 5.0), ("price", 0.0, None), ("position", 1.0, 40.0))


def check_value_ranges(raw: DataFrame, ranges=RAW_VALUE_RANGES) -> DataFrame:
    """One row per (row, column) outside its inclusive bounds; NULL passes."""
    items = []
    for name, lo, hi in ranges:
        v = F.col(name).cast("double")
        ok = F.lit(True)
        if lo is not None:
            ok = ok & (v >= lo)
        if hi is not None:
            ok = ok & (v <= hi)
        items.append(F.struct(F.lit(name).alias("column_name"), v.alias("value"),
                              F.coalesce(ok, F.lit(True)).alias("ok")))
    bad = F.filter(F.array(*items), lambda x: ~x["ok"])
    return (raw.select("record_id", F.inline(bad))
            .select("record_id", "column_name", "value"))


def check_blank_text(raw: DataFrame, cols=("product_name", "title", "seller")) -> DataFrame:
    """One row per (row, column) whose text is empty after trimming spaces."""
    items = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.coalesce(blank(F.col(c)), F.lit(False)).alias("bad"))
                      for c in cols])
    return (raw.select("record_id", F.inline(F.filter(items, lambda x: x["bad"])))
            .select("record_id", "column_name"))


def check_rating_presence(clean: DataFrame) -> DataFrame:
    """Products among the cleaned listings without any rating."""
    return (check_at_least_one(clean, "rating", "product_name")
            .withColumnRenamed("rows", "listings"))


def check_within_fences(clean: DataFrame) -> DataFrame:
    """Cleaned listings whose price lies outside the rounded fences they carry."""
    pred = (F.col("price_lower_bound") <= F.col("price")) & (
        F.col("price") <= F.col("price_upper_bound"))
    return check_expression(clean, pred).select(
        "record_id", "price", "price_lower_bound", "price_upper_bound")


def check_blocked_sellers(clean: DataFrame, series_rules: DataFrame) -> DataFrame:
    """Deny-listed sellers that still appear among the cleaned listings."""
    deny = (series_rules.where(F.col("action") == "block_seller")
            .select("seller").distinct())
    return (clean.join(deny, "seller", "left_semi")
            .groupBy("seller").agg(F.count(F.lit(1)).alias("listings")))


def check_flat_series(features: DataFrame) -> DataFrame:
    """Series whose daily price never changes."""
    return check_not_constant(features, "y", ["product_id", "store_id"]).select(
        "product_id", "store_id", "y", "rows")


def check_sparse_ratings(clean: DataFrame, at_least: float = 0.5,
                         at_most: float = 1.0) -> DataFrame:
    """Categories where too few cleaned listings carry a rating."""
    return check_fill_rate(clean, "rating", at_least, at_most, "category")


def check_product_recency(fact: DataFrame, as_of=dt.date(2026, 6, 29),
                          days: int = 2) -> DataFrame:
    """Products whose newest snapshot is older than as_of minus `days`."""
    return (check_recency(fact, "snapshot_date", as_of, days, "product_name")
            .withColumnRenamed("newest", "newest_date"))


def check_basket_references(responses: DataFrame, basket: DataFrame) -> DataFrame:
    """Search responses whose basket product is unknown or inactive."""
    return check_references(responses, "basket_id", basket, "basket_id",
                            parent_where=F.col("active")).select("response_id", "basket_id")


def check_series_gaps(features: DataFrame, step: int = 1) -> DataFrame:
    """Daily series rows that do not follow the previous row by exactly `step` days."""
    return (check_sequence(features, "ds", step, "day", ["product_id", "store_id"])
            .select("product_id", "store_id", "ds", F.col("prev_value").alias("prev_ds")))


def check_repeated_record_ids(raw: DataFrame) -> DataFrame:
    """Record ids stored more than once."""
    return check_unique_combination(raw, ["record_id"])


def check_run_windows(raw: DataFrame, gaps: str = "allowed") -> DataFrame:
    """Per searched product, the time span of each lake date's search runs must not
    overlap the next date's span; reruns at odd hours show up here."""
    spans = (raw.where(F.col("ingested_at").isNotNull())
             .groupBy("product_name", "ingest_date")
             .agg(F.min("ingested_at").alias("first_run"), F.max("ingested_at").alias("last_run")))
    return (check_disjoint_ranges(spans, "first_run", "last_run", "product_name", gaps,
                                  zero_length=True)
            .select("product_name", "ingest_date", "first_run", "last_run",
                    F.col("next_lo").alias("next_first_run")))


# --- the suite run after every mart build -------------------------------------------------

NOT_NULL_SUITE = {
    "clean_listings": ["record_id", "product_name", "title", "category", "price", "seller",
                       "snapshot_date"],
    "product_dimension": ["product_id", "product_name", "category"],
    "store_dimension": ["store_id", "store_name"],
    "price_fact": ["record_id", "product_id", "store_id", "snapshot_date", "price"],
    "daily_price_changes": ["snapshot_date", "product_name", "avg_price"],
    "series_features": ["product_id", "store_id", "ds", "y"],
}
UNIQUE_SUITE = {
    "clean_listings": ["record_id"],
    "product_dimension": ["product_id"],
    "store_dimension": ["store_id"],
    "price_fact": ["record_id"],
}
# (table, column) -> name of the accepted value list
ACCEPTED_SUITE = {
    ("clean_listings", "product_name"): "products",
    ("clean_listings", "category"): "categories",
    ("product_dimension", "category"): "categories",
    ("series_features", "category"): "categories",
}


def quality_report(tables: dict, accepted: dict) -> DataFrame:
    """Run the suite: NULL checks, uniqueness and accepted values over the built tables.

    `tables` maps table names to DataFrames; `accepted` maps list names ('products',
    'categories') to one-column DataFrames of accepted values. Per table, all NULL and
    accepted-value checks are fused into a single aggregate; each uniqueness check is one
    grouped count. One row per check: table_name, check_name, column_name, violations,
    passed.
    """
    parts = []
    for table, df in tables.items():
        exprs, labels = [], []
        for col in NOT_NULL_SUITE.get(table, []):
            exprs.append(F.count_if(F.col(col).isNull()))
            labels.append(("not_null", col))
        joined = df
        for (t, col), list_name in ACCEPTED_SUITE.items():
            if t != table:
                continue
            flag = f"_ok_{col}"
            values = (accepted[list_name].select(F.col(accepted[list_name].columns[0])
                                                 .alias(col)).distinct()
                      .withColumn(flag, F.lit(True)))
            joined = joined.join(values, col, "left")
            exprs.append(F.count_if(F.col(col).isNotNull() & F.col(flag).isNull()))
            labels.append(("accepted_values", col))
        if exprs:
            one = joined.agg(*[e.alias(f"v{i}") for i, e in enumerate(exprs)])
            parts.append(one.select(F.inline(F.array(*[
                F.struct(F.lit(table).alias("table_name"), F.lit(k).alias("check_name"),
                         F.lit(c).alias("column_name"), F.col(f"v{i}").alias("violations"))
                for i, (k, c) in enumerate(labels)]))))
        for col in UNIQUE_SUITE.get(table, []):
            parts.append(check_unique(df, col).agg(F.count(F.lit(1)).alias("violations"))
                         .select(F.lit(table).alias("table_name"),
                                 F.lit("unique").alias("check_name"),
                                 F.lit(col).alias("column_name"), "violations"))
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("passed", F.col("violations") == 0)


# Conditions by which shops mark goods that are not new.
USED_CONDITIONS = ["refurbished", "a grade", "b grade", "like new", "excellent grade",
                   "good grade", "open box", "renewed", "pre-owned", "preowned", "used"]


def check_used_conditions(clean: DataFrame, conditions=USED_CONDITIONS) -> DataFrame:
    """Conditions of used or refurbished goods among the cleaned listings."""
    return (check_rejected_values(clean, "condition", conditions)
            .withColumnRenamed("occurrences", "listings"))
