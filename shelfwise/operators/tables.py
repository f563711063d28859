"""General table operators: surrogate keys, ordered de-duplication, pivot, unpivot,
union by name, calendar spines, blank-to-NULL and URL breakdowns."""

from __future__ import annotations

import datetime as dt
import math
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.columns import surrogate_key


def with_surrogate_key(df: DataFrame, cols, name: str = "surrogate_key",
                       null_as_empty: bool = False) -> DataFrame:
    """Add an MD5 key of the columns (see functions.columns.surrogate_key)."""
    return df.withColumn(name, surrogate_key(*cols, null_as_empty=null_as_empty))


def deduplicate(df: DataFrame, keys, order) -> DataFrame:
    """The first row per key under `order` (a list of sort Columns).

    Written as row_number() == 1 so that Spark can keep a single row per key within each
    partition before the shuffle; a key holding a large share of the rows therefore
    moves one row per partition, not all of them.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .drop("_rn"))


def slug(value: str) -> str:
    """A column-name-safe form of a value: lower case, non-word runs to '_'."""
    s = re.sub(r"[^0-9a-zA-Z_]+", "_", str(value).strip()).strip("_").lower()
    return ("_" + s) if s[:1].isdigit() else s


def pivot_table(df: DataFrame, by, col: str, values, agg: str = "sum", then_value=1,
                else_value=0, prefix: str = "", suffix: str = "", distinct: bool = False,
                quote_names: bool = False, cmp: str = "=") -> DataFrame:
    """One conditional aggregate per value of `col`: by default the count of rows with
    that value. Column names are the values, optionally prefixed, suffixed or slugged."""
    ops = {"=": lambda a, b: a == b, "!=": lambda a, b: a != b, "<": lambda a, b: a < b,
           ">": lambda a, b: a > b, "<=": lambda a, b: a <= b, ">=": lambda a, b: a >= b}
    fn = getattr(F, agg)
    aggs = []
    for v in values:
        e = F.when(ops[cmp](F.col(col), F.lit(v)), F.lit(then_value))
        if else_value is not None:
            e = e.otherwise(F.lit(else_value))
        if distinct:
            e = F.count_distinct(e) if agg == "count" else fn(e)
        else:
            e = fn(e)
        name = f"{prefix}{v if quote_names else slug(v)}{suffix}"
        aggs.append(e.alias(name))
    return df.groupBy(*by).agg(*aggs)


def unpivot_table(df: DataFrame, keep, remove=None, cast_to: str = "string",
                  field_name: str = "field_name", value_name: str = "value",
                  columns=None) -> DataFrame:
    """Turn the remaining (or listed) columns into (field_name, value) rows of one type;
    NULL values stay as rows."""
    keep = list(keep)
    remove = set(remove or [])
    cols = list(columns) if columns else [c for c in df.columns if c not in keep and c not in remove]
    cast = df.select(*keep, *[F.col(c).cast(cast_to).alias(c) for c in cols])
    return cast.unpivot(keep, cols, field_name, value_name)


def union_tables(tables: dict, include=None, exclude=None, types: dict | None = None,
                 where=None, source_col: str | None = "source_table") -> DataFrame:
    """Union-all by name over the column superset, in first-seen order. Missing columns
    are NULL; the first type seen wins unless `types` overrides it; a source label is
    added."""
    if include and exclude:
        raise ValueError("include and exclude are exclusive")
    order, dtypes = [], {}
    for df in tables.values():
        for f in df.schema.fields:
            if f.name not in dtypes:
                order.append(f.name)
                dtypes[f.name] = f.dataType
    if include:
        order = [c for c in order if c in set(include)]
    if exclude:
        order = [c for c in order if c not in set(exclude)]
    for k, v in (types or {}).items():
        dtypes[k] = T._parse_datatype_string(v) if isinstance(v, str) else v
    parts = []
    for name, df in tables.items():
        have = set(df.columns)
        cols = [(F.col(c) if c in have else F.lit(None)).cast(dtypes[c]).alias(c) for c in order]
        if source_col:
            cols.append(F.lit(name).alias(source_col))
        part = df.select(*cols)
        if where is not None:
            part = part.where(where)
        parts.append(part)
    return reduce(DataFrame.unionByName, parts)


SECONDS = {"hour": 3600, "minute": 60, "second": 1}


def date_spine(spark: SparkSession, unit: str, start, end) -> DataFrame:
    """One row per period from `start` up to, but excluding, `end` ('day', 'week',
    'month', 'hour', ...). Built on a 0..n-1 integer range."""
    kind = dt.datetime if unit in SECONDS else dt.date
    s = kind.fromisoformat(start) if isinstance(start, str) else start
    e = kind.fromisoformat(end) if isinstance(end, str) else end
    days = (e - s).days
    approx = {"day": 1, "week": 7, "month": 28, "quarter": 89, "year": 365}
    if unit in approx:
        n = max(days // approx[unit] + 1, 0)
    else:
        n = max(math.ceil((e - s).total_seconds() / SECONDS[unit]), 0)
    rng = spark.range(0, n)
    if unit in ("day", "week"):
        step = 1 if unit == "day" else 7
        col = F.date_add(F.lit(s), (F.col("id") * step).cast("int"))
        name, stop = f"date_{unit}", F.lit(e)
    elif unit in ("month", "quarter", "year"):
        months = {"month": 1, "quarter": 3, "year": 12}[unit]
        col = F.add_months(F.lit(s), (F.col("id") * months).cast("int"))
        name, stop = f"date_{unit}", F.lit(e)
    else:
        col = F.timestamp_add(unit, F.col("id"), F.lit(s).cast("timestamp"))
        name, stop = f"date_{unit}", F.lit(e).cast("timestamp")
    return rng.select(col.alias(name)).where(F.col(name) < stop)


def blanks_to_null(df: DataFrame) -> DataFrame:
    """Empty strings become NULL in every string column; other columns are unchanged."""
    return df.select(*[
        F.nullif(F.col(f.name), F.lit("")).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields])


def url_host(url) -> F.Column:
    """Host part: the URL without its scheme, up to the first '/' and then '?'."""
    u = F.col(url) if isinstance(url, str) else url
    stripped = reduce(lambda acc, p: F.replace(acc, F.lit(p), F.lit("")),
                      ["android-app://", "http://", "https://"], u)
    return F.split_part(F.split_part(stripped, F.lit("/"), F.lit(1)), F.lit("?"), F.lit(1))


def url_path(url) -> F.Column:
    """Path after the first '/', up to the first '?', without a leading slash; NULL when
    there is no '/'."""
    u = F.col(url) if isinstance(url, str) else url
    stripped = F.replace(F.replace(u, F.lit("http://"), F.lit("")), F.lit("https://"), F.lit(""))
    pos = F.instr(stripped, "/")
    rest = F.substring(stripped, pos + 1, F.length(stripped))
    return F.when(pos > 0, F.split_part(rest, F.lit("?"), F.lit(1)))


def url_parameter(url, param: str) -> F.Column:
    """Value after the first '<param>=' up to the next '&'; NULL when empty or absent."""
    u = F.col(url) if isinstance(url, str) else url
    name = param + "="
    at = F.instr(u, name)
    after = F.substring(u, at + len(name), F.length(u))
    return F.when(at > 0, F.nullif(F.split_part(after, F.lit("&"), F.lit(1)), F.lit("")))


def url_breakdown(pages: DataFrame, col: str = "url", param: str = "utm_source") -> DataFrame:
    """Row counts by URL host, path and one query parameter; NULLs group together."""
    parts = pages.select(url_host(col).alias("host"), url_path(col).alias("path"),
                         url_parameter(col, param).alias("param_value"))
    return parts.groupBy("host", "path", "param_value").agg(F.count(F.lit(1)).alias("pages"))
