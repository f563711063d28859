"""Exact interpolated percentiles from value counts.

Instead of buffering every value of a group, rows are first counted per
(group, value) — a map-side combined aggregate that shrinks even a group holding a third
of all rows to one row per distinct value — and a running count over the distinct values
of each group then locates the ranks. The interpolation is the continuous definition:
position p x (n - 1), linear between the two neighbouring ranks, computed as
(higher - pos) x lower_value + (pos - lower) x higher_value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICES = 1000  # slices of a value range in which values grow by a factor of e


def _running_counts(counts: DataFrame, by: list[str], spread: bool) -> DataFrame:
    """Adds _cum, how many values of the group are at most as large, and _n, all of them."""
    up_to = (Window.unboundedPreceding, Window.currentRow)
    if not spread:
        values = Window.partitionBy(*by)
        return counts.withColumns({
            "_cum": F.sum("_c").over(values.orderBy("_v").rowsBetween(*up_to)),
            "_n": F.sum("_c").over(values)})
    # Slices are in the order of their values. Each is counted on its own, and then starts at
    # the total of those before it.
    size = F.floor(F.log1p(F.abs("_v")) * SLICES)
    sliced = counts.withColumn("_slice", F.when(F.isnan("_v"), F.lit((1 << 62)))
                               .otherwise(F.when(F.col("_v") < 0, -size).otherwise(size)))
    slices = Window.partitionBy(*by)
    starts = sliced.groupBy(*by, "_slice").agg(F.sum("_c").alias("_s")).withColumns({
        "_start": F.sum("_s").over(slices.orderBy("_slice").rowsBetween(*up_to)) - F.col("_s"),
        "_n": F.sum("_s").over(slices)}).drop("_s")
    within = Window.partitionBy(*by, "_slice").orderBy("_v").rowsBetween(*up_to)
    keys = {c: f"_of_{c}" for c in [*by, "_slice"]}  # groups may be NULL, so names can't join
    return sliced.join(starts.withColumnsRenamed(keys), [
        F.col(c).eqNullSafe(F.col(own)) for c, own in keys.items()]).withColumn(
        "_cum", F.sum("_c").over(within) + F.col("_start"))


def exact_percentiles(df: DataFrame, by, value: str, ps, names=None,
                      count_name: str | None = None, weight: str | None = None,
                      spread: bool = False) -> DataFrame:
    """One row per group: the continuous percentiles `ps` of `value` (as doubles), named
    `names` (default q0, q1, ...), and optionally the group's non-NULL count. Each row counts
    `weight` times, if that column is given. With `spread`, the distinct values of one group are
    ranked by many tasks; use it where a group may have very many."""
    by = [by] if isinstance(by, str) else list(by)
    names = list(names) if names else [f"q{i}" for i in range(len(ps))]
    v = F.col(value).cast("double")
    counts = (df.where(v.isNotNull()).groupBy(*by, v.alias("_v"))
              .agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("_c")))
    ranked = _running_counts(counts, by, spread)
    aggs = [F.first("_n").alias("_n")]
    for i, p in enumerate(ps):
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        # The value whose 0-based ranks [cum - c, cum - 1] contain rank r.
        def covers(r):
            return (F.col("_cum") - F.col("_c") <= r) & (r < F.col("_cum"))
        aggs += [F.max(F.when(covers(lo), F.col("_v"))).alias(f"_lo{i}"),
                 F.max(F.when(covers(hi), F.col("_v"))).alias(f"_hi{i}"),
                 F.first(pos).alias(f"_pos{i}")]
    agg = ranked.groupBy(*by).agg(*aggs)
    out = [F.col(c) for c in by]
    for i, name in enumerate(names):
        pos, lo_v, hi_v = F.col(f"_pos{i}"), F.col(f"_lo{i}"), F.col(f"_hi{i}")
        lo, hi = F.floor(pos), F.ceil(pos)
        interp = (hi - pos) * lo_v + (pos - lo) * hi_v
        out.append(F.when((hi == lo) | (lo_v == hi_v), lo_v).otherwise(interp).alias(name))
    if count_name:
        out.append(F.col("_n").cast("bigint").alias(count_name))
    return agg.select(*out)
