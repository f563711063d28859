"""Reusable column expressions.

Rounding is half away from zero everywhere (Spark's `round` on decimals). Money is
`decimal(18,2)`; means of money are computed as an exact decimal `sum / count` and
rounded once, because `avg` of a decimal would round to six places first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Sentinel that stands in for NULL parts of a surrogate key.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded(c, scale: int, precision: int = 18) -> Column:
    """Round half away from zero to `scale` places and type as decimal(precision, scale)."""
    return F.round(_col(c), scale).cast(T.DecimalType(precision, scale))


def money(c) -> Column:
    """A double or decimal amount rounded to cents as decimal(18,2)."""
    return rounded(c, 2)


def exact_mean(c, scale: int = 2, precision: int = 18) -> Column:
    """Aggregate: exact decimal mean of the non-NULL values, rounded once."""
    c = _col(c)
    return rounded(F.try_divide(F.sum(c), F.count(c)), scale, precision)


def ratio_pct(num, den, scale: int = 2, precision: int = 18) -> Column:
    """round(num / den x 100, scale); NULL when den is 0 or NULL."""
    return rounded(F.try_divide(_col(num) * F.lit(100), _col(den)), scale, precision)


def pct_of(new, base, scale: int = 2, precision: int = 18) -> Column:
    """Percent change round((new - base) / base x 100, scale); NULL on a zero base."""
    return ratio_pct(_col(new) - _col(base), base, scale, precision)


def surrogate_key(*cols, null_as_empty: bool = False) -> Column:
    """MD5 hex of the columns cast to text and joined by '-'.

    NULL parts become a fixed sentinel (or the empty string), so that keys built from
    partly NULL columns stay distinct from each other and stable across runs.
    """
    fill = F.lit("") if null_as_empty else F.lit(SURROGATE_NULL)
    parts = [F.coalesce(_col(c).cast("string"), fill) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def rating_status(rating="rating", reviews="reviews", min_reviews: int = 10) -> Column:
    """'verified' for rated listings with enough reviews, 'limited' for other rated ones,
    else 'unrated'."""
    r, n = _col(rating), _col(reviews)
    return (F.when(r.isNotNull() & (n >= min_reviews), F.lit("verified"))
            .when(r.isNotNull(), F.lit("limited"))
            .otherwise(F.lit("unrated")))


def local_date(ts, tz: str) -> Column:
    """Calendar date of a UTC instant in the named time zone."""
    return F.to_date(F.from_utc_timestamp(_col(ts), tz))



def money_stddev(c) -> Column:
    """Aggregate: sample standard deviation of a money column rounded to cents; NULL for
    fewer than two values. The variance is formed from exact integer sums of cents,
    (n x sum(c^2) - sum(c)^2) / (n (n - 1)), so it does not depend on the order in which
    partial sums are merged."""
    cents = (_col(c) * 100).cast("decimal(38,0)")
    n = F.count(cents).cast("decimal(38,0)")
    num = (n * F.sum(cents * cents) - F.sum(cents) * F.sum(cents)).cast("double")
    den = (n * (n - 1)).cast("double")
    std = F.sqrt(F.try_divide(num, den)) / 100
    return F.when(F.count(cents) >= 2, money(std))
