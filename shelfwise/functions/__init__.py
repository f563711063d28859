"""Column expressions and join helpers shared by the operators."""

from shelfwise.functions.columns import (
    exact_mean,
    local_date,
    money,
    pct_of,
    ratio_pct,
    rating_status,
    rounded,
    surrogate_key,
)

__all__ = [
    "exact_mean",
    "local_date",
    "money",
    "pct_of",
    "ratio_pct",
    "rating_status",
    "rounded",
    "surrogate_key",
]
