"""Each job with a DuckDB statement returns the same rows as that statement, on the
small tables and on the odd copy (NULLs, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from shelfwise.plans import (
    checked_publication,
    jobs,
    reference_sql,
    reference_sql_market,
    reference_sql_records,
)
from tests.compare import duck, duck_rows, spark_rows

QUERIES = reference_sql.QUERIES | reference_sql_records.QUERIES | reference_sql_market.QUERIES


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_root, odd_root, name, which):
    root = small_root if which == "small" else odd_root
    job = getattr(jobs, name, None) or getattr(checked_publication, name)
    df = job(spark, root)
    got = spark_rows(df)
    want = duck_rows(duck(root), QUERIES[name])
    assert len(got) == len(want)
    assert got == want
