"""Generic data checks (a passing and a failing input each) and table operators."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from shelfwise.operators import checks, tables


def test_not_null_unique_accepted(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, None)], "id int, v string")
    assert checks.check_not_null(df, "v").count() == 1
    assert checks.check_not_null(df, "id").count() == 0
    assert checks.check_unique(df, "v").count() == 1
    assert checks.check_unique(df, "id").count() == 0
    assert checks.check_accepted_values(df, "v", ["a"]).count() == 0
    assert checks.check_accepted_values(df, "v", ["b"]).count() == 2


def test_range_expression_and_fill_rate(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, 9)], "id int, x int")
    assert checks.check_range(df, "x", 0, 9).count() == 0
    assert checks.check_range(df, "x", 0, 9, inclusive=False).count() == 1
    assert checks.check_expression(df, "x < 9").count() == 1
    assert checks.check_fill_rate(df, "x", 0.5).count() == 0
    assert checks.check_fill_rate(df, "x", 0.9).count() == 1


def test_frequencies_rowcounts_fewer_rows(spark):
    a = spark.createDataFrame([("x", 1), ("x", 1), ("y", 2)], "k string, d int")
    b = spark.createDataFrame([("x", 1), ("y", 2), ("z", 3)], "k string, d int")
    assert checks.check_same_frequencies(a, "k", a, "k").count() == 0
    assert checks.check_same_frequencies(a, "k", b, "k").count() == 3
    diff = checks.check_equal_rowcount(a, b, ["k"]).collect()
    assert [(r["k"], r["difference"]) for r in diff] == [("x", 1)]
    fewer = {r["k"]: r["excess"] for r in checks.check_fewer_rows(a, b, ["k"]).collect()}
    assert fewer == {"x": 1, "y": 1}


def test_tables_equal_with_rounding(spark):
    a = spark.createDataFrame([("1", 1.004), ("2", 2.0)], "id string, f double")
    b = spark.createDataFrame([("1", 1.0), ("2", 2.0), ("2", 2.0)], "id string, f double")
    assert checks.check_tables_equal(a, b, precision=2).count() == 0
    assert checks.check_tables_equal(a, b).count() == 2


def test_price_periods_are_disjoint(spark):
    """One listing's price periods: touching, apart, and on top of each other."""
    def faults(periods, gaps):
        rows = [("cam-7", dt.date(2026, 4, a), dt.date(2026, 4, b)) for a, b in periods]
        table = spark.createDataFrame(rows, "listing string, valid_from date, valid_to date")
        return checks.check_disjoint_ranges(table, "valid_from", "valid_to", "listing", gaps).count()

    assert faults([(3, 9), (9, 14), (14, 20)], "not_allowed") == 0
    assert faults([(3, 9), (11, 14)], "allowed") == 0
    assert faults([(3, 9), (11, 14)], "not_allowed") == 1
    assert faults([(3, 12), (11, 14), (13, 20)], "allowed") == 2


def test_sequence_not_constant_blank_recency_references(spark):
    seq = spark.createDataFrame([("a", 2), ("a", 4), ("a", 8), ("b", 1), ("b", 3)],
                                "g string, v int")
    assert checks.check_sequence(seq, "v", 2, None, ["g"]).count() == 1
    const = spark.createDataFrame([("a", 1), ("a", 1), ("b", 1), ("b", 2)], "g string, v int")
    assert [r["g"] for r in checks.check_not_constant(const, "v", ["g"]).collect()] == ["a"]
    txt = spark.createDataFrame([("  ",), ("x",), (None,)], "s string")
    assert checks.check_not_blank(txt, "s").count() == 1
    assert checks.check_not_blank(txt, "s", trim=False).count() == 0
    dates = spark.createDataFrame([("p", dt.date(2026, 6, 28)), ("q", dt.date(2026, 6, 20))],
                                  "g string, d date")
    stale = checks.check_recency(dates, "d", dt.date(2026, 6, 29), 2, ["g"]).collect()
    assert [r["g"] for r in stale] == ["q"]
    parent = spark.createDataFrame([(1,), (2,)], "id int")
    child = spark.createDataFrame([(1,), (3,), (None,)], "pid int")
    orphans = checks.check_references(child, "pid", parent, "id").collect()
    assert [r["pid"] for r in orphans] == [3]


def test_listing_key_and_newest_offer(spark):
    offers = spark.createDataFrame(
        [("Bazaar Hub", None, 899.0, 4), ("Bazaar Hub", None, 849.0, 9), ("Nook", "used", 700.0, 2)],
        "seller string, condition string, price double, day int")
    keyed = tables.with_surrogate_key(offers, ["seller", "condition"]).where("day = 2").first()
    assert keyed["surrogate_key"] == hashlib.md5(b"Nook-used").hexdigest()
    blank = tables.with_surrogate_key(offers, ["seller", "condition"], null_as_empty=True)
    assert blank.where("day = 4").first()["surrogate_key"] == hashlib.md5(b"Bazaar Hub-").hexdigest()
    newest = tables.deduplicate(offers, ["seller"], [F.col("day").desc()]).collect()
    assert {r["seller"]: r["price"] for r in newest} == {"Bazaar Hub": 849.0, "Nook": 700.0}


def test_pivot_keeps_every_category(spark):
    categories = [f"kind {i}" for i in range(1001)]
    listings = spark.createDataFrame(
        [("Nook", "kind 0"), ("Nook", "kind 0"), ("Nook", "kind 1000")], "seller string, category string")
    counts = tables.pivot_table(listings, ["seller"], "category", categories).first()
    assert len(counts) == 1002
    assert (counts["kind_0"], counts["kind_500"], counts["kind_1000"]) == (2, 0, 1)


def test_unpivot_and_union_of_listings(spark):
    listing = spark.createDataFrame([("r1", 4.5, None, "Nook")],
                                    "record_id string, rating double, old_price double, seller string")
    metrics = tables.unpivot_table(listing, ["record_id"], remove=["seller"]).collect()
    assert {r["field_name"]: r["value"] for r in metrics} == {"rating": "4.5", "old_price": None}
    older = spark.createDataFrame([("r0", "12", 3)], "record_id string, reviews string, position int")
    newer = spark.createDataFrame([("r1", 15)], "record_id string, reviews long")
    both = tables.union_tables({"newer": newer, "older": older})
    assert {r["record_id"]: (r["position"], r["source_table"]) for r in both.collect()} == {
        "r0": (3, "older"), "r1": (None, "newer")}


def test_hourly_spine_of_half_a_day(spark):
    hours = tables.date_spine(spark, "hour", "2026-04-05 00:00:00", "2026-04-05 12:00:00")
    assert hours.count() == 12


def test_date_spine_blanks_and_urls(spark):
    spine = tables.date_spine(spark, "day", "2026-03-30", "2026-04-06")
    assert spine.count() == 7
    df = spark.createDataFrame([("", "x", 1), ("  ", "", 2)], "a string, b string, n int")
    out = tables.blanks_to_null(df).collect()
    assert out[0]["a"] is None and out[1]["a"] == "  " and out[1]["b"] is None
    pages = spark.createDataFrame(
        [("https://shop.example.com/p/1?utm_source=mail&x=1",),
         ("shop.example.com/p/2?utm_source=",), ("android-app://com.example.app/home",),
         ("example.org",), (None,)], "url string")
    got = {r["host"]: (r["path"], r["param_value"]) for r in
           tables.url_breakdown(pages).collect()}
    assert got["shop.example.com"][1] in ("mail", None)
    # Only http and https schemes are stripped before the path is taken.
    assert got["com.example.app"][0] == "/com.example.app/home"
    assert got["example.org"] == (None, None)
    assert got[None] == (None, None)
