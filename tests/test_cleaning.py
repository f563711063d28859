"""Cleaning rules on hand-built listings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shelfwise.operators import cleaning
from tests.rows import raw_df, raw_row, rules_df


def fences_of(spark, rows):
    return {r["category"]: r for r in cleaning.price_fences(
        cleaning.fence_input(raw_df(spark, rows))).collect()}


def test_fences_interpolate_and_floor(spark):
    laptops = [raw_row(category=" Laptop ", price=p) for p in (1000, 1100, 1200, 1300, 9000)]
    f = fences_of(spark, laptops)["laptop"]
    assert (f["q1"], f["q3"]) == (1100.0, 1300.0)
    assert f["lower_fence"] == 500.0 and f["upper_fence"] == 1900.0
    flagged = cleaning.flag_outliers(cleaning.complete_listings(raw_df(spark, laptops)),
                                     cleaning.price_fences(cleaning.fence_input(
                                         raw_df(spark, laptops))))
    high = {r["price"] for r in flagged.where("is_price_too_high").collect()}
    assert high == {9000.0}


def test_percentile_interpolation_matches_definition(spark):
    rows = [raw_row(category="audio", price=p) for p in (1, 2, 4, 10)]
    f = fences_of(spark, rows)["audio"]
    assert (f["q1"], f["q3"]) == (1.75, 5.5)


def test_constant_phone_prices_are_all_too_low(spark):
    rows = [raw_row(category="phone", price=100.0) for _ in range(4)]
    complete = cleaning.complete_listings(raw_df(spark, rows))
    out = cleaning.flag_outliers(complete, cleaning.price_fences(complete)).collect()
    assert all(r["is_price_too_low"] and not r["is_price_too_high"] for r in out)


def test_null_category_has_no_fence(spark):
    rows = [raw_row(category=None, price=5.0), raw_row(category="phone", price=900.0)]
    complete = cleaning.complete_listings(raw_df(spark, rows))
    out = cleaning.flag_outliers(complete, cleaning.price_fences(complete))
    r = out.where(F.col("category").isNull()).first()
    assert not r["is_price_too_high"] and not r["is_price_too_low"]


def test_listings_stay_in_place_when_they_meet_their_fences(spark):
    """Few categories would mean few tasks, so the fences must go to the listings at any size."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        complete = cleaning.complete_listings(raw_df(spark, [raw_row(), raw_row(category="phone")]))
        flagged = cleaning.flag_outliers(complete, cleaning.price_fences(complete))
        plan = flagged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin [category" in plan and "SortMergeJoin" not in plan


def test_replays_count_once_and_incomplete_rows_drop(spark):
    a = raw_row(price=100.0, category="audio")
    rows = [a, dict(a), raw_row(price=None, category="audio"),
            raw_row(price=300.0, category="audio"), raw_row(seller="", price=200.0,
                                                           category="audio")]
    f = fences_of(spark, rows)["audio"]
    assert f["listings"] == 3


def test_title_rules_first_match_and_exclusions(spark):
    rules = rules_df(spark)
    rows = [raw_row(title="ZEPHYR ONE PRO 256GB"), raw_row(title="Zephyr One 128GB"),
            raw_row(title="Case for Zephyr One"), raw_row(title="Nimbus CAM3 lens kit"),
            raw_row(title="Nimbus Cam 3 bundle"), raw_row(title=None),
            raw_row(title="Orla Book 13 M3 16GB"), raw_row(title="Orla Book 13 Plus M3")]
    out = cleaning.classify(raw_df(spark, rows), rules).select("title", "matched_product")
    got = {r["title"]: r["matched_product"] for r in out.collect()}
    assert got["ZEPHYR ONE PRO 256GB"] == "Zephyr One Pro"
    assert got["Zephyr One 128GB"] == "Zephyr One"
    assert got["Case for Zephyr One"] is None
    assert got["Nimbus CAM3 lens kit"] is None
    assert got["Nimbus Cam 3 bundle"] == "Nimbus Cam 3"
    assert got[None] is None
    assert got["Orla Book 13 M3 16GB"] == "Orla Book 13"
    assert got["Orla Book 13 Plus M3"] is None


def test_used_keywords_are_substrings(spark):
    rows = [raw_row(title="Zephyr One unused"), raw_row(title="Zephyr One Open Box"),
            raw_row(title="Zephyr One new"), raw_row(title=None)]
    out = cleaning.classify(raw_df(spark, rows), rules_df(spark)).select(
        "title", "is_used_title").collect()
    got = {r["title"]: r["is_used_title"] for r in out}
    assert got == {"Zephyr One unused": True, "Zephyr One Open Box": True,
                   "Zephyr One new": False, None: False}


def test_clean_listing_fields(spark):
    rows = [raw_row(price=110.0, old_price=100.0, category=" AUDIO ", seller=" Shop B ",
                    title="  Zephyr One 64GB ", rating=None, reviews=None,
                    second_hand_condition=" Refurbished ",
                    ingested_at=dt.datetime(2026, 4, 4, 11, 30, 0, 700000)),
            raw_row(price=100.0, old_price=0.0, category="audio",
                    ingested_at=dt.datetime(2026, 4, 5, 11, 30, 0)),
            raw_row(price=100.0, old_price=125.0, category="audio")]
    # Enough same-category rows that the fences keep the three listings above.
    rows += [raw_row(price=100.0 + i, category="audio") for i in range(10)]
    clean = cleaning.clean_listings(raw_df(spark, rows), rules_df(spark))
    by_id = {r["record_id"]: r for r in clean.collect()}
    a, b, c = (by_id[rows[i]["record_id"]] for i in range(3))
    assert str(a["discount_pct"]) == "-10.00"
    assert a["category"] == "audio" and a["seller"] == "Shop B"
    assert a["title"] == "Zephyr One 64GB"
    assert a["reviews"] == 0 and a["has_rating"] is False
    assert a["condition"] == "refurbished" and a["is_new_condition"] is False
    assert a["snapshot_date"] == dt.date(2026, 4, 5)
    assert a["ingested_at"].microsecond == 0
    assert b["snapshot_date"] == dt.date(2026, 4, 5)
    assert b["discount_pct"] is None
    assert str(c["discount_pct"]) == "20.00"


def test_rules_are_tried_on_distinct_titles_only(spark, small_root):
    """A filter on the matched product must not bring the rules down to the listings."""
    from shelfwise.plans import jobs
    plan = jobs.clean_listings(spark, small_root)._jdf.queryExecution().optimizedPlan().toString()
    lines = plan.splitlines()
    matching = [line for line in lines if "none_of" in line and "lambda" in line]
    assert matching
    below = [line for line in lines if "Contains" in line or "lambda" in line]
    assert not any("record_id" in line or "price" in line for line in below)


def test_rule_audit_with_rivals(spark):
    """Rule 1 takes titles from rule 2; rule 3 matches nothing. A replay counts once."""
    from shelfwise.operators.rule_audit import audit_title_rules
    from shelfwise.schemas import TITLE_RULES
    rules = spark.createDataFrame([
        (1, "Zephyr One Pro", 1, ["pro"], [], []), (2, "Zephyr One", 2, [], ["zephyr"], ["case"]),
        (3, "Orla Book", 3, ["orla"], [], []), (4, "Zephyr", 2, ["one"], [], [])], TITLE_RULES)
    pro = raw_row(title="ZEPHYR One Pro", product_name=" zephyr one PRO ")
    rows = [pro, dict(pro), raw_row(title="Zephyr One Pro", product_name=None),
            raw_row(title="zephyr one", product_name="Zephyr One"), raw_row(title="Zephyr One case"),
            raw_row(title=None)]
    found = {r["rule_id"]: tuple(r)[3:] for r in audit_title_rules(raw_df(spark, rows), rules).collect()}
    # matched, won, lost, main rival, won from other searches
    assert found == {1: (2, 2, 0, None, 1), 2: (3, 1, 2, 1, 0), 3: (0, 0, 0, None, 0),
                     4: (4, 1, 3, 1, 1)}
