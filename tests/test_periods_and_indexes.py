"""Price periods, price index, seller spellings, used conditions and search quality."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from shelfwise.operators import analytics, checks, insights, marts
from shelfwise.sources import search
from tests.rows import rules_df

D0 = dt.date(2026, 4, 1)


def day(n: int) -> dt.date:
    return D0 + dt.timedelta(days=n)


def test_price_periods_last_until_the_next_price(spark):
    rows = [("p", "s", "Zephyr One", "Shop A", Decimal(price), day(n))
            for price, n in [(50, 0), (50, 1), (45, 4), (50, 6), (50, 9)]]
    rows.append(("p", "t", "Zephyr One", "Shop B", Decimal(45), day(2)))
    rows.append(("p", "t", "Zephyr One", "Shop B", Decimal(45), None))
    daily = spark.createDataFrame(rows, "product_id string, store_id string, product_name string, "
                                        "seller string, price decimal(18,2), snapshot_date date")
    periods = marts.series_price_periods(daily).orderBy("store_id", "valid_from").collect()
    assert [(r.store_id, int(r.price), r.valid_from, r.valid_to, r.days_observed)
            for r in periods] == [
        ("s", 50, day(0), day(3), 2), ("s", 45, day(4), day(5), 1), ("s", 50, day(6), None, 2),
        ("t", 45, day(2), None, 1)]
    assert len({r.period_id for r in periods}) == 4


def test_price_index_ignores_new_and_missing_products(spark):
    rows = [("phone", "a", 0, 200), ("phone", "b", 0, 50), ("phone", "a", 1, 220),
            ("phone", "c", 1, 999), ("phone", "b", 3, 100), ("laptop", "d", 2, 10)]
    daily = spark.createDataFrame(
        [(c, p, day(n), Decimal(price)) for c, p, n, price in rows],
        "category string, product_name string, snapshot_date date, avg_price decimal(18,2)")
    got = {(r.category, r.day): (r.price_index, r.items, r.items_observed)
           for r in insights.category_price_index(daily).collect()}
    second = 100 * 1.1 ** (1 / 2)
    expected = {
        ("phone", day(0)): (100, 2, 2), ("phone", day(1)): (second, 3, 2),
        ("phone", day(2)): (second, 3, 0), ("phone", day(3)): (second * 2 ** (1 / 3), 3, 1),
        ("laptop", day(2)): (100, 1, 1), ("laptop", day(3)): (100, 1, 0)}
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        assert got[key] == pytest.approx(values)


def test_spellings_take_the_commonest_name(spark):
    names = ["Shop  A"] * 3 + ["shop a"] * 2 + [" SHOP A "] + ["Shöp A"] + ["b", "B"] + [""]
    got = {r.seller: (r.shop_name, r.listings, r.shop_listings) for r in analytics.seller_spellings(
        spark.createDataFrame([(n,) for n in names], "seller string")).collect()}
    assert got == {
        "Shop  A": ("Shop  A", 3, 6), "shop a": ("Shop  A", 2, 6), " SHOP A ": ("Shop  A", 1, 6),
        "Shöp A": ("Shöp A", 1, 1), "b": ("B", 1, 2), "B": ("B", 1, 2), "": ("", 1, 1)}


def test_used_conditions_match_as_a_whole(spark):
    clean = spark.createDataFrame([("used",), ("used",), ("unused",), (None,), ("renewed",)],
                                  "condition string")
    assert sorted(map(tuple, checks.check_used_conditions(clean).collect())) == [
        ("renewed", 1), ("used", 2)]


def test_search_quality_counts_each_response_once(spark):
    def payload(*results):
        return json.dumps({"shopping_results": list(results)})

    good, other = {"title": "ZEPHYR ONE 128GB"}, {"title": "Garden hose"}
    noon = dt.datetime(2026, 4, 1, 12)  # already 2 April in Auckland
    # Payloads made up for the test, some of them broken on purpose.
    payloads = [None, "{broken", "[]", '{"shopping_results": 3}', payload(),
                payload(good, other, {"title": None}, 7, None), payload(*[good] * 45)]
    responses = spark.createDataFrame([(1, noon, p) for p in payloads] + [(9, noon, payload(good))],
                                      "basket_id long, fetched_at timestamp, payload string")
    basket = spark.createDataFrame([(1, "Zephyr One")], "basket_id long, name string")
    got = search.search_result_quality(responses, basket, rules_df(spark)).orderBy("basket_id")
    assert list(map(tuple, got.collect())) == [
        (1, day(1), "Zephyr One", 7, 4, 1, 45, 4), (9, day(1), None, 1, 0, 0, 1, 0)]
