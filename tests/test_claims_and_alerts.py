"""Advertised discounts, price alerts and products guessed from titles, on made-up listings."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shelfwise.operators import price_claims, title_guesses
from shelfwise.plans import jobs
from shelfwise.streaming.price_alerts import AlertTables, watch_prices
from tests.rows import raw_df, raw_row, rules_df

DAY = dt.date(2026, 4, 1)


def offer(day: int, price: float, **more) -> dict:
    return raw_row(product_id="p1", price=price, ingest_date=DAY + dt.timedelta(day), **more)


def clean_df(spark, rows):
    return spark.createDataFrame(
        [(str(i), "Zephyr One", "Shop A", pid, DAY + dt.timedelta(day) if day is not None else None,
          Decimal(price), Decimal(old), Decimal(10 if old else 0))
         for i, (pid, day, price, old) in enumerate(rows)],
        "record_id string, product_name string, seller string, product_id string, "
        "snapshot_date date, price decimal(18,2), old_price decimal(18,2), discount_pct decimal(18,2)")


def test_discounts_are_held_against_earlier_prices(spark):
    rows = [("a", 0, 90, 0), ("a", 1, 100, 0), ("a", 1, 95, 0), ("a", 2, 80, 100),  # real
            ("a", 32, 70, 75),  # day 2 is 30 days earlier and counts, day 1 does not
            ("b", 0, 50, 0), ("b", 5, 50, 60), ("b", 6, 50, 50), (None, 6, 40, 60), (None, 7, 40, 60),
            ("b", None, 40, 60)]
    got = {r["record_id"]: (r["earlier_days"], r["earlier_low"], r["earlier_high"],
                            r["real_discount_pct"], r["verdict"])
           for r in price_claims.verify_discounts(clean_df(spark, rows)).collect()}
    none = (0, None, None, None, "no_history")
    assert got == {
        "3": (2, 90, 100, Decimal("11.11"), "real"), "4": (1, 80, 80, Decimal("12.50"), "real"),
        "6": (1, 50, 50, 0, "never_charged"), "7": (2, 50, 50, 0, "no_saving"), "8": none, "9": none}


def test_alerts_survive_restarts_replays_and_late_rows(spark, tmp_path):
    rules, lake = rules_df(spark), str(tmp_path / "lake")

    def land(*rows):
        raw_df(spark, rows).coalesce(1).write.mode("append").parquet(lake)
        found = watch_prices(spark, lake, rules, str(tmp_path / "watch"), str(tmp_path / "progress"))
        return sorted((r["ingest_date"] - DAY).days for r in found.collect())

    first = [offer(0, 1000), offer(3, 900), offer(3, 950), offer(5, 811), offer(40, 499.99),
             offer(6, 300, title="used Zephyr One"), offer(6, 150), offer(6, 300, seller=None)]
    assert land(*first) == [3]
    assert land(*first) == [3]  # the same rows again
    assert land(offer(5, 810)) == [3, 5]  # a lower price for a day that was seen before
    assert land(offer(2, 899.99)) == [2]  # days 3 and 5 are no longer 10% cheaper
    assert land(offer(35, 555.55), raw_row(ingest_date=None)) == [2, 35, 40]
    tables = AlertTables(spark, str(tmp_path / "watch"))
    last = tables.alerts.read([DAY + dt.timedelta(40)]).first()
    assert (last["price"], last["previous_low"], last["drop_pct"]) == (Decimal("499.99"), Decimal("555.55"), 10)


def test_titles_learn_from_other_titles_only(spark):
    kinds = ["64GB Black", "128GB Blue", "256GB", "512GB Grey", "Black 5G", "Blue", "64GB SIM free"]
    longer = ["Gold", "White 1TB", "Red", "NZ stock", "White", "Gold 1TB", "Mint"]
    titles = [f"Zephyr One {k}" for k in kinds] + [f"Zephyr One Pro {k}" for k in longer] + ["Nimbus Cam 3"]
    strange = ["zephyrone blue", "Case for Zephyr One Pro", "!!", "Qux", "", None]
    raw = raw_df(spark, [raw_row(title=t) for t in titles + strange] + [raw_row(title="QUX")])
    known = title_guesses.known_titles(raw, rules_df(spark))
    got = {r["title"]: r for r in title_guesses.suggest_products(known).collect()}
    assert len(got) == len(titles) + len(strange) - 1
    for title in titles[:-1]:
        assert got[title.lower()]["suggested_product"] == got[title.lower()]["rule_product"]
    assert got["zephyrone blue"]["suggested_product"] == "Zephyr One"
    assert got["case for zephyr one pro"]["suggested_product"] == "Zephyr One Pro"
    # The only title of its product: nothing else says what it means.
    assert got["nimbus cam 3"]["rule_product"] == "Nimbus Cam 3"
    assert got["nimbus cam 3"]["suggested_product"] != "Nimbus Cam 3"
    assert got["qux"]["listings"] == 2 and got["qux"]["suggested_product"] in ("Zephyr One", "Zephyr One Pro")
    assert all(0 <= r["confidence"] <= 1 for r in got.values())


def test_no_suggestion_without_any_matched_title(spark):
    raw = raw_df(spark, [raw_row(title="Qux")])
    got = title_guesses.suggest_products(title_guesses.known_titles(raw, rules_df(spark))).collect()
    assert [(r["rule_product"], r["suggested_product"], r["confidence"]) for r in got] == [(None, None, 0)]


def test_most_titles_get_the_product_of_their_rule(spark, small_root):
    rows = [r for r in jobs.suggest_products_for_titles(spark, small_root).collect() if r["rule_product"]]
    count = {}
    for r in rows:
        count[r["rule_product"]] = count.get(r["rule_product"], 0) + 1
    hits = [r["rule_product"] == r["suggested_product"] for r in rows if count[r["rule_product"]] >= 20]
    assert sum(hits) >= 0.85 * len(hits)
