"""Builders for small hand-made tables. All names, sellers and titles are made up."""

from __future__ import annotations

import datetime as dt
import itertools

from shelfwise.schemas import RAW_LISTINGS, TITLE_RULES

_ids = itertools.count(1)
BASE_TIME = dt.datetime(2026, 4, 1, 8, 0, 0)


def raw_row(**kw) -> dict:
    n = next(_ids)
    row = {
        "record_id": f"{n:016x}", "product_name": "Zephyr One", "category": "phone",
        "title": "Zephyr One 128GB", "price": 900.0, "old_price": None,
        "seller": "Shop A", "rating": 4.5, "reviews": 20, "position": 1,
        "ingested_at": BASE_TIME, "product_id": str(n), "multiple_sources": False,
        "second_hand_condition": None, "ingest_date": BASE_TIME.date(),
        "landed_at": BASE_TIME,
    }
    row.update(kw)
    return row


def _typed(field, v):
    if v is None:
        return None
    name = field.dataType.typeName()
    if name == "double":
        return float(v)
    if name == "long":
        return int(v)
    return v


def raw_df(spark, rows):
    fields = RAW_LISTINGS.fields
    return spark.createDataFrame(
        [tuple(_typed(f, r[f.name]) for f in fields) for r in rows], RAW_LISTINGS)


# Made-up rule table: a base model, a sibling 'Pro' it must not swallow, and a kit.
RULES = [
    (1, "Zephyr One Pro", 1, ["zephyr one pro"], [], ["case for"]),
    (2, "Zephyr One", 2, ["zephyr one"], [], ["zephyr one pro", "case for"]),
    (3, "Nimbus Cam 3", 3, ["cam 3", "cam3"], ["nimbus"], ["mount", "lens"]),
    (4, "Orla Book 13", 4, ["book 13"], ["orla", "m3"], ["book 13 plus"]),
]


def rules_df(spark, rules=RULES):
    return spark.createDataFrame(rules, TITLE_RULES)
