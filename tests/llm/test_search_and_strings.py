"""Ranked search and repeated strings, against brute force."""

import math
import random
import re
from collections import Counter

import pytest

from shelfwise.llm import ranked_search, repeated_strings
from tests.llm.texts import SCHEMA, documents, words

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def scores_of_all_pairs(rows, queries, top):
    docs = [(row[0], terms(row[1])) for row in rows if terms(row[1])]
    n, length = len(docs), sum(counts.total() for _, counts in docs)
    holding = Counter(term for _, counts in docs for term in counts)
    results = []
    for item, text in queries:
        found = []
        for doc_id, counts in docs:
            m = 10 + 90 * counts.total() * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
                        * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in terms(text) if counts[t])
            if score:
                found.append((-score, doc_id is None, doc_id))
        results += [(item, rank, doc_id, -score) for rank, (score, _, doc_id)
                    in enumerate(sorted(found, key=lambda x: (x[0], x[1], x[2] or 0))[:top], 1)]
    return sorted(results, key=repr)


@pytest.mark.parametrize("terms_at_once", [ranked_search.TERMS_AT_ONCE, 40])
def test_search_equals_scores_of_all_pairs(spark, monkeypatch, terms_at_once):
    monkeypatch.setattr(ranked_search, "TERMS_AT_ONCE", terms_at_once)
    monkeypatch.setattr(ranked_search, "BYTES_AT_ONCE", 100)
    rng, rows = random.Random(2), documents()
    queries = [(i, " ".join(words(rng, "en", rng.randint(1, 30)))) for i in range(20)]
    queries += [(20, None), (21, ""), (22, "İstanbul, 日本語! same SAME x"), (23, "?"), (24, "zzzzqq")]
    found = ranked_search.search_documents(
        spark.createDataFrame(rows, SCHEMA).withColumnRenamed("source", "terms"),
        spark.createDataFrame(queries, "item_id long, text string"), top=7)
    assert sorted(map(tuple, found.collect()), key=repr) == scores_of_all_pairs(rows, queries, 7)


def test_search_in_empty_tables(spark):
    docs, none = spark.createDataFrame(documents(), SCHEMA), spark.createDataFrame([], SCHEMA)
    queries = spark.createDataFrame([(1, "the")], "item_id long, text string")
    assert ranked_search.search_documents(none, queries).count() == 0
    assert ranked_search.search_documents(docs, queries.limit(0)).count() == 0


def without_repeats(texts, length):
    texts = [(text or "").encode() for text in texts]
    starts = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    results = []
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if starts[text[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        results.append((len(text), sum(gone), len(re.findall(b"\1+", gone)),
                        bytes(byte for byte, out in zip(text, gone, strict=True) if not out)))
    return results


@pytest.mark.parametrize("length", [3, 30, 400])
def test_strings_equal_a_count_of_all_starts(spark, monkeypatch, length):
    monkeypatch.setattr(repeated_strings, "STARTS_AT_ONCE", 1000)
    rng = random.Random(length)
    pool = ["".join(rng.choices("abcde é", k=rng.randint(length // 2, 2 * length))) for _ in range(8)]
    texts = [row[1] for row in documents(60)] + ["ab" * length, "x" * 3 * length, "x" * (length - 1)]
    for _ in range(60):
        parts = [rng.choice(pool)[rng.randint(0, 3):] if rng.random() < 0.4
                 else "".join(rng.choices("abcdefgh", k=rng.randint(0, length))) for _ in range(4)]
        texts.append("".join(parts))
    docs = spark.createDataFrame(list(enumerate(texts)), "spans long, text string")
    found = repeated_strings.remove_repeated_strings(docs, length).orderBy("spans").collect()
    assert [(r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found] == (
        without_repeats(texts, length))


def test_strings_of_an_empty_table(spark):
    assert repeated_strings.remove_repeated_strings(spark.createDataFrame([], SCHEMA)).count() == 0
