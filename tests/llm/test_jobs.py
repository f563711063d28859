"""The text jobs over a small folder of tables: column types, folds, digests and counts.

All documents are made up, the personal data in them too.
"""

import hashlib
import re
import tempfile
import zlib

import numpy as np
import pytest

from shelfwise.llm import jobs
from tests.llm.test_search_and_strings import without_repeats
from tests.llm.texts import SCHEMA, documents

ROWS = documents()[:-3]  # without repeated and missing ids
TEXTS = {row[0]: row[1] or "" for row in ROWS}

TYPES = {
    jobs.neighbours_of_sampled_vectors: "query_id bigint, rank int, vec_id bigint, score double",
    jobs.near_duplicate_documents: "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean",
    jobs.document_shards: "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, "
                          "slot bigint, grown_shard int",
    jobs.documents_without_repeated_lines: "doc_id bigint, n_lines bigint, n_dropped bigint, kept_sha256 string",
    jobs.document_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    jobs.document_quality_rules: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, "
                                 "n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean",
    jobs.document_quality_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    jobs.packed_sequences: "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
                           "sequence_id bigint, offset bigint",
    jobs.document_personal_data: "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, "
                                 "base_sha256 string, spans string",
    jobs.documents_like_benchmark: "item_id bigint, rank int, doc_id bigint, score bigint",
    jobs.documents_without_repeated_strings: "doc_id bigint, n_bytes bigint, n_removed bigint, "
                                             "n_spans bigint, kept_sha256 string",
}


@pytest.fixture(scope="module")
def folder(spark):
    path, rng = tempfile.mkdtemp(prefix="run-", dir="/tmp"), np.random.default_rng(3)
    tables = {
        "documents": (ROWS, SCHEMA),
        "labels": ([(i, int(i % 10 != 3), 0) for i in range(0, 120, 2)], "doc_id long, quality int, toxic int"),
        "embeddings": ([(i, rng.normal(size=8).tolist()) for i in range(200)],
                       "vec_id long, embedding array<float>"),
        "benchmark": ([(1, ROWS[0][1][:80]), (2, None)], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def by_document(df):
    rows = df.collect()
    assert sorted(row["doc_id"] for row in rows) == sorted(TEXTS)
    return {row["doc_id"]: row for row in rows}


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize("job", TYPES, ids=lambda job: job.__name__)
def test_columns_and_types(spark, folder, job):
    wanted = [tuple(column.split()) for column in TYPES[job].split(", ")]
    assert job(spark, folder).dtypes[:len(wanted)] == wanted


def test_held_out_documents(spark, folder):
    for doc_id, row in by_document(jobs.document_languages(spark, folder)).items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert row["lang_pred"] in ("de", "en", "und") and 0 <= row["score"] <= 1
        assert (row["lang_pred"] == "und") == (not any(map(str.isalpha, TEXTS[doc_id])))
    for doc_id, row in by_document(jobs.document_quality_scores(spark, folder)).items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert row["predicted"] == (row["score"] >= 0.5) and 0 <= row["score"] <= 1


def test_digest_of_lines_left(spark, folder):
    def key(line):
        line = re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
        return line if len(line) >= 10 else None

    first = {}
    for doc_id in sorted(TEXTS, reverse=True):
        first |= dict.fromkeys(map(key, TEXTS[doc_id].split("\n")), doc_id)
    for doc_id, row in by_document(jobs.documents_without_repeated_lines(spark, folder)).items():
        lines = TEXTS[doc_id].split("\n")
        left = [line for line in lines if key(line) is None or first[key(line)] == doc_id]
        assert tuple(row)[1:4] == (len(lines), len(lines) - len(left), sha256("\n".join(left).encode()))


def test_digest_of_strings_left(spark, folder):
    rows = by_document(jobs.documents_without_repeated_strings(spark, folder))
    for doc_id, (size, removed, spans, kept) in zip(TEXTS, without_repeats(TEXTS.values(), 400), strict=True):
        assert tuple(rows[doc_id])[1:5] == (size, removed, spans, sha256(kept))


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_digest_of_personal_data(spark, folder):
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) < 256 for p in t.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 16 <= len(re.sub(r"\D", "", t)) <= 19
                 and luhn(re.sub(r"\D", "", t))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 8 <= len(re.sub(r"\D", "", t)) <= 15)}
    found_any = 0
    for doc_id, row in by_document(jobs.document_personal_data(spark, folder)).items():
        spans = {kind: [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, TEXTS[doc_id]) if good(m[0])]
                 for kind, (pattern, good) in patterns.items()}
        assert tuple(row)[1:5] == tuple(map(len, spans.values()))
        described = [span for of in spans.values() for span in of]
        assert row["base_sha256"] == sha256(",".join(described).encode())
        assert set(described) <= set(row["spans"].split(","))
        found_any += len(described)
    assert found_any >= 4


def test_sizes_and_checksums_of_shards(spark, folder):
    for doc_id, row in by_document(jobs.document_shards(spark, folder)).items():
        text = TEXTS[doc_id].encode()
        assert tuple(row)[1:4] == (len(text) + 8, zlib.crc32(text), "bytes") and 0 <= row["shard"] < 24


def test_search_finds_the_text_itself(spark, folder):
    rows = jobs.documents_like_benchmark(spark, folder).collect()
    assert {row["item_id"] for row in rows} == {1} and len(rows) == 10
    assert next(row["doc_id"] for row in rows if row["rank"] == 1) == ROWS[0][0]
