"""Near-duplicate groups and repeated lines, against brute force."""

import hashlib
import re

import pytest

from shelfwise.llm import near_duplicates, repeated_lines
from tests.llm.texts import SCHEMA, documents


def shingle_set(text, size):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + size]) for i in range(max(len(found) - size, 0) + 1)} if found else set()


@pytest.mark.parametrize("block_shingles", [near_duplicates.BLOCK_SHINGLES, 50])
def test_components_equal_those_of_all_pairs(spark, block_shingles):
    rows = documents()
    sets = {row[0]: shingle_set(row[1], 4) for row in rows if row[0] is not None}
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and sets[a] and 100 * shared >= 80 * len(sets[a] | sets[b]):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = {i: new if c == old else c for i, c in component.items()}
    found = near_duplicates.near_duplicates(
        spark.createDataFrame(rows, SCHEMA).withColumnRenamed("source", "keys"), 4,
        block_shingles=block_shingles).collect()
    assert len(found) == len(rows)
    for row in found:
        if row["doc_id"] is None:
            assert row["component_id"] is None and row["kept"]
        else:
            assert row["n_shingles"] == len(sets[row["doc_id"]])
            assert row["component_id"] == component[row["doc_id"]]
            assert row["kept"] == (row["component_id"] == row["doc_id"])


def test_links_within_a_chain():
    """Neighbours in the chain are alike, its ends are not."""
    import numpy as np
    sets = [np.arange(10 * i, 10 * i + 200, dtype=np.uint64) * 7919 for i in range(30)]
    sets = [near_duplicates.mixed(np.sort(s)) for s in sets]
    links = near_duplicates.links_within(list(range(30)), [np.unique(s) for s in sets], 80)
    reached = {0}
    for _ in links:
        reached |= {b for a, b in links if a in reached} | {a for a, b in links if b in reached}
    assert reached == set(range(30))


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert repeated_lines.drop_repeated_lines(empty).count() == 0


def test_lines_stay_only_in_the_first_document(spark):
    rows = documents()
    last = 1 << 70
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    first = {}
    for doc_id, text, *_ in rows:
        number = last if doc_id is None else doc_id
        for line in (text or "").split("\n"):
            first[key(line)] = min(first.get(key(line), last), number)
    expected = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        left = [x for x in lines if len(key(x)) < 10
                or first[key(x)] == (last if doc_id is None else doc_id)]
        expected.append((-1 if doc_id is None else doc_id, len(lines), len(lines) - len(left),
                         hashlib.sha256("\n".join(left).encode()).hexdigest()))
    found = repeated_lines.drop_repeated_lines(
        spark.createDataFrame(rows, SCHEMA).withColumnRenamed("source", "n_lines")).collect()
    got = [(-1 if r["doc_id"] is None else r["doc_id"], r["n_lines"], r["n_dropped"],
            hashlib.sha256((r["text"] or "").encode()).hexdigest()) for r in found]
    assert sorted(got) == sorted(expected)


def test_rows_without_an_id_are_documents_of_their_own(spark):
    line, other = "a line that two rows share", "a line of the highest id"
    rows = [(None, line), (None, line), (None, f"{other}\nthis one is new"), ((1 << 63) - 1, other)]
    found = repeated_lines.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r["text"], r["n_dropped"]) for r in found.collect()) == [
        ("", 1), (other, 0), (line, 0), ("this one is new", 1)]


def test_runs_are_merged_by_level(spark):
    runs = repeated_lines.LineRuns(spark, buckets=4, runs_per_level=2)
    for batch in range(5):
        keys = [(bytes([k]), batch) for k in range(batch, batch + 3)]
        runs.add(spark.createDataFrame(keys, "line_key binary, doc_id long"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    held = {(bytes(r["line_key"])[0], r["doc_id"]) for run in runs.lines() for r in run.collect()}
    assert held == {(0, 0), (1, 0), (2, 0), (3, 1), (4, 2), (5, 3), (6, 4)}


def test_columns_of_any_name_pass_through(spark):
    rows = spark.createDataFrame([(1, "a line of text", 7, "x", "y"), (2, "a line of text", 8, "x", "y")],
                                 "doc_id long, text string, number long, line_keys string, _number string")
    found = repeated_lines.drop_repeated_lines(rows).orderBy("doc_id").collect()
    assert [(r["number"], r["line_keys"], r["_number"], r["n_dropped"]) for r in found] == [
        (7, "x", "y", 0), (8, "x", "y", 1)]
