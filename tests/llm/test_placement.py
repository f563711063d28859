"""Shards, packed sequences and nearest neighbours."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm import nearest, packing, sharding
from tests.llm.texts import SCHEMA, documents


def test_shards_are_gapless_and_even(spark):
    rows = [(i, "x" * random.Random(i).randint(0, 400), None, None, None) for i in range(3000)]
    found = sharding.shard_documents(spark.createDataFrame(rows, SCHEMA), slots=512).collect()
    sizes, places = Counter(), defaultdict(list)
    for row in found:
        text = rows[row["doc_id"]][1].encode()
        assert (row["size"], row["text_crc32"]) == (len(text) + 8, zlib.crc32(text))
        sizes[row["shard"]] += row["size"]
        places[row["shard"]].append(row["slot"])
    assert len(sizes) == 24 and max(sizes.values()) < 1.02 * min(sizes.values())
    assert all(sorted(of) == list(range(len(of))) for of in places.values())


def test_odd_rows_get_shards(spark):
    rows = documents()
    found = sharding.shard_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows) == len({(r["shard"], r["slot"]) for r in found})
    assert sharding.shard_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_one_more_shard_moves_few_slots():
    rng = random.Random(1)
    sizes = {slot: rng.randint(50, 150) for slot in range(2000)}
    before = sharding.assign_slots(sizes, 24)
    after = sharding.assign_slots(sizes, 25, before)
    totals = Counter()
    for slot, shard in after.items():
        totals[shard] += sizes[slot]
    assert max(totals.values()) < 1.03 * min(totals.values())
    assert sum(before[slot] != after[slot] for slot in sizes) < 0.08 * len(sizes)


def test_map_versions_are_kept(spark, tmp_path):
    slot_map = sharding.SlotMap(spark, str(tmp_path / "slots"))
    docs = spark.createDataFrame(documents(), SCHEMA)
    first = sharding.shard_documents(docs, 4, 64, slot_map)
    second = sharding.shard_documents(docs, 5, 64, slot_map, version=2)
    assert {r["shard"] for r in first.collect()} == set(range(4))
    assert {r["shard"] for r in second.collect()} == set(range(5))
    assert slot_map.read(1).count() == slot_map.read(2).count()


def test_packed_pieces_equal_the_tokenizer(spark):
    rows = documents()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    expected = []
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, at in enumerate(range(0, len(ids), 4096)):
            part = np.array(ids[at:at + 4096], "<u4").tobytes()
            expected.append((-1 if doc_id is None else doc_id, piece, at, len(part) // 4, zlib.crc32(part)))
    found = packing.pack_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((-1 if r[0] is None else r[0], *r[1:5]) for r in found) == sorted(expected)
    check_sequences(found)


def check_sequences(rows):
    sequences = defaultdict(list)
    for row in rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 4096
    return len(sequences)


def test_partitions_exchange_pieces(spark):
    rng = random.Random(5)
    lengths = [rng.choice([1300, 1400, 1500, 2000, 2100, 700]) for _ in range(900)]
    rows = [(i, 0, 0, length, i) for i, length in enumerate(lengths)]
    pieces = spark.createDataFrame(rows, packing.PIECE_SCHEMA)
    packed = packing.pack_sequences(pieces, per_partition=100).collect()
    assert len(packed) == len(rows)
    single = packing.pack_sequences(pieces, per_partition=100, rounds=0).collect()
    assert check_sequences(packed) <= check_sequences(single)


def test_settled_and_exchanged_sequences_have_different_ids(spark):
    """Of three partitions the last is full at once; the others save sequences by an exchange."""
    rng = random.Random(0)
    part = F.pmod(F.xxhash64("id", F.lit(0)), F.lit(3))  # by the place in the table
    parts = dict(spark.range(300).select("id", part).collect())
    lengths = [[1300, 1400], [1000, 1100, 1200], [4096]]  # two of the first and one of the second fit
    rows = [(i, 0, 0, rng.choice(lengths[parts[i]]), i) for i in range(300)]
    pieces = spark.createDataFrame(rows, packing.PIECE_SCHEMA).coalesce(1)
    single = packing.pack_sequences(pieces, per_partition=100, rounds=0).collect()
    packed = packing.pack_sequences(pieces, per_partition=100, rounds=1).collect()
    assert len(packed) == len(rows)
    full = sum(part == 2 for part in parts.values())
    assert full < check_sequences(packed) < check_sequences(single)


def test_bound_is_never_above_a_packing():
    rng = np.random.default_rng(4)
    for _ in range(200):
        lengths = rng.integers(1, 101, rng.integers(1, 40))
        opened = packing.best_fit_decreasing(lengths, 100)[2]
        assert packing.fewest_bins(lengths, 100) <= opened
    assert packing.fewest_bins(np.array([51] * 7), 100) == 7
    assert packing.fewest_bins(np.array([34] * 7), 100) == 4


def vectors(n, rng):
    centres = rng.normal(size=(30, 16))
    return [(i, (centres[i % 30] + 0.5 * rng.normal(size=16)).astype("f4").tolist()) for i in range(n)]


@pytest.mark.parametrize("directions", [0, 3, None])
def test_neighbours(spark, directions):
    rng = np.random.default_rng(2)
    rows = vectors(1500, rng)
    rows += [(2000 + i, rows[0][1]) for i in range(40)]  # one vector many times
    usable = dict(rows)
    odd = [None, [0.0] * 16, [1.0, None] * 8, [float("nan")] * 16, [float("inf")] + [1.0] * 15]
    table = spark.createDataFrame(rows + [(3000 + i, v) for i, v in enumerate(odd)],
                                  "vec_id long, embedding array<float>")
    # Exact, with given hash tables, and with those fitted to the vectors.
    tables = {0: nearest.EXACT, 3: nearest.HashTables(3, probes=12), None: None}[directions]
    found = defaultdict(list)
    for row in nearest.nearest_neighbours(table, table.filter("vec_id % 50 = 0"), 5, tables).collect():
        found[row["query_id"]].append((row["rank"], row["vec_id"], row["score"]))
    ids = np.array(list(usable))
    matrix = np.array(list(usable.values()), float)
    assert set(found) == {i for i in usable if i % 50 == 0}
    hits = 0
    for query, near in found.items():
        near.sort()
        scores = np.round(nearest.cosines(np.array([usable[query]], float), matrix)[0], 12)
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:5]
        assert [n[0] for n in near] == [1, 2, 3, 4, 5]
        hits += len({n[1] for n in near} & {ids[i] for i in order})
        if directions == 0:
            assert [n[1] for n in near] == [ids[i] for i in order]
    assert hits >= 0.9 * 5 * len(found)


def test_few_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (50, [1.0, 0.0]), (2, [1.0])],
                                  "vec_id long, embedding array<float>")
    found = nearest.nearest_neighbours(table, table.filter("vec_id % 50 = 0")).collect()
    assert sorted(r[:3] for r in found) == [(0, 1, 50), (0, 2, 1), (50, 1, 0), (50, 2, 1)]
    assert nearest.nearest_neighbours(table.filter("false"), table.filter("false")).count() == 0


def test_probes_come_in_order_of_cost():
    inside = np.array([0.1, 0.45, 0.8])
    changes = nearest.probe_order(inside, 27)
    costs = [sum(np.where(c < 0, inside, 1 - inside)[c != 0] ** 2) for c in changes]
    assert costs == sorted(costs) and len({tuple(c) for c in changes}) == 27
