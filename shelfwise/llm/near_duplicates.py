"""Groups documents whose sets of word shingles are nearly equal.

Documents are linked when their shingle sets have a Jaccard similarity of at least
`percent` / 100, and a component is everything that links reach.

1. Each distinct shingle set gets two small collections of keys, each key made of a few
   minhashes. A hash table is keyed by one key of the first and one of the second
   collection, so m + m keys give m * m tables: the minhash work is about a square root of
   what separate tables would need.
2. Sets that share a table key are candidates. Only keys whose halves both repeat are
   formed, which leaves out most documents before anything is paired.
3. Chains of candidates form clusters. Inside a cluster each pair that shares a table key is
   compared on full sets, unless links found before already join it.
   Clusters too large for one task are cut into blocks and every pair of blocks is
   compared, so no link is lost.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import WordMemory, map_batches, saved, shuffle_partitions
from shelfwise.llm.components import connected_components

SHINGLE_WORDS = 5
PERCENT = 80
# At a similarity of 0.8 a pair shares a half key with probability 0.8 ** 3 = 0.51, so it
# misses all 12 keys of a side once in 5,500 times, and is lost once in 2,700 times.
KEYS_PER_SIDE = 12
HASHES_PER_KEY = 3
BLOCK_SHINGLES = 4_000_000
SHINGLES_AT_ONCE = 1_024  # keeps the orders of all hashes in the processor's cache

MULTIPLIERS = np.random.default_rng(20).integers(1 << 62, size=64, dtype=np.uint64) * 2 + 1
HASH_SEEDS = (np.random.default_rng(21).integers(
    1 << 31, size=(2, 2 * KEYS_PER_SIDE * HASHES_PER_KEY), dtype=np.uint32) * 2 + 1)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


class Shingles:
    """Turns texts into sorted arrays of distinct 64-bit shingle hashes.

    A-Z are lower-cased and words are runs without ASCII white space. A text with fewer
    words than a shingle has one shingle, the whole text; without words it has none.
    """

    def __init__(self, size: int):
        self.size = size
        self.memory = WordMemory(lambda words: [xxhash.xxh3_64_intdigest(w) for w in words])

    def sets(self, texts: list[bytes | None]) -> list[np.ndarray]:
        split = [(text or b"").lower().split() for text in texts]
        known = self.memory.lookup(split)
        return [self._set(np.array([known[word] for word in words], np.uint64))
                for words in split]

    def _set(self, words: np.ndarray) -> np.ndarray:
        size = min(self.size, len(words))
        if not size:
            return words
        ends = len(words) - size + 1
        total = np.full(ends, size, np.uint64)
        for place in range(size):
            total = mixed(total + words[place:place + ends] * MULTIPLIERS[place])
        return np.unique(total)


def half_keys(shingles: np.ndarray) -> np.ndarray:
    """The keys of both collections: each combines the minima of a few random orders."""
    low = (shingles >> np.uint64(16)).astype(np.uint32)
    a, b = HASH_SEEDS[:, :, None]
    minima = np.full(HASH_SEEDS.shape[1], np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(low), SHINGLES_AT_ONCE):
        order = (low[at:at + SHINGLES_AT_ONCE] ^ a) * b
        order ^= order >> np.uint32(15)
        order *= a
        np.minimum(minima, order.min(axis=1), out=minima)
    minima = minima.astype(np.uint64)
    parts = minima.reshape(-1, HASHES_PER_KEY)
    keys = np.arange(len(parts), dtype=np.uint64)
    for column in parts.T:
        keys = mixed(keys * MULTIPLIERS[0] + column)
    return keys


def _fingerprints(docs: DataFrame, size: int) -> DataFrame:
    """Per document the size and hash of its shingle set, and the two collections of keys."""
    def start():
        shingles = Shingles(size)

        def describe(batch: pa.RecordBatch) -> pa.RecordBatch:
            sets = shingles.sets(batch.column(1).cast(pa.binary()).to_pylist())
            return pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                         pa.binary()),
                pa.array([half_keys(s).view(np.int64) if len(s) else None for s in sets],
                         pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "set_hash", "keys"])

        return describe

    return map_batches(docs, start,
                       "doc_id long, n_shingles long, set_hash binary, keys array<long>")


def _candidates(sets: DataFrame) -> DataFrame:
    """Pairs (member, leader): every set that shares a table key with others, and the
    smallest of them."""
    halves = sets.select("doc_id", F.posexplode("keys").alias("place", "half"))
    repeated = (halves.groupBy("place", "half").agg(F.count("*").alias("n"))
                .filter("n > 1").drop("n"))
    first = F.col("place") < KEYS_PER_SIDE
    sides = (halves.join(repeated, ["place", "half"], "left_semi").groupBy("doc_id")
             .agg(F.collect_list(F.when(first, F.col("half"))).alias("a"),
                  F.collect_list(F.when(~first, F.col("half"))).alias("b")))
    tables = (sides.select("doc_id", "b", F.explode("a").alias("a"))
              .select("doc_id", "a", F.explode("b").alias("b"))
              .select("doc_id", F.xxhash64("a", "b").alias("table_key")))
    leaders = (tables.groupBy("table_key")
               .agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"))
               .filter("leader < last").drop("last"))
    return (tables.join(leaders, "table_key").filter("doc_id > leader")
            .select(F.col("doc_id").alias("a"), F.col("leader").alias("b")).distinct())


def links_within(ids: list[int], sets: list[np.ndarray], percent: int,
                 cut: int = 0) -> list[tuple[int, int]]:
    """Links that join every linked pair of the given sets, directly or through others.

    Starting from each unvisited set, the search compares it with the unvisited sets that
    share a table key, and goes on from those that are linked. Visited sets leave the
    tables, so a large group of copies costs little more than its size.
    """
    members, tables = defaultdict(list), []
    for at, shingles in enumerate(sets):
        keys = half_keys(shingles)
        a, b = keys[:KEYS_PER_SIDE, None], keys[None, KEYS_PER_SIDE:]
        tables.append((a * MULTIPLIERS[1] + b).ravel().tolist())
        for key in tables[-1]:
            members[key].append(at)
    members = {key: set(of) for key, of in members.items() if len(of) > 1}
    tables = [[key for key in keys if key in members] for keys in tables]
    links, waiting = [], set(range(len(sets)))
    while waiting:
        queue = [waiting.pop()]
        for key in tables[queue[0]]:
            members[key].discard(queue[0])
        while queue:
            at = queue.pop()
            mine = sets[at]
            for other in set().union(*[members[key] for key in tables[at]]):
                theirs = sets[other]
                small, large = sorted((len(mine), len(theirs)))
                if 100 * small < percent * large:
                    continue
                shared = small + large - len(np.unique(np.concatenate([mine, theirs])))
                if 100 * shared >= percent * (small + large - shared):
                    links.append((ids[at], ids[other]))
                    queue.append(other)
                    waiting.discard(other)
                    for key in tables[other]:
                        members[key].discard(other)
    return links


def _verified_links(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links inside each `block` of (block, doc_id, text); blocks lie together in a partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(size)
        current, ids, sets = None, [], []

        def close() -> pa.RecordBatch:
            links = links_within(ids, sets, percent)
            return pa.RecordBatch.from_arrays(
                [pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)],
                names=["a", "b"])

        for batch in batches:
            blocks, numbers = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            found = shingles.sets(batch.column(2).cast(pa.binary()).to_pylist())
            for block, doc_id, one in zip(blocks, numbers, found, strict=True):
                if block != current:
                    if len(ids) > 1:
                        yield close()
                    current, ids, sets = block, [], []
                ids.append(doc_id)
                sets.append(one)
        if len(ids) > 1:
            yield close()

    return texts.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT,
                    block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (smallest doc_id reachable) and kept.

    Documents with equal shingle sets are always linked. A document without words has no
    shingles and is linked with nothing. Rows that repeat a doc_id are documents of their
    own with the same number; rows without one are never linked and are kept. Columns
    other than doc_id and text are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    prints = saved(_fingerprints(docs, shingle_words), "shingle-sets")
    filled = prints.filter("doc_id is not null and set_hash is not null")
    sets = saved(filled.groupBy("set_hash").agg(
        F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n_shingles"),
        F.min("keys").alias("keys")), "distinct-sets")
    clusters = connected_components(_candidates(sets))

    sized = clusters.join(sets.select(F.col("doc_id").alias("id"), "set_hash", "n_shingles"), "id")
    blocks = sized.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (sized.join(blocks, "component").select("id", "component", own.alias("own"), other)
             .select("id", F.xxhash64("component", F.least("own", "col"),
                                      F.greatest("own", "col")).alias("block")))
    # One row of each distinct set stands for all rows that share it.
    texts = (docs.join(dealt.withColumnRenamed("id", "doc_id"), "doc_id")
             .select("block", "doc_id", "text")
             .repartition(shuffle_partitions(docs), "block").sortWithinPartitions("block"))
    joined = connected_components(_verified_links(texts, shingle_words, percent))

    components = (sets.join(joined, sets.doc_id == joined.id, "left")
                  .select("set_hash", F.coalesce("component", "doc_id").alias("component_id")))
    return (prints.join(components, "set_hash", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
                    .alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
