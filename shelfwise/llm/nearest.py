"""Approximate nearest neighbours by cosine, with multiprobe p-stable hashing.

Each table projects the unit vectors on a few random normal directions and cuts the
projections into cells; a bucket is one combination of cells. A query looks into its own
bucket and then into neighbouring ones, in the order in which they are expected to hold
neighbours. Everything found in any table is compared by exact cosine.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.llm.common import map_batches, saved

NEIGHBOURS = 5
TABLES = 4
CELL_WIDTH = 2.0
BUCKET_VECTORS = 512  # aimed at when choosing the number of directions
SAMPLE_VECTORS = 2_000  # on which the number of probes is fitted
SAMPLE_QUERIES = 100
RECALL = 0.97
BLOCK_VECTORS = 8_192  # of a bucket, compared in one task


def probe_order(inside: np.ndarray, probes: int) -> list[np.ndarray]:
    """The first `probes` changes of a cell combination, most promising first.

    `inside` is where in its cell (0 to 1) each projection lies. Stepping to the cell below
    costs the squared distance to the lower wall, and likewise above. Sets of steps come out
    of a heap in order of cost: from each set follow the one with its last step replaced by
    the next dearer one, and the one with that step added.
    """
    k = len(inside)
    costs = np.concatenate([inside ** 2, (1 - inside) ** 2])
    order = np.argsort(costs, kind="stable")
    found = [np.zeros(k, np.int64)]
    heap = [(costs[order[0]], (0,))] if k else []
    while heap and len(found) < probes:
        cost, steps = heapq.heappop(heap)
        last = steps[-1]
        if last + 1 < 2 * k:
            dearer = costs[order[last + 1]]
            heapq.heappush(heap, (cost - costs[order[last]] + dearer, (*steps[:-1], last + 1)))
            heapq.heappush(heap, (cost + dearer, (*steps, last + 1)))
        taken = order[list(steps)]
        if len(np.unique(taken % k)) == len(taken):
            change = np.zeros(k, np.int64)
            change[taken % k] = np.where(taken < k, -1, 1)
            found.append(change)
    return found


@dataclass(frozen=True)
class HashTables:
    """Random projections for vectors of any length, the same in every task."""

    directions: int
    tables: int = TABLES
    width: float = CELL_WIDTH
    probes: int = 1

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Projections in units of cells: vectors x tables x directions."""
        random = np.random.default_rng(vectors.shape[1])
        axes = random.normal(size=(vectors.shape[1], self.tables * self.directions))
        shift = random.uniform(size=self.tables * self.directions)
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return (unit @ axes / self.width + shift).reshape(
            len(vectors), self.tables, self.directions)

    def buckets(self, vector_length: int, cells: np.ndarray) -> list[list[str]]:
        """Names of the buckets of cells (vectors x tables x directions)."""
        return [[f"{vector_length}/{table}/" + ",".join(map(str, row))
                 for table, row in enumerate(one)] for one in cells.tolist()]

    def probed(self, vectors: np.ndarray) -> list[list[str]]:
        """Names of the buckets that each vector looks into."""
        places = self.places(vectors)
        cells = np.floor(places).astype(np.int64)
        names = []
        for cell, inside in zip(cells, places - cells, strict=True):
            changes = [probe_order(one, self.probes) for one in inside]
            names.append([f"{vectors.shape[1]}/{table}/" + ",".join(map(str, (cell[table] + c).tolist()))
                          for table in range(self.tables) for c in changes[table]])
        return names


EXACT = HashTables(0, tables=1)  # a single bucket, so that every vector is compared


def cosines(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return (queries @ vectors.T) / np.linalg.norm(queries, axis=1)[:, None] / np.linalg.norm(
        vectors, axis=1)


def fit_tables(vectors: DataFrame, neighbours: int, recall: float = RECALL) -> HashTables:
    """Chooses directions by the number of vectors, and probes by recall on a sample.

    The sample has at most SAMPLE_VECTORS vectors. Neighbours in it are farther apart than
    among all vectors, so the number of probes errs on the high side.
    """
    directions = max(1, round(math.log(max(vectors.count(), 1) / BUCKET_VECTORS, 3)))
    rows = [row[0] for row in vectors.select("embedding").limit(SAMPLE_VECTORS).collect()]
    if len(rows) < 2:
        return HashTables(directions)
    length = max(map(len, rows))
    sample = np.array([row for row in rows if len(row) == length], float)
    tried = HashTables(directions)
    owners = np.array(tried.buckets(length, np.floor(tried.places(sample)).astype(np.int64)))
    queries = sample[:SAMPLE_QUERIES]
    nearest = np.argsort(-cosines(queries, sample), axis=1)[:, 1:neighbours + 1]
    probes = 1
    while True:
        tried = HashTables(directions, probes=probes)
        found = [np.isin(owners[near], names).any(axis=1).mean()
                 for near, names in zip(nearest, tried.probed(queries), strict=True)]
        if np.mean(found) >= recall or probes >= 3 ** directions:
            return tried
        probes *= 2


def _hashed(vectors: DataFrame, tables: HashTables, probe: bool) -> DataFrame:
    """The rows (id, embedding), once for each bucket they lie in or look into."""
    def start():
        def spread(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = batch.column(1).to_pylist()
            lengths = np.array([len(row) for row in rows])
            at, names = [], []
            for length in np.unique(lengths):
                which = np.flatnonzero(lengths == length)
                block = np.array([rows[i] for i in which], float)
                found = (tables.probed(block) if probe else
                         tables.buckets(length, np.floor(tables.places(block)).astype(np.int64)))
                for i, own in zip(which, found, strict=True):
                    at += [i] * len(own)
                    names += own
            taken = batch.take(pa.array(at, pa.int64()))
            return pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *taken.columns],
                                              names=["bucket", "id", "embedding"])

        return spread

    return map_batches(vectors, start, "bucket string, id long, embedding array<float>")


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose embedding has a direction: no NULL or non-finite component, not all zero."""
    def finite(x):
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))

    return vectors.filter(F.coalesce(F.forall("embedding", finite), F.lit(False))
                          & F.exists("embedding", lambda x: x != 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS,
                       tables: HashTables | None = None) -> DataFrame:
    """For each query row its nearest vectors: query_id, rank (from 1), vec_id and score.

    Both tables hold vec_id and embedding. A query is not its own neighbour: rows with its
    vec_id are left out. Vectors that are NULL, zero or hold NULL or non-finite components take no
    part, and vectors of different lengths are not compared. Equal scores are ordered by vec_id.

    Equal vectors are compared once. Of each such group the smallest ids are enough, as all
    its members have the same score. A query that finds too few vectors in its buckets is compared
    with all. Give `tables=EXACT` to compare all queries with all vectors.
    """
    vectors, queries = (usable(df.select(F.col("vec_id").cast("long"),
                                         F.col("embedding").cast("array<float>")))
                        .filter("vec_id is not null").distinct() for df in (vectors, queries))
    same = Window.partitionBy("embedding").orderBy("vec_id")
    groups = saved(vectors.withColumn("n", F.row_number().over(same)).filter(F.col("n") <= neighbours + 1)
                   .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
                   .withColumn("id", F.get("ids", F.lit(0))), "distinct-vectors")
    asked = saved(queries.groupBy("embedding").agg(F.min("vec_id").alias("id")), "distinct-queries")
    tables = tables or fit_tables(groups, neighbours)
    answers = saved(_search(groups, asked, tables, neighbours), "answers")
    if tables != EXACT:
        enough = F.coalesce(F.size("near") > neighbours, F.lit(False))
        few = answers.filter(~enough).select("embedding", "id")
        if not few.isEmpty():
            answers = answers.filter(enough).unionByName(_search(groups, few, EXACT, neighbours))
    others = F.filter("near", lambda one: one["vec_id"] != F.col("query_id"))
    return (queries.withColumnRenamed("vec_id", "query_id").join(answers.drop("id"), "embedding")
            .select("query_id", F.posexplode(F.slice(others, 1, neighbours)).alias("at", "one"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("one.vec_id").alias("vec_id"),
                    (-F.col("one.cost")).alias("score")))


def _search(groups: DataFrame, asked: DataFrame, tables: HashTables, neighbours: int) -> DataFrame:
    """The asked vectors (id, embedding) with `near`, the best of `groups` found in the buckets
    that they look into: structs of cost (the negative score) and vec_id, in order."""
    index = saved(_hashed(groups.select("id", "embedding"), tables, probe=False), "index")
    probes = saved(_hashed(asked.select("id", "embedding"), tables, probe=True), "probes")
    # Buckets that are too large for one task are compared block by block.
    sizes = (index.groupBy("bucket").agg(F.count("*").alias("n"))
             .join(probes.groupBy("bucket").agg(F.count("*").alias("m")), "bucket")
             .select("bucket", *[F.ceil(F.col(c) / BLOCK_VECTORS).cast("int").alias(c) for c in "nm"]))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        blocks = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(f"{other}_block")
        return rows.join(sizes, "bucket").select(
            "bucket", "id", "embedding",
            F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(f"{own}_block"), blocks)

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = {"query": [], "id": [], "score": []}
        if len(left) and len(right):
            ids = left["id"].to_numpy()
            scores = cosines(np.array(right["embedding"].to_list(), float),
                             np.array(left["embedding"].to_list(), float))
            for query, row in zip(right["id"], scores, strict=True):
                most = min(neighbours + 1, len(row))
                near = np.flatnonzero(row >= np.partition(row, -most)[-most])
                near = near[np.lexsort((ids[near], -row[near]))][:most]
                out["query"] += [query] * len(near)
                out["id"] += ids[near].tolist()
                out["score"] += row[near].tolist()
        return pd.DataFrame(out).astype({"query": "int64", "id": "int64", "score": "float64"})

    keys = ["bucket", "n_block", "m_block"]
    found = (dealt(index, "n", "m").groupBy(*keys).cogroup(dealt(probes, "m", "n").groupBy(*keys))
             .applyInPandas(compare, "query long, id long, score double"))
    merged = found.groupBy("query", "id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    near = (merged.withColumn("n", F.row_number().over(best)).filter(F.col("n") <= neighbours + 1)
            .join(groups.select("id", "ids"), "id")
            .select("query", F.explode("ids").alias("vec_id"), "score")
            .groupBy("query").agg(F.sort_array(F.collect_list(
                F.struct((-F.col("score")).alias("cost"), "vec_id"))).alias("near")))
    return asked.join(near, asked.id == near["query"], "left").select("id", "embedding", "near")
