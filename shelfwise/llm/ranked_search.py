"""Ranked keyword search: the best documents of a whole corpus for each of many queries.

Terms are runs of ASCII letters, digits and all characters beyond ASCII, with A-Z lower-cased.
A rare term weighs more, a repeated one adds ever less, and long documents are held back by a
whole number `m` that follows their length. A score depends on a document only through its `m`
and the term counts, which gives the index its form:

- Documents with equal `m` make a stratum. In it the postings of a term are grouped by how often
  the term occurs, and the impact of each such group is worked out once.
- The largest impacts of a stratum bound the score of all its documents. Strata are visited from
  the highest bound down, until the bound falls below the results found so far.

The index holds the terms of the queries only. Documents are dealt by `m`, so that tasks see
whole strata; a very common `m` is spread over several tasks. Each task returns its best
documents, from which the best of all are taken. Queries are worked on in blocks of a bounded
number of terms, and every block is held against all documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import map_batches, saved, shuffle_partitions

TOP = 10
TERMS_AT_ONCE = 200_000  # terms of the queries of a block, with repeats
BYTES_AT_ONCE = 1 << 20
NO_ID = (1 << 63) - 1  # stands for a missing doc_id, which comes last among equal scores

IS_TERM = [byte >= 0x80 or chr(byte).isalnum() for byte in range(256)]
TO_TERMS = bytes(ord(chr(b).lower()) if b < 0x80 and IS_TERM[b] else b if IS_TERM[b] else 0x20
                 for b in range(256))


def count_terms(text: bytes) -> Counter:
    """How often each term occurs in a text."""
    text, counts, at = text.translate(TO_TERMS), Counter(), 0
    while at < len(text):
        end = text.find(b" ", at + BYTES_AT_ONCE)
        end = len(text) if end < 0 else end
        counts.update(text[at:end].split())
        at = end
    return counts


def _query_blocks(queries: DataFrame) -> Iterator[list[tuple[int, list[bytes]]]]:
    """(item_id, distinct terms) of all queries, in blocks of at most TERMS_AT_ONCE terms or
    one query."""
    block, size = [], 0
    for row in queries.select("item_id", "text").toLocalIterator():
        terms = sorted(count_terms((row["text"] or "").encode()))
        if block and size + len(terms) > TERMS_AT_ONCE:
            yield block
            block, size = [], 0
        block.append((row["item_id"], terms))
        size += len(terms)
    if block:
        yield block


def _counted(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document with a term: its number of terms, and the counts of those in `numbers`."""
    def start():
        def count(batch: pa.RecordBatch) -> pa.RecordBatch:
            sizes, terms, counts = [], [], []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                found = count_terms(text or b"")
                known = found.keys() & numbers.keys()
                sizes.append(found.total())
                terms.append([numbers[term] for term in known])
                counts.append([found[term] for term in known])
            return pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int64()))],
                names=["doc_id", "n_terms", "terms", "counts"])

        return count

    return map_batches(docs, start, "doc_id long, n_terms long, terms array<int>, "
                                    "counts array<long>").filter("n_terms > 0")


class Strata:
    """The index of some documents: postings by term, stratum and count."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray):
        self.doc_ids = batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False)
        self.values, of_doc = np.unique(batch.column(1).to_numpy(), return_inverse=True)
        docs = batch.column(2).value_parent_indices().to_numpy()
        terms = batch.column(2).flatten().to_numpy()
        counts = batch.column(3).flatten().to_numpy()
        order = np.lexsort((counts, of_doc[docs], terms))
        self.docs, terms, counts = docs[order], terms[order], counts[order]
        strata = of_doc[self.docs]
        last_of_stratum = np.r_[(np.diff(terms) != 0) | (np.diff(strata) != 0), [True] * (len(terms) > 0)]
        last = np.flatnonzero(last_of_stratum | np.r_[np.diff(counts) != 0, [True] * (len(terms) > 0)])
        # One group for each term, stratum and count: the impact is the same for all in it.
        self.first = np.r_[0, last[:-1] + 1][:len(last)]
        self.sizes = last - self.first + 1
        self.strata, self.highest = strata[last], last_of_stratum[last]
        counts, m = counts[last], self.values[self.strata]
        self.impacts = weights[terms[last]] * (1_000_000_000 * counts // (1000 * counts + 8 * m))
        self.of_term = np.searchsorted(terms[last], np.arange(len(weights) + 1))

    def search(self, terms: np.ndarray, best: tuple[np.ndarray, np.ndarray],
               top: int) -> tuple[np.ndarray, np.ndarray]:
        """The `top` best (scores, doc_ids), given those found in other documents."""
        groups = np.concatenate([np.arange(self.of_term[t], self.of_term[t + 1]) for t in terms])
        highest = groups[self.highest[groups]]
        bounds = np.bincount(self.strata[highest], self.impacts[highest], len(self.values))
        order = np.argsort(-bounds, kind="stable")
        at, step = 0, 1
        while at < len(order):
            least = best[0][-1] if len(best[0]) == top else 1
            visit = order[at:at + step]
            visit = visit[bounds[visit] >= least]
            if not len(visit):
                break
            chosen = np.zeros(len(self.values), bool)
            chosen[visit] = True
            best = self._visit(groups[chosen[self.strata[groups]]], least, best, top)
            at, step = at + step, step * 2
        return best

    def _visit(self, groups: np.ndarray, least: float, best: tuple[np.ndarray, np.ndarray],
               top: int) -> tuple[np.ndarray, np.ndarray]:
        sizes = self.sizes[groups]
        places = np.arange(sizes.sum()) + np.repeat(self.first[groups] - sizes.cumsum() + sizes, sizes)
        # The sums are whole numbers below 2 ** 53, which doubles hold exactly.
        scores = np.bincount(self.docs[places], np.repeat(self.impacts[groups], sizes))
        found = np.flatnonzero(scores >= least)
        scores = np.r_[best[0], scores[found].astype(np.int64)]
        doc_ids = np.r_[best[1], self.doc_ids[found]]
        order = np.lexsort((doc_ids, -scores))[:top]
        return scores[order], doc_ids[order]


def _best_of_tasks(index: DataFrame, block: list, numbers: dict[bytes, int], weights: np.ndarray,
                   top: int) -> DataFrame:
    queries = [np.array([numbers[term] for term in terms], np.int64) for _, terms in block]
    items = pa.array([item for item, _ in block], pa.int64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for batch in batches:
            strata = Strata(batch, weights)
            best = [strata.search(terms, found, top) if len(terms) else found
                    for terms, found in zip(queries, best, strict=True)]
        rows = np.repeat(np.arange(len(queries)), [len(scores) for scores, _ in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows), items.take(pa.array(rows)),
             *[pa.array(np.concatenate([found[i] for found in best])) for i in (1, 0)]],
            names=["query", "item_id", "doc_id", "score"])

    return index.select("doc_id", "m", "terms", "counts").mapInArrow(
        run, "query long, item_id long, doc_id long, score long")


def search_documents(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The `top` highest-scoring documents (doc_id, text) for each query (item_id, text).

    Returns item_id, rank (from 1), doc_id and score; documents that share no term with a query
    are never returned, and equal scores are ranked by ascending doc_id. Each row of both tables
    stands for itself, even if its id is missing or repeated. A NULL text has no terms. Other
    columns are not read.

    With N documents that have terms, L terms in all of them, n terms in a document and df
    documents with a term: the term weighs floor(1000 ln((2N + 2) / (2 df + 1))), m is
    10 + 90 n N div L, and tf occurrences add weight * (10^9 tf div (1000 tf + 8 m)).
    """
    results, docs = None, docs.select(F.col("doc_id").cast("long"), "text")
    for block in _query_blocks(queries):
        numbers = {term: i for i, term in enumerate(sorted({t for _, terms in block for t in terms}))}
        counted = saved(_counted(docs, numbers), "term-counts")
        n_docs, n_terms = counted.agg(F.count("*"), F.sum("n_terms")).first()
        if not n_docs:
            break
        found_in = np.zeros(len(numbers), np.int64)
        for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            found_in[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1)))
                            for n in found_in], np.int64)
        index = (counted.withColumn("m", F.expr(f"10 + (90 * n_terms * {n_docs}L) div {n_terms}L"))
                 .filter(F.size("terms") > 0)
                 .repartitionByRange(shuffle_partitions(docs), "m", "doc_id"))
        best = saved(_best_of_tasks(index, block, numbers, weights, top), "best-of-tasks")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        best = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
        results = best if results is None else results.unionByName(best)
    if results is None:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return results.select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
