"""Removes lines that other documents already hold.

The lines seen so far are kept as sorted runs of line hashes. A new batch is merged against
the runs: lines found there belong to an earlier document, all others are new and become a
run of their own. When a level has gathered several runs they are merged into one run of the
next level, so the number of runs grows with the logarithm of the number of batches.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.common import add_columns, map_batches, saved, shuffle_partitions, spare_name
from shelfwise.session import new_work_folder

MIN_CHARACTERS = 10
BATCHES = 4
RUNS_PER_LEVEL = 3
SPACE = b" \t\n\v\f\r"
NUMBER = "decimal(20,0)"  # holds every id, and above them the rows without one


def line_key(line: bytes, min_characters: int) -> bytes | None:
    """Hash of the line without outer white space and with A-Z lower-cased; None if short."""
    line = line.strip(SPACE)
    if len(line) < 4 * min_characters and len(line.decode()) < min_characters:
        return None
    return xxhash.xxh3_128_digest(line.lower())


class LineRuns:
    """Levelled sorted runs of (line_key, doc_id), the first document that holds each line.

    Runs are tables bucketed and sorted by line_key in the shared working folder, so merging
    a batch against them moves only the batch.
    """

    def __init__(self, spark: SparkSession, buckets: int, runs_per_level: int = RUNS_PER_LEVEL):
        self.spark, self.buckets, self.runs_per_level = spark, buckets, runs_per_level
        self.levels: list[list[str]] = []

    def lines(self) -> list[DataFrame]:
        return [self.spark.table(name) for level in self.levels for name in level]

    def add(self, batch: DataFrame) -> None:
        """Merges a batch of (line_key, doc_id) whose documents come after all earlier ones."""
        new = batch.groupBy("line_key").agg(F.min("doc_id").alias("doc_id"))
        for run in self.lines():
            new = new.join(run, "line_key", "left_anti")
        self._add_run(new, 0)

    def _add_run(self, lines: DataFrame, level: int) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        (lines.repartition(self.buckets, "line_key").write
         .bucketBy(self.buckets, "line_key").sortBy("line_key")
         .option("path", new_work_folder(self.spark, "line-run")).saveAsTable(name))
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(name)
        if len(self.levels[level]) == self.runs_per_level:
            merged, *rest = [self.spark.table(run) for run in self.levels[level]]
            for run in rest:
                merged = merged.unionByName(run)
            self.levels[level] = []
            self._add_run(merged, level + 1)


def _numbered(docs: DataFrame, name: str) -> DataFrame:
    """Adds a column `name`: the doc_id, or for a row without one a number of its own above all ids.

    Only rows without an id are written, so that each keeps its number when read again.
    """
    own = F.lit(1 << 62).cast(NUMBER) * 2 + F.monotonically_increasing_id()
    without = saved(docs.filter("doc_id is null").withColumn(name, own.cast(NUMBER)),
                    "documents-without-id")
    return (docs.filter("doc_id is not null")
            .withColumn(name, F.col("doc_id").cast("long").cast(NUMBER)).unionByName(without))


def _document_lines(docs: DataFrame, min_characters: int) -> DataFrame:
    def start():
        def split(batch: pa.RecordBatch) -> pa.RecordBatch:
            keys, rows = [], []
            for row, text in enumerate(batch.column(1).cast(pa.binary()).to_pylist()):
                found = {line_key(line, min_characters) for line in (text or b"").split(b"\n")}
                found.discard(None)
                keys += found
                rows += [row] * len(found)
            return pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.binary()), batch.column(0).take(pa.array(rows, pa.int64()))],
                names=["line_key", "doc_id"])

        return split

    return map_batches(docs, start, f"line_key binary, doc_id {NUMBER}")


def drop_repeated_lines(docs: DataFrame, min_characters: int = MIN_CHARACTERS,
                        batches: int = BATCHES) -> DataFrame:
    """The documents without the lines that a document with a smaller doc_id holds.

    Lines are compared without outer white space and with A-Z lower-cased; shorter ones than
    `min_characters` always stay. Adds n_lines (before dropping) and n_dropped; all rows and
    other columns stay. A NULL text counts as one empty line and stays NULL. Rows that share a
    doc_id are one document. Each row without one is a document of its own after all others.
    """
    number, keys = spare_name(docs, "number"), spare_name(docs, "line_keys")
    docs = _numbered(docs, number)
    lines = saved(_document_lines(docs.select(number, "text"), min_characters), "document-lines")
    runs = LineRuns(docs.sparkSession, shuffle_partitions(docs))
    shares = [i / batches for i in range(1, batches)]
    limits = lines.agg(F.percentile_approx("doc_id", shares)).first()[0] or []
    limits = [None, *sorted(set(limits)), None]
    for low, high in zip(limits[:-1], limits[1:], strict=True):
        batch = lines if low is None else lines.filter(F.col("doc_id") >= low)
        runs.add(batch if high is None else batch.filter(F.col("doc_id") < high))

    first, *rest = runs.lines()
    for run in rest:
        first = first.unionByName(run)
    own = first.groupBy("doc_id").agg(F.collect_list("line_key").alias(keys))

    def start():
        def drop(columns: list[pa.Array]) -> list:
            texts, counts, dropped = [], [], []
            for text, own_keys in zip(columns[0].cast(pa.binary()).to_pylist(),
                                      columns[1].to_pylist(), strict=True):
                own_keys = {None, *(own_keys or [])}
                all_lines = (text or b"").split(b"\n")
                left = [x for x in all_lines if line_key(x, min_characters) in own_keys]
                texts.append(None if text is None else b"\n".join(left).decode())
                counts.append(len(all_lines))
                dropped.append(len(all_lines) - len(left))
            return [texts, counts, dropped]

        return drop

    joined = docs.join(own.withColumnRenamed("doc_id", number), number, "left").drop(number)
    return add_columns(joined, start, ["text", keys], {
        "text": ("string", pa.string()), "n_lines": ("long", pa.int64()),
        "n_dropped": ("long", pa.int64())}).drop(keys)
