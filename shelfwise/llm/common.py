"""Helpers shared by the text operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import new_work_folder

# Documents are handed to Python in small batches: very long texts then stay in bounds.
TEXTS_PER_BATCH = 512
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"

# Distinct words whose results a worker keeps; the memory is cleared when it is full. Common
# words come back at once, and rare ones are not worth their room beside the executor's heap.
WORDS_KEPT = 200_000
# New words are worked on in portions, which bounds the memory that a portion needs.
WORDS_AT_ONCE = 10_000


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder and read it back, so
    that a lost executor costs a read instead of the whole computation."""
    path = new_work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def unit_hash(*columns, seed: int = 0) -> Column:
    """A repeatable number in [0, 1) that depends on the columns and the seed."""
    bits = F.xxhash64(*columns, F.lit(seed)).bitwiseAND(F.lit((1 << 52) - 1))
    return bits / F.lit(float(1 << 52))


def fold(doc_id, folds: int) -> Column:
    """crc32 of the id written as text, modulo `folds`; rows without an id are in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(0))


def spare_name(df: DataFrame, name: str) -> str:
    """The name, with as many underscores before it as no column of the table has."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def tokenizer_folder(folder: str | None = None) -> str:
    """The folder of tokenizer files: the argument, or else TOKENIZER_DIR."""
    return folder or os.environ["TOKENIZER_DIR"]


def map_batches(df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]],
                schema: str) -> DataFrame:
    """Apply a function to the rows in Arrow batches of TEXTS_PER_BATCH rows.

    `make` runs once for each task and returns the function, so that dictionaries and
    models are built once and reused by all batches of the task.

    Lowers the session's batch size where it is larger, because Spark fills a whole batch
    outside its heap before Python sees any of it.
    """
    session = df.sparkSession.conf
    if not 0 < int(session.get(BATCH_SETTING)) <= TEXTS_PER_BATCH:
        session.set(BATCH_SETTING, str(TEXTS_PER_BATCH))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_PER_BATCH):
                yield function(batch.slice(start, TEXTS_PER_BATCH))

    return df.mapInArrow(run, schema)


class WordMemory:
    """Results for distinct words: a dictionary from word to value, filled in bulk.

    Texts repeat their words, so costly work is done once for each distinct word.
    """

    def __init__(self, compute: Callable[[list[str]], list], limit: int = WORDS_KEPT):
        self.compute, self.limit, self.values = compute, limit, {}

    def lookup(self, texts: list[list[str]]) -> dict:
        """The dictionary, in which every word of the given texts has its value."""
        new = set()
        for words in texts:
            new.update(words)
        if len(self.values) + len(new) > self.limit:
            self.values = {}
        new = list(new.difference(self.values))
        for at in range(0, len(new), WORDS_AT_ONCE):
            part = new[at:at + WORDS_AT_ONCE]
            self.values.update(zip(part, self.compute(part), strict=True))
        return self.values


def add_columns(df: DataFrame, make: Callable[[], Callable[[list], list]], inputs: list[str],
                outputs: dict[str, tuple[str, pa.DataType]]) -> DataFrame:
    """The rows with further columns that Python computes from some of theirs.

    `make` runs once for each task. Its result takes the Arrow arrays of `inputs` and
    returns a list of values for each of `outputs`, given as name: (Spark type, Arrow type).
    Columns of the same names are replaced; all others pass through unread.
    """
    kept = [c for c in df.columns if c not in outputs or c in inputs]
    df = df.select(*kept)
    final = [c for c in kept if c not in outputs]
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema if f.name in final]
    schema = ", ".join(fields + [f"`{name}` {kind}" for name, (kind, _) in outputs.items()])

    def start():
        function = make()

        def extend(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = function([batch.column(kept.index(c)) for c in inputs])
            arrays = [x if isinstance(x, pa.Array) else pa.array(x, kind)
                      for x, (_, kind) in zip(found, outputs.values(), strict=True)]
            return pa.RecordBatch.from_arrays(
                [batch.column(kept.index(c)) for c in final] + arrays, names=[*final, *outputs])

        return extend

    return map_batches(df, start, schema)
