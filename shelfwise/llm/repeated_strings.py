"""Removes every byte that lies in a long string found more than once.

Two starts are repeats when the same `length` bytes follow both. One row for each start would
be one for each byte of the corpus, so starts are ranked in runs, by prefix doubling over
positions that the text itself selects:

1. The starts of a text are cut into runs. All starts of a run have the same marked position,
   the one with the smallest hash in the string that follows the start. Equal strings mark
   equal places, so repeated starts always meet at their marked positions.
2. All strings of a run share a core around the marked position. Runs are ranked by their
   cores. A unique core ends the search, for none of its strings can be repeated.
3. Runs that agree beyond the core, in all their strings, are settled as a whole. The others
   are cut into shorter runs, whose cores are longer: the next rank comes from the pair of the
   last rank and the longer core. This goes on until a core has reached `length`.

Only one run of each class of equal ones goes on to the next step, so a passage found in a
third of all documents costs little more than a rare one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import add_columns, map_batches, saved, spare_name

LENGTH = 400
STARTS_AT_ONCE = 1 << 20  # a longer text is worked on in portions, which bounds the memory
CUTS = 16  # pieces of a run in each step
PLACE_BITS = np.uint64(24)

BASE = 0x9E3779B97F4A7C15
BYTE_CODES = np.random.default_rng(31).integers(1 << 63, size=256, dtype=np.uint64) * 2 + 1


def run_width(length: int) -> int:
    """The most starts in a run: a power of 4, small enough to leave a core of a third."""
    width = 1
    while width * 4 <= 0.7 * length:
        width *= 4
    return width


class RunCutter:
    """Cuts the starts of a text into runs with one marked position each."""

    def __init__(self, length: int):
        self.length, self.width = length, run_width(length)
        self.core = length - self.width + 1
        size = STARTS_AT_ONCE + length
        inverse = pow(BASE, -1, 1 << 64)
        self.powers, self.inverses = (
            np.cumprod(np.r_[np.uint64(1), np.full(size, base, np.uint64)])
            for base in (BASE, inverse))

    def runs(self, text: bytes) -> list[tuple[np.ndarray, ...]]:
        """Portions of (marked position, least and greatest distance of a start before it,
        hash of the core)."""
        data, found = np.frombuffer(text, np.uint8), []
        for at in range(0, len(text) - self.length + 1, STARTS_AT_ONCE):
            marked, low, high, core = self._runs(data[at:at + STARTS_AT_ONCE + self.length - 1])
            found.append((marked + at, low, high, core))
        return found

    def _runs(self, data: np.ndarray) -> tuple[np.ndarray, ...]:
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODES[data] * self.powers[:len(data)], out=sums[1:])
        core = (sums[self.core:] - sums[:-self.core]) * self.inverses[:len(data) - self.core + 1]
        core = (core ^ (core >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
        core ^= core >> np.uint64(29)
        # The smallest hash, of equal ones the first: its place fills the lowest bits.
        least = ((core >> PLACE_BITS) << PLACE_BITS) | np.arange(len(core), dtype=np.uint64)
        span = 1
        while span < self.width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        marked = (least & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
        first = np.r_[0, np.flatnonzero(np.diff(marked)) + 1]
        last = np.r_[first[1:] - 1, len(marked) - 1]
        at = marked[first]
        return at, at - last, at - first, core[at].view(np.int64)


def _runs(texts: DataFrame, length: int) -> DataFrame:
    """All runs of (text_key, text): the marked position `at`, the distances `low` to `high` of
    the run's starts before it, and hashes of the core and of the whole run."""
    arrow = pa.schema([("text_key", pa.binary()), ("at", pa.int64()), ("low", pa.int32()),
                       ("high", pa.int32()), ("core", pa.int64()), ("whole", pa.int64())])

    def start():
        cutter = RunCutter(length)

        def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows, parts, wholes = [], [], []
            for row, text in enumerate(batch.column(1).cast(pa.binary()).to_pylist()):
                for part in cutter.runs(text):
                    rows.append(np.full(len(part[0]), row))
                    parts.append(part)
                    at, low, high, _ = (column.tolist() for column in part)
                    wholes += [xxhash.xxh3_64_intdigest(text[a - h:a - b + length], b << 32 | h)
                               for a, b, h in zip(at, low, high, strict=True)]
            if not rows:
                return pa.RecordBatch.from_pylist([], schema=arrow)
            at, low, high, core = (np.concatenate(column) for column in zip(*parts, strict=True))
            return pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(np.concatenate(rows))), pa.array(at),
                pa.array(low.astype(np.int32)), pa.array(high.astype(np.int32)), pa.array(core),
                pa.array(np.array(wholes, np.uint64).view(np.int64))], schema=arrow)

        return cut

    return map_batches(texts, start, "text_key binary, at long, low int, high int, "
                                     "core long, whole long")


def _settle(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(repeated, open): the runs whose strings are all repeated, and one run of each class of
    equal ones that share only their core with others.

    `settled` marks open runs that stay only because others may equal them in part.
    """
    # Written before the join: Spark then splits a core that very many runs share.
    cores = saved(runs.groupBy("core").agg(
        F.count("*").alias("n"), (F.min("whole") != F.max("whole")).alias("differ"))
        .filter("n > 1").drop("n"), "shared-cores")
    shared = saved(runs.join(cores, "core"), "shared-runs")
    differ = shared.filter("differ")
    classes = saved(differ.groupBy("core", "whole").agg(
        F.count("*").alias("n"), F.max("settled").alias("settled"),
        F.min(F.struct("text_key", "at", "run", "low", "high")).alias("one")), "run-classes")
    equal = classes.filter("n > 1").select("core", "whole")
    repeated = shared.filter("not differ").unionByName(
        differ.join(equal, ["core", "whole"], "left_semi").select(shared.columns))
    opened = classes.select("core", (F.col("settled") | (F.col("n") > 1)).alias("settled"), "one.*")
    return repeated.filter("not settled"), opened


def _with_content(runs: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Adds the bytes that the strings of each run cover."""
    columns = ["at", "run", "low", "high", "core", "settled"]
    wanted = runs.groupBy("text_key").agg(F.collect_list(F.struct(*columns)).alias("runs"))
    once = texts.groupBy("text_key").agg(F.first("text").alias("text"))

    def start():
        def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
            lists, texts = batch.column(2), batch.column(1).cast(pa.binary()).to_pylist()
            rows, runs = lists.value_parent_indices(), lists.flatten()
            found = [runs.field(name) for name in columns]
            content = [texts[row][at - high:at - low + length] for row, at, low, high in zip(
                rows.to_pylist(), *[found[i].to_pylist() for i in (0, 2, 3)], strict=True)]
            return pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), *found, pa.array(content, pa.binary())],
                names=["text_key", *columns, "content"])

        return cut

    return map_batches(once.join(wanted, "text_key"), start,
                       "text_key binary, at long, run int, low int, high int, core long, "
                       "settled boolean, content binary")


def _cut(runs: DataFrame, width: int, length: int) -> DataFrame:
    """The runs in pieces of at most `width` starts, each with its longer core."""
    nearest = F.sequence(F.col("low") - F.col("low") % width, F.col("high"), F.lit(width))
    pieces = runs.withColumn("near", F.explode(nearest)).withColumns({
        "low": F.greatest("low", "near"), "high": F.least("high", F.col("near") + width - 1)})

    def content(distance: Column, size: Column) -> Column:
        return F.substring("content", F.col("run") - distance + 1, size)

    longer = content(F.col("near"), F.lit(length - width + 1))
    whole = content(F.col("high"), F.col("high") - F.col("low") + length)
    return pieces.select("text_key", "at", "run", "low", "high", "settled",
                         F.xxhash64("core", longer).alias("core"),
                         F.xxhash64(whole, "low", "high").alias("whole"))


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """(text_key, spans): where the strings lie that (text_key, text) holds more than once.

    Equal texts share a key. A span is a struct of its first byte and the byte after its last.
    """
    texts = texts.filter(F.octet_length("text") >= length)
    runs = saved(_runs(texts, length), "runs").withColumns(
        {"run": F.col("high"), "settled": F.lit(False)})
    span = F.struct((F.col("at") - F.col("high")).alias("start"),
                    (F.col("at") - F.col("low") + length).alias("end"))
    repeated, runs = _settle(runs)
    spans, width, content = repeated.select("text_key", span.alias("span")), run_width(length), None
    while width > 1:
        width = max(1, width // CUTS)
        if content is None:
            runs = content = saved(_with_content(runs, texts, length), "run-contents")
        else:
            runs = runs.join(content.select("text_key", "at", "run", "content"),
                             ["text_key", "at", "run"])
        repeated, runs = _settle(_cut(runs, width, length))
        spans = spans.unionByName(repeated.select("text_key", span.alias("span")))
    return spans.groupBy("text_key").agg(F.collect_set("span").alias("spans"))


def merged(spans: list[dict]) -> list[tuple[int, int]]:
    """The spans in order, with those that overlap or touch made one."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        if joined and start <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((start, end))
    return joined


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Adds what is left of each text without the strings of `length` bytes found elsewhere.

    A string counts as found elsewhere if it also starts at any other place, of the same text
    or of another. All such places lose it, the first one too. Adds kept (the remaining bytes,
    which may begin or end within a character), n_bytes, n_removed and n_spans (removed pieces).
    A NULL text has no bytes. All rows and other columns stay; ids are not used.
    """
    key, spans = spare_name(docs, "text_key"), spare_name(docs, "spans")
    docs = docs.withColumn(key, F.unhex(F.md5("text")))
    found = repeated_spans(docs.select(F.col(key).alias("text_key"), "text"), length)
    joined = docs.join(found.select(F.col("text_key").alias(key), F.col("spans").alias(spans)),
                       key, "left").drop(key)

    def start():
        def remove(columns: list[pa.Array]) -> list:
            kept, sizes, removed, pieces = [], [], [], []
            for text, own in zip(columns[0].cast(pa.binary()).to_pylist(), columns[1].to_pylist(),
                                 strict=True):
                text, gone = text or b"", merged(own or [])
                ends = [0, *(end for _, end in gone)]
                starts = [*(start for start, _ in gone), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(ends, starts, strict=True)))
                sizes.append(len(text))
                removed.append(len(text) - len(kept[-1]))
                pieces.append(len(gone))
            return [kept, sizes, removed, pieces]

        return remove

    return add_columns(joined, start, ["text", spans], {
        "kept": ("binary", pa.binary()), "n_bytes": ("long", pa.int64()),
        "n_removed": ("long", pa.int64()), "n_spans": ("long", pa.int64())}).drop(spans)
