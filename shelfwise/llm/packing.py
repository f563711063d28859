"""Packs documents into as few fixed-length token sequences as possible.

Documents are tokenized, closed with an end token and cut only where they are longer than
a sequence. The pieces are dealt over partitions of bounded size, and each partition packs
its own with best-fit decreasing. Dual-feasible functions give a number of sequences that
no packing of the partition can go below. A partition that reaches its bound is proven
optimal and final; the others exchange their pieces and pack again.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import map_batches, saved, tokenizer_folder
from shelfwise.llm.word_tokens import TokenIds

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_TOKEN = 1
PIECES_PER_PARTITION = 25_000
EXCHANGE_ROUNDS = 3

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED_SCHEMA = PIECE_SCHEMA + ", sequence_id long, offset long, gap long"


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None,
                 sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row for each piece of a document: where it starts, its length and checksum.

    A NULL or empty text is the end token alone.
    """
    path = os.path.join(tokenizer_folder(tokenizer_dir), TOKENIZER_FILE)
    end = END_TOKEN.to_bytes(4, "little")

    def start():
        # Each core has a task of its own; more threads would only take memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokens = TokenIds(path)

        def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = []
            texts = [text or "" for text in batch.column(1).to_pylist()]
            for doc_id, ids in zip(batch.column(0).to_pylist(), tokens.encode(texts), strict=True):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * sequence_tokens)):
                    part = ids[at:at + 4 * sequence_tokens]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

        return cut

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), start, PIECE_SCHEMA)


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that items of these lengths need.

    Each dual-feasible function rewrites the lengths so that no full bin exceeds its
    capacity; the rewritten volume then bounds the bins from below. The first family drops
    items below a threshold and counts their large partners as whole bins; the second
    rounds lengths down to steps of capacity / k.
    """
    count = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1)
    above = np.concatenate([np.cumsum(count[::-1])[::-1], [0]])  # items at least this long
    volume = np.concatenate([[0], np.cumsum(count * size)])  # of items shorter than this
    t = np.arange(capacity // 2 + 1)
    whole = above[capacity - t + 1]
    best = int(np.max(whole + -(-(volume[capacity - t + 1] - volume[t]) // capacity)))
    for k in range(1, 21):
        exact = (k + 1) * size % capacity == 0
        scaled = np.where(exact, k * size, (k + 1) * size // capacity * capacity)
        best = max(best, -(-int((scaled * count).sum()) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Bin and offset of each item, and the number of bins.

    Items go longest first into the fullest bin that still holds them. `free` marks, as
    bits of one integer, the amounts of free space that some open bin has.
    """
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    with_free: list[list[int]] = [[] for _ in range(capacity + 1)]
    free, opened = 0, 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = free >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            target = with_free[space].pop()
            if not with_free[space]:
                free ^= 1 << space
        else:
            space, target, opened = capacity, opened, opened + 1
        bins[item], offsets[item] = target, capacity - space
        rest = space - length
        if rest:
            if not with_free[rest]:
                free |= 1 << rest
            with_free[rest].append(target)
    return bins, offsets, opened


def _pack_partitions(pieces: DataFrame, partitions: int, round_number: int,
                     capacity: int) -> DataFrame:
    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy()
        bins, offsets, opened = best_fit_decreasing(lengths, capacity)
        first = (round_number << 56) + (int(key[0]) << 32)  # no two rounds share an id
        return rows.drop(columns="part").assign(
            sequence_id=first + bins, offset=offsets, gap=opened - fewest_bins(lengths, capacity))

    # Pieces are told apart by their place in the written table: ids and texts may repeat.
    part = F.pmod(F.xxhash64(F.monotonically_increasing_id(), F.lit(round_number)),
                  F.lit(partitions))
    return (pieces.withColumn("part", part).groupBy("part")
            .applyInPandas(pack, PACKED_SCHEMA))


def pack_sequences(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS,
                   per_partition: int = PIECES_PER_PARTITION,
                   rounds: int = EXCHANGE_ROUNDS) -> DataFrame:
    """Adds `sequence_id` and `offset` to pieces of at most `sequence_tokens` tokens.

    Each round deals the open pieces anew over partitions of about `per_partition` rows.
    A round's packing replaces the earlier one only if it needs fewer sequences. `gap` is
    how far the piece's partition may be above the fewest sequences possible.
    """
    columns = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]
    settled, before = None, None
    for number in range(rounds + 1):
        partitions = -(-pieces.count() // per_partition) or 1
        packed = saved(_pack_partitions(pieces, partitions, number, sequence_tokens), "packed")
        used = packed.agg(F.countDistinct("sequence_id")).first()[0] if before else None
        if before and used >= before[1]:
            return settled.unionByName(before[0]) if settled else before[0]
        done = packed.filter("gap = 0")
        settled = settled.unionByName(done) if settled else done
        loose = packed.filter("gap > 0")
        left = loose.agg(F.countDistinct("sequence_id"),
                         F.countDistinct(F.shiftright("sequence_id", 32))).first()
        if not left[0]:
            return settled
        if left[1] == 1 or number == rounds:  # nobody to exchange with, or no round left
            return settled.unionByName(loose)
        before, pieces = (loose, left[0]), loose.select(columns)
    return settled


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None,
                   sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cuts documents into token pieces and packs them.

    Rows are packed as they come: repeated rows and ids each get their own place, a NULL id
    stays NULL, and an empty table gives an empty result. Other columns are not read.
    """
    pieces = saved(token_pieces(docs, tokenizer_dir, sequence_tokens), "token-pieces")
    return pack_sequences(pieces, sequence_tokens)
