"""Encodes texts into the pieces of a SentencePiece vocabulary, and decodes them.

Of all ways to cut a text into pieces, encoding takes one with the fewest pieces, and of those the
one whose pieces rank highest in the vocabulary. (The scores of the vocabulary are the ranks of its
merges; their plain sum would favour many high-ranking pieces over few.) Both are one sum: each
piece costs 1 and a tiny share of its rank. An Aho-Corasick automaton reads the text once; at each position its output links
list the pieces that end there, and each of them may improve the best sum so far.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfwise.llm.common import WordMemory, add_columns
from shelfwise.llm.vocabulary import SPACE, Lattice, Vocabulary

# No piece holds a space after another character, nor a Latin letter beside an ASCII or
# Latin-1 mark or digit, so texts can be cut there before the best pieces are sought.
LATIN, MARKS = "A-Za-zÀ-ÖØ-öø-ÿ", r"\x00-@\[-`{-¿"
WORD = re.compile(f"{SPACE}*(?:[{LATIN}]+(?=[{MARKS}{SPACE}]|$)|[{MARKS}]+(?=[{LATIN}{SPACE}]|$)"
                  f"|[^{SPACE}]+)|{SPACE}+")
RANK_SHARE = 1e-10
UNKNOWN_COST = 10.0  # of a character that no piece holds
WORDS_KEPT = 600_000  # seeking the best pieces is costly, so more words are remembered


class SubwordCodec:
    """Characters without a piece become their UTF-8 bytes, so every text can be encoded.

    Decoding gives the text back, but for U+2581, which stands for the space.
    """

    def __init__(self, tokenizer_dir: str | None = None):
        self.vocabulary = Vocabulary(tokenizer_dir)
        self.texts = [piece.replace(SPACE, " ").encode() for piece in self.vocabulary.pieces]
        for byte, i in self.vocabulary.bytes.items():
            self.texts[i] = bytes([byte])
        self.scores = np.append(RANK_SHARE * np.array(self.vocabulary.scores) - 1, -UNKNOWN_COST)
        self.memory = WordMemory(self._best_pieces, WORDS_KEPT)

    def _best_pieces(self, words: list[str]) -> list[bytes]:
        """Packed ids of each word's best pieces; equal sums go to the longer last piece."""
        lattice = self.vocabulary.lattice(words)
        best = np.zeros(lattice.places)
        chosen = np.zeros(lattice.places, np.int64)
        for arcs, cuts in lattice.steps():
            total = best[lattice.start[arcs]] + self.scores[lattice.piece[arcs]]
            top = np.maximum.reduceat(total, cuts)
            wins = np.flatnonzero(total == np.repeat(top, np.diff([*cuts, len(total)])))
            ends = lattice.end[arcs][wins]
            best[lattice.end[arcs][cuts]] = top
            chosen[ends[::-1]] = lattice.piece[arcs][wins][::-1]
        return self._walk_back(lattice, chosen, words)

    def _walk_back(self, lattice: Lattice, chosen: np.ndarray, words: list[str]) -> list[bytes]:
        at, word, steps = lattice.last.copy(), np.arange(len(words)), []
        while len(word):
            piece = chosen[at]
            at = at - self.vocabulary.lengths[piece]
            steps.append((word, piece, at))
            going = at > lattice.first[word]
            at, word = at[going], word[going]
        word, piece, at = (np.concatenate(column)[::-1] for column in zip(*steps, strict=True))
        order = np.argsort(word, kind="stable")
        word, piece, at = word[order], piece[order], at[order]
        ends = 4 * np.cumsum(np.bincount(word, minlength=len(words)))
        packed = piece.astype("<i4").tobytes()
        found = [packed[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]
        for i in np.unique(word[piece == len(self.scores) - 1]).tolist():
            found[i] = self._with_bytes(words[i], piece[word == i], at[word == i] - lattice.first[i])
        return found

    def _with_bytes(self, word: str, pieces: np.ndarray, starts: np.ndarray) -> bytes:
        ids: list[int] = []
        for piece, start in zip(pieces.tolist(), starts.tolist(), strict=True):
            ids += ([piece] if piece < len(self.texts)
                    else [self.vocabulary.bytes[byte] for byte in word[start].encode()])
        return np.array(ids, "<i4").tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text; an empty text has none."""
        split = [WORD.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        known = self.memory.lookup(split)
        return [np.frombuffer(b"".join([known[word] for word in words]), "<i4")
                for words in split]

    def decode(self, ids: np.ndarray) -> str:
        texts = self.texts
        return b"".join([texts[i] for i in ids.tolist()]).decode(errors="replace")[1:]


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Adds piece_ids, n_pieces and lossless (decoding gives exactly the text).

    NULL and empty texts have no pieces. All rows and other columns stay as they are.
    """
    def start():
        codec = SubwordCodec(tokenizer_dir)

        def encode(columns: list[pa.Array]) -> list:
            texts = [text or "" for text in columns[0].to_pylist()]
            ids = codec.encode(texts)
            lengths = np.array([len(one) for one in ids], np.int64)
            offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            flat = np.concatenate(ids) if ids else np.empty(0, np.int32)
            return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, pa.int32())),
                    lengths,
                    [codec.decode(one) == text for one, text in zip(ids, texts, strict=True)]]

        return encode

    return add_columns(docs, start, ["text"], {
        "piece_ids": ("array<int>", pa.list_(pa.int32())), "n_pieces": ("long", pa.int64()),
        "lossless": ("boolean", pa.bool_())})
