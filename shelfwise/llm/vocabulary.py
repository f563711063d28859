"""The pieces of a public SentencePiece vocabulary and the automaton that finds them."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
from sentencepiece import SentencePieceProcessor

from shelfwise.llm.common import tokenizer_folder

VOCABULARY_FILE = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a space inside pieces


class Vocabulary:
    """Piece texts and scores by id. Control pieces have no text, byte pieces one byte."""

    def __init__(self, tokenizer_dir: str | None = None):
        model = SentencePieceProcessor(
            model_file=os.path.join(tokenizer_folder(tokenizer_dir), VOCABULARY_FILE))
        ids = range(model.vocab_size())
        self.pieces = [model.id_to_piece(i) for i in ids]
        self.scores = [model.get_score(i) for i in ids]
        # One more length: that of a character outside all pieces.
        self.lengths = np.array([len(piece) for piece in self.pieces] + [1])
        self.bytes = {int(self.pieces[i][1:-1], 16): i for i in ids if model.is_byte(i)}
        self.ordinary = [i for i in ids
                         if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]

        self.automaton = ahocorasick.Automaton()
        for i in self.ordinary:
            self.automaton.add_word(self.pieces[i], i)
        self.automaton.make_automaton()

    def lattice(self, words: list[str]) -> Lattice:
        return Lattice(self.automaton, self.lengths, words)


class Lattice:
    """All ways to cut words into pieces, as arcs between the places of a joined text.

    The automaton reads the words once. Its output links give, for each place, the pieces
    that end there; one more arc takes any single character, as piece number
    len(lengths) - 1. Arcs are ordered by how deep in its word they end, so all words
    advance together: `levels` holds the limits of each depth.
    """

    def __init__(self, automaton: ahocorasick.Automaton, lengths: np.ndarray, words: list[str]):
        sizes = np.array([len(word) for word in words])
        self.first = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
        self.last = self.first + sizes
        self.places = int(self.last[-1]) + 1
        word_start = np.repeat(self.first, sizes + 1)
        found = np.fromiter(chain.from_iterable(automaton.iter("\0".join(words))), np.int64)
        single = np.ones(self.places, bool)
        single[self.last] = False
        single = np.flatnonzero(single)
        end = np.concatenate([found[::2], single]) + 1
        piece = np.concatenate([found[1::2], np.full(len(single), len(lengths) - 1)])
        depth = end - word_start[end - 1]
        order = np.argsort(depth * self.places + end, kind="stable")
        self.end, self.piece = end[order], piece[order]
        self.start = self.end - lengths[self.piece]
        self.levels = np.concatenate([[0], np.flatnonzero(np.diff(depth[order])) + 1, [len(end)]])

    def steps(self) -> Iterator[tuple[slice, np.ndarray]]:
        """For each depth its arcs, and where among them the arcs of each place begin."""
        for a, b in zip(self.levels[:-1], self.levels[1:], strict=True):
            yield slice(a, b), np.concatenate([[0], np.flatnonzero(np.diff(self.end[a:b])) + 1])
