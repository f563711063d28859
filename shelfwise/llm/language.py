"""Language identification by unigram models over subword pieces.

Each language gives every piece of a fixed public vocabulary a probability. The probability
of a word is the sum over all ways to cut it into pieces, found by a forward pass, and a
text goes to the language under which its words are most probable.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import WordMemory, add_columns, unit_hash
from shelfwise.llm.vocabulary import SPACE, Lattice, Vocabulary

UNDETERMINED = "und"
DOCS_PER_LANGUAGE = 2_000  # about as many labelled documents are learnt from
PASSES = 3
UNKNOWN_CHARACTER = -16.0  # log-probability of a character outside all pieces
SMOOTHING = 0.1
LETTERS = re.compile(r"[^\W\d_]+")


def forward(lattice: Lattice, log_p: np.ndarray) -> np.ndarray:
    """Log-probability of what lies before each place of its word, for each language."""
    total = np.zeros((lattice.places, log_p.shape[1]))
    for arcs, cuts in lattice.steps():
        total[lattice.end[arcs][cuts]] = np.logaddexp.reduceat(
            total[lattice.start[arcs]] + log_p[lattice.piece[arcs]], cuts, axis=0)
    return total


def expected_counts(lattice: Lattice, log_p: np.ndarray, times: np.ndarray) -> np.ndarray:
    """How often each piece is expected in the words, each of which occurs `times`."""
    before = forward(lattice, log_p[:, None])[:, 0]
    after = np.full(lattice.places, -np.inf)
    after[lattice.last] = np.log(times) - before[lattice.last]
    counts = np.zeros(len(log_p))
    for arcs, _ in reversed([*lattice.steps()]):
        start, piece = lattice.start[arcs], lattice.piece[arcs]
        weight = log_p[piece] + after[lattice.end[arcs]]
        np.logaddexp.at(after, start, weight)
        counts += np.bincount(piece, np.exp(before[start] + weight), len(counts))
    return counts


@dataclass
class LanguageModel:
    """Log-probabilities by piece (rows) and language (columns)."""

    languages: list[str]
    log_p: np.ndarray


def _piece_probabilities(texts: pd.Series, tokenizer_dir: str | None) -> np.ndarray:
    words = Counter(SPACE + w for text in texts for w in LETTERS.findall(text.lower()))
    pieces = Vocabulary(tokenizer_dir)
    log_p = np.full(len(pieces.lengths), -np.log(len(pieces.lengths)))
    log_p[-1] = UNKNOWN_CHARACTER
    names, times = list(words), np.array(list(words.values()), float)
    for _ in range(PASSES):
        counts = np.full(len(log_p), SMOOTHING)
        for at in range(0, len(names), 10_000):
            counts += expected_counts(pieces.lattice(names[at:at + 10_000]), log_p,
                                      times[at:at + 10_000])
        log_p = np.log(counts / counts.sum())
        log_p[-1] = UNKNOWN_CHARACTER
    return log_p


def train_language_model(labelled: DataFrame, tokenizer_dir: str | None = None,
                         docs_per_language: int = DOCS_PER_LANGUAGE) -> LanguageModel:
    """Fits piece probabilities to documents (doc_id, text, lang), one task a language.

    About `docs_per_language` documents of each language are used, picked by a hash of
    their id. Rows without text or lang are left out.
    """
    labelled = labelled.filter("text is not null and lang is not null")
    counts = {row["lang"]: row["n"]
              for row in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return LanguageModel([], np.empty((0, 0)))
    share = F.create_map(*[F.lit(x) for lang, n in counts.items()
                           for x in (lang, min(1.0, docs_per_language / n))])
    sample = labelled.filter(unit_hash("doc_id") < share[F.col("lang")]).select("lang", "text")

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        log_p = _piece_probabilities(rows["text"], tokenizer_dir)
        return pd.DataFrame({"lang": rows["lang"].iloc[:1], "log_p": [log_p]})

    fitted = sorted(sample.groupBy("lang").applyInPandas(fit, "lang string, log_p array<double>")
                    .collect())
    return LanguageModel([row["lang"] for row in fitted],
                         np.array([row["log_p"] for row in fitted]).T)


def identify_language(docs: DataFrame, model: LanguageModel,
                      tokenizer_dir: str | None = None) -> DataFrame:
    """Adds lang_pred and lang_score, the probability of that language given the text.

    Only the text is looked at. A text that is NULL or has no letter is `und` with score 0;
    so is every text if nothing was learnt. Ties go to the first language by name.
    """
    def start():
        pieces = Vocabulary(tokenizer_dir)

        def word_scores(words: list[str]) -> list[bytes]:
            """For each language the word's log-probability, and 1 if it has a letter."""
            lattice = pieces.lattice([SPACE + word for word in words])
            letters = [any(map(str.isalpha, word)) for word in words]
            table = np.column_stack([forward(lattice, model.log_p)[lattice.last], letters])
            return [row.tobytes() for row in table.astype("<f4")]

        memory = WordMemory(word_scores)

        def identify(columns: list[pa.Array]) -> list:
            split = [LETTERS.findall(text.lower()) if text and model.languages else []
                     for text in columns[0].to_pylist()]
            known = memory.lookup(split)
            names, scores = [], []
            for words in split:
                table = np.frombuffer(b"".join([known[word] for word in words]), "<f4")
                total = table.reshape(-1, len(model.languages) + 1).sum(axis=0, dtype=float)
                if not total[-1]:
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                best = int(np.argmax(total[:-1]))
                names.append(model.languages[best])
                scores.append(float(1 / np.exp(total[:-1] - total[best]).sum()))
            return [names, scores]

        return identify

    return add_columns(docs, start, ["text"], {"lang_pred": ("string", pa.string()),
                                               "lang_score": ("double", pa.float64())})
