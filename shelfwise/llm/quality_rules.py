"""Filters documents by a cascade of quality rules, cheapest rejections first.

All rules are column expressions. Their cost and the share of documents that each rejects
are measured on a sample; rules are then tried in order of rejections per cost, and a
document that fails one is not held against the rest.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.common import saved

SAMPLE_DOCS = 1_000
MIN_WORDS = 10
WINDOW_WORDS = 5
WORD_GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, WORD_GAP), lambda word: word != "")


def repeated_words(words: Column) -> Column:
    """How many words lie in a run of WINDOW_WORDS words that occurs again in the text.

    Most texts repeat no run, which a comparison of counts shows; only for others the runs
    are sorted to find which ones repeat and how many words they cover.
    """
    hashes = F.transform(words, lambda word: F.xxhash64(word))

    def covered(hashed: Column) -> Column:
        windows = F.transform(
            F.slice(hashed, 1, F.size(hashed) - WINDOW_WORDS + 1),
            lambda _, at: F.xxhash64(*[F.get(hashed, at + i) for i in range(WINDOW_WORDS)]))
        return _bound(windows, lambda found: F.when(
            F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(_covered_words(found)))

    return F.when(F.size(words) > WINDOW_WORDS, _bound(hashes, covered)).otherwise(0)


def _bound(value: Column, use) -> Column:
    """use(value), with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _covered_words(windows: Column) -> Column:
    placed = F.array_sort(F.transform(
        windows, lambda window, at: F.struct(window.alias("window"), at.alias("at"))))

    def starts(of: Column) -> Column:
        def repeats(one: Column, at: Column) -> Column:
            before = F.when(at > 0, F.get(of, at - 1)["window"])
            return (F.coalesce(before == one["window"], F.lit(False))
                    | F.coalesce(F.get(of, at + 1)["window"] == one["window"], F.lit(False)))

        return F.array_sort(F.transform(F.filter(of, repeats), lambda one: one["at"]))

    start = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW_WORDS).alias("last"))
    return F.aggregate(
        _bound(placed, starts), start,
        lambda sofar, at: F.struct(
            (sofar["words"] + F.least(F.lit(WINDOW_WORDS), at - sofar["last"])).alias("words"),
            at.alias("last")),
        lambda sofar: sofar["words"])


def measure_texts(docs: DataFrame) -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (0 without text)."""
    text = F.coalesce("text", F.lit(""))
    spoken = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (docs.withColumns({"_words": words_of(text), "_lines": spoken})
            .withColumns({
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
                "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_repeat_words": repeated_words(F.col("_words")).cast("long")})
            .drop("_words", "_lines"))


@dataclass(frozen=True)
class Rule:
    """Rejects a document when `fails` holds."""

    name: str
    fails: Column


def default_rules() -> list[Rule]:
    """Rules on the text and on the columns of measure_texts."""
    text = F.coalesce("text", F.lit(""))
    return [
        Rule("few_words", F.col("n_words") < MIN_WORDS),
        Rule("repeated_words", 100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
        Rule("many_symbols", 10 * F.col("n_symbols") > 3 * F.col("n_words")),
        Rule("repeated_lines", 100 * F.col("n_dup_lines") > 30 * F.size(F.split(text, "\n"))),
        Rule("word_length", ~F.col("word_chars").between(2 * F.col("n_words"),
                                                         15 * F.col("n_words"))),
        Rule("capitals", 2 * F.regexp_count(text, F.lit("[A-Z]")) > F.col("word_chars")),
    ]


def order_rules(docs: DataFrame, rules: list[Rule], sample_docs: int = SAMPLE_DOCS) -> list[Rule]:
    """The rules by rejections per second on at most `sample_docs` documents, best first.

    Each rule is timed with the measures it needs, starting from the texts.
    The order decides only how soon a document is rejected, never whether.
    """
    sample = saved(docs.limit(sample_docs), "rule-sample")
    worth = {}
    for rule in rules:
        began = time.monotonic()
        rejected = measure_texts(sample).filter(rule.fails).count()
        worth[rule.name] = rejected / (time.monotonic() - began)
    return sorted(rules, key=lambda rule: -worth[rule.name])


def apply_rules(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Adds failed_rule, the first rule in order that rejects the document, else NULL.

    Later rules are not evaluated for a document once one has rejected it.
    """
    failed = F.lit(None).cast("string")
    for rule in reversed(rules):
        failed = F.when(rule.fails, F.lit(rule.name)).otherwise(failed)
    return docs.withColumn("failed_rule", failed)


def judge_quality(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """The documents with their measures, base_failed, failed_rule and kept.

    Texts that are NULL, empty or have fewer than MIN_WORDS words are rejected. All rows
    stay, and columns that have the name of a result are replaced.
    """
    judged = apply_rules(measure_texts(docs), order_rules(docs, rules or default_rules()))
    base_failed = ((F.col("n_words") < MIN_WORDS)
                   | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    return judged.withColumns({"base_failed": base_failed,
                               "kept": ~base_failed & F.col("failed_rule").isNull()})
