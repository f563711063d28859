"""Finds personal data in texts with column expressions.

Regular expressions propose spans. Checksums confirm or refuse them: the Luhn digit of card
numbers, the remainder by 97 of bank account numbers, and the range of address parts. Words
just before a span that name its kind raise its score, which decides where a checksum alone
says too little.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARACTERS = 30
CONTEXT_BONUS = 0.3
THRESHOLD = 0.5


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _characters(value: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(value)), lambda at: F.substr(value, at, F.lit(1)))


def passes_luhn(digits: Column) -> Column:
    """Every second digit from the right doubled, digit sums added: a multiple of ten."""
    doubled = F.transform(_characters(F.reverse(digits)),
                          lambda digit, at: digit.cast("int") * (at % 2 + 1))
    return F.aggregate(doubled, F.lit(0),
                       lambda total, n: total + F.when(n > 9, n - 9).otherwise(n)) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """The account with its first four characters last, letters as 10 to 35: 1 modulo 97."""
    moved = F.concat(F.substr(account, F.lit(5)), F.substr(account, F.lit(1), F.lit(4)))

    def append(rest: Column, character: Column) -> Column:
        code = F.ascii(character)
        return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(_characters(moved), F.lit(0), append) == 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    `hint` is a cheap expression without which no span can exist. `certain` confirms a span
    by itself; `score` rates the others, which context may lift to the threshold.
    """

    name: str
    pattern: str
    hint: str
    context: str
    certain: Callable[[Column], Column]
    score: Callable[[Column], Column] = lambda value: F.lit(0.0)


# Characters of an account number after its country and check digits. With a known length, a
# number written in groups ends where it should, whatever words or numbers follow it.
ACCOUNT_CHARACTERS = {
    11: "NO", 12: "BE", 14: "DK|FI|FK|FO|GL|NL|SD", 15: "MK|SI", 16: "AT|BA|EE|KZ|LT|LU|MN|XK",
    17: "CH|HR|LI|LV", 18: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 19: "AE|GI|IL|IQ|OM|SO|TL",
    20: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 21: "LY|PT|ST", 22: "IS|TR",
    23: "BI|DJ|FR|GR|IT|MC|MR|SM", 24: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 25: "BR|EG|PS|QA|UA",
    26: "JO|KW|MU|YE", 27: "MT|SC", 28: "LC", 29: "RU"}
GROUPED_ACCOUNT = "|".join(rf"(?:{countries})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length}}}"
                           for length, countries in ACCOUNT_CHARACTERS.items())


# Possessive quantifiers and the look-behinds change no match; they keep the search linear
# on long runs of letters or digits.
KINDS = [
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "@", "mail|contact|write", lambda value: F.lit(True)),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]",
         r"\bip\b|host|server",
         lambda value: F.forall(F.split(value, r"\."), lambda part: F.length(
             F.regexp_replace(part, "^0+", "")).between(0, 3) & (F.right(part, F.lit(3)).cast("int") <= 255))),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9][\x20-]?[0-9]", "card|visa|credit|amex",
         lambda value: F.length(_digits(value)).between(16, 19) & passes_luhn(_digits(value)),
         lambda value: F.when(F.length(_digits(value)).between(13, 15)
                              & passes_luhn(_digits(value)), 0.4).otherwise(0.0)),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", "phone|call|tel|mobile",
         lambda value: F.length(_digits(value)).between(8, 15)),
    Kind("iban", r"(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2})"
         rf"(?:{GROUPED_ACCOUNT}|[A-Z]{{2}}[0-9]{{2}}[A-Z0-9]{{11,30}})(?![A-Za-z0-9])",
         r"[A-Z]{2}[0-9]{2}\x20?[A-Z0-9]", "iban|account|bank|konto", lambda value: F.lit(False),
         lambda value: F.when(passes_mod_97(F.replace(value, F.lit(" "))), 0.6).otherwise(0.0)),
]


def _spans(text: Column, kind: Kind) -> Column:
    """Accepted spans: start and end in characters, the end excluded, score and certain."""
    values = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    gaps = F.transform(F.split(text, kind.pattern, -1), lambda gap: F.char_length(gap))
    empty = F.array().cast("array<struct<start:int,end:int,value:string>>")
    placed = F.aggregate(
        F.arrays_zip(values.alias("value"), gaps.alias("gap")),
        F.struct(F.lit(0).alias("at"), empty.alias("spans")),
        lambda sofar, one: F.when(one["value"].isNull(), sofar).otherwise(F.struct(
            (sofar["at"] + one["gap"] + F.char_length(one["value"])).alias("at"),
            F.concat(sofar["spans"], F.array(F.struct(
                (sofar["at"] + one["gap"]).alias("start"),
                (sofar["at"] + one["gap"] + F.char_length(one["value"])).alias("end"),
                one["value"].alias("value")))).alias("spans"))),
        lambda sofar: sofar["spans"])

    def rated(span: Column) -> Column:
        from_ = F.greatest(span["start"] - CONTEXT_CHARACTERS, F.lit(0))
        before = F.lower(F.substr(text, from_ + 1, span["start"] - from_))
        bonus = F.when(before.rlike(kind.context), CONTEXT_BONUS).otherwise(0.0)
        certain = F.coalesce(kind.certain(span["value"]), F.lit(False))
        score = F.when(certain, 0.7).otherwise(kind.score(span["value"]))
        return F.struct(span["start"].alias("start"), span["end"].alias("end"),
                        F.lit(kind.name).alias("kind"), certain.alias("certain"),
                        F.when(score > 0, score + bonus).otherwise(0.0).alias("score"))

    found = F.filter(F.transform(placed, rated), lambda span: span["score"] >= THRESHOLD)
    return F.when(text.rlike(kind.hint), found).otherwise(
        F.array().cast("array<struct<start:int,end:int,kind:string,certain:boolean,score:double>>"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Adds personal_data: spans (start, end, kind, certain, score) by kind, then start.

    A NULL or empty text has none. All rows and other columns stay as they are.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("personal_data", F.concat(*[_spans(text, kind) for kind in KINDS]))


def describe_spans(spans: Column) -> Column:
    """The spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", span["kind"], span["start"], span["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; where spans overlap, all
    that they cover goes."""
    by_place = F.array_sort(spans)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def replace(sofar: Column, span: Column) -> Column:
        gap = F.substr(text, sofar["at"] + 1, F.greatest(span["start"] - sofar["at"], F.lit(0)))
        return F.when(span["end"] <= sofar["at"], sofar).otherwise(F.struct(
            span["end"].alias("at"),
            F.concat(sofar["text"], gap, F.lit("["), F.upper(span["kind"]), F.lit("]"))
            .alias("text")))

    cleaned = F.aggregate(by_place, start, replace,
                          lambda sofar: F.concat(sofar["text"], F.substr(text, sofar["at"] + 1)))
    return F.when(F.size(spans) > 0, cleaned).otherwise(text)
