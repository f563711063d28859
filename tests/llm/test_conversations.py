"""Repair of conversations, against a search that tries all edits. All messages are made up."""

import hashlib
import itertools
import random
from functools import cache

from shelfwise.llm.conversations import FOLLOWING, Repair, repair_conversations, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, fault string"


def cheapest(rows):
    """The cheapest letters, least in the alphabet, found from the last message backwards."""
    @cache
    def best(at, last, inserted):
        options = []
        if at == len(rows):
            options += [(0, "")] if last in ("", "a") else []
        else:
            role, fault = rows[at]
            extra = 3 if fault == "truncated" else 0
            ways = [("D", last, 4)]
            if fault not in ("blank", "duplicate"):
                ways.append(("R", FOLLOWING[last], 3 + extra))
                if role == FOLLOWING[last] or (role == "s" and not last):
                    ways.append(("K", role, extra))
            for letter, after, cost in ways:
                rest = best(at + 1, after, 0)
                options.append((rest[0] + cost, letter + rest[1]))
        if inserted < 4:
            cost, letters = best(at, FOLLOWING[last], inserted + 1)
            options.append((cost + 3, "I" + letters))
        return min(options, default=(1 << 40, ""))

    return best(0, "", 0)


def test_edits_are_the_cheapest_and_first_of_equal_ones():
    rng = random.Random(4)
    for _ in range(3000):
        rows = tuple((rng.choice("uuaaasx"), rng.choice([None, None, "blank", "duplicate", "truncated"]))
                     for _ in range(rng.randint(0, 14)))
        found = []
        repair = Repair(lambda letter, role, message, found=found: found.append(letter))
        for role, fault in rows:
            repair.add((0, role, "", fault))
        repair.finish()
        assert "".join(found) == cheapest(rows)[1]


def test_a_long_conversation_leaves_the_memory():
    settled = []
    repair = Repair(lambda *edit: settled.append(edit))
    for i in range(5000):
        repair.add((i, "ua"[i % 2] if i % 50 else "x", "Text.", None))
        assert i - len(settled) < 60


def test_report(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello."),
            (1, 4, "user", "And now"), (1, 5, "user", "And now?"),
            (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 1, "assistant", " \t\n"),
            (3, None, None, None), (4, None, "user", "Late.\n"), (4, 7, "assistant", "Yes!"),
            (None, 1, "tool", "No id.")]
    table = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)  # fault is a column of its own
    found = {row["conv_id"]: row for row in repair_report(repair_conversations(table)).collect()}

    def counts(conv_id):
        return tuple(found[conv_id])[1:8]

    # gaps, blank, duplicate, truncated, illegal, cost, letters
    assert counts(1) == (1, 0, 0, 1, 1, 6, "KKKKR")
    assert counts(2) == (0, 1, 1, 0, 1, 11, "KDDI")
    assert counts(3) == (0, 1, 0, 0, 0, 4, "D")
    assert counts(4) == (0, 0, 0, 0, 0, 0, "KK")
    assert counts(None)[5:] == (4, "D")
    kept = "system:Be kind.\nuser:Hello?\nassistant:Hello.\nuser:And now\nassistant:And now?"
    assert found[1]["repaired_sha256"] == hashlib.sha256(kept.encode()).hexdigest()
    assert found[3]["repaired_sha256"] == hashlib.sha256(b"").hexdigest()


def test_many_conversations_against_all_edits(spark):
    rng = random.Random(8)
    rows = [(conv, turn, rng.choice(["user", "assistant", "system", None]),
             rng.choice(["Yes.", "No", "", "Why?", f"Number {turn}."]), None)
            for conv in range(300) for turn in range(rng.randint(1, 12))]
    edits = repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    edits.sort(key=lambda e: (e["conv_id"], e["edit_number"]))
    found = {conv: "".join(e["edit"] for e in of) for conv, of in itertools.groupby(edits, lambda e: e["conv_id"])}
    for conv, messages in itertools.groupby(rows, lambda row: row[0]):
        seen, faults = set(), []
        for _, _, role, text, _ in messages:
            fault = ("blank" if not text.strip() else "duplicate" if (role, text) in seen
                     else None if text[-1] in ".?!" else "truncated")
            seen.add((role, text))
            faults.append(((role or "")[:1], fault))
        assert found[conv] == cheapest(tuple(faults))[1]


def test_empty_table(spark):
    assert repair_report(repair_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
