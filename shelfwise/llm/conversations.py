"""Repairs the order of roles in conversations with the cheapest edits.

A repaired conversation is empty, or it has an optional system message and then user and
assistant messages in turn. Messages are kept, get another role or are deleted, and empty ones
are inserted. Blank and repeated messages always go.

The search is a Viterbi search over the role that comes last in the repaired conversation. Each
message extends the survivors, the cheapest edits that end in each role. They are kept as a tree
that counts the heirs of each step: steps without heirs are dropped, and as soon as all survivors
descend from one step, the edits up to there are certain and leave the memory. A conversation of
any length therefore needs little room, apart from stretches where two repairs stay equally good.

Of equally cheap repairs the one whose edit letters come first in the alphabet wins. All survivors
have edited the same messages, and edits end with that of a message, so no survivor's letters
begin another's. Their order is known from the last step and never changes afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import shuffle_partitions

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3  # for a truncated message that stays
MAX_LEAD = 7  # what it costs at most to go on from one role as from any other
FOLLOWING = {"": "u", "s": "u", "u": "a", "a": "u"}  # the last role and the one to come
TO_FINISH = {"": 0, "s": 2, "u": 1, "a": 0}  # messages missing at the end
ROLES = {"u": "user", "a": "assistant"}
EDITS_AT_ONCE = 4_096

EDIT_SCHEMA = pa.schema([
    ("conv_id", pa.int64()), ("edit_number", pa.int64()), ("edit", pa.string()),
    ("turn", pa.int64()), ("old_role", pa.string()), ("role", pa.string()),
    ("text", pa.string()), ("fault", pa.string())])
EDIT_COLUMNS = ("conv_id long, edit_number long, edit string, turn long, old_role string, "
                "role string, text string, fault string")
REPORT_SCHEMA = pa.schema([
    ("conv_id", pa.int64()), ("gaps", pa.int64()), ("blank", pa.int64()),
    ("duplicate", pa.int64()), ("truncated", pa.int64()), ("illegal", pa.int64()),
    ("cost", pa.int64()), ("audit", pa.string()), ("repaired_sha256", pa.string())])
REPORT_COLUMNS = ("conv_id long, gaps long, blank long, duplicate long, truncated long, "
                  "illegal long, cost long, audit string, repaired_sha256 string")


class Step:
    """One message in the tree of repairs: its edits, and the steps that follow it."""

    __slots__ = ("edits", "heirs", "message", "parent", "role")

    def __init__(self, parent: Step | None, edits: str, role: str, message: tuple | None):
        self.parent, self.edits, self.role, self.message = parent, edits, role, message
        self.heirs: list[Step] = []
        if parent:
            parent.heirs.append(self)


class Repair:
    """Finds the edits of one conversation, message by message.

    `emit` gets each edit as soon as it is certain: its letter, the role and the message
    (turn, role, text, fault), which is None for an inserted one.
    """

    def __init__(self, emit: Callable[[str, str | None, tuple | None], None]):
        self.emit, self.root = emit, Step(None, "", "", None)
        self.survivors = [(0, self.root)]  # costs and last steps, in the order of their letters

    def add(self, message: tuple) -> None:
        """Takes the next message (turn, role, text, fault)."""
        _, role, _, fault = message
        extra = TRUNCATED_COST if fault == "truncated" else 0
        best: dict[str, tuple] = {}
        for order, (cost, step) in enumerate(self.survivors):
            last = step.role
            for inserted in range(3):
                options = [(DELETE, last, 0)]
                if fault not in ("blank", "duplicate"):
                    options.append((REROLE, FOLLOWING[last], extra))
                    initial = (role or "")[:1]
                    if initial and (initial == FOLLOWING[last] or (initial == "s" and not last)):
                        options.append((KEEP, initial, extra))
                for letter, after, more in options:
                    found = (cost + inserted * COSTS[INSERT] + COSTS[letter] + more, order,
                             INSERT * inserted + letter)
                    if after not in best or found < best[after]:
                        best[after] = found
                last = FOLLOWING[last]
        limit = min(best.values())[0] + MAX_LEAD
        earlier = self.survivors
        self.survivors = [
            (cost, Step(earlier[order][1], letters, after, message))
            for after, (cost, order, letters) in sorted(best.items(), key=lambda x: x[1][1:])
            if cost <= limit]
        for _, step in earlier:
            while not step.heirs and step.parent:
                step.parent.heirs.remove(step)
                step = step.parent
        while len(self.root.heirs) == 1:
            self._settle(self.root.heirs[0])

    def finish(self) -> None:
        """Emits the edits that are left, after the last message."""
        _, _, step = min((cost + TO_FINISH[step.role] * COSTS[INSERT], order, step)
                         for order, (cost, step) in enumerate(self.survivors))
        path, last = [], step.role
        while step is not self.root:
            path.append(step)
            step = step.parent
        for step in reversed(path):
            self._settle(step)
        for _ in range(TO_FINISH[last]):
            last = FOLLOWING[last]
            self.emit(INSERT, ROLES[last], None)

    def _settle(self, step: Step) -> None:
        last = self.root.role
        for letter in step.edits:
            if letter == INSERT:
                last = FOLLOWING[last]
                self.emit(letter, ROLES[last], None)
            elif letter == REROLE:
                self.emit(letter, ROLES[step.role], step.message)
            else:
                self.emit(letter, step.message[1], step.message)
        self.root, step.parent, step.message = step, None, None


def find_faults(messages: DataFrame) -> DataFrame:
    """Adds `fault` to messages (conv_id, turn, role, text): blank, duplicate, truncated or NULL.

    A blank text holds only ASCII white space, a duplicate has the role and text of an earlier
    message of its conversation, and a truncated one does not end with a full stop, question or
    exclamation mark. The first that applies counts.
    """
    text = F.coalesce("text", F.lit(""))
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    return (messages.withColumn("fault", F.row_number().over(same))
            .withColumn("fault", F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "blank")
                        .when(F.col("fault") > 1, "duplicate")
                        .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")))


def repair_conversations(messages: DataFrame) -> DataFrame:
    """The edits that repair each conversation of messages (conv_id, turn, role, text).

    One row for each edit, in order: K (kept), R (new role), D (deleted) or I (inserted), with
    the message's turn and old role, the repaired role and text, and the message's fault. The
    repaired conversation is all rows but those deleted. Messages are taken by turn, those without
    one first, and equal turns by role and text. Messages without a conv_id are one conversation.
    A NULL role is no role, a NULL text is blank; other columns are not read.

    A conversation is read in order by one task, as a stream.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits: list[tuple] = []
        repair, conversation, count = None, None, 0

        def emit(letter: str, role: str | None, message: tuple | None) -> None:
            nonlocal count
            turn, old_role, text, fault = message or (None, None, "", None)
            edits.append((conversation, count, letter, turn, old_role, role, text, fault))
            count += 1

        def taken() -> pa.RecordBatch:
            columns = list(zip(*edits, strict=True)) or [()] * len(EDIT_SCHEMA)
            edits.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, EDIT_SCHEMA, strict=True)],
                schema=EDIT_SCHEMA)

        for batch in batches:
            for conv_id, *message in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if repair is None or conv_id != conversation:
                    if repair:
                        repair.finish()
                    repair, conversation, count = Repair(emit), conv_id, 0
                repair.add(tuple(message))
                if len(edits) >= EDITS_AT_ONCE:
                    yield taken()
        if repair:
            repair.finish()
        yield taken()

    messages = messages.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    dealt = find_faults(messages.repartition(shuffle_partitions(messages), "conv_id"))
    return dealt.sortWithinPartitions("conv_id", "turn", "role", "text", "fault").select(
        "conv_id", "turn", "role", "text", "fault").mapInArrow(run, EDIT_COLUMNS)


def repair_report(edits: DataFrame) -> DataFrame:
    """One row for each conversation of `repair_conversations`, read as it comes from there.

    Missing turns (gaps), messages by fault, neighbours whose roles may not follow each other
    (illegal), the cost and the letters of all edits, and the SHA-256 of the repaired messages,
    written as role:text and joined by newlines.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: dict | None = None

        def closed() -> pa.RecordBatch:
            turns = state.pop("turns")
            state["gaps"] = turns[1] - turns[0] + 1 - turns[2] if turns else 0
            state["audit"] = b"".join(state.pop("letters")).decode()
            state["repaired_sha256"] = state.pop("digest").hexdigest()
            del state["last"], state["any"]
            return pa.RecordBatch.from_pylist([state], schema=REPORT_SCHEMA)

        for batch in batches:
            letters: list[str] = []
            for conv_id, _, edit, turn, old_role, role, text, fault in zip(
                    *[c.to_pylist() for c in batch.columns], strict=True):
                if state is None or conv_id != state["conv_id"]:
                    if state:
                        state["letters"].append("".join(letters).encode())
                        yield closed()
                    letters = []
                    state = {"conv_id": conv_id, "blank": 0, "duplicate": 0, "truncated": 0,
                             "illegal": 0, "cost": 0, "letters": [], "digest": hashlib.sha256(),
                             "turns": None, "last": None, "any": False}
                letters.append(edit)
                state["cost"] += COSTS[edit]
                if edit != INSERT:
                    if fault:
                        state[fault] += 1
                        state["cost"] += TRUNCATED_COST * (fault == "truncated" and edit != DELETE)
                    initial = (old_role or "")[:1]
                    if state["last"] is not None:
                        state["illegal"] += state["last"] + initial not in ("su", "ua", "au")
                    state["last"] = initial
                    if turn is not None:
                        first, before, n = state["turns"] or (turn, None, 0)
                        state["turns"] = (first, turn, n + (turn != before))
                if edit != DELETE:
                    state["digest"].update(
                        f"{chr(10) if state['any'] else ''}{role}:{text}".encode())
                    state["any"] = True
            if state:
                state["letters"].append("".join(letters).encode())
        if state:
            yield closed()

    return edits.mapInArrow(run, REPORT_COLUMNS)
