"""Chat formatting: conversations become marked text whose segments say what is learned from.

A template lists the marks of each role, the roles that are learned, and which
role may follow which. A state machine walks every conversation by turn,
reports turns out of order and emits three segments per turn: opening mark,
text, closing mark. Only the text of learned roles carries the loss flag.

Marks inside a text are escaped, so the formatted text reads back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class ChatTemplate:
    """Marks and turn order. Every mark starts with ``[`` or ``<`` and has neither of them later on,
    so no mark can form where a text meets a mark."""

    marks: dict[str, tuple[str, str]] = field(default_factory=lambda: {
        "system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")})
    other: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/SAYS]")
    learned: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, frozenset[str]] = field(default_factory=lambda: {
        "": frozenset({"system", "user"}), "system": frozenset({"user"}),
        "user": frozenset({"assistant"}), "assistant": frozenset({"user"})})

    def __post_init__(self):
        marks = [m for pair in self.marks.values() for m in pair] + list(self.other)
        if len(set(marks)) < len(marks) or not all(re.fullmatch(r"[\[<][^\[<\\]+", m) for m in marks):
            raise ValueError("marks must differ, start with [ or <, and hold no further [, < or backslash")
        if any(a != b and b.startswith(a) for a in marks for b in marks):
            raise ValueError("no mark may begin another")
        spelled = "|".join(re.escape(m[1:]) for m in marks)
        object.__setattr__(self, "_plain", re.compile(rf"([\[<])(\\*(?:{spelled}))"))
        object.__setattr__(self, "_escaped", re.compile(rf"([\[<])\\(\\*(?:{spelled}))"))

    def escape(self, text: str) -> str:
        """``text`` without marks: a backslash is put behind the first character of each."""
        return self._plain.sub(r"\1\\\2", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(r"\1\2", text)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The marked turn as (text, learned) segments."""
        if role in self.marks:
            before, after = self.marks[role]
        else:
            before, after = f"{self.other[0]}{self.escape(role)}{self.other[1]}", self.other[2]
        return [(before, False), (self.escape(text), role in self.learned), (after, False)]

    def read_turn(self, formatted: str) -> tuple[str, str]:
        """Role and text of one formatted turn."""
        for role, (before, after) in self.marks.items():
            if formatted.startswith(before) and formatted.endswith(after):
                return role, self.unescape(formatted[len(before):-len(after)])
        role, text = formatted[len(self.other[0]):-len(self.other[2])].split(self.other[1], 1)
        return self.unescape(role), self.unescape(text)


FORMATTED = "conv_id long, place long, in_order boolean, segments array<struct<text: string, learned: boolean>>"
DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long, n_out_of_order long")


def _by_conversation(df: DataFrame, *order: str) -> DataFrame:
    return df.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def format_conversations(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per turn: ``conv_id, place, in_order, segments``; places count from 0 by ``turn``.

    Null roles and texts count as empty, and turns without a ``conv_id`` are one
    conversation. Repeated rows are turns of their own;
    rows of one turn number go by role, then text. A turn that may not follow
    the one before is still formatted, with ``in_order`` false. Rows stream
    through sorted partitions, so a conversation of any length needs no memory.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, place, state = None, 0, ""
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if row["conv_id"] != conv:
                    conv, place, state = row["conv_id"], 0, ""
                role = row["role"] or ""
                in_order = role in template.follows.get(state, ())
                state = role if role in template.follows else state
                parts = [{"text": t, "learned": x} for t, x in template.segments(role, row["text"] or "")]
                rows.append({"conv_id": conv, "place": place, "in_order": in_order, "segments": parts})
                place += 1
            yield pa.RecordBatch.from_pylist(rows, schema)

    part = pa.struct([("text", pa.string()), ("learned", pa.bool_())])
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("in_order", pa.bool_()),
                        ("segments", pa.list_(part))])
    turns = conversations.select("conv_id", "turn", "role", "text")
    return _by_conversation(turns, "turn", "role", "text").mapInArrow(walk, FORMATTED)


def conversation_digests(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Read formatted conversations back and digest them: one row per conversation.

    ``turns_sha256`` covers role, line feed, text, line feed of each turn;
    ``loss_sha256`` and ``loss_chars`` the unescaped learned text alone.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv = turns = loss = None
        counts = [0, 0, 0, 0]

        def row():
            return {"conv_id": conv, "n_turns": counts[0], "turns_sha256": turns.hexdigest(), "loss_chars": counts[1],
                    "loss_sha256": loss.hexdigest(), "formatted_chars": counts[2], "n_out_of_order": counts[3]}

        for batch in batches:
            rows = []
            for turn in batch.to_pylist():
                if turns is None or turn["conv_id"] != conv:
                    if turns:
                        rows.append(row())
                    conv, turns, loss, counts = turn["conv_id"], hashlib.sha256(), hashlib.sha256(), [0, 0, 0, 0]
                whole = "".join(s["text"] for s in turn["segments"])
                role, text = template.read_turn(whole)
                turns.update(f"{role}\n{text}\n".encode())
                learned = "".join(template.unescape(s["text"]) for s in turn["segments"] if s["learned"])
                loss.update(learned.encode())
                counts = [counts[0] + 1, counts[1] + len(learned), counts[2] + len(whole),
                          counts[3] + (not turn["in_order"])]
            yield pa.RecordBatch.from_pylist(rows, schema)
        if turns:
            yield pa.RecordBatch.from_pylist([row()], schema)

    types = {"long": pa.int64(), "string": pa.string()}
    schema = pa.schema([(name, types[kind]) for name, kind in (c.split() for c in DIGESTS.split(", "))])
    return _by_conversation(formatted, "place").mapInArrow(digest, DIGESTS)
