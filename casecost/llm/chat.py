"""Chat conversations as training text that reads back exactly.

Each turn is rendered between control strings and parsed again by the grammar
below. Where that doesn't give the turn back, because its text holds control
strings itself, the turn is escaped and must then read back identically.

    turn = "<|im_start|>" role "\\n" text "<|im_end|>\\n"

Neither part holds "<|": an escaped one has backslashes between the two
characters, and reading takes one away. In a role, an escaped line end is "\\n".
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"

_TURN = re.compile(r"<\|im_start\|>((?:(?!<\|)[^\n])*)\n((?:(?!<\|).)*)<\|im_end\|>\n", re.DOTALL)
_CONTROL, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
_ROLE_ESCAPES = {r"\\": "\\", r"\n": "\n"}


def parse(formatted: str) -> list[tuple[str, str]] | None:
    """The (role, text) turns of a formatted conversation, None if it isn't one."""
    turns, at = [], 0
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        if not found:
            return None
        role, text = (_ESCAPED.sub(r"<\1|", part) for part in found.groups())
        turns.append((re.sub(r"\\[\\n]", lambda m: _ROLE_ESCAPES[m[0]], role), text))
        at = found.end()
    return turns


def render(role: str, text: str) -> tuple[str, int, int]:
    """A turn's formatted text, and where its own text begins and ends in there."""
    plain = (role, text)
    for head, body in (plain, (_escaped(role.replace("\\", r"\\").replace("\n", r"\n")), _escaped(text))):
        out = f"{START}{head}\n{body}{END}"
        if parse(out) == [plain]:
            begin = len(START) + len(head) + 1
            return out, begin, begin + len(body)
    raise ValueError(f"a turn of the role {role!r} doesn't read back")


def _escaped(text: str) -> str:
    return _CONTROL.sub(r"<\\\1|", text)


def format_turns(turns: DataFrame) -> DataFrame:
    """Each row of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) as formatted text.

    Returns ``conv_id``, ``turn``, ``formatted``, and ``loss_from`` and ``loss_to``: the
    characters in it that bear loss, which are those of an assistant's text. A
    conversation is its turns' texts in order, put together. Null roles and texts
    read as empty.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for role, text in zip(batch.column("role").to_pylist(), batch.column("text").to_pylist(), strict=True):
                whole, begin, end = render(role, text)
                out.append((whole, begin, end if role == LEARNED_ROLE else begin))
            whole, begins, ends = zip(*out, strict=True) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("turn"), pa.array(whole, pa.string()), pa.array(begins, pa.int64()), pa.array(ends, pa.int64())],
                ["conv_id", "turn", "formatted", "loss_from", "loss_to"],
            )

    return rows.mapInArrow(formatted, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, formatted string, loss_from long, loss_to long")


@dataclass
class _Digest:
    """What is known of one conversation so far."""

    conv_id: object
    n_turns: int = 0
    formatted_chars: int = 0
    loss_chars: int = 0
    turns: object = field(default_factory=sha256)
    loss: object = field(default_factory=sha256)

    def add(self, formatted: str, begin: int, end: int) -> None:
        turns = parse(formatted)
        if turns is None:
            raise ValueError(f"conversation {self.conv_id} doesn't read back")
        for role, text in turns:
            self.n_turns += 1
            self.turns.update(f"{role}\n{text}\n".encode())
        learned = _ESCAPED.sub(r"<\1|", formatted[begin:end])
        self.formatted_chars += len(formatted)
        self.loss_chars += len(learned)
        self.loss.update(learned.encode())

    def row(self) -> tuple:
        return self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars


_DIGESTS = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back and sum up each conversation.

    ``turns_sha256`` covers role, line end, text, line end of each turn as read
    back, and ``loss_sha256`` all text that bears loss. Turns come by ``turn``, equal ones
    by their text. They stream through the task, so a conversation may be of
    any length. Rows without a ``conv_id`` are one conversation.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done, kind = None, [], None
        for batch in batches:
            kind = batch.column("conv_id").type
            for conv_id, *turn in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_from", "loss_to")), strict=True):
                if now is None or now.conv_id != conv_id:
                    done += [now.row()] if now else []
                    now = _Digest(conv_id)
                now.add(*turn)
            if done:
                yield rows(done, kind)
                done = []
        if now:
            yield rows([now.row()], kind)

    def rows(done: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        names = ["conv_id", *(x.split()[0] for x in _DIGESTS.split(", "))]
        ids, *rest = zip(*done, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(ids, kind), *map(pa.array, rest)], names)

    name = formatted.schema["conv_id"].dataType.simpleString()
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.mapInArrow(digests, f"conv_id {name}, {_DIGESTS}")
