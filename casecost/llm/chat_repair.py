"""Repair of conversations whose turns are damaged or don't alternate.

A repaired conversation is empty, or an optional system turn and then user and
assistant turns in alternation. The cheapest edits are found by dynamic programming
over costs to the end, from the last turn to the first. A conversation of any
length is solved in pieces, in parallel: each starts from guessed costs behind it,
and is solved again if the next one finds others. Few turns suffice to make costs
differ only by a constant whatever they started from, and constants change no
choice, so that few passes are needed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casecost.sources.workspace import computed_once

#: What each edit costs. An undeleted truncated turn costs ``TRUNCATED`` on top.
COSTS = {"Delete": 2, "Insert": 5, "Keep": 0, "Rerole": 1}
TRUNCATED = 5
#: The most turns solved in one go.
PIECE_TURNS = 4096

_DELETE, _INSERT, _KEEP, _REROLE = (COSTS[e] for e in ("Delete", "Insert", "Keep", "Rerole"))
_BLANK, _DUPLICATE, _CUT_OFF = 1, 2, 3

# States: nothing yet, after a system, a user and an assistant turn.
_NONE, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_ROLES = ("", "system", "user", "assistant")

Costs = tuple[int, int, int, int]
#: Least costs behind the last turn: an open question needs an answer.
AT_END: Costs = (0, 2 * _INSERT, _INSERT, 0)


def _after_keeping(state: int, initial: int) -> int | None:
    """The state after a turn whose role stays, None if it can't stand there."""
    fits = state == _NONE if initial == _SYSTEM else initial == _NEXT[state]
    return initial if fits else None


def _edits(kind: int, state: int, after: Costs) -> Iterator[tuple[str, int, int, int]]:
    """Each edit possible in ``state`` with a turn ahead: its initial, its cost, the state it leads
    to, and the least cost in all. ``kind`` is the role's initial and four times the fault."""
    fault, initial = divmod(kind, 4)
    yield "D", _DELETE, state, _DELETE + after[state]
    if fault not in (_BLANK, _DUPLICATE):
        extra = TRUNCATED if fault == _CUT_OFF else 0
        kept = _after_keeping(state, initial)
        if kept is not None:
            yield "K", _KEEP + extra, kept, _KEEP + extra + after[kept]
        yield "R", _REROLE + extra, _NEXT[state], _REROLE + extra + after[_NEXT[state]]


@cache
def costs_before(kind: int, after: Costs) -> Costs:
    """The least costs of all turns from this one on, by state, less the smallest of them."""
    direct = [min(total for *_, total in _edits(kind, state, after)) for state in range(4)]
    out = []
    for state in range(4):
        one = _NEXT[state]
        out.append(min(direct[state], _INSERT + direct[one], 2 * _INSERT + direct[_NEXT[one]]))
    return tuple(x - min(out) for x in out)


@cache
def cheapest(kind: int, state: int, after: Costs) -> tuple[str, int, int]:
    """The cheapest edits up to and with this turn, of equal ones the first by their initials; their cost, and the state then."""
    options = []
    for inserted in range(3):
        for edit, cost, to, total in _edits(kind, state, after):
            options.append((inserted * _INSERT + total, "I" * inserted + edit, inserted * _INSERT + cost, to))
        state = _NEXT[state]
    return min(options)[1:]


def solve(kinds: bytes, after: Costs) -> list[Costs]:
    """The costs behind each turn, and first those before all of them."""
    out = [after]
    for kind in reversed(kinds):
        out.append(costs_before(kind, out[-1]))
    return out[::-1]


def trace(kinds: bytes, behind: list[Costs], state: int) -> tuple[list[str], int, int]:
    """Each turn's edits from ``state`` on, their cost, and the state at the end.

    An edit is its initial, followed by that of the role it gives, if any.
    """
    out, cost = [], 0
    for kind, after in zip(kinds, behind, strict=True):
        edits, more, then = cheapest(kind, state, after)
        out.append(_with_roles(edits, state))
        state, cost = then, cost + more
    return out, cost, state


def _with_roles(edits: str, state: int) -> str:
    out = ""
    for edit in edits:
        state = _NEXT[state]
        out += edit + (_ROLES[state][0] if edit in "IR" else "")
    return out


def with_faults(turns: DataFrame) -> DataFrame:
    """The turns in order, each with its first ``fault``: ``blank`` (nothing but white space), ``duplicate``
    (role and text as in an earlier turn of the conversation), ``truncated`` (no ``.``, ``!`` or ``?`` at the end) or null.

    ``row`` grows with ``conv_id`` and ``turn``, nulls first; turns of the same number come by role and text digest.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role), F.lit(":"), role, text).cast("binary"))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), digest.alias("digest"))
    # A sort by ranges also spreads a conversation that holds much of the table.
    rows = computed_once(rows.orderBy("conv_id", F.col("turn").asc_nulls_first(), "role", "digest").withColumn("row", F.monotonically_increasing_id()))
    first = rows.groupBy("conv_id", "digest").agg(F.min("row").alias("row")).select("row", F.lit(True).alias("first"))
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.col("first").isNull(), "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    return rows.join(first, "row", "left").select("row", "conv_id", "turn", "role", "text", fault.alias("fault"))


def _pieces(rows: DataFrame) -> DataFrame:
    """Up to PIECE_TURNS turns of a conversation in one row: where they begin, and their kinds."""
    initial, fault = F.substring("role", 1, 1), F.col("fault")
    kind = F.when(initial == "s", _SYSTEM).when(initial == "u", _USER).when(initial == "a", _ASSISTANT).otherwise(0)
    kind = kind + 4 * F.when(fault == "blank", _BLANK).when(fault == "duplicate", _DUPLICATE).when(fault == "truncated", _CUT_OFF).otherwise(0)
    turns = rows.select("conv_id", "row", F.format_string("%x", kind).alias("kind"))
    grouped = turns.groupBy("conv_id", F.floor(F.col("row") / PIECE_TURNS).alias("piece")).agg(F.sort_array(F.collect_list(F.struct("row", "kind"))).alias("turns"))
    last = F.lead("piece").over(Window.partitionBy("conv_id").orderBy("piece")).isNull()
    return grouped.select("conv_id", "piece", F.col("turns")[0]["row"].alias("row"), F.array_join("turns.kind", "").alias("kinds"), last.alias("last"))


_TYPES = {
    "long": pa.int64(), "string": pa.string(), "boolean": pa.bool_(), "array<long>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()), "array<array<string>>": pa.list_(pa.list_(pa.string())),
}


def _mapped(table: DataFrame, columns: dict[str, str], one: Callable[[dict], Iterable[tuple]]) -> DataFrame:
    """For each row, in order, its ``conv_id`` beside the rows that ``one`` makes of it."""

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [(i, *out) for i, r in enumerate(batch.to_pylist()) for out in one(r)]
            of, *values = zip(*made, strict=True) if made else [()] * (len(columns) + 1)
            arrays = [pa.array(v, _TYPES[kind]) for v, kind in zip(values, columns.values(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id").take(pa.array(of, pa.int64())), *arrays], ["conv_id", *columns])

    kinds = {"conv_id": table.schema["conv_id"].dataType.simpleString()} | columns
    return table.mapInArrow(mapped, ", ".join(f"{c} {kind}" for c, kind in kinds.items()))


def _kinds(text: str) -> bytes:
    return bytes(int(c, 16) for c in text)


def _solved(pieces: DataFrame) -> DataFrame:
    """Pieces with the costs behind (``after``) and before them, right up to constants."""

    def solved(r: dict) -> list[tuple]:
        after, before = r["after"], r["before"]
        if r["wanted"] != after:
            after = r["wanted"]
            before = solve(_kinds(r["kinds"]), tuple(after))[0]
        return [(r["piece"], r["row"], r["kinds"], r["last"], after, before)]

    columns = {"piece": "long", "row": "long", "kinds": "string", "last": "boolean", "after": "array<long>", "before": "array<long>"}
    unknown, guess = F.lit(None).cast("array<long>"), F.array(*[F.lit(c).cast("long") for c in AT_END])
    now = computed_once(_mapped(pieces.withColumns({"after": unknown, "before": unknown, "wanted": guess}), columns, solved))
    while True:
        behind = F.lead("before").over(Window.partitionBy("conv_id").orderBy("piece"))
        linked = computed_once(now.withColumn("wanted", F.coalesce(behind, guess)))
        if linked.filter("wanted <> after").isEmpty():
            return now
        now = computed_once(_mapped(linked, columns, solved))


_LEGAL = {(_SYSTEM, _USER), (_USER, _ASSISTANT), (_ASSISTANT, _USER)}
_CLOSING = ("", "IuIa", "Ia", "")


def _chosen(solved: DataFrame) -> DataFrame:
    """Each piece's edits turn by turn, from the state that the pieces before it lead to, their
    cost, and how many roles don't go with the one before.

    Every piece is traced from each state it might begin in; what is left to do in
    order is to pick one of these.
    """

    def traced(r: dict) -> list[tuple]:
        kinds, found = _kinds(r["kinds"]), []
        behind = solve(kinds, tuple(r["after"]))[1:]
        for start in range(4):
            edits, cost, state = trace(kinds, behind, start)
            if r["last"]:
                edits[-1] += _CLOSING[state]
                cost += AT_END[state]
            found.append((edits, cost, state))
        return [(r["piece"], r["row"], r["kinds"], *zip(*found, strict=True))]

    def picked() -> Callable[[dict], list[tuple]]:
        now, state, last = object(), _NONE, None

        def pick(r: dict) -> list[tuple]:
            nonlocal now, state, last
            if r["conv_id"] != now:
                now, state, last = r["conv_id"], _NONE, None
            roles = [k % 4 for k in _kinds(r["kinds"])]
            illegal = sum(a is not None and (a, b) not in _LEGAL for a, b in zip([last, *roles], roles, strict=False))
            start, state, last = state, r["ends"][state], roles[-1]
            return [(r["piece"], r["row"], r["edits"][start], r["costs"][start], illegal)]

        return pick

    every = {"piece": "long", "row": "long", "kinds": "string", "edits": "array<array<string>>", "costs": "array<long>", "ends": "array<long>"}
    ordered = _mapped(solved, every, traced).repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    return _mapped(ordered, {"piece": "long", "row": "long", "edits": "array<string>", "cost": "long", "illegal": "long"}, picked())


def _edited(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """Every edit, in order by ``row`` and ``step``, with the role and text that the turn has after it."""

    def steps(r: dict) -> Iterator[tuple]:
        for row, edits in enumerate(r["edits"], r["row"]):
            for step, (edit, role) in enumerate(re.findall("([A-Z])([a-z]?)", edits)):
                yield row, step, edit, _GIVEN[role]

    found = _mapped(chosen, {"row": "long", "step": "long", "edit": "string", "given": "string"}, steps).drop("conv_id")
    text = F.when(F.col("edit") == "I", "").otherwise(F.col("text"))
    return rows.join(found, "row").select("conv_id", "row", "step", "edit", F.coalesce("given", "role").alias("role"), text.alias("text"))


_GIVEN = {"": None, "u": "user", "a": "assistant"}


def repaired_turns(turns: DataFrame) -> DataFrame:
    """All edits that repair the conversations of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``row`` and ``step``, which order a conversation's edits, ``edit`` (D for delete,
    I insert, K keep, R give another role), and the turn's ``role`` and ``text`` after it. Of equally
    cheap repairs, the one whose edits come first in the alphabet is made. Blank and repeated
    turns are always deleted. Null roles and texts read as empty.
    """
    rows = computed_once(with_faults(turns))
    return _edited(rows, _chosen(_solved(computed_once(_pieces(rows)))))


def repair_report(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and its repair in short.

    ``gaps`` (turn numbers missing between the first and the last), turns that are ``blank``,
    ``duplicate`` or ``truncated``, ``illegal`` (roles that don't go with the one before), the
    repair's ``cost``, its ``audit`` (the edits' initials in order) and ``repaired_sha256`` (of
    role, colon and text of each turn that is left, one on a line). Turns stream through a
    task for the checksum, so that a conversation may be of any length.
    """
    rows = computed_once(with_faults(turns))
    chosen = computed_once(_chosen(_solved(computed_once(_pieces(rows)))))
    turn, faults = F.col("turn").cast("long"), ("blank", "duplicate", "truncated")
    gaps = F.coalesce(F.max(turn) - F.min(turn) + 1 - F.count_distinct(turn), F.lit(0))
    seen = rows.groupBy("conv_id").agg(gaps.alias("gaps"), *[F.count_if(F.col("fault") == f).alias(f) for f in faults])
    audit = F.translate(F.array_join(F.flatten(F.sort_array(F.collect_list(F.struct("piece", "edits")))["edits"]), ""), "ua", "")
    repair = chosen.groupBy("conv_id").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), audit.alias("audit"))
    both = seen.alias("s").join(repair.alias("r"), F.col("s.conv_id").eqNullSafe(F.col("r.conv_id"))).select("s.*", "illegal", "cost", "audit")
    left = _checksums(_edited(rows, chosen).filter("edit <> 'D'"))
    whole = both.alias("b").join(left.alias("l"), F.col("b.conv_id").eqNullSafe(F.col("l.conv_id")), "left")
    return whole.select("b.*", F.coalesce("repaired_sha256", F.lit(NOTHING_LEFT)).alias("repaired_sha256"))


#: The checksum of a conversation without turns.
NOTHING_LEFT = sha256().hexdigest()


def _checksums(turns: DataFrame) -> DataFrame:
    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            ids = batch.column("conv_id")
            for i, (role, text) in enumerate(zip(batch.column("role").to_pylist(), batch.column("text").to_pylist(), strict=True)):
                if digest is None or ids[i] != now[0]:
                    if digest:
                        yield pa.RecordBatch.from_arrays([now, pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])
                    now, digest = ids.slice(i, 1), sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
        if digest:
            yield pa.RecordBatch.from_arrays([now, pa.array([digest.hexdigest()])], ["conv_id", "repaired_sha256"])

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "row", "step")
    return ordered.mapInArrow(checksums, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")
