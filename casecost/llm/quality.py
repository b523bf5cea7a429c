"""Quality rules as a short-circuit cascade.

Each rule looks only at documents that passed the ones before it. A sample
tells what a rule costs per document and how many it rejects; rules then run in
order of rejections per second. The order changes the time, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecost.llm.words import SPACED, Texts, Words, mix, prefix_sums, texts

REPEAT_WORDS = 8
#: Documents, about, on which costs and rejections are estimated.
SAMPLE_ROWS = 2000

_SYMBOL = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
_STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])


def count_bytes(part: Texts, wanted: np.ndarray) -> np.ndarray:
    """Bytes of each text that are in the table ``wanted``."""
    return np.diff(prefix_sums(wanted[part.data].astype(np.int64))[part.bounds])


def word_characters(part: Texts, words: Words) -> np.ndarray:
    """Characters inside each text's words."""
    before = prefix_sums(_STARTS_CHARACTER[part.data].astype(np.int64))
    return np.diff(prefix_sums(before[words.end] - before[words.start])[words.bounds])


def repeated_words(words: Words, width: int = REPEAT_WORDS) -> np.ndarray:
    """Words of each text that lie in a ``width``-word window found twice or more in it."""
    begins, at, keys = words.windows(width)
    keys = mix(keys + np.repeat(np.arange(len(begins) - 1, dtype=np.uint64), np.diff(begins)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), dtype=bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    edges = np.bincount(at[twice], minlength=len(words.keys) + 1) - np.bincount(at[twice] + width, minlength=len(words.keys) + 1)
    covered = np.cumsum(edges)[:-1] > 0
    return np.diff(prefix_sums(covered.astype(np.int64))[words.bounds])


def duplicate_lines(part: Texts, words: Words) -> np.ndarray:
    """Lines of each text with a word in them that equal an earlier one."""
    breaks = np.flatnonzero(part.data == 10)
    inner = part.bounds[1:-1]
    start = np.unique(np.concatenate([part.bounds[:1], breaks + 1, inner]))
    end = np.append(start, len(part.data))[1:]
    end = end - ((end > start) & (part.data[np.maximum(end, 1) - 1] == 10) if len(part.data) else 0)
    worded = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[worded], end[worded]
    owner = np.searchsorted(part.bounds, start, "right") - 1
    keys = np.unique(np.stack([owner.astype(np.uint64), part.span_keys(start, end)], axis=1), axis=0)
    return np.bincount(owner, minlength=len(part)) - np.bincount(keys[:, 0].astype(np.int64), minlength=len(part))


@dataclass(frozen=True)
class Rule:
    """A name and a function that says which of some texts fail."""

    name: str
    fails: Callable[[Texts, Words], np.ndarray]


RULES = [
    Rule("too_short", lambda t, w: w.counts < 20),
    Rule("repeats_itself", lambda t, w: 100 * repeated_words(w) > 30 * w.counts),
    Rule("repeats_lines", lambda t, w: 10 * duplicate_lines(t, w) > 3 * (count_bytes(t, np.arange(256) == 10) + 1)),
    Rule("symbols", lambda t, w: 10 * count_bytes(t, _SYMBOL) > w.counts),
    Rule("exclaims", lambda t, w: 5 * count_bytes(t, np.arange(256) == 33) > w.counts),
    Rule("shouts", lambda t, w: 2 * count_bytes(t, _UPPER) > count_bytes(t, _LETTER) + 20),
    Rule("word_length", lambda t, w: (word_characters(t, w) > 20 * w.counts) | (word_characters(t, w) < 2 * w.counts)),
]


def _only(part: Texts, rows: np.ndarray) -> Texts:
    """Some texts of ``part`` by number."""
    sizes = np.diff(part.bounds)[rows]
    bounds = prefix_sums(sizes)
    return Texts(0, part.data[np.arange(bounds[-1]) + np.repeat(part.bounds[rows] - bounds[:-1], sizes)], bounds)


def first_failures(part: Texts, rules: list[Rule], costs: list[list[float]] | None = None) -> np.ndarray:
    """The number of the first rule each text fails, or -1; ``costs`` gathers what each took."""
    out, alive = np.full(len(part), -1), np.arange(len(part))
    words = part.words(SPACED)
    for i, rule in enumerate(rules):
        if not len(alive):
            break
        began = time.thread_time()
        failed = rule.fails(part, words)
        if costs is not None:
            costs[i][0] += time.thread_time() - began
            costs[i][1] += int(failed.sum())
            continue
        out[alive[failed]] = i
        if failed.any():
            alive = alive[~failed]
            part = _only(part, np.flatnonzero(~failed))
            words = part.words(SPACED)
    return out


def cheapest_order(docs: DataFrame, rules: list[Rule] | None = None, text: str = "text", sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules`` by rejections per second of work, as a sample of ``docs`` shows them."""
    rules = rules or RULES
    share = min(1.0, sample_rows / max(1, docs.count()))

    def try_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        costs = [[0.0, 0] for _ in rules]
        for batch in batches:
            for part in texts(batch.column(0)):
                first_failures(part, rules, costs)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(rules))), *(pa.array(x) for x in zip(*costs, strict=True))], ["rule", "seconds", "rejected"])

    tried = docs.select(F.col(f"`{text}`").alias("text")).sample(share, seed=1).mapInArrow(try_out, "rule long, seconds double, rejected long")
    gain = {r.rule: r.rejected / max(r.seconds, 1e-9) for r in tried.groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected")).collect()}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -gain.get(i, 0))]


def with_verdict(docs: DataFrame, rules: list[Rule] | None = None, text: str = "text") -> DataFrame:
    """``docs`` with ``kept`` and ``failed_rule``, the first of ``rules`` (in their order) that a text fails.

    Columns of these names are replaced. A null text reads as empty.
    """
    rules = rules or RULES
    out = docs.withColumns({"kept": F.lit(True), "failed_rule": F.lit(None).cast("string")})

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*(r.name for r in rules), None], dtype=object)
        for batch in batches:
            failed = np.concatenate([np.zeros(0, int), *(first_failures(part, rules) for part in texts(batch.column(text)))])
            columns = {c: batch.column(c) for c in batch.schema.names} | {"kept": pa.array(failed < 0), "failed_rule": pa.array(names[failed], pa.string())}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return out.mapInArrow(judge, out.schema)


_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with counts of words, their characters, symbols, repeated lines
    and words in repeated ``REPEAT_WORDS``-word windows, all 0 for a null text."""
    out = docs.withColumns({c: F.lit(0).cast("long") for c in _MEASURES})

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts(batch.column(text)):
                words, rows = part.words(SPACED), batch.slice(part.first, len(part))
                found = [words.counts, word_characters(part, words), count_bytes(part, _SYMBOL), duplicate_lines(part, words), repeated_words(words)]
                columns = {c: rows.column(c) for c in rows.schema.names} | {c: pa.array(v, pa.int64()) for c, v in zip(_MEASURES, found, strict=True)}
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return out.mapInArrow(measure, out.schema)


def judged_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's measures and whether the rules keep it."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    judged = with_verdict(with_measures(docs), cheapest_order(docs))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("doc_id", *_MEASURES, failed.alias("base_failed"), "kept")
