"""Word intervals of documents, and texts without the words inside them.

Intervals travel as little-endian 64-bit pairs in one binary value: the first
word's number and that of the word after the last, ascending and disjoint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casecost.llm.words import SPACED, Texts, Words, texts


def merged(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The union of some intervals as maximal disjoint ones, one per row."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order]) if len(ends) else ends
    opens = np.ones(len(starts), dtype=bool)
    opens[1:] = starts[1:] > ends[:-1]
    first = np.flatnonzero(opens)
    return np.stack([starts[first], ends[np.append(first, len(starts))[1:] - 1]], axis=1).astype("<i8")


def unpacked(spans: bytes | None) -> np.ndarray:
    return np.frombuffer(spans or b"", "<i8").reshape(-1, 2)


def text_without(part: Texts, words: Words, row: int, spans: np.ndarray) -> str:
    """One text of ``part``, cut from each interval's first word up to the next word kept."""
    start, end = part.bounds[row], part.bounds[row + 1]
    at = np.append(words.start[words.bounds[row] : words.bounds[row + 1]], end)
    kept = []
    for first, last in spans:
        kept.append(part.data[start : at[first]].tobytes())
        start = at[last]
    return b"".join([*kept, part.data[start:end].tobytes()]).decode()


def cut_texts(column: pa.Array, spans: list[bytes | None], kind: np.ndarray = SPACED) -> pa.Array:
    """``column`` with each text that has intervals cut by them."""
    at = [i for i, packed in enumerate(spans) if packed]
    if not at:
        return column
    out = column.to_pylist()
    for part in texts(column.take(pa.array(at))):
        words = part.words(kind)
        for row in range(len(part)):
            i = at[part.first + row]
            out[i] = text_without(part, words, row, unpacked(spans[i]))
    return pa.array(out, column.type)


def cut_spans(docs: DataFrame, spans: str, text: str = "text") -> DataFrame:
    """``docs`` without the column ``spans`` and without the words it names.

    Adds ``n_words``, the words of the text as given, and ``n_removed``, those
    removed. Texts without intervals, and null texts, stay as they are.
    """
    counts = ["n_words", "n_removed"]
    kept = [c for c in docs.columns if c != spans and c not in counts]
    names = [*kept, *counts]
    schema = docs.select(*[f"`{c}`" for c in kept], *[F.lit(0).cast("long").alias(c) for c in counts]).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts(batch.column(text)):
                rows = batch.slice(part.first, len(part))
                found = rows.column(spans).to_pylist()
                column = cut_texts(rows.column(text), found)
                removed = [int(np.diff(unpacked(x)).sum()) for x in found]
                columns = [column if c == text else rows.column(c) for c in kept]
                columns += [pa.array(part.words().counts, pa.int64()), pa.array(removed, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(*[f"`{c}`" for c in kept], f"`{spans}`").mapInArrow(cut, schema)
