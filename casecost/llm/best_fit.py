"""Few token sequences for many whole texts: best-fit packing planned on lengths.

How texts are packed depends on their lengths only. So each task counts its pieces
by length, and best-fit decreasing runs over these counts, of which there are
no more than a sequence has tokens. The plan says which sequences take which pieces
of a length by their rank; the pieces then find their places by joining on it.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casecost.llm.packing import WordTokenizer
from casecost.llm.words import Texts, Words, texts
from casecost.sources.workspace import computed_once

SEQUENCE_TOKENS = 2048
END_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"

#: Visible ASCII characters: letters, digits, signs. Others are 0.
_KINDS = np.array([(1 if chr(b).isalpha() else 2 if chr(b).isdigit() else 3) if 0x20 < b < 0x7F else 0 for b in range(256)])


class SpacedTokenizer(WordTokenizer):
    """For byte-level tokenizers that split texts by the usual pattern, where a word takes one blank before it.

    They always split before a blank that a visible character follows, and between
    letters, digits and signs, but for an apostrophe and what follows it. Anything
    beyond ASCII is left together with what is beside it.
    """

    def _split(self, part: Texts) -> Words:
        data, kind = part.data, _KINDS[part.data]
        first = np.zeros(len(data), dtype=bool)
        first[part.bounds[:-1][np.diff(part.bounds) > 0]] = True
        first[:-1] |= (data[:-1] == 0x20) & (kind[1:] > 0)
        first[1:] |= (kind[:-1] != kind[1:]) & (kind[:-1] > 0) & (kind[1:] > 0) & (data[:-1] != ord("'"))
        start = np.flatnonzero(first)
        end = np.append(start[1:], len(data))[: len(start)]
        return Words(start, end, np.searchsorted(start, part.bounds), part.span_keys(start, end))


@cache
def _tokenizer(path: str) -> SpacedTokenizer:
    """One tokenizer for each Python worker: the words it knows serve later tasks too."""
    return SpacedTokenizer(path)


class Places(NamedTuple):
    """Where pieces of one length go, by rank: from ``first_rank`` on, ``each`` into every
    sequence from ``sequence_id`` on, the first at ``place`` there."""

    length: int
    first_rank: int
    pieces: int
    sequence_id: int
    each: int
    place: int


def best_fit(counts: dict[int, int], tokens: int = SEQUENCE_TOKENS) -> list[Places]:
    """Best-fit decreasing for ``counts`` pieces of each length: every piece goes where it leaves the least room.

    Sequences that are filled alike stay together as one entry (room left, first id,
    how many), so that the work depends on the lengths and not on the pieces.
    """
    plan: list[Places] = []
    open_: list[tuple[int, int, int]] = []
    used = 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(open_, (length,))
            if at < len(open_):
                room, sequence, alike = open_.pop(at)
            else:
                room, sequence, alike = tokens, used, -(-left // (tokens // length))
                used += alike
            each = min(room // length, left)
            full = min(alike, left // each)
            plan.append(Places(length, rank, full * each, sequence, each, tokens - room))
            if room > each * length:
                insort(open_, (room - each * length, sequence, full))
            if alike > full:
                insort(open_, (room, sequence + full, alike - full))
            rank, left = rank + full * each, left - full * each
    return plan


def _narrow(ids: np.ndarray) -> bytes:
    """Token ids in two bytes each where all of them fit, else in four."""
    return ids.astype("<u2" if ids.max() < 1 << 16 else "<u4").tobytes()


def _widened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows with ``token_ids`` from :func:`_narrow` in four bytes each."""
    for batch in batches:
        at = batch.schema.get_field_index("token_ids")
        pieces = zip(batch.column("length").to_pylist(), batch.column(at).to_pylist(), strict=True)
        ids = [np.frombuffer(own, "<u2").astype("<u4").tobytes() if len(own) == 2 * length else own for length, own in pieces]
        yield batch.set_column(at, "token_ids", pa.array(ids, pa.binary()))


_PIECES = "piece int, start long, length int, token_ids binary, task int, rank long"


def _pieces(docs: DataFrame, tokenizer: str, doc_id: str, text: str, tokens: int, end_id: int) -> DataFrame:
    """Each text's pieces, with their task and their rank among its pieces of the same length.

    They are stored and shuffled, so their ids take as few bytes as :func:`_narrow` needs.
    """
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    names = ["doc_id", *(x.split()[0] for x in _PIECES.split(", "))]
    kinds = [pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.int64()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, task, seen = _tokenizer(tokenizer), TaskContext.get().partitionId(), np.zeros(tokens + 1, dtype=np.int64)
        for batch in batches:
            for part in texts(batch.column("text")):
                ids, bounds = known.encode(part)
                owners, out = [], []
                for row in range(len(part)):
                    own = np.append(ids[bounds[row] : bounds[row + 1]], end_id)
                    start, length = 0, len(own) % tokens or tokens
                    for piece in range(-(-len(own) // tokens)):
                        owners.append(part.first + row)
                        out.append((piece, start, length, _narrow(own[start : start + length]), task, seen[length]))
                        seen[length] += 1
                        start, length = start + length, tokens
                columns = [pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(owners)), *columns], names)

    return rows.mapInArrow(cut, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {_PIECES}")


def pack_whole(
    docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """All texts, tokenized, in few sequences of at most ``tokens`` ids.

    A text's ids are those of ``tokenizer`` (a file, for :class:`SpacedTokenizer`) and
    then ``end_id``, which is all that a null or empty text has; control strings within
    a text are ordinary text. Only texts longer than a sequence are cut:
    into pieces of ``tokens``, the first of which may be shorter. Returns ``doc_id``,
    ``piece`` (from 0), ``start`` (the text's ids before it), ``length``, ``token_ids``
    (little-endian unsigned 32-bit), ``sequence_id`` and ``offset`` there, gapless from 0.
    Repeated rows are packed like any others. No more than one row for each length and task is shuffled.
    """
    pieces = computed_once(_pieces(docs, tokenizer, doc_id, text, tokens, end_id))
    counts = computed_once(pieces.groupBy("length", "task").agg(F.count("*").alias("n")))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    plan = best_fit({r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, tokens)
    places = docs.sparkSession.createDataFrame(plan, "length int, first_rank long, pieces long, sequence_id long, each long, place long")

    # A plan has a few entries for each length, whatever the number of texts.
    within = (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("first_rank") + F.col("pieces"))
    ranked = pieces.join(before, ["length", "task"]).withColumn("rank", F.col("rank") + F.col("before"))
    placed = ranked.join(F.broadcast(places.withColumnRenamed("length", "of")), (F.col("length") == F.col("of")) & within)
    nth = F.col("rank") - F.col("first_rank")
    placed = placed.select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "token_ids",
        (F.col("sequence_id") + F.floor(nth / F.col("each"))).alias("sequence_id"), (F.col("place") + nth % F.col("each") * F.col("length")).alias("offset"),
    )
    return placed.mapInArrow(_widened, placed.schema)


def packed_whole_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document, with a checksum of its token ids."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    pieces = pack_whole(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "sequence_id", "offset")
