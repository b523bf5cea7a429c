"""Removal of word passages that occur more than once in a corpus.

Every run of ``width`` consecutive words gets a Rabin-Karp hash. Hashes travel
in blocks to the shard that owns their range, where those seen twice or more
are found; overlapping repeated windows then merge into maximal intervals, and
the words inside are cut from their documents.

A passage that a large part of the corpus shares does not load one task: each
piece of text reports a hash once, however often it holds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecost.llm.spans import cut_spans
from casecost.llm.words import texts

WINDOW_WORDS = 35

_ROW, _SPANS = "__row_key", "__spans"


def _packed(positions: np.ndarray) -> bytes:
    """Ascending positions, as compressed gaps."""
    return zstandard.compress(np.diff(positions, prepend=0).astype("<u4").tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(data), "<u4"), dtype=np.int64)


def _window_blocks(width: int, shards: int):
    """Hashes of all windows, one row for each piece of text and shard, and one
    row with the piece's directory: its documents, where their windows begin,
    and the windows already known to repeat within the piece."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = TaskContext.get().partitionId() << 33
        for batch in batches:
            rows = batch.column(0).to_numpy(zero_copy_only=False)
            for part in texts(batch.column(1)):
                begins, _, keys = part.words().windows(width)
                piece += 1
                if not len(keys):
                    continue
                order = np.argsort(keys, kind="stable")
                ranked = keys[order]
                fresh = np.ones(len(keys), dtype=bool)
                fresh[1:] = ranked[1:] != ranked[:-1]
                again = ~fresh
                again[:-1] |= ~fresh[1:]
                known = np.sort(order[again])
                asked, ranked = order[fresh], ranked[fresh]
                held = begins[1:] > begins[:-1]
                directory = np.concatenate([rows[part.first :][: len(part)][held], begins[:-1][held], [begins[-1]]]).astype("<i8")
                out = [(piece % shards, piece, None, _packed(known), directory.tobytes())]
                # The top bits choose the shard, so each shard owns one stretch of the sorted hashes.
                cuts = np.searchsorted(ranked, (np.arange(1, shards, dtype=object) * 2**64 // shards).astype(np.uint64))
                for shard, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(ranked)], strict=True)):
                    if b > a:
                        at = np.argsort(asked[a:b])
                        out.append((shard, piece, ranked[a:b][at].tobytes(), _packed(asked[a:b][at]), None))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out, strict=True), _BLOCK_TYPES, strict=True)], _BLOCK_NAMES
                )

    return blocks


_BLOCKS = "shard int, piece long, keys binary, at binary, directory binary"
_BLOCK_NAMES = ["shard", "piece", "keys", "at", "directory"]
_BLOCK_TYPES = [pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]


def _repeated_in_shard(table: pa.Table) -> pa.Table:
    """For each piece, the windows whose hash another piece reports too."""
    asked = table.filter(table["keys"].is_valid())
    blocks = asked["keys"].to_pylist()
    keys = np.frombuffer(b"".join(blocks), np.uint64)
    ranked = np.sort(keys)
    twice = ranked[1:][ranked[1:] == ranked[:-1]]
    found = np.zeros(len(keys), dtype=bool)
    if len(twice):
        found = twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys
    pieces, hits, start = [], [], 0
    for piece, block, at in zip(asked["piece"].to_pylist(), blocks, asked["at"].to_pylist(), strict=True):
        end = start + len(block) // 8
        if found[start:end].any():
            pieces.append(piece)
            hits.append(_packed(_unpacked(at)[found[start:end]]))
        start = end
    answers = pa.table([pa.array(pieces, pa.int64()), pa.array(hits, pa.binary()), pa.nulls(len(hits), pa.binary())], ["piece", "at", "directory"])
    return pa.concat_tables([answers, table.filter(table["directory"].is_valid()).select(["piece", "at", "directory"])])


def _spans_of_piece(width: int):
    """Merge a piece's repeated windows into maximal word intervals by document."""

    def spans(table: pa.Table) -> pa.Table:
        directory = np.frombuffer(next(x for x in table["directory"].to_pylist() if x), "<i8")
        n = len(directory) // 2
        rows, begins = directory[:n], directory[n:]
        at = np.sort(np.concatenate([_unpacked(x) for x in table["at"].to_pylist()]))
        doc = np.searchsorted(begins, at, "right") - 1
        word = at - begins[doc]
        opens = np.ones(len(at), dtype=bool)
        opens[1:] = (doc[1:] != doc[:-1]) | (word[1:] > word[:-1] + width)
        first = np.flatnonzero(opens)
        last = np.append(first, len(at))[1:] - 1
        bounds = np.stack([word[first], word[last] + width], axis=1).astype("<i8")
        owner, begin = np.unique(doc[first], return_index=True)
        ends = np.append(begin, len(first))[1:]
        return pa.table(
            [
                pa.array(rows[owner], pa.int64()),
                pa.array([bounds[a:b].tobytes() for a, b in zip(begin, ends, strict=True)], pa.binary()),
            ],
            [_ROW, _SPANS],
        )

    return spans


def repeated_spans(rows: DataFrame, width: int = WINDOW_WORDS, shards: int | None = None) -> DataFrame:
    """Maximal repeated word intervals of ``rows`` (a key and a text).

    Returns the key of each document that has some, with its intervals as
    little-endian 64-bit pairs: first word, word after the last. Identical rows
    share one key and so appear more than once.
    """
    shards = shards or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = rows.mapInArrow(_window_blocks(width, shards), _BLOCKS)
    answers = blocks.groupBy("shard").applyInArrow(_repeated_in_shard, "piece long, at binary, directory binary")
    return answers.groupBy("piece").applyInArrow(_spans_of_piece(width), f"{_ROW} long, {_SPANS} binary")


def remove_repeated_passages(docs: DataFrame, width: int = WINDOW_WORDS, text: str = "text", shards: int | None = None) -> DataFrame:
    """Cut each word covered by a ``width``-word window that occurs elsewhere.

    A window repeats if its exact word sequence also starts at any other place,
    in the same document or another; words are runs of anything but ASCII white
    space. All copies go, the first included, judged on the texts as given.
    Returns every row with all its columns, ``text`` without the removed words,
    and the columns ``n_words`` and ``n_removed`` (replaced if present). A null
    text stays null and has no words; texts under ``width`` words never change.
    Windows are told apart by 64-bit hashes: among n windows about n**2 / 2**65
    pairs are expected to match falsely.
    """
    docs = docs.drop("n_words", "n_removed")
    key = F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns if dict(docs.dtypes)[c] in ("bigint", "int", "string")])
    keyed = docs.withColumn(_ROW, key)
    spans = repeated_spans(keyed.select(_ROW, text), width, shards).groupBy(_ROW).agg(F.any_value(_SPANS).alias(_SPANS))
    joined = keyed.join(spans.hint("shuffle_hash"), _ROW, "left").drop(_ROW)
    return cut_spans(joined, _SPANS, text)


def deduplicated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's word count, words removed as repeated, and a digest of
    the words kept, joined by single spaces."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
