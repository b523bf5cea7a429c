"""Token sequences of fixed length, packed from examples with little padding.

Packing is vector bin packing: each sequence has room for so many tokens, so
many segments and so many loss-bearing tokens. The example whose demands align
best with the room left (the largest dot product) goes in next; what fits
nowhere whole is cut. Every task packs the rows it reads, so nothing is
shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from casecost.llm.words import SPACED, Texts, Words, prefix_sums, texts

SEQUENCE_TOKENS = 4096
MAX_SEGMENTS = 256
#: Examples a task has at hand to choose from.
CHOICE = 512
#: A gap is filled with a piece of an example unless it is shorter than this.
LEAST_PIECE = 8
END_ID = 2
TOKENIZER_FILE = "word_bpe_49k.json"


class WordTokenizer:
    """Token ids of texts, each distinct word tokenized once.

    For tokenizers that drop white space and never join two words, so that the
    ids of a text are those of its words in a row.
    """

    def __init__(self, path: str, most_words: int = 1_500_000):
        self._tokenizer = Tokenizer.from_file(path)
        self._most = most_words
        self._forget()

    def _forget(self) -> None:
        self._keys, self._start, self._size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _unknown(self, keys: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self._keys, keys)
        out = at == len(self._keys)
        out[~out] = self._keys[at[~out]] != keys[~out]
        return out

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        encoded = self._tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        sizes = np.bincount(np.array(encoded.word_ids, dtype=np.int64), minlength=len(words))
        at = np.searchsorted(self._keys, keys)
        self._start = np.insert(self._start, at, len(self._ids) + prefix_sums(sizes)[:-1])
        self._size = np.insert(self._size, at, sizes)
        self._keys = np.insert(self._keys, at, keys)
        self._ids = np.concatenate([self._ids, np.array(encoded.ids, dtype=np.uint32)])

    def _split(self, part: Texts) -> Words:
        """What is tokenized on its own."""
        return part.words(SPACED)

    def encode(self, part: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids begin."""
        words = self._split(part)
        keys, first, which = np.unique(words.keys, return_index=True, return_inverse=True)
        new = self._unknown(keys)
        if len(self._keys) + new.sum() > self._most:
            self._forget()
            new[:] = True
        if new.any():
            data, at = part.data.tobytes(), first[new]
            spoken = [data[a:b].decode() for a, b in zip(words.start[at].tolist(), words.end[at].tolist(), strict=True)]
            self._learn(keys[new], spoken)
        at = np.searchsorted(self._keys, keys)[which]
        sizes = self._size[at]
        ends = prefix_sums(sizes)
        ids = self._ids[np.repeat(self._start[at] - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, ends[words.bounds]


@dataclass
class Limits:
    """What one sequence may hold."""

    tokens: int = SEQUENCE_TOKENS
    segments: int = MAX_SEGMENTS
    loss_tokens: int = SEQUENCE_TOKENS


@dataclass
class Example:
    """Token ids, of which those from ``loss_from`` on bear loss."""

    name: object
    ids: np.ndarray
    loss_from: int = 0
    done: int = 0

    def loss(self, length: int) -> int:
        """Loss-bearing ones among the next ``length`` tokens."""
        return max(0, self.done + length - max(self.done, self.loss_from))


@dataclass
class Piece:
    example: Example
    start: int
    length: int
    sequence: int
    offset: int


@dataclass
class Packer:
    """Fills one sequence after the other from a changing choice of examples."""

    examples: Iterator[Example]
    limits: Limits = field(default_factory=Limits)
    choice: int = CHOICE

    def __post_init__(self) -> None:
        self._slots: list[Example | None] = [None] * self.choice
        self._demand = np.zeros((self.choice, 3))
        self._again: list[Example] = []
        for slot in range(self.choice):
            self._refill(slot)

    def _measure(self, slot: int) -> None:
        example = self._slots[slot]
        left = len(example.ids) - example.done if example else 0
        self._demand[slot] = (left, 1, example.loss(left)) if example else np.inf

    def _refill(self, slot: int) -> None:
        self._slots[slot] = self._again.pop() if self._again else next(self.examples, None)
        self._measure(slot)

    def _take(self, slot: int, length: int, sequence: int, offset: int) -> Piece:
        example = self._slots[slot]
        piece = Piece(example, example.done, length, sequence, offset)
        example.done += length
        if example.done == len(example.ids):
            self._refill(slot)
        else:
            self._measure(slot)
        return piece

    def sequences(self) -> Iterator[list[Piece]]:
        """Pieces by sequence, each example's in order. The last tokens, too few for a full
        sequence, go into sequences as long as powers of two; so do the examples of a
        sequence that reaches its other limits first."""
        number = 0
        while (left := self._demand[np.isfinite(self._demand[:, 0]), 0]).size:
            tokens = self.limits.tokens
            if left.sum() < tokens:
                tokens = 1 << (int(left.sum()).bit_length() - 1)
            yield self._fill(number, tokens)
            number += 1

    def _fill(self, number: int, tokens: int) -> list[Piece]:
        most = np.array([tokens, self.limits.segments, self.limits.loss_tokens], dtype=float)
        room, pieces = most.copy(), []
        while room[0] >= 1 and room[1] >= 1:
            fits = (self._demand <= room).all(axis=1)
            offset = tokens - int(room[0])
            if fits.any():
                slot = int(np.argmax(np.where(fits, self._demand @ np.where(np.isfinite(most), room / most**2, 0), -1)))
                length = int(self._demand[slot, 0])
            else:
                slot, length = self._largest_piece(room)
                if length < (LEAST_PIECE if pieces and tokens == self.limits.tokens else 1):
                    break
            loss = self._slots[slot].loss(length)
            pieces.append(self._take(slot, length, number, offset))
            room -= (length, 1, loss)
        if room[0] >= (LEAST_PIECE if tokens == self.limits.tokens else 1):
            self._shorten(pieces, tokens - int(room[0]))
        return pieces

    def _shorten(self, pieces: list[Piece], filled: int) -> None:
        """End a sequence that other limits ended early at a power of two; what is beyond goes into later ones."""
        beyond = filled - (1 << (filled.bit_length() - 1))
        while beyond:
            last = pieces[-1]
            taken = min(beyond, last.length)
            last.length -= taken
            last.example.done -= taken
            beyond -= taken
            if not last.length:
                pieces.pop()
            slot = next((i for i, e in enumerate(self._slots) if e is last.example), None)
            if slot is not None:
                self._measure(slot)
            elif not any(e is last.example for e in self._again):
                self._again.append(last.example)
        for slot in range(self.choice):
            if self._slots[slot] is None and self._again:
                self._refill(slot)

    def _largest_piece(self, room: np.ndarray) -> tuple[int, int]:
        """The example to cut, and how much of it still fits."""
        slot = int(np.argmax(np.where(np.isfinite(self._demand[:, 0]), self._demand[:, 0], -1)))
        example = self._slots[slot]
        if example is None:
            return slot, 0
        free = max(0, example.loss_from - example.done)
        return slot, int(min(room[0], self._demand[slot, 0], free + room[2]))


PIECES = "start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"


def pack(
    docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", loss_from: str | None = None,
    limits: Limits | None = None, end_id: int = END_ID,
) -> DataFrame:
    """Pieces of all tokenized texts, placed in sequences.

    A text's ids are those of ``tokenizer`` (a file, for :class:`WordTokenizer`)
    and then ``end_id``, which is all that a null or empty text has. ``loss_from``
    names a column with the number of leading tokens that bear no loss. Each id
    lies in exactly one piece: ``doc_id``, ``start`` (ids before it), ``length``,
    ``token_ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (all ids of the
    text), ``sequence_id``, and ``offset`` there, gapless from 0. Sequences hold
    ``limits.tokens`` ids at most; a task's last ones are as long as powers of two.
    """
    limits = limits or Limits()
    if min(limits.tokens, limits.segments, limits.loss_tokens) < 1:
        raise ValueError("a sequence must have room for at least one token")
    loss = F.greatest(F.lit(0), F.coalesce(F.col(f"`{loss_from}`"), F.lit(0))) if loss_from else F.lit(0)
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"), loss.cast("long").alias("loss_from"))

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[Example]:
        words = _tokenizer(tokenizer)
        for batch in batches:
            names, starts = batch.column("doc_id").to_pylist(), batch.column("loss_from").to_pylist()
            for part in texts(batch.column("text"), 1 << 19):
                ids, bounds = words.encode(part)
                for i in range(len(part)):
                    row = part.first + i
                    yield Example(names[row], np.append(ids[bounds[i] : bounds[i + 1]], np.uint32(end_id)), starts[row])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base, out = TaskContext.get().partitionId() << 33, []
        for pieces in Packer(examples(batches), limits).sequences():
            out += pieces
            if len(out) >= 1000:
                yield _rows(out, base, schema)
                out = []
        if out:
            yield _rows(out, base, schema)

    kind = rows.select("doc_id")
    names = f"doc_id {kind.schema[0].dataType.simpleString()}, {PIECES}"
    schema = ["doc_id", *(x.split()[0] for x in PIECES.split(", "))]
    return rows.mapInArrow(packed, names)


def _rows(pieces: list[Piece], base: int, names: list[str]) -> pa.RecordBatch:
    columns = zip(
        *(
            (p.example.name, p.start, p.length, p.example.ids[p.start : p.start + p.length].astype("<u4").tobytes(), len(p.example.ids), base + p.sequence, p.offset)
            for p in pieces
        ),
        strict=True,
    )
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


_tokenizers: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each Python worker: the words it knows serve later tasks too."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def packed_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document, with a checksum of its token ids."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    pieces = pack(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
