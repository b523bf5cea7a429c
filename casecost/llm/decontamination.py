"""Benchmark passages in training texts, found with a suffix automaton.

The automaton holds every word sequence of the test items. A document's words
run through it one by one, which gives the longest item passage that ends at
each word; passages of at least ``window`` words, or whole shorter items, are
hits. Items come to the driver in blocks of bounded size, one automaton each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecost.llm.spans import cut_texts, merged, unpacked
from casecost.llm.words import ALPHANUMERIC, texts

WINDOW_WORDS = 10
MAX_COVERAGE = 0.5
BLOCK_WORDS = 100_000
#: Fewer hit words than this in a row may be chance; they are cut only this near to a longer hit.
SURE_WORDS, NEAR_WORDS = 4, 3

_SPANS = "__hit_spans"


class ItemAutomaton:
    """A generalised suffix automaton over the words of several items."""

    def __init__(self, items: list[tuple[str | None, np.ndarray]], window: int):
        self.window = window
        self.vocabulary = np.unique(np.concatenate([k for _, k in items])) if items else np.zeros(0, np.uint64)
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        #: Items by the state of one of their windows; whole short items by their last state.
        self.owners: dict[int, set[str | None]] = {}
        self.shortest = window
        sequences = [(name, np.searchsorted(self.vocabulary, keys).tolist()) for name, keys in items if len(keys)]
        for _, words in sequences:
            state = 0
            for word in words:
                state = self._extend(state, word)
        short: set[int] = set()
        for name, words in sequences:
            state = 0
            for i, word in enumerate(words):
                state = self.next[state][word]
                if i + 1 >= window:
                    self.owners.setdefault(self._window_state(state), set()).add(name)
            if len(words) < window:
                self.owners.setdefault(state, set()).add(name)
                short.add(state)
                self.shortest = min(self.shortest, len(words))
        #: The nearest state up the suffix links, itself included, that ends a short item.
        self.short = [-1] * len(self.next)
        for state in sorted(range(len(self.next)), key=self.length.__getitem__):
            self.short[state] = state if state in short else self.short[self.link[state]] if state else -1

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(following)
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state after ``word``, made to hold nothing longer than ``state`` plus that word."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        shorter = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = shorter
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = shorter
            state = self.link[state]
        return shorter

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def _window_state(self, state: int) -> int:
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def word_numbers(self, keys: np.ndarray) -> np.ndarray:
        """Each word's number in the vocabulary, -1 for words no item has."""
        if not len(self.vocabulary):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.vocabulary, keys), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == keys, at, -1)

    def hits(self, words: list[int]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Intervals of ``words`` that repeat an item's window, and those items."""
        state = matched = 0
        found, owners = [], set()
        follow, link, length, short, window = self.next, self.link, self.length, self.short, self.window
        for i, word in enumerate(words):
            while state and word not in follow[state]:
                state = link[state]
                matched = length[state]
            if word in follow[state]:
                state = follow[state][word]
                matched += 1
            if matched >= window:
                found.append((i + 1 - matched, i + 1))
                owners |= self.owners[self._window_state(state)]
            ending = short[state]
            while ending > 0:
                if length[ending] <= matched:
                    found.append((i + 1 - length[ending], i + 1))
                    owners |= self.owners[ending]
                ending = short[link[ending]]
        return found, owners


def item_blocks(items: DataFrame, item_id: str, text: str, most_words: int) -> Iterator[list[tuple[str | None, np.ndarray]]]:
    """Each item's name and word keys, in blocks of about ``most_words`` words."""
    block, size = [], 0
    for row in items.select(F.col(item_id).cast("string"), text).dropDuplicates().toLocalIterator():
        for part in texts(pa.array([row[1]], pa.string())):
            keys = part.words(ALPHANUMERIC, lower=True).keys
            block.append((row[0], keys))
            size += len(keys)
        if size >= most_words:
            yield block
            block, size = [], 0
    if block:
        yield block


def sure_hits(spans: bytes | None, window: int) -> bytes | None:
    """The intervals without those so short that common words would fill them, unless they stand beside a longer one.

    A bare answer such as a name stays wherever it is said, but goes with its question.
    """
    pairs = unpacked(spans)
    long = pairs[np.diff(pairs)[:, 0] >= min(window, SURE_WORDS)]
    if len(long) == len(pairs):
        return spans
    if not len(long):
        return None
    following = np.searchsorted(long[:, 0], pairs[:, 0])
    after = long[np.minimum(following, len(long) - 1), 0] - pairs[:, 1]
    before = pairs[:, 0] - long[np.maximum(following - 1, 0), 1]
    return pairs[(after <= NEAR_WORDS) & (following < len(long)) | (before <= NEAR_WORDS) & (following > 0)].tobytes()


def _with_hits(docs: DataFrame, automaton, text: str, cut_hits: bool) -> DataFrame:
    """Add one automaton's hits to those in the columns of intervals and items; then cut the sure ones if told to."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = automaton.value
        for batch in batches:
            spans, items = batch.column(_SPANS).to_pylist(), batch.column("item_ids").to_pylist()
            counts = []
            for part in texts(batch.column(text)):
                words = part.words(ALPHANUMERIC, lower=True)
                counts.append(words.counts)
                numbers = known.word_numbers(words.keys)
                # Only unbroken runs of item words can hold a hit.
                inside = numbers >= 0
                cut = np.zeros(len(numbers) + 1, dtype=bool)
                cut[words.bounds] = True
                cut[1:] |= ~inside
                cut[:-1] |= ~inside
                edges = np.flatnonzero(cut)
                long = np.flatnonzero(np.diff(edges) >= known.shortest)
                hit: dict[int, tuple[list, set]] = {}
                for a, b in zip(edges[long].tolist(), edges[long + 1].tolist(), strict=True):
                    if numbers[a] < 0:
                        continue
                    found, owners = known.hits(numbers[a:b].tolist())
                    if found:
                        row = int(np.searchsorted(words.bounds, a, "right")) - 1
                        where, whose = hit.setdefault(row, ([], set()))
                        base = a - words.bounds[row]
                        where += [(base + x, base + y) for x, y in found]
                        whose |= owners
                for row, (where, whose) in hit.items():
                    row += part.first
                    pairs = np.concatenate([unpacked(spans[row]), np.array(where, dtype=np.int64)])
                    spans[row] = merged(pairs[:, 0], pairs[:, 1]).tobytes()
                    items[row] = sorted({*(items[row] or ()), *(x for x in whose if x is not None)})
            columns = {c: batch.column(c) for c in batch.schema.names} | {
                _SPANS: pa.array(spans, pa.binary()),
                "item_ids": pa.array(items, pa.list_(pa.string())),
                "n_words": pa.array(np.concatenate(counts) if counts else [], pa.int64()),
                "n_hit": pa.array([int(np.diff(unpacked(s)).sum()) if s else 0 for s in spans], pa.int64()),
            }
            if cut_hits:
                columns[text] = cut_texts(batch.column(text), [sure_hits(s, known.window) for s in spans], ALPHANUMERIC)
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return docs.mapInArrow(match, docs.schema)


def benchmark_hits(
    docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, text: str = "text",
    item_id: str = "item_id", item_text: str = "text", block_words: int = BLOCK_WORDS, cut: bool = False,
) -> DataFrame:
    """``docs`` with what each text shares with the benchmark ``items``.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z
    lowered. A word is hit if it lies in ``window`` consecutive words of an item,
    or in a whole item that is shorter. Adds ``n_words``, ``n_hit``, ``item_ids``
    (distinct, sorted as text; an item without an id still hits but is not
    listed) and the hit intervals. Null and empty texts and items hit nothing.
    With ``cut``, texts lose their hit words, but for very short hits that stand alone.
    """
    spark, none = docs.sparkSession, F.lit(0).cast("long")
    out = docs.withColumns(
        {"n_words": none, "n_hit": none, "item_ids": F.array().cast("array<string>"), _SPANS: F.lit(None).cast("binary")}
    )
    blocks = item_blocks(items, item_id, item_text, block_words)
    block = next(blocks, [])
    while block is not None:
        following = next(blocks, None)
        out = _with_hits(out, spark.sparkContext.broadcast(ItemAutomaton(block, window)), text, cut and following is None)
        block = following
    return out


def remove_benchmark_passages(
    docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, max_coverage: float = MAX_COVERAGE, text: str = "text"
) -> DataFrame:
    """Cut benchmark passages from the texts and drop documents made of them.

    A document goes if more than ``max_coverage`` of its words are hit. All
    others stay, without the hit words, in the columns they came with. One to three
    hit words that stand alone aren't cut, as any text may have them.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text])
    packed = docs.select(row.alias("row"), F.col(f"`{text}`").alias("text"))
    cut = benchmark_hits(packed, items, window, cut=True).filter(F.col("n_hit") <= max_coverage * F.col("n_words"))
    return cut.select(*[F.col("text").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's words, those in benchmark passages, and the items they come from."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    found = benchmark_hits(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
