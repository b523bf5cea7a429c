"""Language-model scores from n-gram tries that are as large as the corpus.

Every token goes, with the two before it, to the shard that owns its word. The
shard builds a trie from the training tokens among them, read from an n-gram's last
word backwards, and scores all. No shard needs another one's counts: the
probability of w after u v is

    (T * c(u v w) + B * c(v w) + U * p(w)) / (T * c(u v) + B * c(v) + U)

whose numerator counts what ends in w and whose denominator what ends in v. p(w)
is the smoothed share of w among all tokens. The sum over w is 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecost.llm.elias_fano import EliasFano, mapped, successor
from casecost.llm.language_id import held_out
from casecost.llm.words import SPACED, mix, prefix_sums, texts

#: The weights T, B and U of counts of three, two and one words.
TRIGRAM, BIGRAM, UNIGRAM = 8.0, 1.0, 30.0
#: Tokens, about, that travel in one block to each shard; a block has fewer than 2**15 texts.
BLOCK_TOKENS, BLOCK_TEXTS = 1_000_000, 2**15 - 1
#: Tokens, about, that one shard scores; there are as many shards as that takes.
SHARD_TOKENS = 2_000_000
#: Steps per unit in which log10 probabilities are kept.
STEPS = 2048

#: Keys of what stands before each text's first word, and after its last.
_BEGIN, _END = mix(np.array([11, 12], dtype=np.uint64))


@dataclass
class Tokens:
    """Tokens of some texts: keys, whose text each is of, and which of these are for training."""

    keys: np.ndarray
    owner: np.ndarray
    training: np.ndarray


def token_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Tokens, list[pa.RecordBatch]]]:
    """Each text's begin mark, words and end mark, with the rows they come from."""
    keys, sizes, rows, flags = [], [], [], []

    def block() -> tuple[Tokens, list[pa.RecordBatch]]:
        training = np.concatenate(flags)
        out = Tokens(np.concatenate(keys), np.repeat(np.arange(len(training)), np.concatenate(sizes)), training)
        done = list(rows)
        for x in (keys, sizes, rows, flags):
            x.clear()
        return out, done

    for batch in batches:
        for part in texts(batch.column("text")):
            words = part.words(SPACED, lower=True)
            for first in range(0, len(part), BLOCK_TEXTS):
                bounds = words.bounds[first : first + BLOCK_TEXTS + 1]
                n = len(bounds) - 1
                if rows and (sum(map(len, keys)) > BLOCK_TOKENS or sum(map(len, flags)) + n > BLOCK_TEXTS):
                    yield block()
                at = bounds - bounds[0]
                keys.append(np.insert(words.keys[bounds[0] : bounds[-1]], np.repeat(at, 2)[1:-1], np.tile([_BEGIN, _END], n)))
                sizes.append(np.diff(bounds) + 2)
                rows.append(batch.slice(part.first + first, n))
                flags.append(rows[-1].column("training").to_numpy(zero_copy_only=False))
    if rows:
        yield block()


def _by_shard(ranked: np.ndarray, shards: int) -> Iterator[tuple[int, int, int]]:
    """Where each shard's share of some ascending keys begins and ends."""
    cuts = np.searchsorted(ranked, (np.arange(1, shards, dtype=object) * 2**64 // shards).astype(np.uint64))
    for shard, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(ranked)], strict=True)):
        if b > a:
            yield shard, a, b


@dataclass
class Totals:
    """All tokens, those for training, how many of these are distinct, the training texts, and the count of each
    very frequent token. Begin marks aren't counted."""

    asked: int
    tokens: int
    distinct: int
    texts: int
    frequent: np.ndarray
    counts: np.ndarray


def training_totals(rows: DataFrame, shard_tokens: int) -> Totals:
    """Count all tokens. Training words that would fill a quarter of a shard are called frequent."""
    shards = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, asked = np.zeros(0, np.uint64), np.zeros(0, np.int64), 0
        for tokens, _ in token_blocks(batches):
            asked += np.count_nonzero(tokens.keys != _BEGIN)
            new, often = np.unique(tokens.keys[tokens.training[tokens.owner] & (tokens.keys != _BEGIN)], return_counts=True)
            keys, which = np.unique(np.concatenate([keys, new]), return_inverse=True)
            counts = np.bincount(which, np.concatenate([counts, often]), len(keys)).astype(np.int64)
        out = [(s, 0, keys[a:b].tobytes(), counts[a:b].tobytes()) for s, a, b in _by_shard(keys, shards)]
        shard, *packed = zip((0, asked, b"", b""), *out, strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(shard, pa.int32()), *map(pa.array, packed)], ["shard", "asked", "keys", "counts"])

    def total(table: pa.Table) -> pa.Table:
        keys, counts = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in (("keys", np.uint64), ("counts", np.int64)))
        keys, which = np.unique(keys, return_inverse=True)
        counts = np.bincount(which, counts, len(keys)).astype(np.int64)
        often = counts * 4 > shard_tokens
        sums = {"asked": [sum(table["asked"].to_pylist())], "tokens": [counts.sum()], "distinct": [len(keys)], "texts": [counts[keys == _END].sum()]}
        return pa.table(sums | {"keys": [keys[often].tobytes()], "counts": [counts[often].tobytes()]})

    found = rows.mapInArrow(count, "shard int, asked long, keys binary, counts binary").groupBy("shard")
    found = found.applyInArrow(total, "asked long, tokens long, distinct long, texts long, keys binary, counts binary").collect()
    keys = np.frombuffer(b"".join(r.keys for r in found), np.uint64)
    counts = np.frombuffer(b"".join(r.counts for r in found), np.int64)
    order = np.argsort(keys)
    return Totals(*(sum(r[i] for r in found) for i in range(4)), keys[order], counts[order])


def _count_of(keys: np.ndarray, known: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key is among the ascending ``known`` ones, and its count there."""
    if not len(known):
        return np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=np.int64)
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    found = known[at] == keys
    return found, np.where(found, counts[at], 0)


class NgramTrie:
    """Log probabilities of words after up to two others, in three compact levels.

    Level by level an entry's followers lie together: a monotone pointer says
    where they begin, and a follower is the successor of its value in that range.
    """

    def __init__(self, words: np.ndarray, before: np.ndarray, earlier: np.ndarray, single: np.ndarray, totals: Totals):
        """``words`` numbers each token's word from 0; ``single`` has the count of every word."""
        share = UNIGRAM * (single + 1) / (totals.tokens + totals.distinct + 1)
        pairs, pair, double = np.unique((words.astype(np.uint64) << np.uint64(32)) | before, return_inverse=True, return_counts=True)
        triples, triple = np.unique((pair.astype(np.uint64) << np.uint64(16)) | earlier, return_counts=True)
        of_pair, of_triple = (pairs >> np.uint64(32)).astype(np.int64), (triples >> np.uint64(16)).astype(np.int64)
        self._begin = [
            EliasFano(prefix_sums(np.bincount(parents, minlength=n))) for parents, n in ((of_pair, len(single)), (of_triple, len(pairs)))
        ]
        self._value = [mapped(pairs.astype(np.uint32)), mapped(triples.astype(np.uint16))]
        two = BIGRAM * double + share[of_pair]
        self._after = [self._kept(x) for x in (share, two, TRIGRAM * triple + two[of_triple])]
        self._context = [self._kept(x) for x in (BIGRAM * single + UNIGRAM, TRIGRAM * double + BIGRAM * single[of_pair] + UNIGRAM)]

    @staticmethod
    def _kept(weights: np.ndarray) -> np.ndarray:
        return mapped(np.round((np.log10(weights) + 16) * STEPS).astype(np.uint16))

    def _follow(self, level: int, parents: np.ndarray, values: np.ndarray) -> np.ndarray:
        """The follower of each parent with this value, -1 if there is none."""
        low, high = self._begin[level][parents], self._begin[level][parents + 1]
        at = successor(self._value[level], low, high, values)
        found = at < high
        found[found] = self._value[level][at[found]] == values[found]
        return np.where(found, at, -1)

    def score(self, words: np.ndarray, before: np.ndarray, earlier: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 of the numerators of each token, and of the denominators of what follows it."""
        pair = self._follow(0, words, before)
        after, context = self._after[0][words].astype(np.int64), self._context[0][words].astype(np.int64)
        seen = np.flatnonzero(pair >= 0)
        after[seen], context[seen] = self._after[1][pair[seen]], self._context[1][pair[seen]]
        triple = self._follow(1, pair[seen], earlier[seen])
        after[seen[triple >= 0]] = self._after[2][triple[triple >= 0]]
        return after / STEPS - 16, context / STEPS - 16


_NAMES = ["shard", "piece", "block", "rows"]


def _blocks(shards: int, frequent):
    """Every token but the begin marks with its text and the two tokens before it, by shard."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = TaskContext.get().partitionId() << 33
        for tokens, rows in token_blocks(batches):
            piece += 1
            keys = tokens.keys
            before, earlier = np.roll(keys, 1), np.roll(keys, 2)
            first = np.flatnonzero(keys == _BEGIN)
            before[first], earlier[first], earlier[first + 1] = _BEGIN, _BEGIN, _BEGIN
            # A frequent word is dealt out by the word before it too.
            often, _ = _count_of(keys, frequent.value, frequent.value)
            place = np.where(often, mix(keys ^ before), keys)
            sent = np.flatnonzero(keys != _BEGIN)
            order = sent[np.argsort(place[sent])]
            owner = (tokens.owner | tokens.training[tokens.owner].astype(np.int64) << 15).astype(np.uint16)
            out = [(piece % shards, piece, None, _table_bytes(rows, np.bincount(tokens.owner, minlength=len(tokens.training)) - 1))]
            for shard, a, b in _by_shard(place[order], shards):
                at = order[a:b]
                words, which = np.unique(keys[at], return_inverse=True)
                at = at[np.argsort(which, kind="stable")]
                packed = [
                    np.array([len(words), len(at)], np.int64), words, np.bincount(which).astype(np.uint32),
                    (before[at] >> np.uint64(32)).astype(np.uint32), (earlier[at] >> np.uint64(48)).astype(np.uint16), owner[at],
                ]
                out.append((shard, piece, zstandard.compress(b"".join(x.tobytes() for x in packed), 1), None))
            shard, number, block, directory = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(shard, pa.int32()), pa.array(number, pa.int64()), pa.array(block, pa.binary()), pa.array(directory, pa.binary())], _NAMES
            )

    return blocks


def _table_bytes(rows: list[pa.RecordBatch], n_tokens: np.ndarray) -> bytes:
    table = pa.Table.from_batches(rows).drop_columns(["text", "training"]).append_column("n_tokens", pa.array(n_tokens, pa.int64()))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _read_block(data: bytes) -> list[np.ndarray]:
    data, at, out = zstandard.decompress(data), 16, []
    words, n = np.frombuffer(data, np.int64, 2)
    for kind, size in ((np.uint64, words), (np.uint32, words), (np.uint32, n), (np.uint16, n), (np.uint16, n)):
        out.append(np.frombuffer(data, kind, size, at))
        at += out[-1].nbytes
    return [np.repeat(out[0], out[1]), *out[2:]]


_SUMS = np.dtype([("text", "<u2"), ("known", "<u4"), ("base", "<f8"), ("score", "<f8")])


def _score_shard(totals):
    def score(table: pa.Table) -> pa.Table:
        known = totals.value
        asked = table.filter(table["block"].is_valid())
        blocks = [_read_block(x) for x in asked["block"].to_pylist()]
        out = []
        if blocks:
            keys, before, earlier, owner = (np.concatenate(x) for x in zip(*blocks, strict=True))
            training = owner >> 15 > 0
            distinct, words = np.unique(keys, return_inverse=True)
            single = np.bincount(words[training], minlength=len(distinct))
            often, count = _count_of(distinct, known.frequent, known.counts)
            single = np.where(often, count, single)
            trie = NgramTrie(words[training], before[training], earlier[training], single, known)
            after, context = trie.score(words, before, earlier)
            score = after - np.where(keys == _END, 0, context)
            base = np.log10(single + 1)[words]
            seen = (single > 0)[words]
            at = 0
            for block in blocks:
                here = slice(at, at + len(block[0]))
                at = here.stop
                texts_, which = np.unique(owner[here] & 0x7FFF, return_inverse=True)
                sums = np.zeros(len(texts_), _SUMS)
                sums["text"] = texts_
                for name, values in (("known", seen), ("base", base), ("score", score)):
                    sums[name] = np.bincount(which, values[here], len(texts_))
                out.append(sums.tobytes())
        sums = pa.table([asked["piece"], pa.array(out, pa.binary()), pa.nulls(len(out), pa.binary())], ["piece", "sums", "rows"])
        directory = table.filter(table["rows"].is_valid())
        return pa.concat_tables([sums, pa.table([directory["piece"], pa.nulls(len(directory), pa.binary()), directory["rows"]], ["piece", "sums", "rows"])])

    return score


def _score_texts(totals):
    """Add up what all shards say about a piece's texts."""

    def scores(table: pa.Table) -> pa.Table:
        known = totals.value
        rows = pa.ipc.open_stream(next(x for x in table["rows"].to_pylist() if x)).read_all()
        sums = np.frombuffer(b"".join(x for x in table["sums"].to_pylist() if x), _SUMS)
        seen, base, score = (np.bincount(sums["text"], sums[c], len(rows)) for c in ("known", "base", "score"))
        # What follows a begin mark has the same denominator in every text.
        score -= np.log10((TRIGRAM + BIGRAM) * known.texts + UNIGRAM)
        base -= rows["n_tokens"].to_numpy() * np.log10(known.tokens + known.distinct + 1)
        new = {"n_known": seen.astype(np.int64), "train_tokens": np.full(len(rows), known.tokens), "base_score": base, "score": score}
        for name, values in new.items():
            rows = rows.append_column(name, pa.array(values))
        return rows

    return scores


def score_texts(docs: DataFrame, training: str, text: str = "text", shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """log10 probabilities of whole texts under a model of those marked ``training``.

    Tokens are runs of anything but ASCII white space, with A-Z lowered, and one
    end mark for each text; a null text reads as empty. Returns all columns of
    ``docs`` but these two, and ``n_tokens``, ``n_known`` (those that training texts
    have), ``train_tokens``, ``base_score`` (by single tokens, each counted once more than
    it occurs) and ``score`` (by up to three). All columns of these names are replaced.
    Words are told apart by 64-bit keys, words before them by 32 and 16 bits.
    """
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    spark = docs.sparkSession
    kept = docs.drop(*added, text, training)
    marked = F.coalesce(F.col(f"`{training}`"), F.lit(False)).alias("training")
    rows = docs.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept.columns)], F.col(f"`{text}`").alias("text"), marked)
    totals = training_totals(rows.select("text", "training"), shard_tokens)
    shards = -(-totals.asked // shard_tokens) or 1
    shared, frequent = (spark.sparkContext.broadcast(x) for x in (totals, totals.frequent))
    blocks = rows.mapInArrow(_blocks(shards, frequent), "shard int, piece long, block binary, rows binary")
    sums = blocks.groupBy("shard").applyInArrow(_score_shard(shared), "piece long, sums binary, rows binary")
    kinds = [f"{f.name} {f.dataType.simpleString()}" for f in rows.drop("text", "training").schema]
    kinds += [f"{c} {'double' if 'score' in c else 'long'}" for c in added]
    return sums.groupBy("piece").applyInArrow(_score_texts(shared), ", ".join(kinds)).toDF(*kept.columns, *added)


def scored_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's log probability, learned from the six sevenths that aren't held out."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text").withColumn("held_out", held_out("doc_id", 7, 2))
    return score_texts(docs.withColumn("training", ~F.col("held_out")), "training")
