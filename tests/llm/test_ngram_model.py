import math
import re
import zlib
from collections import Counter

import numpy as np

from casecost.llm.elias_fano import EliasFano, successor
from casecost.llm.ngram_model import _BEGIN, _blocks, _read_block, BIGRAM, TRIGRAM, UNIGRAM, score_texts, scored_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(docs):
    """(tokens, known tokens, training tokens, base score, score) of each (text, training)."""
    rows = [["<", "<", *(WORD.findall((t or "").translate(LOWER))), ">"] for t, _ in docs]
    counts = [Counter(), Counter(), Counter()]
    for row, (_, training) in zip(rows, docs, strict=True):
        if training:
            for i in range(1, len(row)):
                for n in range(3):
                    counts[n][tuple(row[max(0, i - n) : i + 1]) if n <= i else None] += 1
    one, two, three = counts
    begins = one.pop(("<",), 0)
    total, distinct = sum(one.values()), len(one)
    for row in rows:
        base = score = 0
        for i in range(2, len(row)):
            u, v, w = row[i - 2 : i + 1]
            p = (one[w,] + 1) / (total + distinct + 1)
            base += math.log10(p)
            of_v = begins if v == "<" else one[v,]
            score += math.log10((TRIGRAM * three[u, v, w] + BIGRAM * two[v, w] + UNIGRAM * p) / (TRIGRAM * two[u, v] + BIGRAM * of_v + UNIGRAM))
        yield len(row) - 2, sum(one[w,] > 0 for w in row[2:]), total, base, score


def test_matches_brute_force(spark):
    """Texts made up for the test; one word makes up most of them."""
    texts = [None, "", "a", "A b", "the the the of the THE", "the cat of the the mat", "the the the of the", "x y z x y z x y w"] * 4 + ["new words here"]
    docs = [(t, i % 3 != 1) for i, t in enumerate(texts)]
    table = spark.createDataFrame([(i, *d, "clash") for i, d in enumerate(docs)], "id long, body string, learn boolean, score string").repartition(3)
    got = {r.id: r for r in score_texts(table, "learn", "body", shard_tokens=40).collect()}
    for i, expected in enumerate(brute_force(docs)):
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == expected[:3]
        assert abs(r.base_score - expected[3]) < 1e-6 and abs(r.score - expected[4]) < 0.0006 * r.n_tokens, docs[i]


def test_shards_get_no_begin_marks(spark):
    docs = spark.createDataFrame([("a", True)] * 50 + [("", False)] * 50, "text string, training boolean")
    frequent = spark.sparkContext.broadcast(np.zeros(0, np.uint64))
    blocks = docs.mapInArrow(_blocks(4, frequent), "shard int, piece long, block binary, rows binary").filter("block is not null").collect()
    keys = np.concatenate([_read_block(r.block)[0] for r in blocks])
    assert len(keys) == 150 and _BEGIN not in keys


def test_nothing_to_learn_from_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, training boolean")
    r = score_texts(docs, "training").first()
    assert (r.n_tokens, r.n_known, r.train_tokens, r.base_score) == (3, 0, 0, 0.0)
    assert score_texts(docs.limit(0), "training").count() == 0


def test_compact_sequences():
    rng = np.random.default_rng(1)
    for values in ([], [0], [5, 5, 5], np.sort(rng.integers(0, 10**9, 5000)), np.sort(rng.integers(0, 50, 5000))):
        values = np.array(values, dtype=np.int64)
        assert (EliasFano(values)[np.arange(len(values))] == values).all()
    low = rng.integers(0, 5000, 300)
    high = np.minimum(low + rng.integers(0, 60, 300), 5000)
    wanted = rng.integers(0, 50, 300)
    expected = [a + np.searchsorted(values[a:b], w) for a, b, w in zip(low, high, wanted, strict=True)]
    assert (successor(values, low, high, wanted) == expected).all()


def test_held_out_documents_are_likelier_than_by_single_words(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    rows = scored_documents(spark, source).collect()
    assert len(rows) == spark.read.parquet(f"{source}/documents.parquet").count()
    unseen = [r for r in rows if r.held_out]
    assert all(zlib.crc32(str(r.doc_id).encode()) % 7 == 2 for r in unseen)
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
