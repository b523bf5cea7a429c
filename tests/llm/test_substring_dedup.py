import hashlib
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from casecost.llm.substring_dedup import deduplicated_passages, remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(texts, width):
    """Per text: number of words and the words kept."""
    words = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i : i + width]) for w in words for i in range(len(w) - width + 1))
    out = []
    for w in words:
        gone = {i + k for i in range(len(w) - width + 1) if seen[tuple(w[i : i + width])] > 1 for k in range(width)}
        out.append((len(w), [x for i, x in enumerate(w) if i not in gone]))
    return out


def invented_texts():
    """Texts made up for the test: shared passages, copies, loops, nulls and odd spacing."""
    rng = random.Random(5)
    word = lambda: rng.choice(["a", "b", "cé", "D", "e.", "ff", " g", "h"]) + str(rng.randrange(40))
    shared = [[word() for _ in range(n)] for n in (4, 5, 6, 12)]
    texts = [None, "", "  \n ", "one", "x " * 30, "x x x x x"]
    for _ in range(80):
        parts = [word() for _ in range(rng.randrange(30))]
        for passage in rng.sample(shared, rng.randrange(3)):
            at = rng.randrange(len(parts) + 1)
            parts[at:at] = passage
        texts.append("".join(p + rng.choice([" ", "\n", "  ", "\t"]) for p in parts))
    return texts + texts[10:14]


def test_matches_brute_force(spark):
    texts = invented_texts()
    rows = [(i % 83, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string").repartition(5)
    got = Counter()
    for r in remove_repeated_passages(docs, width=5).collect():
        assert (r.text is None) <= (r.n_words == 0)
        kept = WORD.findall(r.text or "")
        assert r.n_words - r.n_removed == len(kept)
        got[r.doc_id, r.n_words, " ".join(kept)] += 1
    assert got == Counter((i % 83, n, " ".join(k)) for i, (n, k) in enumerate(brute_force(texts, 5)))


def test_one_batch_in_many_pieces(spark):
    """Texts made up for the test, over two megabytes together."""
    texts = [" ".join(f"w{i}-{k}" for k in range(60_000)) for i in range(6)] + ["p " + " ".join(f"w3-{k}" for k in range(100, 200))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    assert {r.doc_id: r.n_removed for r in remove_repeated_passages(docs).collect() if r.n_removed} == {3: 100, 6: 100}


def test_untouched_texts_keep_their_spacing(spark):
    docs = spark.createDataFrame([(1, " a  b\n c ")], "doc_id long, text string")
    assert remove_repeated_passages(docs, width=2).first().text == " a  b\n c "


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_whole_documents_table(spark, data_dir):
    source = str(data_dir / "sf0.001")
    rows = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "text").collect()
    expected = {
        (r.doc_id, n, n - len(k), hashlib.sha256(" ".join(k).encode()).hexdigest())
        for r, (n, k) in zip(rows, brute_force([r.text for r in rows], 35), strict=True)
    }
    got = deduplicated_passages(spark, source)
    assert got.filter(F.col("n_removed") > 0).count() > 0
    assert {tuple(r) for r in got.collect()} == expected
