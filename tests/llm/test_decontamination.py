import hashlib
import random
import re

from casecost.llm.decontamination import benchmark_hits, contaminated_documents, remove_benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def brute_force(texts, items, width):
    """Per text: words, words in an item's window, and those items' names."""
    owners = {}
    for name, text in items:
        w = words(text)
        for i in range(max(1, len(w) - width + 1)) if w else ():
            owners.setdefault(tuple(w[i : i + width]), set()).add(name)
    sizes = {len(k) for k in owners}
    out = []
    for text in texts:
        w, hit, names = words(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if (found := owners.get(tuple(w[i : i + n]))) is not None:
                    hit |= set(range(i, i + n))
                    names |= found
        out.append((len(w), len(hit), sorted(x for x in names if x is not None)))
    return out


def invented(seed):
    """Items and texts made up for the test, from few words so that they overlap a lot."""
    rng = random.Random(seed)
    say = lambda n: [rng.choice(["a", "b", "É", "c1", "D"]) for _ in range(n)]
    items = [(rng.randrange(12), " ".join(say(rng.randrange(14)))) for _ in range(14)] + [(None, "b b b b b b"), (3, None), (4, "...")]
    texts = [None, "", "!!"]
    for _ in range(60):
        w = say(rng.randrange(25))
        if rng.random() < 0.5:
            w += ["zz", *(rng.choice(items)[1] or "").split(), "zz"]
        texts.append("".join(x + rng.choice([" ", ", ", "\n", "-"]) for x in w))
    return items, texts


def test_matches_brute_force_in_one_block_and_in_many(spark):
    for seed in range(3):
        items, texts = invented(seed)
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
        table = spark.createDataFrame(items, "item_id long, text string").coalesce(1)
        expected = brute_force(texts, [(None if i is None else str(i), t) for i, t in items], 5)
        for block_words in (1000, 20):
            rows = benchmark_hits(docs, table, window=5, block_words=block_words).collect()
            assert len(rows) == len(texts)
            for r in rows:
                assert (r.n_words, r.n_hit, r.item_ids) == expected[r.doc_id], texts[r.doc_id]


def test_removal_keeps_other_words_and_all_columns(spark):
    docs = spark.createDataFrame(
        [(1, "Keep this. One two three four! And that, too.", "x"), (2, "one two three four", "y"), (3, None, "z"), (4, "", None)],
        "doc_id long, text string, n_words string",
    )
    items = spark.createDataFrame([(7, "one TWO three, four")], "item_id long, text string")
    got = remove_benchmark_passages(docs, items, window=3)
    assert got.columns == docs.columns
    assert {tuple(r) for r in got.collect()} == {(1, "Keep this. And that, too.", "x"), (3, None, "z"), (4, "", None)}


def test_removal_keeps_common_words_that_stand_alone(spark):
    """Questions and answers made up for the test."""
    texts = {
        "We flew to Paris and then, in May, to Rome.": "We flew to Paris and then, in May, to Rome.",
        "So I asked: what is the capital of France? Answer: Paris. Nobody in the whole room had known it before, not even he who had been to Paris.":
            "So I asked: Answer: Nobody in the whole room had known it before, not even he who had been to Paris.",
        "Paris": None,
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "Paris"), (2, "what is the capital of France"), (3, "Rome")], "item_id long, text string")
    got = {r.doc_id: r.text for r in remove_benchmark_passages(docs, items).collect()}
    assert [got.get(i) for i in range(len(texts))] == list(texts.values())
    assert {r.doc_id: r.n_hit for r in benchmark_hits(docs, items).collect()} == {0: 2, 1: 8, 2: 1}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_hits(docs, items).first().n_hit == 0
    assert benchmark_hits(docs.limit(0), items).count() == 0


def test_whole_documents_table(spark, data_dir):
    source = str(data_dir / "sf0.001")
    docs, items = (spark.read.parquet(f"{source}/{t}.parquet").collect() for t in ("documents", "benchmark"))
    found = brute_force([d.text for d in docs], [(str(i.item_id), i.text) for i in items], 10)
    assert any(h for _, h, _ in found)
    assert {tuple(r) for r in contaminated_documents(spark, source).collect()} == {
        (d.doc_id, n, h, len(ids), hashlib.sha256(",".join(ids).encode()).hexdigest(), h > 0)
        for d, (n, h, ids) in zip(docs, found, strict=True)
    }
