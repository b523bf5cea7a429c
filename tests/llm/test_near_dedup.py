import random
import re
from collections import Counter

from casecost.llm import near_dedup
from casecost.llm.components import connected_components
from casecost.llm.near_dedup import near_duplicate_groups, near_duplicates, without_near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text, width=5):
    w = WORD.findall((text or "").translate(LOWER))
    return {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()


def smallest_linked(links, vertices):
    root = {v: v for v in vertices}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {v: find(v) for v in vertices}


def brute_force(docs, percent=75):
    """(id, set size, smallest id reachable, whether that is its own), by comparing all pairs."""
    sets = {i: shingles(t) for i, t in docs}
    owners = {}
    for i, s in sets.items():
        for x in s:
            owners.setdefault(x, []).append(i)
    shared = {}
    for ids in owners.values():
        for k, a in enumerate(ids):
            for b in ids[k + 1 :]:
                shared[a, b] = shared.get((a, b), 0) + 1
    links = [(a, b) for (a, b), n in shared.items() if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n)]
    least = smallest_linked(links, sets)
    return {(i, len(s), least[i], least[i] == i) for i, s in sets.items()}


def invented_documents():
    """Texts made up for the test: copies edited word by word, chains of edits, tiny and odd texts."""
    rng = random.Random(11)
    say = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    texts = [None, "", " \n", "one", "One", "a b c", "A b  c", "a b c d e", "a b c d E f"]
    for size in (30, 80, 200, 900):
        base = say(size)
        for copy in range(25):
            edited = list(base)
            for _ in range(rng.randrange(0, max(2, size // 25))):
                edited[rng.randrange(size)] = say(1)[0]
            texts.append(" ".join(edited).capitalize())
            if copy % 5 == 4:
                base = edited
        texts += [" ".join(say(size)) for _ in range(10)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_groups_match_all_pairs(spark):
    docs = invented_documents()
    got = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string").repartition(4))
    assert got.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert {tuple(r) for r in got.collect()} == brute_force(docs)


def test_large_group_needs_few_comparisons(spark, monkeypatch):
    """Copies made up for the test, from lightly edited to barely alike, all of one text."""
    rng = random.Random(5)
    base = [f"w{rng.randrange(5000)}" for _ in range(150)]
    docs = []
    for i in range(600):
        edited = list(base)
        for _ in range(rng.randrange(12)):
            edited[rng.randrange(150)] = f"x{rng.randrange(5000)}"
        docs.append((i, " ".join(edited)))
    compared = []
    similar = near_dedup._similar
    monkeypatch.setattr(near_dedup, "_similar", lambda pairs, *rest: compared.append(pairs.count()) or similar(pairs, *rest))
    got = near_duplicates(spark.createDataFrame(docs, "doc_id long, text string").repartition(4))
    assert {tuple(r) for r in got.collect()} == brute_force(docs)
    assert sum(compared) < 20 * len(docs)


def buckets(spark, texts):
    """Each text's buckets, by its place."""
    rows = spark.createDataFrame([(i, i, t) for i, t in enumerate(texts)], "id long, text_key long, text string")
    sketches = rows.mapInArrow(near_dedup._sketch(5), f"id long, {near_dedup._SKETCH}")
    found = near_dedup._buckets(sketches).join(sketches.select("id", "set_key"), "set_key").collect()
    return {r.id: {b.bucket for b in r.buckets} for r in found}


def test_near_copies_meet_in_few_buckets(spark):
    """Copies of one text made up for the test: most tables hold each of them, and few buckets stand for all."""
    rng = random.Random(6)
    base = [f"w{i}" for i in range(150)]
    texts = [" ".join(f"x{rng.randrange(5000)}" if rng.random() < 0.03 else w for w in base) for _ in range(300)]
    found = buckets(spark, texts)
    assert len(found) > 250 and max(map(len, found.values())) <= near_dedup.COLLECTION


def test_wide_buckets_of_different_texts_are_divided(spark, monkeypatch):
    """Texts made up for the test: all begin with the same notice, and some have a near copy."""
    rng = random.Random(8)
    texts = [" ".join([*(f"n{i}" for i in range(20)), *(f"w{rng.randrange(9000)}" for _ in range(28))]) for _ in range(1500)]
    texts += [f"{t} more" for t in texts[:40]]

    def comparisons(found):
        return sum(n * n for n in Counter(b for some in found.values() for b in some).values())

    whole = buckets(spark, texts)
    monkeypatch.setattr(near_dedup, "WIDE", 30)
    divided = buckets(spark, texts)
    assert comparisons(divided) < comparisons(whole)
    assert all(divided[i] & divided[1500 + i] for i in range(40))


def test_missing_and_repeated_ids(spark):
    text = "the same seven words in every row"
    rows = [(None, text, 1), (5, text, 2), (5, text, 2), (3, text, 3), (None, "quite another text", 4), (None, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_shingles int")
    got = sorted(map(str, ((r.doc_id, r.component_id, r.kept) for r in near_duplicates(docs).collect())))
    assert got == sorted(map(str, [(None, 3, False), (5, 3, False), (5, 3, False), (3, 3, True), (None, None, True), (None, None, True)]))


def test_one_document_of_each_group_stays(spark):
    """Rows made up for the test, with repeated and missing ids and a column named like one of the operator's."""
    text = "the same seven words in every row"
    rows = [(9, text, 1), (4, text, 2), (4, text, 2), (4, "another text under a used id", 3), (None, text, 4), (None, "no id at all here", 5), (6, None, 6), (7, "", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int")
    got = without_near_duplicates(docs)
    assert got.columns == docs.columns
    assert sorted(r.key for r in got.collect()) == [2, 3, 5, 6, 7]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(3)
    order = rng.sample(range(1000), 1000)
    links = [*zip(order[:60], order[1:60], strict=False), *((order[70], x) for x in order[71:120]), (7, 7)]
    links += [(a, b) for a, b in zip(order[200:230], order[201:230] + order[200:201], strict=True)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    vertices = {v for e in links if e[0] != e[1] for v in e}
    assert {r.vertex: r.component for r in got} == smallest_linked([e for e in links if e[0] != e[1]], vertices)
    assert len(got) == len(vertices)


def test_whole_documents_table(spark, data_dir):
    source = str(data_dir / "sf0.001")
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{source}/documents.parquet").collect()]
    assert {tuple(r) for r in near_duplicate_groups(spark, source).collect()} == brute_force(docs)
