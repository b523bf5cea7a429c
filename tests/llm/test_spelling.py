import random
import re
from collections import Counter

from casecost.llm import spelling
from casecost.llm.spelling import count_words, frequent_grams, listed_grams, near_words, spelling_variants


def near(a, b):
    """Whether one inserted, deleted or replaced character makes a and b equal."""
    a, b = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a != b and (a[i:] == b[i + 1 :] or (len(a) == len(b) and a[i + 1 :] == b[i + 1 :]))


def brute_force(counts, ratio=10):
    """(word, form, root, n, near words, form's n) by comparing all words."""
    found = {w: [v for v in counts if near(w, v)] for w in counts}
    forms = {}
    for w, others in found.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= ratio * counts[w]:
            forms[w] = best

    def root(w):
        return root(forms[w]) if w in forms else w

    return {(w, forms.get(w), root(w), n, len(found[w]), counts.get(forms.get(w))) for w, n in counts.items()}


def invented_words():
    """Words made up for the test: of few letters, so that many are near each other and grams are frequent."""
    rng = random.Random(4)
    words = {"aaaaaaa": 5000, "aaaaaaaa": 400, "aaaaaaaaa": 30, "aaaaaaaaaa": 2, "étésété": 40, "étesété": 4}
    for _ in range(150):
        base = "".join(rng.choice("abcö") for _ in range(rng.randrange(7, 14)))
        words[base] = rng.choice((3, 50, 700))
        for _ in range(3):
            at = rng.randrange(len(base))
            words.setdefault(base[:at] + rng.choice(("", "a", "x", base[at] * 2)) + base[at + 1 :], rng.randrange(2, 8))
    return {w: n for w, n in words.items() if len(w) >= 7}


def test_variants_match_all_pairs(spark):
    counts = invented_words()
    got = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3))
    assert {tuple(r) for r in got.collect()} == brute_force(counts)


def test_lists_of_grams_are_not_stored(spark, monkeypatch):
    """They take many times the room of the words."""
    stored = []
    monkeypatch.setattr(spelling, "computed_once", lambda df: stored.append(df.columns) or df)
    words = ["corridor", "coridor", "surgery", "surgeryy", "anesthesia"]
    got = near_words(spark.createDataFrame([(w,) for w in words], "word string"))
    assert {frozenset(r) for r in got.collect()} == {frozenset(words[:2]), frozenset(words[2:4])}
    assert not stored


def test_frequent_grams_are_those_that_many_words_hold(spark):
    words = list(invented_words())
    held = Counter(f"{w}${w}"[i : i + q] for w in words for i in range(len(w) + 1) for q in range(3, 7))
    got = frequent_grams(spark.createDataFrame([(w,) for w in words], "word string"))
    assert got == {g: n for g, n in held.items() if n > 16} and {len(g) for g in got} >= {3, 4}


def test_near_words_share_a_listed_gram_however_long_grams_are():
    rng = random.Random(9)
    for _ in range(3000):
        a = "".join(rng.choice("abcd") for _ in range(rng.randrange(7, 12)))
        at = rng.randrange(len(a))
        b = a[:at] + rng.choice(("", "a", "z", a[at] + "b")) + a[at + 1 :]
        if len(b) < 7 or a == b:
            continue
        rings = (f"{a}${a}", f"{b}${b}")
        some, all_ = ({m[i : i + q]: rng.randrange(20, 99) for m in rings for i in range(len(m)) for q in range(3, 7) if rng.random() < share} for share in (0.7, 1))
        for known in ({}, some, all_):
            assert {g for _, g in listed_grams(a, known)} & {g for _, g in listed_grams(b, known)}


def test_words_of_whole_texts(spark):
    """Texts made up for the test: missing, empty, without letters and very long."""
    rows = [None, "", "12 34 !", "CafÉteria cafÉteria; CAFETERIA under_scored", "longword " * 200_000, "x" * 1_500_000, "é" * 700_000]
    got = count_words(spark.createDataFrame([(t, 1) for t in rows], "text string, n int"), least_count=1).collect()
    assert {r.word: r.n for r in got} == {"cafÉteria": 2, "cafeteria": 1, "longword": 200_000, "x" * 1_500_000: 1, "é" * 700_000: 1}


def test_nothing_to_group(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
    assert near_words(spark.createDataFrame([("singleínho",)], "word string")).count() == 0


def test_words_of_whole_table(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    texts = [r.text or "" for r in docs.select("text").collect()]
    words = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    counts = {w: n for w, n in words.items() if len(w) >= 7 and n > 1}
    assert {tuple(r) for r in spelling_variants(count_words(docs)).collect()} == brute_force(counts)
