import random
import re
from collections import Counter

from casecost.llm.quality import RULES, cheapest_order, judged_documents, with_measures, with_verdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    seen = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    again = {i + k for i in range(len(words) - 7) if seen[tuple(words[i : i + 8])] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again)


#: Texts made up for the test.
TEXTS = [
    None, "", "\n\n", " \n a\n a\na\r\na", "x\nx\n\nx", "né $5\n<b>né</b> | né", "go " * 40,
    " ".join(f"This plain sentence number {i} has words." for i in range(9)), "A line\n" * 12 + "end",
]


def test_measures_match_brute_force(spark):
    rng = random.Random(4)
    made = ["".join(rng.choice(["a", "b ", "é", "\n", "$", " c", "\t"]) for _ in range(rng.randrange(300))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS + made)], "doc_id long, text string, n_words string").repartition(3)
    for r in with_measures(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute_force(r.text), r.text


def test_order_changes_no_verdict(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    one, other = ({r.doc_id: r.kept for r in with_verdict(docs, rules).collect()} for rules in (RULES, RULES[::-1]))
    assert one == other and [i for i, kept in one.items() if kept] == [7]


def test_rules_that_reject_most_for_their_cost_come_first(spark):
    docs = spark.createDataFrame([(i, "go " * 30) for i in range(50)], "doc_id long, text string")
    order = [r.name for r in cheapest_order(docs)]
    assert sorted(order) == sorted(r.name for r in RULES) and order[0] == "repeats_itself"


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert with_verdict(with_measures(docs), cheapest_order(docs)).count() == 0


def test_labelled_documents(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{source}/documents.parquet").collect()}
    got = {r.doc_id: r for r in judged_documents(spark, source).collect()}
    for i, text in texts.items():
        r, expected = got[i], brute_force(text)
        assert tuple(r[1:6]) == expected
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words) and not (r.kept and r.base_failed)
    labels = [(bool(r.quality), got[r.doc_id].kept) for r in spark.read.parquet(f"{source}/labels.parquet").collect() if not got[r.doc_id].base_failed]
    assert sum(a == b for a, b in labels) >= 0.95 * len(labels)
