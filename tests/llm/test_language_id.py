from casecost.llm.language_id import document_languages, learn_languages, learning_sample, with_language


def test_held_out_accuracy(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{source}/documents.parquet").collect()}
    rows = document_languages(spark, source).collect()
    assert len(rows) == len(truth)
    unseen = [r for r in rows if r.held_out and truth[r.doc_id]]
    assert len(unseen) > 200 and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.lang_pred == truth[r.doc_id] for r in unseen) >= 0.97 * len(unseen)
    assert sum(r.rejected for r in rows) <= 0.01 * len(rows)


def test_odd_texts(spark, data_dir):
    model = learn_languages(spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet"))
    rows = [(1, None, "de"), (2, "", "de"), (3, "12 !! 7", "de"), (4, "Это совсем другой язык, которого никто не учил. " * 5, None), (5, "the of and that", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang_pred string")
    got = {r.doc_id: r for r in with_language(docs, model).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and all(got[i].rejected for i in (1, 2, 3, 4))
    assert got[5].lang_pred == "en" and not got[5].rejected


def test_only_letters_make_a_language(spark, data_dir):
    model = learn_languages(spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet"))
    rows = ["12 \u2014 7 \u2026 \u20ac5", "\U0001f600\U0001f680", "\u00ab\u00bb", "\u00e9", "\u6f22\u5b57", "\u0416", "the house " * 60_000]
    got = [r.lang_pred for r in with_language(spark.createDataFrame([(t,) for t in rows], "text string").coalesce(1), model).collect()]
    assert got[:3] == ["und"] * 3 and "und" not in got[3:] and got[6] == "en"


def test_copies_count_once(spark):
    """Texts made up for the test, most of them copies."""
    rows = [("en", f"copied {i % 20} times") for i in range(4000)] + [("en", f"text number {i} of many") for i in range(380)] + [("de", "ein Text")] * 900
    table = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    found = [tuple(r) for r in learning_sample(table, 100).collect()]
    assert len(found) == len(set(found)) and ("de", "ein Text") in found
    assert 60 < len(found) < 140
    assert learn_languages(table, sample_rows=40).labels.count("en") == 4


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert with_language(docs, learn_languages(empty)).first().lang_pred == "und"
    assert with_language(empty, learn_languages(empty)).count() == 0
