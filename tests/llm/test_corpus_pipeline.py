import random

import pytest

import corpus_pipeline

NAMES = ["doc_id", "text", "lang", "source", "n_chars"]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """Documents and benchmark items made up for the test."""
    folder = tmp_path_factory.mktemp("corpus")
    rng = random.Random(5)
    say = lambda n: " ".join(rng.choice("the of and river stone house green walks over under many people often see birds".split()) + str(rng.randrange(90)) for _ in range(n))
    passage, item, copied = say(60), say(30), say(200)
    texts = [say(200) for _ in range(30)]
    texts += [copied, copied, copied + " end"]  # 30 to 32: near duplicates
    texts += [f"{say(150)} {passage} {say(50)}", f"{say(90)} {passage}"]  # 33, 34: share a passage
    texts += [f"{say(150)} {item} {say(50)}", item]  # 35, 36: a benchmark item within a text, and alone
    texts += [None, "", "12 34 !?"]  # 37 to 39: no letters
    rows = [(i, t, "en" if i % 2 else None, None if i % 3 else "src", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder), dict(enumerate(texts)), passage, item


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, source, tmp_path):
    folder, texts, passage, item = source
    out = f"{tmp_path}/stages"
    pieces = corpus_pipeline.run(spark, folder, out).collect()
    after = [{r.doc_id: r for r in spark.read.parquet(f"{out}/{i}").collect()} for i in range(4)]
    assert all(spark.read.parquet(f"{out}/{i}").columns == NAMES for i in range(4))
    assert set(after[0]) == set(range(37))
    assert set(after[1]) == set(range(37)) - {31, 32}
    assert set(after[2]) == set(after[1])
    assert all(passage not in r.text and r.n_chars == len(r.text) for r in after[2].values())
    assert item not in after[3][35].text and 36 not in after[3]
    assert all(after[3][i].text == texts[i] for i in range(31))
    assert {r.doc_id for r in pieces} == set(after[3])


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES], ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages_take_empty_tables_and_extra_columns(spark, source, stage):
    docs = spark.read.parquet(f"{source[0]}/documents.parquet")
    assert stage(spark, docs.limit(0), source[0]).count() == 0
    clash = docs.withColumnRenamed("source", "row").selectExpr("*", "'x' as score", "1 as n_words", "2 as key")
    got = stage(spark, clash, source[0])
    assert stage is corpus_pipeline.pack_sequences or got.columns == clash.columns
    assert got.count() > 0
