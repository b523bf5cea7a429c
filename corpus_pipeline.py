"""Raw documents to packed training sequences.

Each stage takes (spark, documents, source folder), decides on whole documents
or cuts their texts, and returns the documents that are left with the columns
they came with; the last stage returns packed pieces. :func:`run` writes each
stage's result as Parquet, which the next one reads.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casecost.llm.decontamination import remove_benchmark_passages
from casecost.llm.language_id import learn_languages, with_language
from casecost.llm.near_dedup import without_near_duplicates
from casecost.llm.packing import TOKENIZER_FILE, pack
from casecost.llm.substring_dedup import remove_repeated_passages
from casecost.sources.workspace import work_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without letters and those far from every language learned from the labelled ones."""
    found = with_language(_packed(docs), learn_languages(docs))
    return _unpacked(found.filter("not rejected"), docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut long passages that occur more than once; drop documents that were nothing else."""
    cut = remove_repeated_passages(_packed(docs))
    return _measured(_unpacked(cut.filter("n_removed = 0 or n_removed < n_words"), docs))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages of the benchmark's items; drop documents that mostly consist of them."""
    return _measured(remove_benchmark_passages(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet")))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("repeated-passage removal", cut_repeated_passages),
    ("benchmark decontamination", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def _packed(docs: DataFrame) -> DataFrame:
    """All columns but the text in one, so that no operator replaces any of them."""
    return docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), "text")


def _unpacked(packed: DataFrame, docs: DataFrame) -> DataFrame:
    return packed.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def _measured(docs: DataFrame) -> DataFrame:
    """``n_chars``, where the documents have it, as the texts are now."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def run(spark: SparkSession, source_dir: str, output: str | None = None) -> DataFrame:
    """Apply all stages to the documents, each stored under ``output`` (or a new folder of the shared work folder)."""
    output = output or work_path(spark, "corpus", uuid.uuid4().hex)
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{output}/{number}")
        docs = spark.read.parquet(f"{output}/{number}")
    return docs
