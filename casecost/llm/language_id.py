"""Language of whole texts: the nearest of several centroids per language.

Texts become TF-IDF vectors of hashed byte n-grams. The vectors of a bounded
sample of labelled rows are clustered language by language; a text gets the
language of the centroid with the largest cosine, and one that is far from
every centroid is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casecost.llm.words import Texts, mix, texts

#: Different labelled texts of each language to learn from, about.
SAMPLE_ROWS = 1500
CENTROIDS = 4
FEATURES = 1 << 12
UNKNOWN = "und"
#: A text is rejected below this part of the cosine that all but one in a thousand learned texts reach.
FLOOR = 0.7
#: Texts with fewer letters are too short to be rejected for their distance.
SHORT_LETTERS = 32

_LETTER = np.zeros(256, dtype=np.int64)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def ngram_vectors(part: Texts, features: int = FEATURES) -> tuple[np.ndarray, np.ndarray]:
    """Damped counts of hashed 1- to 4-grams of letters, one row per text, and
    how many letters each text has. Anything but letters reads as one gap."""
    letters = _LETTER[part.data]
    edge = np.zeros(len(letters), dtype=bool)
    edge[part.bounds[:-1][np.diff(part.bounds) > 0]] = True
    keep = (letters > 0) | edge
    keep[1:] |= letters[:-1] > 0
    # One gap after each word and before each text: n-grams never join two texts.
    owner = np.searchsorted(part.bounds, np.flatnonzero(keep), "right") - 1
    letters = letters[keep]
    counts = np.zeros((len(part), features), dtype=np.float32)
    grams = letters.astype(np.uint64)
    for n in range(1, 5):
        same = owner[: len(owner) - n + 1] == owner[n - 1 :]
        slots = (mix(grams * np.uint64(8) + np.uint64(n)) % np.uint64(features)).astype(np.int64)
        place = (owner[: len(same)] * features + slots)[same]
        counts += np.bincount(place, minlength=counts.size).reshape(counts.shape)
        grams = grams[:-1] * np.uint64(256) + letters[n:].astype(np.uint64) if n < len(letters) else grams[:0]
    return np.log1p(counts), np.bincount(owner[letters > 0], minlength=len(part))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def clustered(rows: np.ndarray, k: int, passes: int = 12) -> np.ndarray:
    """``k`` unit centroids of unit ``rows`` at most, by cosine; starts far apart, so no chance is involved."""
    centres = _unit(rows.mean(axis=0, keepdims=True))
    while len(centres) < min(k, len(rows)):
        centres = np.vstack([centres, rows[np.argmin((rows @ centres.T).max(axis=1))]])
    for _ in range(passes):
        nearest = np.argmax(rows @ centres.T, axis=1)
        centres = _unit(np.stack([rows[nearest == i].mean(axis=0) if (nearest == i).any() else c for i, c in enumerate(centres)]))
    return centres


@dataclass
class LanguageModel:
    weights: np.ndarray
    centroids: np.ndarray
    labels: list[str]
    #: The least cosine at which a text still counts as one of the centroid's language.
    floors: np.ndarray

    def predict(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each row's nearest centroid, its cosine, and whether it is too far away."""
        cosines = _unit(vectors * self.weights) @ self.centroids.T
        best = np.argmax(cosines, axis=1)
        score = np.clip(cosines[np.arange(len(best)), best], 0, 1)
        return best, score, score < self.floors[best]


def has_letter(text: str) -> Column:
    """Whether a text has a letter of any script; digits, signs and emoji are none."""
    return F.coalesce(F.col(f"`{text}`").rlike(r"\p{L}"), F.lit(False))


def learning_sample(rows: DataFrame, sample_rows: int) -> DataFrame:
    """About ``sample_rows`` different texts of each language in ``rows`` (``lang``, ``text``), or all if there are fewer.

    Copies count once: they neither add to the sample nor take other texts' places.
    """
    different = rows.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("n")).collect()
    if not different:
        return rows.limit(0)
    share = F.create_map(*[F.lit(x) for r in different for x in (r.lang, min(1.0, sample_rows / r.n))])[F.col("lang")]
    chance = F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1 << 20)) / (1 << 20)
    return rows.filter(chance < share).dropDuplicates(["lang", "text"])


def learn_languages(
    labelled: DataFrame, text: str = "text", lang: str = "lang", sample_rows: int = SAMPLE_ROWS,
    centroids: int = CENTROIDS, floor: float = FLOOR,
) -> LanguageModel:
    """Fit on a sample of about ``sample_rows`` different texts of each language.

    The sample depends on the rows' contents only, so a repeated run learns the
    same. Rows without a language, or whose text has no letter, teach nothing.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).filter(F.col("lang").isNotNull() & has_letter("text"))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts(batch.column("text"), 1 << 18):
                counts, letters = ngram_vectors(part)
                filled = letters > 0
                packed = [v.astype(np.float16).tobytes() for v in counts[filled]]
                langs = batch.column("lang")[part.first :][: len(part)].filter(pa.array(filled))
                yield pa.RecordBatch.from_arrays([langs, pa.array(packed, pa.binary())], ["lang", "vector"])

    learned = sorted(learning_sample(rows, sample_rows).mapInArrow(vectors, "lang string, vector binary").collect())
    if not learned:
        return LanguageModel(np.ones(FEATURES, np.float32), np.zeros((1, FEATURES), np.float32), [UNKNOWN], np.zeros(1))
    names = np.array([r.lang for r in learned])
    counts = np.frombuffer(b"".join(r.vector for r in learned), np.float16).reshape(len(learned), -1)
    del learned
    weights = np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0))).astype(np.float32) + 1
    centres, labels, floors = [], [], []
    for name in np.unique(names).tolist():
        own = counts[names == name].astype(np.float32)
        own *= weights
        own /= np.maximum(np.linalg.norm(own, axis=1, keepdims=True), 1e-9)
        found = clustered(own, centroids)
        centres.append(found)
        labels += [name] * len(found)
        floors += [floor * np.quantile((own @ found.T).max(axis=1), 0.001)] * len(found)
    return LanguageModel(weights, np.vstack(centres).astype(np.float32), labels, np.array(floors))


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (the cosine, 0 to 1) and ``rejected``.

    Only the text is looked at. A text without any letter, and a null one, has
    the language ``und``, score 0, and is rejected; other texts get the nearest
    language even if they are rejected, the first learned one if several are as
    near. Texts are read whole, however long. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = {"lang_pred": F.lit(""), "score": F.lit(0.0), "rejected": F.lit(True)}
    out = docs.withColumns(added)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        labels = np.array([*known.labels, UNKNOWN], dtype=object)
        for batch in batches:
            for part in texts(batch.column(text), 1 << 18):
                counts, letters = ngram_vectors(part)
                filled = letters > 0
                best, score, far = known.predict(counts)
                rows = batch.slice(part.first, len(part))
                columns = {c: rows.column(c) for c in rows.schema.names} | {
                    "lang_pred": pa.array(labels[np.where(filled, best, len(labels) - 1)], pa.string()),
                    "score": pa.array(np.where(filled, score, 0.0), pa.float64()),
                    "rejected": pa.array((far & (letters >= SHORT_LETTERS)) | ~filled),
                }
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    named = out.mapInArrow(predict, out.schema)
    worded = has_letter(text)
    return named.withColumns({
        "lang_pred": F.when(worded, F.col("lang_pred")).otherwise(UNKNOWN),
        "score": F.when(worded, F.col("score")).otherwise(0.0),
        "rejected": F.col("rejected") | ~worded,
    })


def held_out(doc_id: str, divisor: int, remainder: int):
    """Whether a document belongs to the rows kept from learning."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(divisor)) == remainder, F.lit(False))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's language, learned from the two thirds that aren't held out."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "lang").withColumn("held_out", held_out("doc_id", 3, 1))
    model = learn_languages(docs.filter("not held_out"))
    return with_language(docs.select("doc_id", "held_out", "text"), model).drop("text")
