"""Near-duplicate documents: tensored MinHash tables, then exact comparison.

A document's table keys are pairs of one partial key from each of two small
collections, so ``COLLECTION ** 2`` tables of ``2 * ROWS`` minhashes each cost only
``2 * COLLECTION * ROWS`` minhashes. Documents that meet in a table are compared
on their full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casecost.llm.components import connected_components
from casecost.llm.words import SPACED, mix, prefix_sums, texts
from casecost.sources.workspace import computed_once

SHINGLE_WORDS = 5
MIN_PERCENT = 75
#: Partial keys in each collection, and minhashes in each partial key. Two sets
#: with a similarity s share no table with a chance of about 2 * (1 - s**ROWS) ** COLLECTION:
#: 3 in 10,000 at 0.75 and 1 in 10 million at 0.85.
COLLECTION, ROWS = 16, 3
#: 64-bit words of parity bits kept for each set.
PARITY_WORDS = 16
#: Buckets with more sets are divided by second keys where that leaves fewer pairs.
WIDE = 1000
#: How often, and with how many more sets of a bucket's largest component and of
#: the rest, sets still apart from it are compared before rare shingles decide.
TURNS, PICKED = 1, 6

_random = np.random.Generator(np.random.PCG64(7))
_MASKS, _FACTORS = _random.integers(0, 2**64, (2, 2 * COLLECTION * ROWS), dtype=np.uint64)
_FACTORS |= np.uint64(1)


def shingle_sets(part, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``width``-word shingles of each text, ascending, and where each text's begin."""
    begins, _, keys = part.words(SPACED, lower=True).windows(width, short=True)
    sets = [np.unique(keys[a:b]) for a, b in zip(begins[:-1], begins[1:], strict=True)]
    return np.concatenate([np.zeros(0, np.uint64), *sets]), prefix_sums(np.array([len(s) for s in sets], dtype=np.int64))


def partial_keys(shingles: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The partial keys of both collections, one row for each non-empty set."""
    begins = begins[:-1][np.diff(begins) > 0]
    out = np.zeros((len(begins), 2 * COLLECTION), dtype=np.uint64)
    for k, (mask, factor) in enumerate(zip(_MASKS, _FACTORS, strict=True)):
        lowest = np.minimum.reduceat((shingles ^ mask) * factor, begins) if len(begins) else out[:, 0]
        out[:, k // ROWS] = mix(out[:, k // ROWS] + lowest)
    return out


def parities(shingles: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """For each set, whether the shingles that fall to each of its bits are odd in number.

    A shingle that only one of two sets has changes one bit, so that sets never
    differ in fewer shingles than bits.
    """
    out = np.zeros((len(begins) - 1) * PARITY_WORDS, dtype=np.uint64)
    owner = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    word = owner * PARITY_WORDS + (shingles >> np.uint64(60)).astype(np.int64)
    first = np.flatnonzero(np.diff(word, prepend=-1))
    if len(first):
        out[word[first]] = np.bitwise_xor.reduceat(np.uint64(1) << (shingles >> np.uint64(54) & np.uint64(63)), first)
    return out.reshape(-1, PARITY_WORDS)


def _lists(values: np.ndarray, filled: np.ndarray) -> pa.Array:
    """Rows of ``values`` as lists, with an empty list where ``filled`` is false."""
    sizes = np.where(filled, values.shape[1], 0)
    return pa.ListArray.from_arrays(pa.array(prefix_sums(sizes), pa.int32()), pa.array(values.ravel().view(np.int64)))


_SKETCH = "text_key long, n_shingles long, set_key long, parity array<long>, first array<long>, second array<long>"


def _sketch(width: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts(batch.column("text")):
                shingles, begins = shingle_sets(part, width)
                sizes, keys = np.diff(begins), partial_keys(shingles, begins)
                digests = b"".join(
                    hashlib.blake2b(shingles[a:b].tobytes(), digest_size=8).digest() for a, b in zip(begins[:-1], begins[1:], strict=True)
                )
                rows = batch.slice(part.first, len(part))
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("id"),
                        rows.column("text_key"),
                        pa.array(sizes, pa.int64()),
                        pa.array(np.frombuffer(digests, "<i8")),
                        _lists(parities(shingles, begins), np.ones(len(sizes), dtype=bool)),
                        _lists(keys[:, :COLLECTION], sizes > 0),
                        _lists(keys[:, COLLECTION:], sizes > 0),
                    ],
                    ["id", "text_key", "n_shingles", "set_key", "parity", "first", "second"],
                )

    return sketch


def _sets(width: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in texts(batch.column("text")):
                shingles, begins = shingle_sets(part, width)
                values = pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(shingles.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column("set_key")[part.first :][: len(part)], values], ["set_key", "shingles"])

    return sets


def _buckets(classes: DataFrame) -> DataFrame:
    """Each set's buckets that hold other sets too: ``set_key`` and ``buckets``, a list with each one's smallest set.

    Two sets share a table only if they share a partial key of the first collection,
    so one bucket for each such key has all tables' pairs, in a sixteenth of the rows.
    Whether two sets share a second key too is seen when they meet. Only where most
    don't, which would make a wide bucket costly, is it divided by second keys.
    """
    first = classes.select("set_key", F.posexplode("first").alias("i", "key"))
    shared = first.groupBy("i", "key").agg(F.min("set_key").alias("low"), F.count("*").alias("size")).filter("size > 1")
    found = first.join(shared, ["i", "key"]).select("set_key", F.xxhash64("i", "key").alias("bucket"), "low", "size")
    found = computed_once(found)

    def parts(rows: DataFrame) -> DataFrame:
        both = rows.select("set_key", "bucket").join(classes.select("set_key", "second"), "set_key")
        return both.select("set_key", "bucket", F.posexplode("second").alias("j", "two")).select("set_key", "bucket", F.xxhash64("bucket", "j", "two").alias("part"))

    sizes = parts(found.filter(F.col("size") > WIDE)).groupBy("bucket", "part").agg(F.count("*").cast("double").alias("size"))
    divided = sizes.groupBy("bucket").agg(F.sum(F.col("size") * F.col("size")).alias("pairs"), (F.sum("size") / COLLECTION).alias("all"))
    divided = computed_once(divided.filter("pairs * 2 < all * all").select("bucket"))
    rows = found.select("set_key", "bucket", "low")
    if not divided.isEmpty():
        members = parts(found.join(divided, "bucket", "left_semi"))
        lows = members.groupBy("part").agg(F.min("set_key").alias("low"), F.count("*").alias("size")).filter("size > 1")
        rows = rows.join(divided, "bucket", "left_anti").union(members.join(lows, "part").select("set_key", "part", "low"))
    return rows.groupBy("set_key").agg(F.collect_list(F.struct("bucket", "low")).alias("buckets"))


def _may_be_similar(a: str, b: str, min_percent: int) -> Column:
    """False only for sets (columns with ``n_shingles`` and ``parity``) that sizes and parities prove too different."""
    sizes = [F.col(f"{x}.n_shingles") for x in (a, b)]
    bits = reduce(add, [F.bit_count(F.col(f"{a}.parity")[i].bitwiseXOR(F.col(f"{b}.parity")[i])) for i in range(PARITY_WORDS)])
    return (F.least(*sizes) * 100 >= F.greatest(*sizes) * min_percent) & (bits * (100 + min_percent) <= (sizes[0] + sizes[1]) * (100 - min_percent))


def _similar(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are similar enough."""
    one, two = sets.toDF("a", "set_a"), sets.toDF("b", "set_b")
    both = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - both
    return pairs.join(one, "a").join(two, "b").filter(both * 100 >= union * min_percent).select("a", "b")


def _with_smallest(members: DataFrame, traits: DataFrame, min_percent: int) -> DataFrame:
    """Pairs of each set and the smallest ones of its buckets."""
    pairs = members.select(F.col("set_key").alias("b"), F.explode(F.array_distinct("buckets.low")).alias("a")).filter("a <> b")
    pairs = pairs.join(traits.toDF("b", "of_b"), "b").join(traits.toDF("a", "of_a"), "a")
    return pairs.filter(_may_be_similar("of_a", "of_b", min_percent)).select("a", "b")


def _shared_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Sets in buckets that hold more than one component: ``bucket``, ``set_key``,
    ``component``, and whether that is the bucket's ``largest``."""
    named = members.join(components.toDF("set_key", "component"), "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    sizes = named.groupBy("bucket", "component").count()
    largest = sizes.groupBy("bucket").agg(F.max_by("component", F.struct("count", "component")).alias("in_largest"), F.count("*").alias("parts"))
    rows = named.join(largest.filter("parts > 1").drop("parts"), "bucket")
    return rows.select("bucket", "set_key", "component", (F.col("component") == F.col("in_largest")).alias("largest"))


def _with_some(apart: DataFrame, traits: DataFrame, turn: int, min_percent: int) -> DataFrame:
    """Pairs of each set outside a bucket's largest component and PICKED sets of its buckets.

    Buckets name those with the smallest hashes within the largest component and outside
    it, so that buckets with much the same members name the same ones. What these
    comparisons miss is left to :func:`_still_apart`.
    """
    hashes = [F.xxhash64("set_key", F.lit(turn * PICKED + k)) for k in range(PICKED)]
    picked = apart.groupBy("bucket", "largest").agg(F.array(*[F.min_by("set_key", h) for h in hashes]).alias("some"))
    picked = picked.groupBy("bucket").agg(F.array_distinct(F.flatten(F.collect_list("some"))).alias("some"))
    named = F.array_sort(F.array_distinct(F.flatten(F.collect_list("some"))))
    met = apart.filter("not largest").join(picked, "bucket").groupBy("set_key").agg(F.slice(named, 1, PICKED).alias("some"))
    pairs = met.select(F.col("set_key").alias("b"), F.explode("some").alias("a")).filter("a <> b")
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    pairs = pairs.join(traits.toDF("b", "of_b"), "b").join(traits.toDF("a", "of_a"), "a")
    return pairs.filter(_may_be_similar("of_a", "of_b", min_percent)).select("a", "b")


def _still_apart(apart: DataFrame, classes: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Pairs that share a table, are in different components and may be similar.

    Sets outside a bucket's largest component are compared with the others there.
    Left out are those that can't be similar to any: fewer than ``min_percent`` of
    their shingles occur in all others here together. A pair is made only in the
    first bucket that both are in.
    """
    whole = apart.groupBy("set_key").agg(F.any_value("component").alias("component"), F.bool_or(~F.col("largest")).alias("outside"), F.collect_list("bucket").alias("buckets"))
    held = whole.join(sets, "set_key").select("set_key", "outside", F.explode("shingles").alias("shingle"))
    uses = held.groupBy("shingle").agg(F.count("*").alias("uses")).filter("uses > 1").select("shingle")
    common = held.filter("outside").join(uses, "shingle").groupBy("set_key").agg(F.count("*").alias("common"))
    traits = classes.select("set_key", "n_shingles", "parity", "second")
    alone = whole.filter("outside").join(traits, "set_key").join(common, "set_key", "left")
    alone = alone.filter(F.coalesce("common", F.lit(0)) * 100 < F.col("n_shingles") * min_percent).select("set_key")
    rows = whole.join(alone, "set_key", "left_anti").join(traits, "set_key")
    # Half of each bucket's name tells buckets of two sets apart. With each bucket go only the
    # names before it: a pair that shares one of them was made there.
    named = F.array_sort(F.transform("buckets", lambda b: F.struct(b.bitwiseAND(0x7FFFFFFF).cast("int").alias("name"), b.alias("bucket"))))
    rows = rows.withColumn("named", named).select("*", F.posexplode("named").alias("place", "at"))
    rows = rows.select("set_key", "outside", F.struct("component", "n_shingles", "parity", "second", F.slice("named.name", F.lit(1), F.col("place")).alias("before")).alias("of"), "at.bucket")
    one = rows.filter("outside").select("bucket", F.col("set_key").alias("a"), F.col("of").alias("of_a"))
    two = rows.select("bucket", F.col("set_key").alias("b"), F.col("of").alias("of_b"), F.col("outside").alias("out_b"))
    met = one.join(two, "bucket").filter("of_a.component <> of_b.component and (a < b or not out_b)")
    tables = F.arrays_overlap("of_a.second", "of_b.second") & ~F.arrays_overlap("of_a.before", "of_b.before")
    met = met.filter(_may_be_similar("of_a", "of_b", min_percent) & tables)
    return met.select("a", "b")


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's group of near duplicates.

    A document's set holds its distinct ``width``-word shingles, A-Z lowered, or
    its whole word sequence if it has fewer words. Documents are linked if their
    sets share at least ``min_percent`` percent of their union; groups are what
    links connect. Returns one row per row of ``docs``: the id, ``n_shingles``,
    ``component_id`` (the smallest id in the group) and ``kept``, whether the
    document has that id. Documents without words are linked with nothing. A row
    without an id has a null ``component_id`` unless its group has ids, and is
    kept only then if it has none.

    Sets are named by 64-bit digests. Exact copies collapse to one set before
    any comparison. Each bucket is first compared with its smallest set only, and
    what that leaves apart with a few more, so that large groups come together in
    few comparisons. What is still apart is compared where sets have rare shingles
    in common. Sizes and parity bits rule out most pairs before their full sets are read.
    """
    found = _grouped(docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text")), width, min_percent)
    kept = F.col("id").eqNullSafe(F.col("component_id"))
    return found.select(F.col("id").alias(doc_id), "n_shingles", "component_id", kept.alias("kept"))


def without_near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates: that with the smallest id.

    Groups are those of :func:`near_duplicates`. Documents without words all
    stay. Rows with the same id and text are one document, kept once. A row
    without an id is kept only if no other of its group has one.
    """
    key = F.xxhash64(F.col(f"`{doc_id}`"), F.xxhash64(F.col(f"`{text}`")))
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), key.alias("key"))
    found = _grouped(docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("text")), width, min_percent)
    found = found.select("group", "id", F.xxhash64("id", "text_key").alias("key"))
    first = found.filter("group is not null").groupBy("group").agg(F.min(F.struct(F.col("id").isNull(), "id", "key")).alias("first"))
    kept = first.select("first.key").union(found.filter("group is null").select("key"))
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def _grouped(rows: DataFrame, width: int, min_percent: int) -> DataFrame:
    """Each row's ``id``, ``text_key``, ``n_shingles``, ``component_id`` and ``group``, null without words."""
    rows = rows.withColumn("text_key", F.xxhash64("text"))
    kind = rows.schema["id"].dataType.simpleString()
    sketches = computed_once(rows.mapInArrow(_sketch(width), f"id {kind}, {_SKETCH}"))
    classes = (
        sketches.filter("n_shingles > 0")
        .groupBy("set_key")
        .agg(*[f("id").alias(n) for f, n in ((F.min, "smallest"), (F.count, "ids"))], F.count("*").alias("copies"), *[F.any_value(c).alias(c) for c in ("text_key", "n_shingles", "parity", "first", "second")])
    )
    classes = computed_once(classes)
    members = computed_once(_buckets(classes))
    traits = classes.select("set_key", F.struct("n_shingles", "parity").alias("traits"))
    wanted = members.select("set_key").join(classes.select("set_key", "text_key"), "set_key")
    bodies = rows.select("text_key", "text").dropDuplicates(["text_key"]).join(wanted.hint("shuffle_hash"), "text_key")
    sets = computed_once(bodies.select("set_key", "text").mapInArrow(_sets(width), "set_key long, shingles array<long>"))

    links = computed_once(_similar(_with_smallest(members, traits, min_percent), sets, min_percent))
    components = connected_components(links)
    apart = computed_once(_shared_buckets(members.select("set_key", F.explode("buckets.bucket").alias("bucket")), components))
    for turn in range(TURNS):
        more = computed_once(_similar(_with_some(apart, traits, turn, min_percent), sets, min_percent))
        if more.isEmpty():
            break
        components = _joined(components, more)
        apart = computed_once(_shared_buckets(apart.select("set_key", "bucket"), components))
    more = _similar(_still_apart(apart, classes, sets, min_percent), sets, min_percent)
    return _labelled(sketches, classes, _joined(components, more))


def _joined(components: DataFrame, links: DataFrame) -> DataFrame:
    """Components after more links; one link to its smallest member stands for each set already in one."""
    return connected_components(components.toDF("a", "b").union(links))


def _labelled(sketches: DataFrame, classes: DataFrame, components: DataFrame) -> DataFrame:
    linked = components.toDF("set_key", "component")
    named = classes.select("set_key", "smallest", "copies").join(linked, "set_key", "left")
    smallest = named.filter("component is not null").groupBy("component").agg(F.min("smallest").alias("least"))
    groups = named.filter("component is not null or copies > 1").join(smallest, "component", "left")
    groups = groups.select("set_key", F.coalesce("component", "set_key").alias("grouped"), F.coalesce("least", "smallest").alias("component_id"))
    rows = sketches.select("id", "text_key", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key"))
    component = F.when(F.col("grouped").isNotNull(), F.col("component_id")).otherwise(F.col("id"))
    return rows.join(groups, "set_key", "left").select(
        "id", "text_key", "n_shingles", component.alias("component_id"), F.coalesce("grouped", "set_key").alias("group")
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's near-duplicate group and whether it is the one to keep."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
