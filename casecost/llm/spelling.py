"""Spelling variants of a corpus' words, found through grams of varying length.

Words that differ by one character share most of their grams. A gram that many
words hold is no help, so the dictionary knows the frequent short ones, and a
word is read with a longer gram wherever a short one is frequent. Words are read
as rings, from the end on to the beginning, so that common endings get longer
grams too. How many grams one edit can spoil is known for each word, so its most
frequent lists needn't be merged: two near words still meet in one of the others.
What meets is compared.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casecost.sources.workspace import computed_once

#: Runs of Latin letters, those of Western Europe from U+00C0 to U+00FF included, in lowered UTF-8.
RUN = re.compile(rb"(?:[a-z]+|\xc3[\x80-\xbf])+")
#: Words with fewer letters have too many near ones by chance.
LEAST_LETTERS = 7
#: Grams have from SHORTEST to LONGEST characters, the mark between a word's end and its
#: beginning included. With LONGEST <= LEAST_LETTERS, no single edit spoils all grams of a word.
SHORTEST, LONGEST = 3, 7
#: A gram is read on if more words hold it, or more than the part of all grams that
#: keeps the dictionary below DICTIONARY grams of each length.
LONG_LIST, DICTIONARY = 16, 150_000
#: A word is taken for a variant of a near one that occurs this many times as often.
VARIANT_RATIO = 10

#: Grams compared in one task, so that little data for much work isn't left to a few.
TASK_GRAMS = 300_000

_SLICE = 1 << 20
_FLUSH = 500_000


def letter_runs(text: str | None) -> Iterator[list[bytes]]:
    """All runs of letters, only A-Z lowered, from slices of the text that cut none."""
    data, at = (text or "").encode().lower(), 0
    while at < len(data):
        end = at + _SLICE
        while end < len(data) and (data[end] >= 0x80 or 97 <= data[end] <= 122):
            end += 1
        yield RUN.findall(data, at, end)
        at = end


def count_words(docs: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = 2) -> DataFrame:
    """Every different ``word`` of the texts and how often it occurs, ``n``.

    Words are runs of Latin letters with A-Z lowered; those with fewer letters or
    occurrences are left out. Null and empty texts have none. Each task counts
    what it reads, so a word on every line costs no more than a rare one.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for one in batch.column(0):
                for runs in letter_runs(one.as_py()):
                    found.update(runs)
                    if len(found) > _FLUSH:
                        yield rows(found)
                        found.clear()
        yield rows(found)

    def rows(found: Counter[bytes]) -> pa.RecordBatch:
        kept = {w.decode(): n for w, n in found.items() if len(w) >= least_letters}
        kept = {w: n for w, n in kept.items() if len(w) >= least_letters}
        return pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())], ["word", "n"])

    parts = docs.select(F.col(f"`{text}`").alias("text")).mapInArrow(counted, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """The grams, shorter than LONGEST, that so many words hold that they are read on, with their counts."""
    grams = words.agg(F.sum(F.length("word") + 1).alias("n")).first().n or 0
    limit = max(LONG_LIST, grams // DICTIONARY)
    ring, places = F.concat("word", F.lit("$"), "word"), F.sequence(F.lit(1), F.length("word") + 1)

    def cut(length: int) -> Column:
        return F.transform(places, lambda place: F.substring(ring, place, F.lit(length)))

    cuts = [cut(length) for length in range(SHORTEST, LONGEST)]
    found = words.select(F.explode(F.concat(*cuts)).alias("gram")).groupBy("gram").count()
    return {r.gram: r["count"] for r in found.filter(F.col("count") > limit).collect()}


def word_grams(word: str, frequent: dict[str, int]) -> list[tuple[int, str]]:
    """The gram that begins at each place: the shortest one that isn't frequent, or else the longest."""
    ring, out = f"{word}${word}", []
    for place in range(len(word) + 1):
        end = place + SHORTEST
        while end < place + LONGEST and ring[place:end] in frequent:
            end += 1
        out.append((place, ring[place:end]))
    return out


def most_spoiled(grams: list[tuple[int, str]]) -> int:
    """How many of a word's grams one inserted, deleted or replaced letter can change."""
    over = [0] * len(grams)
    for place, gram in grams:
        for at in range(place, place + len(gram)):
            over[at % len(grams)] += 1
    return max(over[:-1])


def listed_grams(word: str, frequent: dict[str, int]) -> list[tuple[int, str]]:
    """The grams under which a word is listed: its rarest, one more than an edit can spoil.

    The order is the same for all words, so the first gram that two near words have
    in common is among those of both.
    """
    grams = word_grams(word, frequent)
    rarest = sorted(grams, key=lambda g: (frequent.get(g[1][: LONGEST - 1], 0), g[1], g[0]))
    return rarest[: most_spoiled(grams) + 1]


def _letters(word: str) -> int:
    """A bit for each different letter, some sharing one: an edit changes two at most."""
    bits = 0
    for letter in word:
        bits |= 1 << (ord(letter) & 63)
    return bits - (bits >> 63 << 64)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of different words (column ``word``, all with LEAST_LETTERS or more)
    that one inserted, deleted or replaced character makes equal, each pair once."""
    tasks = 1 + (words.agg(F.sum(F.length("word"))).first()[0] or 0) // TASK_GRAMS
    frequent = words.sparkSession.sparkContext.broadcast(frequent_grams(words))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = frequent.value
        for batch in batches:
            rows = [(w, bits, len(w), p, g) for w in batch.column(0).to_pylist() for bits in [_letters(w)] for p, g in listed_grams(w, known)]
            columns = zip(*rows, strict=True) if rows else [()] * 5
            kinds = (pa.string(), pa.int64(), pa.int32(), pa.int32(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["word", "bits", "letters", "place", "gram"])

    # Lists are made twice rather than stored: they take far more room than the words they come from.
    lists = words.select("word").repartition(tasks, "word").mapInArrow(listed, "word string, bits long, letters int, place int, gram string")
    # A gram behind an inserted letter begins one place later in the longer word.
    moves = [(0, 0), (1, 0), (1, 1)]
    sought = F.explode(F.array(*[F.struct((F.col("letters") + n).alias("letters"), (F.col("place") + p).alias("place")) for n, p in moves]))
    asked = lists.select(F.col("word").alias("a"), F.col("bits").alias("of_a"), F.col("letters").alias("own"), "gram", sought.alias("at"))
    # One number stands for gram, letters and place; what meets by chance is told apart by the comparison.
    asked = asked.select("a", "of_a", "own", F.xxhash64("gram", "at.letters", "at.place").alias("key"))
    listed_under = lists.select(F.col("word").alias("b"), "bits", "letters", F.xxhash64("gram", "letters", "place").alias("key"))
    met = asked.repartition(tasks, "key").join(listed_under.repartition(tasks, "key"), "key")
    return met.filter("bit_count(of_a ^ bits) <= 2 and (own < letters or a < b) and levenshtein(a, b, 1) = 1").select("a", "b").distinct()


def spelling_variants(words: DataFrame, ratio: int = VARIANT_RATIO) -> DataFrame:
    """Which words are variants of more frequent ones.

    ``words`` has a row for each different ``word`` and its count ``n``. Returns for
    each ``form``, the near word with the largest count (of equal ones the first in
    code-point order) if that is at least ``ratio`` times the word's own, else null;
    ``root``, the last word that forms lead to, or the word itself; ``n``; ``n_near``,
    the number of near words; and ``form_n``, the form's count.
    """
    words = computed_once(words.select("word", "n"))
    pairs = computed_once(near_words(words))
    both = pairs.union(pairs.select("b", "a")).toDF("word", "near")
    counted = both.join(words.toDF("near", "near_n"), "near")
    best = counted.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = words.join(best, "word", "left").withColumn("variant", -F.col("best.less") >= F.col("n") * ratio)
    found = computed_once(
        found.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("variant"), F.col("best.near")).alias("form"), F.when(F.col("variant"), -F.col("best.less")).alias("form_n")
        )
    )
    roots = _last_forms(found.filter("form is not null").select("word", "form"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _last_forms(forms: DataFrame) -> DataFrame:
    """Each variant's ``root``. Every pass doubles the steps taken, and counts grow
    ``ratio`` times with each step, so a few passes reach the end."""
    roots = computed_once(forms.toDF("word", "root"))
    while not (further := computed_once(roots.join(roots.toDF("root", "next"), "root").select("word", "next"))).isEmpty():
        roots = computed_once(roots.join(further, "word", "left").select("word", F.coalesce("next", "root").alias("root")))
    return roots
