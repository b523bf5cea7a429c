"""Known licences in documents, by digests of canonical text.

Two wordings of a licence that differ only in case, punctuation, spacing,
copyright lines or spelling have one canonical form. Its digest is looked up
among those of the known licences, for each whole document and each of its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casecost.llm.license_texts import KNOWN_LICENSES

#: Known texts that may be sent to every task; a larger table is joined by shuffle.
BROADCAST_ROWS = 10_000

#: Spellings that count as one, the second being the canonical one.
SAME_SPELLINGS = [
    ("licence", "license"), ("licenced", "licensed"), ("sublicence", "sublicense"), ("sub license", "sublicense"),
    ("noncommercial", "non commercial"), ("noninfringement", "non infringement"), ("copyright holder", "copyright owner"),
    ("organisation", "organization"), ("favour", "favor"), ("fulfil ", "fulfill "), ("whilst", "while"), ("https", "http"),
]
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~‘’“”–—\t\r\x0b\x0c "
#: Words that follow "copyright" in the sentences of licences, where a line may break before it.
_COPYRIGHT_TERMS = (
    "act|also|and|are|as|disclaimers?|doctrines?|for|if|in|information|interests?|is|laws?|licenses?|like|lines?|may|notices?|of|on|or|"
    "owners?|ownership|patents?|permissions?|protection|rights?|shall|statements?|status|that|those|to|treaty|under|which|"
    "the(?= (?:software|library|program)|$)"
)
#: Lines that state a copyright. "(c)", here ⓒ, may also number a clause, so it needs a year or the word.
COPYRIGHT_LINE = (
    "^(?:(?:some )?(?:portions|parts|modifications|(?:original|modified) work) (?:are |is )?)?"
    "(?:©|ⓒ ?[12][0-9]{3}|(?:ⓒ ?)?copyright(?: ?[©ⓒ0-9]"
    f"| (?!(?:{_COPYRIGHT_TERMS})(?: |$))))|^all rights reserved$"
)


def canonical_lines(text: Column | str) -> Column:
    """The text's lines, lowered, without punctuation and copyright lines, in one spelling."""
    marked = F.replace(F.lower(text), F.lit("(c)"), F.lit("ⓒ"))
    plain = _respelled(F.translate(marked, _PUNCTUATION, " " * len(_PUNCTUATION)), SAME_SPELLINGS)
    lines = F.transform(F.split(F.regexp_replace(plain, " {2,}", " "), "\n"), lambda line: F.trim(line))
    said = F.filter(lines, lambda line: (line != "") & ~line.rlike(COPYRIGHT_LINE))
    return F.transform(said, lambda line: F.translate(line, "©ⓒ", "cc"))


def canonical_text(lines: Column) -> Column:
    """The lines as one text, also where a spelling of two words was broken between them."""
    return _respelled(F.array_join(lines, " "), [pair for pair in SAME_SPELLINGS if " " in pair[0]])


def _respelled(text: Column, spellings: list[tuple[str, str]]) -> Column:
    for spelling, canonical in spellings:
        text = F.replace(text, F.lit(spelling), F.lit(canonical))
    return text


def license_digests(known: DataFrame) -> DataFrame:
    """``license_id``, digest and size of the distinct canonical texts in ``known`` (``license_id``, ``text``)."""
    text = canonical_text(canonical_lines("text"))
    return known.filter("text is not null").select("license_id", text.alias("canonical")).select(
        "license_id", F.sha2("canonical", 256).alias("digest"), F.length("canonical").alias("size")
    ).distinct()


def known_licenses(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(KNOWN_LICENSES, "license_id string, text string")


def find_licenses(docs: DataFrame, known: DataFrame | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents that are a known licence, or have one as a line of their own.

    One row per find: the document's id, ``license_id`` and ``line``: 0 if the
    whole document is the licence, else the number of the line among those that
    say anything but a copyright. A one-line document counts as whole. Null and
    empty texts, and those without a known licence, give no row; repeated rows of
    ``docs`` give repeated finds.
    """
    digests = license_digests(known if known is not None else known_licenses(docs.sparkSession))
    few = digests.limit(BROADCAST_ROWS + 1).collect()
    small = len(few) <= BROADCAST_ROWS
    if small:
        digests = docs.sparkSession.createDataFrame(few, digests.schema)
    lines = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), canonical_lines(F.col(f"`{text}`")).alias("lines"))
    # The whole text comes first, so that a line's place in the list is its number.
    units = F.when(F.size("lines") > 1, F.concat(F.array(canonical_text(F.col("lines"))), F.col("lines"))).otherwise(F.col("lines"))
    found = lines.select("doc_id", F.posexplode(units).alias("line", "unit"))
    if small:
        found = found.filter(F.length("unit").isin(sorted({r.size for r in few})))
    found = found.select("doc_id", F.col("line").cast("long"), F.sha2("unit", 256).alias("digest"))
    return found.join(F.broadcast(digests) if small else digests, "digest").select("doc_id", "license_id", "line")


def licensed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every known licence found in the documents."""
    return find_licenses(spark.read.parquet(f"{source_dir}/documents.parquet"))
