"""Content-addressed web archives: each payload stored once, headers apart.

An archive is a folder of two Parquet tables. ``payloads`` holds distinct
payloads by their SHA-256; ``records`` holds each page's exact WARC header and
the digest of its payload. Joining them gives back every record.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casecost.sources.workspace import work_path

END = "\r\n"
#: The capture time written for pages that come without one.
NO_DATE = "1970-01-01T00:00:00Z"
_HEX_DIGITS, _BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column | str) -> Column:
    """The SHA-1 of some bytes in upper-case base32, as WARC headers have it."""
    digest = F.sha1(payload)
    fives = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*fives), _HEX_DIGITS, _BASE32_DIGITS)


def _record_name(page_id: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page_id).cast("string"), F.lit("")), F.lit(">"))


def _header(date: str) -> Column:
    """A WARC header; line ends inside an address are percent-encoded."""
    uri = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    revisit = F.col("is_revisit")
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_name("page_id")),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_name("first_page"))),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, 0).otherwise(F.col("size")).cast("string")),
        F.lit(END),
    ]
    return F.concat_ws(END, *lines)


def write_archive(pages: DataFrame, path: str, least_revisit_bytes: int = 0, date: str = NO_DATE) -> str:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to the new folder ``path``.

    The payload is the page in UTF-8, empty for null. Among pages with equal
    payloads of at least ``least_revisit_bytes``, the one with the smallest
    ``page_id`` is a response and the others are revisits of it; smaller payloads
    are always responses. Rows repeated with the same ``page_id`` share its type,
    and a page without an id is a response only if no equal page has one.
    """
    rows = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    distinct = rows.groupBy("digest").agg(F.min("page_id").alias("first_page"), F.any_value("payload").alias("payload"))
    distinct.withColumns({"sha1": base32_sha1("payload"), "size": F.octet_length("payload").cast("long")}).write.parquet(f"{path}/payloads")
    first = pages.sparkSession.read.parquet(f"{path}/payloads").select("digest", "first_page", "sha1", "size")
    named = rows.select("page_id", "url", "digest").join(first, "digest")
    revisit = (F.col("size") >= least_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("first_page"))
    named.withColumn("is_revisit", revisit).select("page_id", _header(date).alias("header"), "digest").write.parquet(f"{path}/records")
    return path


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record: ``page_id``, ``header``, and its page's ``payload`` with ``payload_bytes``
    and ``payload_digest``. A payload that no longer has its digest stops the read."""
    payloads = spark.read.parquet(f"{path}/payloads").select("digest", "payload")
    intact = F.when(F.unhex(F.sha2("payload", 256)) == F.col("digest"), F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.hex("digest"))).cast("binary")
    )
    checked = payloads.select("digest", intact.alias("payload")).withColumns(
        {"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": base32_sha1("payload")}
    )
    return spark.read.parquet(f"{path}/records").join(checked, "digest").drop("digest")


def header_field(name: str) -> Column:
    """A field of the column ``header``, null if it is absent."""
    found = F.regexp_extract("header", rf"\r\n{name}: ([^\r\n]*)\r\n", 1)
    return F.when(found != "", found)


def whole_records(archive: DataFrame) -> DataFrame:
    """``page_id`` and the exact bytes of each record as a WARC file has them."""
    block = F.when(header_field("WARC-Type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return archive.select("page_id", F.concat(F.encode("header", "UTF-8"), block, F.lit((END * 2).encode())).alias("record"))


def archived_pages(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Archive all pages (under ``path``, or a new folder of the shared work folder) and read them back."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    archive = read_archive(spark, write_archive(pages, path or work_path(spark, "web-archives", uuid.uuid4().hex)))
    first = F.regexp_extract(header_field("WARC-Refers-To"), "(-?[0-9]+)", 1)
    return archive.select(
        "page_id", "payload_bytes", "payload_digest", header_field("WARC-Type").alias("record_type"), F.when(first != "", first).cast("long").alias("refers_to")
    )
