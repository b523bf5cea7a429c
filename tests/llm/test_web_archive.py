import base64
import hashlib
import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from casecost.llm.web_archive import archived_pages, read_archive, whole_records, write_archive

#: Pages made up for the test.
PAGES = [(3, "http://a", "<p>é</p>"), (2, "http://b\r\nX: y", "<p>é</p>"), (9, None, "<p>é</p>"), (4, "u", None), (5, "u", ""), (6, "u", "x"), (6, "u", "x"), (None, "u", "x")]


def test_records_come_back_whole(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    archive = read_archive(spark, write_archive(pages, str(tmp_path / "a"))).collect()
    assert sorted((str(r.page_id), bytes(r.payload)) for r in archive) == sorted((str(i), (h or "").encode()) for i, _, h in PAGES)
    assert spark.read.parquet(str(tmp_path / "a/payloads")).count() == 3
    for r in whole_records(read_archive(spark, str(tmp_path / "a"))).collect():
        head, _, body = bytes(r.record).partition(b"\r\n\r\n")
        assert head.startswith(b"WARC/1.1\r\n") and b"\r\nX: y" not in head and body.endswith(b"\r\n\r\n")
        assert int(re.search(rb"Content-Length: (\d+)", head)[1]) == len(body) - 4


def test_small_payloads_are_no_revisits(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    headers = [r.header for r in read_archive(spark, write_archive(pages, str(tmp_path / "a"), least_revisit_bytes=5)).collect()]
    assert sum("WARC-Type: revisit" in h for h in headers) == 2


def test_damage_is_noticed(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "html")], "page_id long, url string, html string")
    path = write_archive(pages, str(tmp_path / "a"))
    payloads = spark.read.parquet(f"{path}/payloads").withColumn("payload", F.lit(b"other"))
    payloads.write.parquet(str(tmp_path / "b/payloads"))
    spark.read.parquet(f"{path}/records").write.parquet(str(tmp_path / "b/records"))
    with pytest.raises(PySparkException, match="damaged payload"):
        read_archive(spark, str(tmp_path / "b")).collect()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_whole_pages_table(spark, data_dir, scale):
    pages = spark.read.parquet(f"{data_dir}/{scale}/pages.parquet").collect()
    first = {}
    for p in pages:
        if p.page_id is not None:
            first[p.html or ""] = min(p.page_id, first.get(p.html or "", p.page_id))
    expected = []
    for p in pages:
        body, response = (p.html or "").encode(), first.get(p.html or "")
        again = p.page_id != response
        expected.append((p.page_id, len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(), "revisit" if again else "response", response if again else None))
    assert sorted(map(str, (tuple(r) for r in archived_pages(spark, f"{data_dir}/{scale}").collect()))) == sorted(map(str, expected))
