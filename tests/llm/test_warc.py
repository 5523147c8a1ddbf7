import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from revue.llm import warc

PAGES = [
    (1, "http://a.example/", "x" * 1000), (2, "http://b.example/", "x" * 1000), (3, None, "x" * 1000), (4, "u\r\nv", "y" * 999),
    (5, "u", "y" * 999), (6, "u", None), (7, "u", ""), (8, "u", "é\r\n\r\n" * 300),
    # made-up page that holds the start of an archive record
    (9, "u", "WARC/1.1\r\n" + "\x1f\x08" * 50 + "z" * 200_000),
]


@pytest.mark.parametrize("split", [50, 300, 1 << 20])
def test_every_record_is_read_once_whatever_the_splits(spark, split):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(2)
    rows = {r.page_id: r for r in warc.read_archives(*warc.write_archives(pages), split_bytes=split).collect()}
    assert sorted(rows) == [p[0] for p in PAGES]
    for page, url, html in PAGES:
        payload, row = (html or "").encode(), rows[page]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 3) if page in (1, 2) else ("response", None))
        assert row.payload == (None if page in (1, 2) else payload)


def test_a_record_inside_stored_bytes_is_not_mistaken_for_one(spark, tmp_path):
    inner = gzip.compress(b"not an archive record") * 20
    record = warc._record(1, "u", b"a" * 10, None)
    path = tmp_path / "x.warc.gz"
    path.write_bytes(inner + record + inner)
    with open(path, "rb") as source:
        members = warc._Members(source, path.stat().st_size)
        start, content, end = members.first(5, path.stat().st_size)
        assert (start, end) == (len(inner), len(inner) + len(record))
        assert members.first(end, path.stat().st_size) is None


def test_pages_that_share_an_id(spark):
    rows = [(1, "a" * 1000), (1, "b" * 1000), (2, "a" * 1000), (3, "b" * 1000)]
    pages = spark.createDataFrame([(p, "u", html) for p, html in rows], "page_id long, url string, html string")
    found = warc.read_archives(*warc.write_archives(pages)).collect()
    assert sorted((r.page_id, r.refers_to or 0) for r in found) == [(1, 2), (1, 3), (2, 0), (3, 0)]


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(*warc.write_archives(pages)).agg(F.count("*")).first()[0] == 0
