"""Archives written and read back, with payloads that look like records."""

from __future__ import annotations

import hashlib

import pytest

from shoplake.llm import jobs, warc

# Made-up pages; some hold what opens a record, or a whole record.
FAKE = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
LONG = "é" * 700
PAGES = [
    (1, "http://a", LONG), (2, None, LONG), (3, "http://c\r\nX: y", None), (4, "d", ""), (5, "e", "short"), (6, "f", "short"),
    (7, "g", "see WARC/1.1\r\n there"), (8, "h", FAKE), (9, "i", FAKE * 3 + "WARC/1.1\r\nContent-Length: 7\r\n\r\n"), (10, "j", "x\r\n\r\ny\r\n\r\n"),
    (12, "k", LONG), (11, "l", "z" * 50_000), (None, "m", "no id"), (5, "e", "short"),
]


@pytest.fixture(scope="module")
def pages_dir(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("pages"))
    spark.createDataFrame(PAGES, "page_id long, url string, html string").coalesce(2).write.parquet(f"{path}/pages.parquet")
    return path


@pytest.mark.parametrize("split", ["128m", "700b"])
def test_round_trip(spark, pages_dir, split):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        got = jobs.page_archives(spark, pages_dir).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = []
    for page, _, html in PAGES:
        data = (html or "").encode()
        revisit = html == LONG and page != 12
        want.append((page, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", 12 if revisit else None))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_payloads_come_back(spark, pages_dir, tmp_path):
    warc.write(spark.read.parquet(f"{pages_dir}/pages.parquet"), f"{tmp_path}/out")
    got = warc.pages(warc.read(spark, f"{tmp_path}/out")).where("record_type = 'response' and page_id between 7 and 11").collect()
    assert {g.page_id: bytes(g.payload).decode() for g in got} == {p: h for p, _, h in PAGES if p and 7 <= p <= 11}


def test_no_pages(spark, pages_dir, tmp_path):
    warc.write(spark.read.parquet(f"{pages_dir}/pages.parquet").where("false"), f"{tmp_path}/none")
    assert warc.read(spark, f"{tmp_path}/none").count() == 0
