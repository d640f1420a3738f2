"""Crawling a paged source that is made up here: its size shows only in its answers."""

import json
import re

import pytest

from shoplake.sources.paging import IncompleteCrawl, crawl, crawled_records

URL = "https://shop.example/users?limit={limit}&skip={skip}"


def source(size, broken=()):
    """A transport over ``size`` users, which refuses every page the first time it is asked for it."""
    asked = set()

    def get(url, timeout):
        limit, skip = map(int, re.search(r"limit=(\d+)&skip=(\d+)", url).groups())
        if skip in broken or skip not in asked:
            asked.add(skip)
            return 429, None, url
        if skip and skip >= size:
            raise AssertionError("a page beyond the total was asked for")
        return 200, json.dumps({"users": [{"id": i, "age": None} for i in range(skip, min(size, skip + limit))], "total": size}), url

    return get


@pytest.mark.parametrize("size", [0, 1, 7, 14, 40])
def test_every_record_lands_once(spark, tmp_path, size):
    landed = crawl(spark, URL, f"{tmp_path}/landed", limit=7, tasks=3, transport=source(size), sleep=lambda seconds: None)
    assert landed.count() == max(1, -(-size // 7))
    rows = crawled_records(landed, "users", "id bigint, age bigint").collect()
    assert sorted(map(tuple, rows)) == [(i, None, i // 7 * 7, 2) for i in range(size)]


def test_a_page_without_an_answer_fails_the_crawl(spark, tmp_path):
    with pytest.raises(IncompleteCrawl, match="1 page"):
        crawl(spark, URL, f"{tmp_path}/landed", limit=7, transport=source(30, broken={14}), sleep=lambda seconds: None)
    assert {r.skip: r.http_status for r in spark.read.parquet(f"{tmp_path}/landed").collect()} == {0: 200, 7: 200, 14: 429, 21: 200, 28: 200}
