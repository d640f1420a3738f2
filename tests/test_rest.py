"""The REST source: URL quoting, the single 429 retry, and reading through the data source."""

from shoplake.sources import rest
from tests import fake_transport


def test_request_url_quotes_segments():
    assert rest.request_url("https://h/", "products/cat egory?limit=0") == "https://h/products/cat%20egory?limit=0"


def test_one_wait_then_success():
    fake_transport.ANSWERS["u"] = [(429, "slow down"), (200, "[]")]
    waits = []
    status, body, _, attempts = rest.fetch("u", fake_transport.scripted, 60, 65, sleep=waits.append)
    assert (status, body, attempts, waits) == (200, "[]", 2, [65])


def test_second_429_is_kept_not_retried_again():
    fake_transport.ANSWERS["v"] = [(429, None), (429, None), (200, "[]")]
    waits = []
    status, _, _, attempts = rest.fetch("v", fake_transport.scripted, 60, 65, sleep=waits.append)
    assert (status, attempts, waits) == (429, 2, [65])


def test_error_status_is_not_retried():
    fake_transport.ANSWERS["w"] = [(500, "<html>")]
    status, body, _, attempts = rest.fetch("w", fake_transport.scripted, 60, 65, sleep=lambda s: None)
    assert (status, body, attempts) == (500, "<html>", 1)


def test_reads_pages_on_executors(spark, tmp_path):
    pages = []
    for i in range(3):
        p = tmp_path / f"page{i}.json"
        p.write_text(f'[{{"id":{i}}}]')
        pages.append(p.as_uri())
    df = rest.fetch_pages(spark, pages)
    got = sorted((r.http_status, r.body) for r in df.collect())
    assert got == [(200, '[{"id":0}]'), (200, '[{"id":1}]'), (200, '[{"id":2}]')]
