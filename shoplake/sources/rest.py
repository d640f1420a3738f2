"""REST source: fetch pages of the shop API on executors as a Spark data source.

Each request URL is one input partition, so pages are fetched in parallel by
the executors and never pass through the driver. A request that answers HTTP
429 is retried once after a pause; other responses are kept as rows with
their status, so a landing job can audit them. The transport is pluggable: the
``transport`` option names a ``module:function`` taking ``(url, timeout)`` and
returning ``(status, body, final_url)``, which is how tests run without a server.

Usage::

    spark.dataSource.register(RestDataSource)
    pages = (spark.read.format("shop_rest")
             .option("base_url", "https://shop.example")
             .option("requests", json.dumps(["products?limit=0", "users?limit=0"]))
             .load())
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import time
import urllib.error
import urllib.parse
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# Request timeout and the pause before the single retry of a rate-limited request, in seconds.
TIMEOUT_SECONDS = 60
RATE_LIMIT_WAIT_SECONDS = 65

SCHEMA = "request_url string, final_url string, http_status int, fetched_at timestamp, body string, attempts int"


def request_url(base_url: str, request: str) -> str:
    """Join a base URL and a request path, percent-quoting each path segment."""
    path, _, query = request.partition("?")
    quoted = "/".join(urllib.parse.quote(seg, safe="") for seg in path.strip("/").split("/"))
    url = f"{base_url.rstrip('/')}/{quoted}"
    return f"{url}?{query}" if query else url


def http_get(url: str, timeout: float) -> tuple[int, str | None, str]:
    """GET with the standard library; returns status, body text and the final URL after redirects."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            status = resp.getcode() or 200
            return status, resp.read().decode("utf-8", errors="replace"), resp.geturl()
    except urllib.error.HTTPError as err:
        body = err.read().decode("utf-8", errors="replace") if err.fp else None
        return err.code, body, url


def load_transport(spec: str | None):
    if not spec:
        return http_get
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


def fetch(url: str, transport, timeout: float, wait: float, sleep=time.sleep) -> tuple[int, str | None, str, int]:
    """Fetch once; on HTTP 429 wait and try exactly once more."""
    status, body, final = transport(url, timeout)
    attempts = 1
    if status == 429:
        sleep(wait)
        status, body, final = transport(url, timeout)
        attempts = 2
    return status, body, final, attempts


class RequestPartition(InputPartition):
    def __init__(self, url: str):
        super().__init__(url)
        self.url = url


class RestReader(DataSourceReader):
    def __init__(self, options: dict, schema):
        self.options = options
        self.schema = schema

    def partitions(self):
        base = self.options.get("base_url", "")
        requests = json.loads(self.options.get("requests", "[]"))
        return [RequestPartition(request_url(base, r) if base else r) for r in requests]

    def read(self, partition: RequestPartition):
        transport = load_transport(self.options.get("transport"))
        timeout = float(self.options.get("timeout", TIMEOUT_SECONDS))
        wait = float(self.options.get("rate_limit_wait", RATE_LIMIT_WAIT_SECONDS))
        status, body, final, attempts = fetch(partition.url, transport, timeout, wait)
        yield (partition.url, final, status, dt.datetime.now(dt.timezone.utc), body, attempts)


class RestDataSource(DataSource):
    """``spark.read.format("shop_rest")``: one row per requested page."""

    @classmethod
    def name(cls) -> str:
        return "shop_rest"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema):
        return RestReader(self.options, schema)


def fetch_pages(spark, requests: list[str], base_url: str = "", transport: str | None = None, **options):
    """Register the source and read the given requests as a DataFrame of responses."""
    spark.dataSource.register(RestDataSource)
    reader = spark.read.format("shop_rest").option("requests", json.dumps(requests)).option("base_url", base_url)
    if transport:
        reader = reader.option("transport", transport)
    for k, v in options.items():
        reader = reader.option(k, str(v))
    return reader.load()
