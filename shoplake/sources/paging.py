"""Crawl of a paged dataset whose size only its answers tell.

The first page is asked for alone. Its total gives the other pages, which the
executors fetch in parallel, some pages a task. All answers land in one table of
responses, whatever their status, and records are read from there. A page that a
lost executor had fetched is fetched again and lands once. What the source gains
during a crawl is left to the next one.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplake.sources import payloads
from shoplake.sources.rest import RATE_LIMIT_WAIT_SECONDS, TIMEOUT_SECONDS, fetch, http_get

LANDED = "skip bigint, request_url string, http_status int, fetched_at timestamp, body string, attempts int"
_ARROW = pa.schema([
    ("skip", pa.int64()), ("request_url", pa.string()), ("http_status", pa.int32()),
    ("fetched_at", pa.timestamp("us", "UTC")), ("body", pa.string()), ("attempts", pa.int32()),
])


class IncompleteCrawl(RuntimeError):
    """Some pages gave no usable answer; the landed table tells which."""


def fetched(pages: DataFrame, url: str, limit: int, transport: Callable, sleep: Callable) -> DataFrame:
    """The answers to the pages that begin at ``id``; after a 429, a page is asked for once more."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for skip in batch.column("id").to_pylist():
                page = url.format(limit=limit, skip=skip)
                status, body, _, attempts = fetch(page, transport, TIMEOUT_SECONDS, RATE_LIMIT_WAIT_SECONDS, sleep)
                row = {"skip": skip, "request_url": page, "http_status": status, "fetched_at": dt.datetime.now(dt.timezone.utc), "body": body, "attempts": attempts}
                yield pa.RecordBatch.from_pylist([row], schema=_ARROW)

    return pages.mapInArrow(ask, LANDED)


def crawl(spark: SparkSession, url: str, landed: str, limit: int = 100, tasks: int = 16,
          transport: Callable = http_get, sleep: Callable = time.sleep) -> DataFrame:
    """Fetch every page of ``url``, which holds ``{limit}`` and ``{skip}``, into the new table ``landed``.

    At most ``tasks`` pages are asked for at a time. ``transport`` takes (url,
    timeout) and returns (status, body, final url). No page at or beyond the total
    is asked for, but for the first. Raises :class:`IncompleteCrawl` if a page
    stays without a usable answer.
    """
    def land(pages: DataFrame) -> int:
        fetched(pages, url, limit, transport, sleep).write.mode("append").parquet(landed)
        total = F.when(F.col("http_status") == 200, F.get_json_object("body", "$.total").try_cast("bigint"))
        state = spark.read.parquet(landed).agg(F.max(total).alias("total"), F.count_if(total.isNull()).alias("failed")).first()
        if state.failed:
            raise IncompleteCrawl(f"{state.failed} pages without a usable answer in {landed}")
        return state.total

    total = land(spark.range(1))
    if total > limit:
        land(spark.range(limit, total, limit, min(tasks, -(-total // limit))))
    return spark.read.parquet(landed)


def crawled_records(responses: DataFrame, dataset: str, fields: str) -> DataFrame:
    """One row per record of crawled answers: the ``fields`` (a DDL string), ``skip`` and ``attempts`` of its page."""
    named = responses.withColumns({"response_id": F.col("skip"), "dataset": F.lit(dataset)})
    records = payloads.records(payloads.parse(named, as_written=True))
    return records.withColumn("row", payloads.typed(F.col("record"), StructType.fromDDL(fields))).where("row is not null").select("row.*", "skip", "attempts")
