"""Jobs without SQL checked against plain-Python versions over the same tables."""

import datetime as dt
import json
import os
import re
from decimal import ROUND_HALF_UP, Decimal

import duckdb

from shoplake.plans import payloads
from shoplake.streaming import jobs

ENVELOPE = {"products": "products", "users": "users", "carts": "carts", "product_categories": "categories"}
VALID = re.compile(r"[0-9]{14}")
INSTANT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})")


def fetch(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(sql.replace("{dir}", folder)).fetchall()


def kind(x):
    if x is None:
        return "null"
    if isinstance(x, bool):
        return "boolean"
    if isinstance(x, int):
        return "bigint"
    if isinstance(x, float):
        return "double"
    if isinstance(x, str):
        return "string"
    return "struct" if isinstance(x, dict) else "array"


def python_payloads(folder):
    rows = fetch(folder, "SELECT response_id, batch_id, dataset, http_status, body FROM '{dir}/api_responses.parquet'")
    first = {}
    for r in rows:
        first.setdefault(r[0], r)
    audit, unwrap, kinds = {}, {}, {}
    for rid, batch, ds, status, body in first.values():
        a = audit.setdefault((batch, ds), [0, 0, 0, 0, 0, 0])
        a[0] += 1
        a[1 if status == 200 else 2 if status == 429 else 3] += 1
        if status != 200:
            continue
        try:
            value = json.loads(body) if body is not None else None
            parsed = body is not None
        except ValueError:
            parsed = False
        if not parsed:
            a[4] += 1
            continue
        if isinstance(value, list):
            recs = value
        elif isinstance(value, dict):
            inner = value.get(ENVELOPE[ds])
            recs = inner if isinstance(inner, list) else [value]
        else:
            recs = []
        a[5] += len(recs)
        for i, rec in enumerate(recs):
            rid_v = rec.get("id") if isinstance(rec, dict) else None
            integral = isinstance(rid_v, int) and not isinstance(rid_v, bool)
            unwrap[(rid, i)] = (batch, ds, rid_v if integral else None, len(rec) if isinstance(rec, dict) else None)
            stack = [((), rec)]
            while stack:
                steps, val = stack.pop()
                children = []
                if isinstance(val, dict):
                    children = [(steps + ("." + k,), x) for k, x in val.items()]
                elif isinstance(val, list):
                    children = [(steps + ("[]",), x) for x in val]
                for s, x in children:
                    kinds.setdefault((ds, batch, s), set()).add(kind(x))
                    stack.append((s, x))
    types = {}
    for key, seen in kinds.items():
        s = sorted(seen - {"null"})
        types[key] = "null" if not s else s[0] if len(s) == 1 else "double" if s == ["bigint", "double"] else "string"
    kept = {}
    for (ds, batch, steps), t in types.items():
        ok = all(
            types.get((ds, batch, steps[:k])) == ("array" if steps[k] == "[]" else "struct") for k in range(1, len(steps))
        )
        if ok:
            kept[(ds, batch, "".join(steps).lstrip("."))] = t
    return audit, unwrap, kept


def test_payload_jobs_equal_python(spark, sf001):
    audit, unwrap, types = python_payloads(sf001)
    got_audit = {
        (r.batch_id, r.dataset): [r.responses, r.ok, r.rate_limited, r.failed, r.unparseable, r.records]
        for r in payloads.payload_fetch_audit(spark, sf001).collect()
    }
    assert got_audit == audit
    got_unwrap = {
        (r.response_id, r.position): (r.batch_id, r.dataset, r.record_id, r.record_keys)
        for r in payloads.unwrap_payload_records(spark, sf001).collect()
    }
    assert got_unwrap == unwrap
    got_types = {(r.dataset, r.batch_id, r.path): r.type for r in payloads.infer_payload_schema(spark, sf001).collect()}
    assert got_types == types


def test_review_days_equal_python(spark, sf0001):
    rows = fetch(sf0001, "SELECT id, batch_id, reviews FROM '{dir}/product_feed.parquet'")
    best = {}
    for pid, batch, reviews in rows:
        if pid is None or batch is None or not VALID.fullmatch(batch):
            continue
        for r in reviews or []:
            if r is None or r["reviewerEmail"] is None or r["date"] is None or not INSTANT.fullmatch(r["date"]):
                continue
            try:
                instant = dt.datetime.fromisoformat(r["date"].replace("Z", "+00:00")).astimezone(dt.timezone.utc)
            except ValueError:
                continue
            key = (pid, r["reviewerEmail"], instant)
            # Greatest batch first, then the lower rating; a missing rating loses the tie.
            rank = (batch, -r["rating"] if r["rating"] is not None else -(10**9))
            if key not in best or rank > best[key][0]:
                best[key] = (rank, r["rating"])
    per_day = {}
    for (pid, email, instant), (_, rating) in best.items():
        per_day.setdefault(instant.date(), []).append(rating)
    want = {}
    for day, ratings in per_day.items():
        rated = [x for x in ratings if x is not None]
        avg = None
        if rated:
            avg = float((Decimal(sum(rated)) / Decimal(len(rated))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        want[day] = (len(ratings), avg)
    got = {r.review_date: (r.reviews, r.avg_rating) for r in jobs.streaming_review_daily_counts(spark, sf0001).collect()}
    assert got == want


def test_folder_is_given():
    assert os.environ.get("TEST_DATA_DIR")


def same_value(conformed, original):
    """A conformed value carries the original: numbers widened, nested values in text fields as JSON."""
    if isinstance(conformed, dict):
        return isinstance(original, dict) and all(same_value(v, original.get(k)) for k, v in conformed.items()) and all(
            k in conformed or v is None or v == {} for k, v in original.items()
        )
    if isinstance(conformed, list):
        return isinstance(original, list) and len(conformed) == len(original) and all(
            same_value(a, b) for a, b in zip(conformed, original)
        )
    if isinstance(conformed, str) and not isinstance(original, str):
        return json.loads(conformed) == original
    if isinstance(conformed, bool) or isinstance(original, bool):
        return conformed == original
    if isinstance(conformed, (int, float)) and isinstance(original, (int, float)):
        return float(conformed) == float(original)
    return conformed == original


def test_conformed_records_round_trip(spark, sf001):
    originals = {}
    for rid, ds, body, status in fetch(sf001, "SELECT response_id, dataset, body, http_status FROM '{dir}/api_responses.parquet'"):
        if status != 200 or (rid, 0) in originals:
            continue
        try:
            value = json.loads(body) if body is not None else None
        except ValueError:
            continue
        if isinstance(value, list):
            recs = value
        elif isinstance(value, dict):
            inner = value.get(ENVELOPE[ds])
            recs = inner if isinstance(inner, list) else [value]
        else:
            recs = []
        for i, rec in enumerate(recs):
            originals[(rid, i)] = rec
    rows = payloads.conform_payload_records(spark, sf001).collect()
    assert len(rows) == len(originals)
    bad = [(r.response_id, r.position) for r in rows if not same_value(json.loads(r.record), originals[(r.response_id, r.position)])]
    assert not bad, bad[:5]
