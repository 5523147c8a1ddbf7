"""Straightforward Python readings of the record rules, used as test oracles.

They load whole tables into the test process, so they are only for the
small test tables.
"""

from __future__ import annotations

import json
import math
import os

import pyarrow.parquet as pq

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
ROW_KEYS = [
    ("id", "id"), ("reviewId", "reviews.id"), ("name", "name"), ("brand", "brand"),
    ("reviewDate", "reviews.date"), ("reviewDoRecommend", "reviews.doRecommend"),
    ("reviewNumHelpful", "reviews.numHelpful"), ("reviewRating", "reviews.rating"),
    ("reviewText", "reviews.text"), ("reviewTitle", "reviews.title"), ("reviewUsername", "reviews.username"),
]


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def distinct_records(folder):
    seen = {}
    for r in table(folder, "stream_records"):
        seen.setdefault((r["shard"], r["seq"]), r)
    return seen


def _reject_constant(name):
    raise ValueError(name)


def classify(value: bytes):
    """(reason, object) for one record value; reason None means good."""
    if len(value) == 0:
        return "empty", None
    text = value.decode("utf-8", "replace")
    pairs_seen = []

    def hook(pairs):
        pairs_seen.append(pairs)
        return dict(pairs)

    try:
        obj = json.loads(text, object_pairs_hook=hook, parse_constant=_reject_constant)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "not_object", None
    top = pairs_seen[-1]
    if len({k for k, _ in top}) != len(top):
        return "duplicate_key", None
    for key in ("reviews.rating", "reviews.numHelpful"):
        v = obj.get(key)
        if v is None:
            continue
        if isinstance(v, bool) or not isinstance(v, (int, float)):
            return "bad_number", None
        t = math.trunc(v) if not math.isinf(v) else v
        if not (INT_MIN <= t <= INT_MAX):
            return "bad_number", None
    return None, obj


def plain_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"))


def plain_int(v):
    if v is None:
        return None
    return int(math.trunc(v))


def review_row(obj):
    out = {}
    for col, key in ROW_KEYS:
        v = obj.get(key)
        out[col] = plain_int(v) if col in ("reviewNumHelpful", "reviewRating") else plain_text(v)
    return out


def good_rows(folder):
    """(shard, seq) -> (arrival_ts, review row) for good records."""
    out = {}
    for key, rec in distinct_records(folder).items():
        reason, obj = classify(bytes(rec["value"]))
        if reason is None:
            out[key] = (rec["arrival_ts"], review_row(obj))
    return out


def current_reviews(folder):
    best = {}
    for (shard, seq), (ts, row) in good_rows(folder).items():
        if row["id"] is None or row["reviewId"] is None:
            continue
        k = (row["id"], row["reviewId"])
        order = (ts, shard, seq)
        if k not in best or order > best[k][0]:
            best[k] = (order, dict(row, arrival_ts=ts.replace(tzinfo=None)))
    return {k: v[1] for k, v in best.items()}


def utc(ts):
    import datetime as dt

    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def parsed_records(folder):
    """(shard, seq) -> dict(rec fields, reason, obj) for distinct records."""
    out = {}
    for key, rec in distinct_records(folder).items():
        reason, obj = classify(bytes(rec["value"]))
        out[key] = dict(rec, arrival_ts=utc(rec["arrival_ts"]), reason=reason, obj=obj)
    return out


def day_of(text):
    import datetime as dt
    import re

    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text[:10]):
        return None
    try:
        return dt.date.fromisoformat(text[:10])
    except ValueError:
        return None


def doc_payload(obj):
    return {k: v for k, v in obj.items() if k not in ("id", "reviews.id")}
