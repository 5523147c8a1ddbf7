"""Remaining jobs against plain-Python readings."""

import collections
import datetime as dt
import json
import math
import re


from revue.plans import analytics as A
from revue.plans import records as RC
from revue.plans import relational as REL
from revue.plans import reports as P
from revue.schema import REVIEW_COLUMNS
from tests import plain

REQUIRED = ["id", "name", "brand", "reviews.date", "reviews.doRecommend", "reviews.id", "reviews.numHelpful",
            "reviews.rating", "reviews.text", "reviews.title", "reviews.username"]
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def accepted(sf):
    return {f["file_id"]: f for f in plain.table(sf, "landing_files")
            if f["file_name"].endswith(".csv") and all(h in f["header"].split(",") for h in REQUIRED)}


def to_int(cell):
    if cell is None or not NUMBER.fullmatch(cell):
        return None
    v = math.trunc(float(cell))
    return v if -(2**31) <= v < 2**31 else None


def batch_row(line):
    m = {"id": "id", "reviewId": "reviews_id", "name": "name", "brand": "brand", "reviewDate": "reviews_date",
         "reviewDoRecommend": "reviews_doRecommend", "reviewNumHelpful": "reviews_numHelpful",
         "reviewRating": "reviews_rating", "reviewText": "reviews_text", "reviewTitle": "reviews_title",
         "reviewUsername": "reviews_username"}
    return {c: to_int(line[h]) if c in ("reviewNumHelpful", "reviewRating") else line[h] for c, h in m.items()}


def test_rating_distribution(spark, sf):
    counts = collections.Counter()
    for r in plain.current_reviews(sf).values():
        if r["reviewRating"] in (1, 2, 3, 4, 5):
            counts[(r["id"], r["reviewRating"])] += 1
    totals = collections.Counter()
    for (p, _), n in counts.items():
        totals[p] += n
    got = {(r.id, r.rating): (r.reviews, r.share) for r in P.rating_distribution(spark, sf).collect()}
    assert set(got) == set(counts)
    for k, n in counts.items():
        assert got[k][0] == n and math.isclose(got[k][1], n / totals[k[0]])


def test_late_review_report(spark, sf):
    want = set()
    for (shard, seq), r in plain.parsed_records(sf).items():
        if r["reason"] is None:
            day = plain.day_of(plain.review_row(r["obj"])["reviewDate"])
            if day is not None and (r["arrival_ts"].date() - day).days > 7:
                want.add((shard, seq, (r["arrival_ts"].date() - day).days))
    got = {(r.shard, r.seq, r.lag_days) for r in P.late_review_report(spark, sf).collect()}
    assert got == want


def test_batch_stream_reconcile(spark, sf):
    ok = accepted(sf)
    latest = {}
    for line in plain.table(sf, "landing_rows"):
        f = ok.get(line["file_id"])
        if f is None:
            continue
        row = batch_row(line)
        if row["id"] is None or row["reviewId"] is None:
            continue
        order = (f["landed_at"], f["file_id"], line["line_no"])
        k = (row["id"], row["reviewId"])
        if k not in latest or order > latest[k][0]:
            latest[k] = (order, row)
    stream = plain.current_reviews(sf)
    want = {}
    for k in set(stream) | set(latest):
        s, b = stream.get(k), latest.get(k, (None, None))[1]
        both = s is not None and b is not None
        want[k] = (s is not None, b is not None,
                   (s["reviewRating"] == b["reviewRating"]) if both else None,
                   (s["reviewText"] == b["reviewText"]) if both else None)
    got = {(r.id, r.reviewId): (r.in_stream, r.in_batch, r.same_rating, r.same_text)
           for r in REL.batch_stream_reconcile(spark, sf).collect()}
    assert got == want


def test_fan_out_agrees(spark, sf):
    rows = {(r.shard, r.seq): r for r in RC.json_to_review_row(spark, sf).collect()}
    docs = {(r.shard, r.seq): r for r in RC.json_to_review_doc(spark, sf).collect()}
    both = RC.stream_fan_out(spark, sf).collect()
    assert len(both) == len(rows) == len(docs)
    for r in both:
        k = (r.shard, r.seq)
        assert (r.id, r.reviewId) == (rows[k].id, rows[k].reviewId) == (docs[k].id, docs[k].reviewId)
        assert json.loads(r.reviewJson) == json.loads(docs[k].reviewJson)
        assert (r.reviewRating, r.reviewText, r.reviewUsername) == (
            rows[k].reviewRating, rows[k].reviewText, rows[k].reviewUsername)


def test_recommend_rate_by_month(spark, sf):
    acc = collections.defaultdict(lambda: [0, 0])
    for r in plain.current_reviews(sf).values():
        day = plain.day_of(r["reviewDate"])
        if r["reviewDoRecommend"] is None or day is None:
            continue
        month = day.replace(day=1)
        brand = (r["brand"] or "").strip() or None
        yes = r["reviewDoRecommend"].strip().lower() == "true"
        for key in ((month, brand), (month, "*")):
            acc[key][0] += 1
            acc[key][1] += yes
    got = {(r.month, r.brand): (r.answered, r.recommend, r.share) for r in P.recommend_rate_by_month(spark, sf).collect()}
    assert got == {k: (a, y, y / a) for k, (a, y) in acc.items()}


def test_rating_drop_alert(spark, sf):
    days = collections.defaultdict(list)
    for r in plain.parsed_records(sf).values():
        if r["reason"] is None:
            row = plain.review_row(r["obj"])
            if row["id"] is not None and row["reviewRating"] is not None:
                days[(r["arrival_ts"].date(), row["id"])].append(row["reviewRating"])
    want = {k: (len(v), sum(v) / len(v), sum(x in (1, 2) for x in v))
            for k, v in days.items() if len(v) >= 5 and sum(v) / len(v) < 3.0}
    got = {(r.arrival_day, r.id): (r.records, r.avg_rating, r.low) for r in A.rating_drop_alert(spark, sf).collect()}
    assert set(got) == set(want)
    for k in want:
        assert got[k][0] == want[k][0] and math.isclose(got[k][1], want[k][1]) and got[k][2] == want[k][2]


def test_prepared_backfill_values(spark, sf):
    from revue.plans import dataset as D

    counters = collections.Counter()
    want = collections.Counter()
    for r in sorted(plain.table(sf, "review_dump"), key=lambda r: r["row_no"]):
        counters[r["id"]] += 1
        want[(r["id"], str(counters[r["id"]]), r["name"], r["brand"], r["reviews_date"], r["reviews_doRecommend"],
              to_int(r["reviews_numHelpful"]), to_int(r["reviews_rating"]), r["reviews_text"], r["reviews_title"],
              r["reviews_username"])] += 1
    got = collections.Counter(tuple(r) for r in D.prepared_backfill(spark, sf).collect())
    assert got == want


def test_relational_upsert_rows(spark, sf):
    def unq(v):
        if v is None or v == "null":
            return None
        if len(v) >= 2 and v.startswith('"') and v.endswith('"'):
            try:
                d = json.loads(v)
                if isinstance(d, str):
                    return d
            except ValueError:
                pass
        return v

    def key_order(row):
        return tuple((0,) if v is None else (1, v) for v in row)

    old = {}
    for r in plain.table(sf, "review_rows"):
        row = tuple(r[c] if c in ("reviewNumHelpful", "reviewRating") else unq(r[c]) for c in REVIEW_COLUMNS)
        if row[0] is None or row[1] is None:
            continue
        k = row[:2]
        if k not in old or key_order(row) > key_order(old[k]):
            old[k] = row
    want = {k: (v, "table") for k, v in old.items()}
    for k, r in plain.current_reviews(sf).items():
        want[k] = (tuple(r[c] for c in REVIEW_COLUMNS), "stream")
    got = {(r.id, r.reviewId): (tuple(r[c] for c in REVIEW_COLUMNS), r.source) for r in REL.relational_upsert(spark, sf).collect()}
    assert got == want
