"""Analytics, sketches and the remaining reports against plain-Python readings."""

import collections
import datetime as dt
import json
import math
import re

import pytest

from revue.plans import analytics as A
from revue.plans import reports as P
from revue.plans import relational as REL
from revue.plans import sketches as K
from revue.plans import dataset as D
from revue.schema import REVIEW_COLUMNS
from tests import plain


@pytest.fixture(scope="module")
def current(sf):
    return list(plain.current_reviews(sf).values())


def trim(v):
    if v is None:
        return None
    t = v.strip()
    return t or None


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_top_terms(spark, sf, current):
    counts = collections.defaultdict(collections.Counter)
    for r in current:
        for t in re.split(r"[^\w]+|[\d_]+", (r["reviewText"] or "").lower()):
            if len(t) >= 3:
                counts[r["id"]][t] += 1
    want = {}
    for pid, c in counts.items():
        for place, (t, n) in enumerate(sorted(c.items(), key=lambda x: (-x[1], x[0]))[:5], 1):
            want[(pid, place)] = (t, n)
    got = {(r.id, r.place): (r.term, r.occurrences) for r in A.top_terms_per_product(spark, sf).collect()}
    assert got == want


def test_duplicate_review_texts(spark, sf, current):
    groups = collections.defaultdict(list)
    for r in current:
        norm = re.sub(r"\s+", " ", (r["reviewText"] or "").lower()).strip()
        if norm:
            groups[norm].append(r)
    want = {}
    for norm, rows in groups.items():
        authors = {(r["id"], (r["reviewUsername"].strip() if r["reviewUsername"] is not None else None)) for r in rows}
        if len(authors) > 1:
            reviewers = {r["reviewUsername"].strip() for r in rows if r["reviewUsername"] is not None}
            want[norm] = (len(rows), len({r["id"] for r in rows}), len(reviewers))
    got = {r.norm: (r.reviews, r.products, r.reviewers) for r in A.duplicate_review_texts(spark, sf).collect()}
    assert got == want


def reviewer_edges(current):
    edges = collections.defaultdict(set)
    for r in current:
        name = trim(r["reviewUsername"])
        if name:
            edges[name].add(r["id"])
    return edges


def test_components(spark, sf, current):
    parent = {r["id"]: r["id"] for r in current}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for ids in reviewer_edges(current).values():
        ids = sorted(ids)
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = collections.defaultdict(list)
    for p in parent:
        members[find(p)].append(p)
    want = {p: (min(ms), len(ms)) for ms in members.values() for p in ms}
    got = {r.id: (r.component, r.size) for r in A.reviewer_product_components(spark, sf).collect()}
    assert got == want


def test_co_reviewed_products(spark, sf, current):
    by_product = collections.defaultdict(set)
    for name, ids in reviewer_edges(current).items():
        for p in ids:
            by_product[p].add(name)
    want = {}
    products = sorted(by_product)
    for i, a in enumerate(products):
        for b in products[i + 1:]:
            shared = len(by_product[a] & by_product[b])
            if shared >= 3:
                want[(a, b)] = (shared, shared / len(by_product[a] | by_product[b]))
    got = {(r.id_a, r.id_b): (r.shared, r.jaccard) for r in A.co_reviewed_products(spark, sf).collect()}
    assert set(got) == set(want)
    for k in want:
        assert got[k][0] == want[k][0] and close(got[k][1], want[k][1])


def test_sliding_product_rating(spark, sf, current):
    acc = collections.defaultdict(list)
    for r in current:
        day = plain.day_of(r["reviewDate"])
        if day is None or r["reviewRating"] is None:
            continue
        for back in range(7):
            acc[(day - dt.timedelta(days=back), r["id"])].append(r["reviewRating"])
    got = {(r.window_start, r.id): (r.reviews, r.avg_rating) for r in A.sliding_product_rating(spark, sf).collect()}
    assert set(got) == set(acc)
    for k, v in acc.items():
        assert got[k][0] == len(v) and close(got[k][1], sum(v) / len(v))


def test_reviewer_sessions(spark, sf):
    events = collections.defaultdict(list)
    for r in plain.parsed_records(sf).values():
        if r["reason"] is None:
            row = plain.review_row(r["obj"])
            name = trim(row["reviewUsername"])
            if name:
                events[name].append((r["arrival_ts"], row["id"]))
    want = {}
    for name, evs in events.items():
        evs.sort(key=lambda e: e[0])
        session = [evs[0]]
        for e in evs[1:] + [None]:
            if e is not None and e[0] - session[-1][0] < dt.timedelta(minutes=30):
                session.append(e)
                continue
            want[(name, session[0][0])] = (session[-1][0], len(session), len({p for _, p in session if p is not None}))
            if e is not None:
                session = [e]
    got = {(r.reviewer, r.session_start): (r.session_end, r.records, r.products)
           for r in A.reviewer_sessions(spark, sf).collect()}
    assert got == want


def test_distinct_reviewers_within_error(spark, sf, current):
    names = collections.defaultdict(set)
    rows = collections.Counter()
    for r in current:
        name = trim(r["reviewUsername"])
        if name:
            names[r["id"]].add(name)
            rows[r["id"]] += 1
    got = {r.id: (r.reviewers, r.exact_reviews) for r in K.approx_distinct_reviewers(spark, sf).collect()}
    assert set(got) == set(names)
    for p, ns in names.items():
        est, exact_rows = got[p]
        assert exact_rows == rows[p]
        if len(ns) <= 100:
            assert est == len(ns)
        else:
            assert abs(est - len(ns)) <= 0.1 * len(ns)


def test_helpful_quantiles_ranks(spark, sf, current):
    groups = collections.defaultdict(list)
    for r in current:
        if r["reviewNumHelpful"] is not None:
            groups[trim(r["brand"])].append(r["reviewNumHelpful"])
    got = {r.brand: r for r in K.approx_helpful_quantiles(spark, sf).collect()}
    assert set(got) == set(groups)
    for brand, vals in groups.items():
        vals.sort()
        n = len(vals)
        g = got[brand]
        assert g.n == n
        tol = max(1, 0.01 * n)
        for q, v in ((0.5, g.p50), (0.9, g.p90)):
            ranks = [i for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(i - q * n) for i in ranks + [ranks[-1] + 1]) <= tol + 1


def test_heavy_hitters(spark, sf):
    counts = collections.Counter()
    for r in plain.parsed_records(sf).values():
        if r["reason"] is None:
            pid = plain.review_row(r["obj"])["id"]
            if pid is not None:
                counts[pid] += 1
    n = sum(counts.values())
    got = {r.id: r.records for r in K.heavy_hitter_products(spark, sf).collect()}
    for p, c in counts.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.009 * n:
            assert p not in got
    for p, est in got.items():
        assert abs(est - counts[p]) <= 0.001 * n


def test_daily_products(spark, sf):
    days = collections.defaultdict(set)
    rows = collections.Counter()
    for r in plain.parsed_records(sf).values():
        if r["reason"] is None:
            pid = plain.review_row(r["obj"])["id"]
            if pid is not None:
                days[r["arrival_ts"].date()].add(pid)
                rows[r["arrival_ts"].date()] += 1
    got = {r.arrival_day: (r.products, r.records) for r in K.approx_daily_products(spark, sf).collect()}
    assert set(got) == set(days)
    for d, ids in days.items():
        assert got[d][1] == rows[d]
        assert got[d][0] == len(ids) if len(ids) <= 100 else abs(got[d][0] - len(ids)) <= 0.05 * len(ids)


def test_near_duplicates_against_brute_force(spark):
    # Review texts made up for the test: near copies, an exact copy, and unrelated texts.
    import random

    rnd = random.Random(7)
    vocab = [f"w{i}" for i in range(400)]
    base = [rnd.choice(vocab) for _ in range(60)]
    near = list(base)
    near[30] = "changed"
    far = [rnd.choice(vocab) for _ in range(60)]
    rows = [("P1", "1", " ".join(base)), ("P2", "1", " ".join(near)), ("P3", "7", " ".join(base).upper()),
            ("P4", "1", " ".join(far)), ("P5", "1", "short text only"), ("P6", "2", None)]
    df = spark.createDataFrame(rows, "id string, reviewId string, reviewText string")
    from revue.operators.similarity import near_duplicate_pairs

    def shingles(t):
        w = t.lower().split()
        return {" ".join(w[i:i + 3]) for i in range(len(w) - 2)}

    want = {}
    texts = [(a, b, t) for a, b, t in rows if t is not None and len(t.split()) >= 30]
    for i, (a1, r1, t1) in enumerate(texts):
        for a2, r2, t2 in texts[i + 1:]:
            s1, s2 = shingles(t1), shingles(t2)
            sim = len(s1 & s2) / len(s1 | s2)
            if sim >= 0.8:
                want[tuple(sorted([(a1, r1), (a2, r2)]))] = sim
    got = {((r.id_a, r.review_a), (r.id_b, r.review_b)): r.similarity for r in near_duplicate_pairs(df).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-9


def test_brand_and_length_reports(spark, sf, current):
    brands = collections.defaultdict(list)
    for r in current:
        brands[trim(r["brand"])].append(r)
    got = {r.brand: r for r in P.brand_rating_summary(spark, sf).collect()}
    assert set(got) == set(brands)
    for b, rows in brands.items():
        rated = [r["reviewRating"] for r in rows if r["reviewRating"] is not None]
        g = got[b]
        assert g.products == len({r["id"] for r in rows}) and g.reviews == len(rows)
        assert close(g.avg_rating, sum(rated) / len(rated) if rated else None)
        assert close(g.low_share, sum(x in (1, 2) for x in rated) / len(rated) if rated else None)
    lengths = collections.defaultdict(list)
    for r in current:
        lengths[r["reviewRating"]].append(r["reviewText"])
    got = {r.rating: r for r in P.review_length_stats(spark, sf).collect()}
    assert set(got) == set(lengths)
    for k, texts in lengths.items():
        ls = [len(t) if t is not None else 0 for t in texts]
        assert got[k].reviews == len(texts) and got[k].max_length == max(ls)
        assert close(got[k].avg_length, sum(ls) / len(ls))
        assert got[k].empty == sum(1 for t in texts if t is None or not t.strip())


def test_reviewer_activity_and_daily_counts(spark, sf, current):
    by = collections.defaultdict(list)
    for r in current:
        name = trim(r["reviewUsername"])
        if name:
            by[name].append(r)
    got = {r.reviewer: r for r in P.reviewer_activity(spark, sf).collect()}
    assert set(got) == set(by)
    for name, rows in by.items():
        days = [d for d in (plain.day_of(r["reviewDate"]) for r in rows) if d]
        g = got[name]
        assert (g.reviews, g.products) == (len(rows), len({r["id"] for r in rows}))
        assert (g.first_day, g.last_day) == ((min(days), max(days)) if days else (None, None))
    daily = collections.defaultdict(list)
    for r in current:
        d = plain.day_of(r["reviewDate"])
        if d:
            daily[d].append(r)
    got = {r.review_day: (r.reviews, r.products) for r in P.daily_review_counts(spark, sf).collect()}
    assert got == {d: (len(rs), len({r["id"] for r in rs})) for d, rs in daily.items()}


def test_relational_upsert(spark, sf, current):
    got = {(r.id, r.reviewId): r for r in REL.relational_upsert(spark, sf).collect()}
    stream_keys = {(r["id"], r["reviewId"]) for r in current}
    for k in stream_keys:
        assert got[k].source == "stream"
    assert all(r.source == "table" for k, r in got.items() if k not in stream_keys)


def test_row_to_json_parses_back(spark, sf):
    rows = plain.table(sf, "review_rows")
    got = REL.row_to_json(spark, sf).collect()
    assert len(got) == len(rows)
    want = collections.Counter(tuple(r[c] for c in REVIEW_COLUMNS) for r in rows)
    back = collections.Counter()
    for r in got:
        obj = json.loads(r.json, object_pairs_hook=list)
        assert [k for k, _ in obj] == REVIEW_COLUMNS
        back[tuple(v for _, v in obj)] += 1
    assert back == want


def test_replay_records_read_back(spark, sf):
    from revue.plans.dataset import prepare_dataset

    numbered = {r.row_no: r.asDict() for r in prepare_dataset(spark, sf).collect()}
    shard_of = {}
    for r in D.replay_as_records(spark, sf).collect():
        reason, obj = plain.classify(r.value.encode())
        assert reason is None
        row = plain.review_row(obj)
        src = numbered[r.seq]
        assert row["id"] == src["id"] and row["reviewId"] == src["reviews_id"]
        assert row["reviewText"] == src["reviews_text"]
        assert shard_of.setdefault(src["id"], r.shard) == r.shard
