"""Stream health, micro-batch and wide-view queries against plain-Python readings."""

import collections
import datetime as dt
import json

import pytest
from revue.plans import wide as W
from tests import plain


@pytest.fixture(scope="module", params=["sf", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def recs(folder):
    return plain.parsed_records(folder)


def _hour(ts):
    return ts.replace(minute=0, second=0, microsecond=0)


def _docs_in_order(recs):
    for k in sorted(recs, key=lambda k: (recs[k]["arrival_ts"], k[0], k[1])):
        r = recs[k]
        if r["reason"] is None:
            row = plain.review_row(r["obj"])
            yield k, r, row["id"], row["reviewId"], plain.doc_payload(r["obj"])


def test_pivot_first_and_map(spark, folder, recs):
    first = {}
    products = set()
    for _, _, pid, rid, payload in _docs_in_order(recs):
        if pid is None:
            continue
        products.add(pid)
        if rid is not None:
            first.setdefault((pid, rid), payload)
    got = {r.id: r for r in W.pivot_first(spark, folder).collect()}
    assert set(got) == products
    for pid, row in got.items():
        for v in ("1", "2", "3"):
            cell = row[v]
            want = first.get((pid, v))
            assert (json.loads(cell) if cell is not None else None) == want
    maps = {r.id: {k: json.loads(v) for k, v in r.reviews.items()} for r in W.review_map_per_product(spark, folder).collect()}
    want_maps = collections.defaultdict(dict)
    for (pid, rid), payload in first.items():
        want_maps[pid][rid] = payload
    assert maps == dict(want_maps)


def test_new_product_alerts(spark, folder, recs):
    known = {r["id"] for r in plain.table(folder, "wide_items")}
    want, counts = {}, collections.Counter()
    for k, r, pid, _, _ in _docs_in_order(recs):
        if pid is None or pid in known:
            continue
        counts[pid] += 1
        want.setdefault(pid, (k[0], k[1], plain.review_row(r["obj"])["name"]))
    got = {r.id: ((r.shard, r.seq, r.name), r.records) for r in W.new_product_alerts(spark, folder).collect()}
    assert got == {p: (v, counts[p]) for p, v in want.items()}


def test_wide_items_explode(spark, folder):
    want = {}
    for item in plain.table(folder, "wide_items"):
        for cell in item["reviews"] or []:
            rid = cell["review_id"]
            try:
                v = json.loads(rid)
                if isinstance(v, str) and rid.startswith('"'):
                    rid = v
            except (ValueError, TypeError):
                pass
            want[(item["id"], rid)] = (cell["review_json"], item["batch_id"])
    got = {(r.id, r.review_id): (r.review_json, r.batch_id) for r in W.wide_items_explode(spark, folder).collect()}
    assert got == want
