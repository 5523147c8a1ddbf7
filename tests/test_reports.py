import collections
import math

import pytest

from revue.plans import reports as P
from tests import plain


@pytest.fixture(scope="module")
def current(sf):
    return plain.current_reviews(sf)


def test_current_reviews(spark, sf, current):
    got = {(r.id, r.reviewId): r.asDict() for r in P.current_reviews(spark, sf).collect()}
    assert got.keys() == current.keys()
    for k, row in current.items():
        assert got[k] == row


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def test_product_rating_summary(spark, sf, current):
    by_id = collections.defaultdict(list)
    for row in current.values():
        by_id[row["id"]].append(row)
    got = {r.id: r for r in P.product_rating_summary(spark, sf).collect()}
    assert got.keys() == by_id.keys()
    for pid, rows in by_id.items():
        g = got[pid]
        ratings = [r["reviewRating"] for r in rows if r["reviewRating"] is not None]
        answered = [r["reviewDoRecommend"] for r in rows if r["reviewDoRecommend"] is not None]
        names = collections.Counter(r["name"] for r in rows if r["name"] is not None)
        want_name = min(names, key=lambda n: (-names[n], n)) if names else None
        assert g.reviews == len(rows) and g.rated == len(ratings)
        assert _close(g.avg_rating, sum(ratings) / len(ratings) if ratings else None)
        share = sum(a.strip().lower() == "true" for a in answered) / len(answered) if answered else None
        assert _close(g.recommend_share, share)
        assert g.helpful_votes == sum(r["reviewNumHelpful"] or 0 for r in rows)
        assert g.name == want_name


def test_top_helpful_reviews(spark, sf, current):
    by_id = collections.defaultdict(list)
    for row in current.values():
        if row["reviewNumHelpful"] is not None:
            by_id[row["id"]].append(row)
    want = {}
    for pid, rows in by_id.items():
        rows.sort(key=lambda r: (-r["reviewNumHelpful"], r["reviewId"]))
        for place, r in enumerate(rows[:3], 1):
            want[(pid, place)] = r["reviewId"]
    got = {(r.id, r.place): r.reviewId for r in P.top_helpful_reviews(spark, sf).collect()}
    assert got == want


def test_top_products(spark, sf, current):
    counts = collections.Counter(r["id"] for r in current.values())
    order = sorted(counts, key=lambda i: (-counts[i], i))[:20]
    got = P.top_products_by_reviews(spark, sf).orderBy("place").collect()
    assert [r.id for r in got] == order
    assert [r.place for r in got] == list(range(1, len(order) + 1))


def test_recommend_rate_by_month_has_all_brands_row(spark, sf):
    rows = P.recommend_rate_by_month(spark, sf).collect()
    months = {r.month for r in rows}
    stars = {r.month for r in rows if r.brand == "*"}
    assert months == stars
    for m in months:
        total = sum(r.answered for r in rows if r.month == m and r.brand != "*")
        assert total == [r.answered for r in rows if r.month == m and r.brand == "*"][0]
