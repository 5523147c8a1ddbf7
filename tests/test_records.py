import json

import pytest

from revue.plans import records as P
from tests import plain


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_validate_matches_plain_reading(spark, which, request):
    folder = request.getfixturevalue(which)
    got = {(r.shard, r.seq): (r.good, r.reason) for r in P.json_parse_validate(spark, folder).collect()}
    want = {}
    for key, rec in plain.distinct_records(folder).items():
        reason, _ = plain.classify(bytes(rec["value"]))
        want[key] = (reason is None, reason)
    assert got == want


def test_review_rows_match_plain_reading(spark, sf):
    got = {(r.shard, r.seq): r.asDict() for r in P.json_to_review_row(spark, sf).collect()}
    want = {}
    for key, rec in plain.distinct_records(sf).items():
        reason, obj = plain.classify(bytes(rec["value"]))
        if reason is None:
            want[key] = plain.review_row(obj)
    assert set(got) == set(want)
    for key, row in want.items():
        g = {k: v for k, v in got[key].items() if k not in ("shard", "seq")}
        assert g == row, key


def test_literal_fields_parse_back(spark, sf):
    recs = plain.distinct_records(sf)
    for r in P.json_field_text_literal(spark, sf).collect():
        _, obj = plain.classify(bytes(recs[(r.shard, r.seq)]["value"]))
        for col, key in (("id", "id"), ("reviewId", "reviews.id"), ("brand", "brand")):
            text = getattr(r, col)
            if key not in obj:
                assert text == ""
            else:
                assert json.loads(text) == obj[key]


def test_drop_fields_keeps_order(spark, sf):
    recs = plain.distinct_records(sf)
    for r in P.json_drop_fields(spark, sf).collect():
        _, obj = plain.classify(bytes(recs[(r.shard, r.seq)]["value"]))
        want = [(k, v) for k, v in obj.items() if k not in ("id", "reviews.id")]
        got = json.loads(r.reviewJson, object_pairs_hook=list)
        assert [k for k, _ in got] == [k for k, _ in want]
        assert json.loads(r.reviewJson) == dict(want)


def test_decode_counts_replacements(spark, sf):
    recs = plain.distinct_records(sf)
    for r in P.decode_record_text(spark, sf).collect():
        raw = bytes(recs[(r.shard, r.seq)]["value"])
        text = raw.decode("utf-8", "replace")
        assert r.text == text
        assert r.replaced == text.count("�") - raw.count("�".encode())
