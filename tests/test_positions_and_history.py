"""Saved positions, versions of reviews, repeated appends and missed reviews, against plain Python readings."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from revue.functions import records as R
from revue.operators.records import parse_records
from revue.plans import dataset, relational, reports
from revue.schema import REVIEW_COLUMNS
from revue.sources.tables import read_table
from tests import plain


# made-up stream values: numbers in unusual spellings and deliberately broken UTF-8
@pytest.mark.parametrize(
    "value, text",
    [
        (b'{"id":12}', "12"), (b'{"id":12.0}', "12.0"), (b'{"x":7,"id":1.50}', "1.50"), (b'{"id":-1e5}', "-1e5"),
        (b'{"id":12345678901234567890123456789012345678901234}', "12345678901234567890123456789012345678901234"),
        (b'{"y":"1.0 \\" 2.0","id":2.0}', "2.0"), (b'{"id":"1.50"}', "1.50"), (b'{"id":null}', None), (b'{"id":true}', "true"),
        (b'{"id":"\xe2\x82"}', "��"), (b'{"id":"\xe2\x82\xac\xff"}', "€�"),
        (b'{"id":"\xf0\x9f\x98"}', "�" * 3), (b'{"id":"\xed\xa0\x80\xc0\xaf"}', "�" * 5),
    ],
)
def test_field_text_is_exact(spark, value, text):
    row = parse_records(spark.createDataFrame([(bytearray(value),)], "value binary"))
    assert row.select(R.field_text(F.col("doc"), "id")).first()[0] == text


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_edit_history(spark, which, request):
    folder = request.getfixturevalue(which)
    by_review = defaultdict(list)
    for (shard, seq), (ts, row) in plain.good_rows(folder).items():
        if row["id"] is not None and row["reviewId"] is not None:
            content = tuple(row[c] for c in REVIEW_COLUMNS[2:])
            by_review[row["id"], row["reviewId"]].append((plain.utc(ts), shard, seq, content))
    want = set()
    for key, records in by_review.items():
        records.sort(key=lambda r: r[:3])
        starts = [r for before, r in zip([None, *records], records) if before is None or before[3] != r[3]]
        ends = [r[0] for r in starts[1:]] + [None]
        want |= {(*key, n, r[0], end, *r[3]) for n, (r, end) in enumerate(zip(starts, ends), 1)}
    got = reports.review_edit_history(spark, folder)
    got = got.withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("valid_from", "valid_to")}).collect()
    assert len(got) == len(want)
    assert {tuple(r) for r in got} == want


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_repeated_appends_are_removed(spark, which, request):
    folder = request.getfixturevalue(which)
    loaded, placed = Counter(), {}
    for r in plain.table(folder, "appended_rows"):
        row = tuple(plain.utc(v) if k == "appended_at" else v for k, v in r.items())
        if r["shard"] is None or r["seq"] is None:
            loaded[row] += 1
            continue
        order = [row[-1], *[(v is not None, v) for v in row]]
        key = (r["shard"], r["seq"])
        if key not in placed or order < placed[key][0]:
            placed[key] = (order, row)
    want = loaded + Counter(row for _, row in placed.values())
    got = relational.relational_dedup_by_position(spark, folder)
    got = got.withColumn("appended_at", F.col("appended_at").cast("timestamp_ntz"))
    assert Counter(tuple(r) for r in got.collect()) == want


def test_missed_reviews_are_in_no_store(spark, sf):
    missed = [(r.id, r.reviewId) for r in relational.backfill_missed_reviews(spark, sf).collect()]
    landed = {tuple(r) for r in relational.latest_landed(spark, sf, ["name"]).select("id", "reviewId").collect()}
    stored = {(r.id, r.reviewId) for r in relational.clean_rows(read_table(spark, sf, "review_rows")).collect()}
    assert len(missed) == len(set(missed)) > 0
    assert set(missed) == landed - stored - set(plain.current_reviews(sf))


def test_prepared_sample_is_the_start_of_the_full_set(spark, sf):
    full = dataset.prepared_dataset(spark, sf).orderBy("row_no").limit(200).collect()
    assert sorted(dataset.prepare_sample(spark, sf, 200).collect()) == sorted(full)
