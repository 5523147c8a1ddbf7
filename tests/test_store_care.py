import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from revue.plans import care
from revue.session import run_folder
from revue.sinks.versions import VersionedTable


def rows_of(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def parsed(text):
    """(whether the text is one JSON value, the value); numbers stay text."""
    try:
        return True, json.loads(text, parse_int=lambda t: ("number", t), parse_float=lambda t: ("number", t), parse_constant=lambda t: 1 / 0)
    except (TypeError, ValueError, ZeroDivisionError):
        return False, None


def plain(text):
    if text == "null":
        return None
    ok, value = parsed(text)
    return value if ok and isinstance(value, str) else text


def decoded(text):
    ok, value = parsed(text)
    return value if ok and isinstance(value, str) else text


def test_a_version_appears_whole_or_not_at_all(spark):
    table = VersionedTable(spark, run_folder(spark, "versions"))
    assert table.version() == 0
    table.replace(spark.range(100).repartition(4))
    before = table.read()
    table.replace(table.read().where("id < 10"))
    assert (before.count(), table.read().count(), table.read(1).count(), table.version()) == (100, 10, 100, 2)
    with pytest.raises(Exception):
        table.replace(table.read().select(F.raise_error(F.lit("stopped"))))
    with pytest.raises(Exception):  # another writer has published version 2 already
        table._publish(1, "id long", [])
    assert table.version() == 2 and table.read().count() == 10


def test_only_touched_files_are_rewritten(spark):
    table = VersionedTable(spark, run_folder(spark, "versions"))
    table.replace(spark.range(0, 100, 1, 4))
    old = table.files()
    table.rewrite(F.col("id") == 30, lambda part: part.where("id <> 30"))
    assert len(set(old) & set(table.files())) == 3 and table.read().count() == 99
    assert table.rewrite(F.col("id") == 30, lambda part: part) == 2


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_a_person_is_erased_from_both_stores(spark, data_root, name):
    folder = os.path.join(data_root, name)
    rows, items = rows_of(spark, folder, "review_rows").collect(), rows_of(spark, folder, "wide_items").collect()
    want = Counter()
    for r in rows:
        if (plain(r.reviewUsername) or "").strip() == care.ERASED_USER:
            want["relational", plain(r.id), plain(r.reviewId)] += 1
    theirs = lambda c: (ok := parsed(c.review_json))[0] and isinstance(u := ok[1].get("reviews.username"), str) and u.strip() == care.ERASED_USER
    for i in items:
        for c in filter(theirs, i.reviews):
            want["wide", i.id, decoded(c.review_id)] += 1
    tables = [VersionedTable(spark, run_folder(spark, "erase")) for _ in range(2)]
    tables[0].adopt(rows_of(spark, folder, "review_rows"))
    tables[1].replace(rows_of(spark, folder, "wide_items"))
    found = care.erase_reviewer(*tables, care.ERASED_USER).collect()
    assert {(r.store, r.id, r.review_id): r.removed for r in found} == want and want
    assert care.erase_reviewer(*tables, care.ERASED_USER).count() == 0
    assert Counter(tables[0].read().collect()) == Counter(r for r in rows if (plain(r.reviewUsername) or "").strip() != care.ERASED_USER)
    left = {(i.id, tuple(c for c in i.reviews if not theirs(c))) for i in items}
    assert {(i.id, tuple(i.reviews)) for i in tables[1].read().collect()} == left
