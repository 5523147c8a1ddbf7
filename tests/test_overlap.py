"""Pairs of sets that share members, against plain set arithmetic."""

import itertools
import random

import pytest

from revue.operators.overlap import sharing_pairs


@pytest.mark.parametrize("block_links", [40, 500_000])
def test_pairs_do_not_depend_on_blocks(spark, block_links):
    draw = random.Random(5)
    sets = {f"s{k}é": {"everyone", *(f"m{draw.randrange(30)}" for _ in range(draw.randrange(12)))} for k in range(40)}
    links = spark.createDataFrame([(s, m) for s, ms in sets.items() for m in ms], "name string, member string")
    want = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        if len(sets[a] & sets[b]) >= 3:
            want[a, b] = (len(sets[a]), len(sets[b]), len(sets[a] & sets[b]))
    rows = sharing_pairs(links, "name", "member", 3, block_links).collect()
    assert len(rows) == len(want) > 20
    assert {(r.a, r.b): (r.n_a, r.n_b, r.shared) for r in rows} == want


def test_a_member_of_very_many_sets_makes_no_row_for_each_pair(spark):
    links = spark.range(20_000).selectExpr("cast(id as string) name", "explode(array('everyone', concat('m', id), concat('k', id div 2))) member")
    pairs = sharing_pairs(links, "name", "member", 2)
    assert pairs.count() == 10_000
    assert "Join" not in pairs._jdf.queryExecution().optimizedPlan().toString().split("MapInArrow")[0]


def test_no_links(spark):
    assert sharing_pairs(spark.createDataFrame([], "name string, member string"), "name", "member", 1).count() == 0
