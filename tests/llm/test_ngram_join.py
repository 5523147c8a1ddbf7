import re

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from revue.llm import ngram_join
from revue.llm.ngram_join import similar_groups
from revue.llm.words import shingle_sets

SPACES = re.compile(r"[^\x20\x09-\x0D]+")


def plain_set(text):
    words = SPACES.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[k : k + 5]) for k in range(len(words) - 4)}


def plain_groups(rows):
    """Compare all pairs and follow the links."""
    sets = {i: plain_set(t) for i, t in rows}
    group = {i: i for i in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    return {i: (len(sets[i]), group[i]) for i in ids}


def edited(words, places):
    """Made-up near copy: other words at the given places."""
    return " ".join(f"other{k}" if k in places else w for k, w in enumerate(words))


def made_up_rows():
    base = [f"w{k % 97}x{k % 31}" for k in range(120)]
    rows = [(1, " ".join(base)), (2, " ".join(base).upper()), (3, None), (4, ""), (5, " \n\t "), (6, "one two"), (7, "ONE\ttwo")]
    rows += [(10 + k, edited(base, {7 * k % 120, 11 * k % 120, 60})) for k in range(40)]
    rows += [(60 + k, edited(base, set(range(k)))) for k in range(0, 40, 3)]
    rows += [(100 + k, "the same opening line in all of these texts " + " ".join(f"t{k}n{j}" for j in range(k + 3))) for k in range(60)]
    rows += [(200 + k, " ".join(f"c{j}" for j in range(3 * k, 3 * k + 60))) for k in range(20)]
    rows += [(300, "é ü ñ ß ø å"), (301, "É ü ñ ß ø å"), (302, " ".join(f"v{j}" for j in range(30000)))]
    return rows


@pytest.mark.parametrize("region_shingles, thinned", [(4_000_000, 5000), (600, 5000), (4_000_000, 10)])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, region_shingles, thinned):
    monkeypatch.setattr(ngram_join, "THINNED_MEMBERS", thinned)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs, region_shingles=region_shingles).collect()}
    assert got == plain_groups(rows)


def test_large_regions_split_again_around_new_pivots(spark, monkeypatch):
    # made-up near copies of twelve texts that share one passage, which puts them all into one region
    rounds, split = [], ngram_join.split_around_pivots
    monkeypatch.setattr(ngram_join, "split_around_pivots", lambda *given: rounds.append(split(*given)) or rounds[-1])
    shared = [f"s{k}" for k in range(12)]
    families = [shared + [f"f{f}w{k}" for k in range(60)] for f in range(12)]
    # every other family keeps together, the texts of the rest are near each other but too far for a link
    rows = [
        ((10 * f + c) * 37 % 1013, edited(words, {71 - c, 12 + 6 * c} if f % 2 else {71 - c}))
        for f, words in enumerate(families) for c in range(8)
    ]
    members = spark.createDataFrame([(1, i, i, 68, 68 * len(rows)) for i, _ in rows], "region long, node long, key long, n_shingles long, total long")
    texts = spark.createDataFrame(rows, "key long, text string")
    links, parts = [], []
    while not members.isEmpty():
        found = ngram_join.split_around_pivots(members, texts, 700)
        parts += found[0].join(texts, "key").collect()
        links += [tuple(r) for r in found[1].collect()]
        members = found[2]
    assert len(rounds) > 1
    for part in {(r.region, r.part) for r in parts}:
        inside = sorted({(r.node, r.joined, r.text) for r in parts if (r.region, r.part) == part})
        nodes, joined, found = zip(*inside)
        sets = list(shingle_sets(pa.array(found), 5))
        links += ngram_join.join_region(np.array(nodes), sets, np.array(joined))
    group = {i: i for i, _ in rows}
    for a, b in links:
        old, new = max(group[a], group[b]), min(group[a], group[b])
        group = {k: new if v == old else v for k, v in group.items()}
    assert group == {i: g for i, (_, g) in plain_groups(rows).items()}


def test_groups_of_a_real_table(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs).collect()}
    assert got == plain_groups([(r.doc_id, r.text) for r in docs.collect()])


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert similar_groups(docs).collect() == []
    docs = spark.createDataFrame([(1, "a b", 5, "x"), (2, "A b", 6, "y")], "doc_id long, text string, node int, region string")
    assert sorted(tuple(r) for r in similar_groups(docs).collect()) == [(1, 1, 1), (2, 1, 1)]


def test_texts_that_share_an_id_or_have_none_are_told_apart(spark):
    # made-up texts: two families of near copies and two texts of their own
    base, other = [f"a{k}" for k in range(80)], [f"b{k}" for k in range(80)]
    rows = [
        (1, " ".join(base)), (5, edited(base, {3})), (5, "a clean text with an id that is taken"), (5, edited(other, {9})),
        (7, " ".join(other)), (None, edited(base, {70})), (None, "a clean text without any id at all"),
        (None, "a clean text without any id at all"), (None, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = {(r.doc_id, r.text) for r in corpus_pipeline.keep_one_of_group(spark, docs, "").collect()}
    assert kept == {rows[0], rows[2], rows[3], rows[6], rows[8]}
    for region_shingles in (4_000_000, 100):
        groups = similar_groups(docs, region_shingles=region_shingles).collect()
        found = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in groups)
        assert found == [(0, 0, 0), (0, 4, 0), (0, 4, 0), (0, 76, 1), (1, 76, 1), (5, 5, 5), (5, 76, 1), (5, 76, 5), (7, 76, 5)]


def test_long_texts_meet_only_where_they_can_be_similar():
    # made-up shingles: two unrelated long texts, near copies of both, and a text too large to count
    rng = np.random.default_rng(3)
    first, second = (np.unique(rng.integers(0, 1 << 63, n, np.uint64)) for n in (8_100, 8_300))
    huge = np.arange(ngram_join.COUNTED_SHINGLES + 1, dtype=np.uint64)
    sets = sorted([first, first[400:], second, second[400:], huge], key=len)
    group = ngram_join.possible_groups(np.array([len(s) for s in sets]), [ngram_join.count_classes(s) for s in sets])
    together = {(len(a), len(b)) for i, a in enumerate(sets) for j, b in enumerate(sets) if i < j and group[i] == group[j]}
    assert together == {(7_700, 8_100), (7_900, 8_300)}


def test_texts_that_only_share_a_line_leave_large_regions(spark, monkeypatch):
    def split(*_):
        raise AssertionError("a region of unlike texts was compared by its texts")

    monkeypatch.setattr(ngram_join, "THINNED_MEMBERS", 10)
    monkeypatch.setattr(ngram_join, "split_around_pivots", split)
    # made-up texts with one line in common
    rows = [(k, "this line stands in every one of these texts " + " ".join(f"t{k}n{j}" for j in range(50 + k % 9))) for k in range(45)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_groups(docs, region_shingles=600).collect()}
    assert got == plain_groups(rows)
