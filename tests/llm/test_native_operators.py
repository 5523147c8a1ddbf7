import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from revue.llm import fingerprints, licenses, sharding


def test_shards_hold_every_row_once_and_equal_bytes(spark):
    rows = [(k, f"text {k} " * (k % 40)) for k in range(3000)] + [(k, "one text with many copies") for k in range(3000, 9000)]
    rows += [(9000, None), (9001, ""), (9001, ""), (9002, "x" * 9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7).withColumn("shard", F.lit("old"))
    got = sharding.write_shards(docs, 6).collect()
    assert sorted((r.doc_id, r.text or "") for r in got) == sorted((i, t or "") for i, t in rows)
    size, slots = defaultdict(int), defaultdict(list)
    for r in got:
        size[r.shard] += len((r.text or "").encode()) + 8
        slots[r.shard].append(r.slot)
    assert set(size) == set(range(6))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(size.values()) - min(size.values()) < 0.05 * sum(size.values()) / 6 + 9008


def test_a_text_with_many_copies_leaves_other_copies_together(spark, monkeypatch):
    monkeypatch.setattr(sharding, "RANGES_PER_SHARD", 4)
    rows = [(k, "the same text") for k in range(3000)] + [(10_000 + k, f"the text no. {k // 4}") for k in range(6000)]
    got = sharding.write_shards(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect()
    assert sorted((r.doc_id, r.text) for r in got) == rows
    places, size = {}, Counter()
    for r in got:
        places.setdefault(r.text, set()).add(r.shard)
        size[r.shard] += len(r.text) + 8
    assert len(places.pop("the same text")) > 1
    assert {len(shards) for shards in places.values()} == {1}
    assert max(size.values()) < 1.5 * sum(size.values()) / 8


def test_no_rows_to_shard(spark):
    assert sharding.write_shards(spark.createDataFrame([], "doc_id long, text string"), 4).collect() == []


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
NOTICES = [
    (1, "Released Under The MIT License, under the mit license."), (2, None), (3, ""), (4, "Apache License, Version 2.0 applies"),
    (5, "CC BY-NC 4.0 and cc...by;;nc"), (6, "This work is licensed under the GNU General Public License v3.0"), (7, "no notice at all"),
    (8, "éunder the mit license under the mit licenses"), (9, "SPDX-License-Identifier: MIT"), (10, "a license " * 3000),
    (11, "Permit license under the MIT\nLicense"),
]


def test_phrases_are_found_at_their_words(spark):
    docs = spark.createDataFrame(NOTICES, "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.scan(docs).collect()}
    for doc, text in NOTICES:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        expected = [
            (k, label) for phrase, label in licenses.PHRASES.items()
            for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()
        ]
        assert got[doc].n_words == len(words)
        assert sorted((p.start, p.label) for p in got[doc].phrases) == sorted(expected)


def test_wider_and_surer_signatures_cover_others(spark):
    docs = spark.createDataFrame(NOTICES, "doc_id long, text string")
    got = {r.doc_id: {d.label for d in r.detections} for r in licenses.scan(docs).collect()}
    assert got[4] == {"apache-2"}
    assert got[6] == {"gpl-3"}
    assert got[9] == {"mit"}
    assert "cc-by-nc-4" in got[5]
    assert got[2] == got[3] == got[7] == got[10] == set()
    assert len(licenses.signatures()) > 200


def vector(spark, text):
    df = spark.createDataFrame([(text,)], "text string")
    return df.select(fingerprints.fingerprint_vector(F.col("text")).alias("v"))


def test_fingerprints_ignore_order_and_follow_edits(spark):
    texts = ["One here.\nTwo there.\nThree", "Three\nOne here.\nTwo there.", "One here.\nThree", "Two there.", None, "", "One here.\nTwo there.\nFour"]
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, text string")
    rows = rows.select("k", fingerprints.fingerprint_vector(F.col("text")).alias("v"))
    v = {r.k: r.v for r in rows.collect()}
    assert v[0] == v[1] != v[2]
    assert v[4] == v[5] == [0] * fingerprints.LANES
    pair = rows.where("k = 2").select(F.col("v").alias("a")).join(rows.where("k = 3").select(F.col("v").alias("b")), F.lit(True))
    added = pair.withColumn("sum", fingerprints.add(F.col("a"), F.col("b")))
    row = added.select("sum", fingerprints.remove(F.col("sum"), F.col("b")).alias("back"), "a").first()
    assert row["sum"] == v[0] and row.back == row.a
    near = spark.createDataFrame([(v[0], v[6]), (v[0], v[0]), (v[4], v[5]), (v[0], v[4]), (v[2], v[3])], "a array<int>, b array<int>")
    likeness = [r[0] for r in near.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()]
    assert likeness[1:4] == [1, 1, 0]
    assert 0.4 < likeness[0] < 0.9 and likeness[4] < 0.3


def test_next_text_follows_ids_across_ranges(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "ORDERED_ROWS", 7)
    rows = [(3 * k - 50, None if k % 9 == 4 else f"t{k}") for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: r.next_text for r in fingerprints.with_next_text(docs).collect()}
    assert got == {i: rows[(k + 1) % len(rows)][1] or "" for k, (i, _) in enumerate(rows)}
    assert fingerprints.with_next_text(docs.limit(0)).collect() == []
    assert fingerprints.with_next_text(docs.where("doc_id = -50")).first().next_text == "t0"
