import pickle
import re

from pyspark.sql import functions as F

from revue.llm import decontaminate
from revue.llm.decontaminate import clean_documents, find_matches, hit_words
from revue.llm.shared import new_folder, open_folder

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        size = min(10, len(w))
        for k in range(len(w) - size + 1 if size else 0):
            windows.setdefault(tuple(w[k : k + size]), set()).add(str(item))
    out = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if names := windows.get(tuple(w[k : k + size])):
                    hit |= set(range(k, k + size))
                    found |= names
        out[doc] = (len(w), len(hit), sorted(found))
    return out


def got(docs, items):
    found = find_matches(docs, items).select(
        "doc_id", "n_words", hit_words(F.col("matches")).alias("hit"), F.transform("matches", lambda m: m["item_id"]).alias("items")
    )
    return {r.doc_id: (r.n_words, r.hit, sorted(set(r["items"]))) for r in found.collect()}


PASSAGE = "The quick brown fox jumps over the lazy dog and runs away from all the others at once"
ITEMS = [(1, PASSAGE), (2, "only four words here"), (3, None), (4, "..."), (5, "Zebra"), (6, PASSAGE), (7, "aa " * 14)]
DOCS = [
    (1, "before " + PASSAGE.upper() + " after"), (2, " ".join(PASSAGE.split()[:9])), (3, " ".join(PASSAGE.split()[3:13])),
    (4, None), (5, ""), (6, "a zebra, only four words here only four words here"), (7, "aa " * 30), (8, "only four words"),
    (9, (PASSAGE + " ") * 3), (10, "only"), (11, "four words here"), (12, "w " * 20000 + PASSAGE),
]


def test_hits_equal_a_plain_search(spark, monkeypatch):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string").repartition(3)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert got(docs, items) == plain(DOCS, ITEMS)
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", 15)
    assert got(docs, items) == plain(DOCS, ITEMS)
    monkeypatch.setattr(decontaminate, "GROUP_BYTES", 100)
    assert got(docs, items) == plain(DOCS, ITEMS)


def test_the_benchmark_is_kept_in_files_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", 50)
    # made-up items of ten words each
    items = spark.createDataFrame([(k, " ".join(f"w{k}x{j}" for j in range(10))) for k in range(40)], "item_id long, text string")
    folder = new_folder(spark, "benchmark-test")
    names = decontaminate._prepare(items, folder)
    files, root = open_folder(folder)
    blocks = [pickle.loads(files.open_input_stream(f"{root}/{name}").read()) for name in names]
    assert len(names) >= 8 and max(len(b.names) for b in blocks) <= 5
    assert sorted(int(name) for b in blocks for name in b.names) == list(range(40))


def test_hits_of_a_real_table(spark, sf):
    docs, items = (spark.read.parquet(f"{sf}/{t}.parquet") for t in ("documents", "benchmark"))
    expected = plain([(r.doc_id, r.text) for r in docs.collect()], [tuple(r) for r in items.select("item_id", "text").collect()])
    assert got(docs.select("doc_id", "text"), items) == expected
    assert any(hit for _, hit, _ in expected.values())


def test_longest_match_and_its_places(spark):
    docs = spark.createDataFrame([(1, "x " + " ".join(PASSAGE.split()[2:15]) + " y", "note")], "doc_id long, text string, matches string")
    items = spark.createDataFrame([(1, PASSAGE)], "item_id long, text string")
    assert [tuple(m) for m in find_matches(docs, items).first()["matches"]] == [("1", 1, 2, 13)]
    assert clean_documents(docs, items).columns == docs.columns
    assert clean_documents(docs, items).collect() == []
    assert clean_documents(docs, items.limit(0)).count() == 1
    assert clean_documents(docs.limit(0), items).count() == 0


def test_repetitive_texts_take_no_longer(spark):
    # made-up passages that repeat one word
    docs = spark.createDataFrame([(1, "again " * 20_000), (2, "again " * 9)], "doc_id long, text string")
    items = spark.createDataFrame([("a", "again " * 2_000), ("b", "once " + "again " * 12)], "item_id string, text string")
    rows = {r.doc_id: r for r in find_matches(docs, items).withColumn("hit", hit_words(F.col("matches"))).collect()}
    assert rows[1].hit == 20_000 and {m.item_id for m in rows[1].matches} == {"a", "b"} and not rows[2].matches
    assert max(m.length for m in rows[1].matches) == 2_000
