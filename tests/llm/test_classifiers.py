import zlib

from pyspark.sql import functions as F

from revue.llm import language, quality


def test_languages_of_held_out_documents(spark, sf):
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = language.identify(docs, language.learn_dictionaries(docs.where(~held_out))).collect()
    tested = [r for r in found if zlib.crc32(str(r.doc_id).encode()) % 4 == 2 and r.lang]
    assert sum(r.lang == r.lang_pred for r in tested) > 0.95 * len(tested)
    assert sum(r.rejected for r in tested) < 0.03 * len(tested)


def test_texts_without_letters_and_nothing_learned(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 % ½"), (4, "words " * 20000)], "doc_id long, text string")
    known = {"en": b"the words of this text", "de": "die Wörter".encode()}
    assert [(r.lang_pred, r.rejected) for r in language.identify(docs, known).orderBy("doc_id").collect()][:3] == [("und", True)] * 3
    assert {r.lang_pred for r in language.identify(docs, {}).collect()} == {"und"}
    labelled = spark.createDataFrame([(1, None, "en"), (2, "text", None)], "doc_id long, text string, lang string")
    assert language.learn_dictionaries(labelled) == {}
    assert language.identify(docs.limit(0), known).collect() == []


def test_resampling_keeps_documents_held_out_as_good(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    test = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    kept = quality.resample(docs, labels.where(~test)).select("doc_id", "kept").join(labels.where(test), "doc_id")
    share = {(r.good, r.toxic): r.kept for r in kept.groupBy(F.col("quality").alias("good"), "toxic").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1, 0] > 0.93
    assert share[0, 0] < 0.2
    assert share[1, 1] < 0.4


def test_the_draw_has_the_size_that_labels_give(spark):
    rows = [(k, f"word{k % 7} again {k}") for k in range(100)] + [(100, None), (101, " "), (5, "word5 again 5")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("kept", F.lit("old"))
    labels = spark.createDataFrame([(k, k % 2, 0) for k in range(20)] + [(21, None, 0)], "doc_id long, quality int, toxic int")
    found = quality.resample(docs, labels).collect()
    assert len(found) == 103
    assert sum(r.kept for r in found) in (51, 52, 53)
    assert not any(r.kept for r in found if r.doc_id in (100, 101))
    assert quality.resample(docs.limit(0), labels).collect() == []
    unlabelled = quality.resample(docs, labels.limit(0)).collect()
    assert sum(r.kept for r in unlabelled) == 101


def test_a_language_that_shows_late_in_the_text_is_learned(spark):
    # made-up texts: the same long beginning, then words of one language; copies count once
    start = "lorem ipsum dolor sit amet " * 200
    words = {"en": "the house where they would rather have been thinking ", "de": "das Haus wo sie lieber gedacht hätten und schliefen "}
    rows = [(k, f"{start}{words[lang] * 300}{k // 4}", lang) for k, lang in enumerate(["en", "de"] * 40)]
    known = language.learn_dictionaries(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    docs = spark.createDataFrame([(1, words["en"] * 3), (2, words["de"] * 3)], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language.identify(docs, known).collect()} == {1: "en", 2: "de"}
