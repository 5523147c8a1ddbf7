"""The operators applied to a folder of Parquet tables, one function each.

``documents`` holds ``doc_id, text, lang, source, n_chars``; ``benchmark``
holds ``item_id, text``; ``labels`` holds ``doc_id, quality, toxic``; ``pages``
holds ``page_id, url, html``.  Every function reads its tables whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revue.llm import (
    decontaminate,
    exact_copies,
    fingerprints,
    language,
    licenses,
    ngram_join,
    packing,
    periodic_runs,
    quality,
    sharding,
    token_files,
    warc,
)
from revue.llm.shared import limit_batches, stored
from revue.llm.tokens import tokenizer_path
from revue.sources.tables import read_table


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    limit_batches(spark)
    return read_table(spark, folder, "documents")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shingle count and the group of similar texts that it belongs to."""
    return ngram_join.similar_groups(_documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in 2048-token training sequences."""
    pieces = packing.token_pieces(_documents(spark, folder), tokenizer_path("word_bpe_49k.json"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as read back from the token files written for the corpus."""
    written = token_files.write_token_files(_documents(spark, folder), tokenizer_path("byte_bpe_50k.json"))
    return token_files.read_token_files(*written).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in 24 shards of nearly equal bytes, as read back from the shards."""
    return sharding.write_shards(_documents(spark, folder)).select(
        "doc_id",
        sharding.row_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies inside benchmark passages, and of which items."""
    docs = _documents(spark, folder).select("doc_id", "text")
    found = decontaminate.find_matches(docs, read_table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.filter(F.transform("matches", lambda m: m["item_id"]), lambda i: i.isNotNull())))
    hit = decontaminate.hit_words(F.col("matches"))
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of each document: exact phrases, and the labels of all signatures."""
    found = licenses.scan(_documents(spark, folder).select("doc_id", "text"))

    def labels(*arrays):
        return F.array_sort(F.array_distinct(F.flatten(F.array(*(F.transform(a, lambda d: d["label"]) for a in arrays)))))

    starts = F.transform("phrases", lambda d: d["start"].cast("long"))
    trust = F.array_max(F.transform(F.concat("phrases", "detections"), lambda d: d["trust"]))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(labels("phrases"), ",").alias("base_labels"),
        F.array_join(labels("phrases", "detections"), ",").alias("labels"),
        F.coalesce(trust, F.lit(0.0)).alias("score"),
    )


def quality_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's importance weight and whether the draw keeps it."""
    docs = _documents(spark, folder).select("doc_id", "text")
    chosen = quality.resample(docs, read_table(spark, folder, "labels"))
    return chosen.select("doc_id", "log_weight", "draw", "kept")


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document and of an edit whose later half comes from the next document."""
    docs = fingerprints.with_next_text(_documents(spark, folder).select("doc_id", "text"))
    text = F.coalesce("text", F.lit(""))
    half = F.floor(F.length(text) / 2).cast("int")
    edited = F.concat(F.left(text, F.length(text) - half), F.left("next_text", half))
    vectors = docs.select(
        "doc_id",
        F.length(text).cast("long").alias("n_chars"),
        F.sha2(edited.cast("binary"), 256).alias("edited_sha256"),
        fingerprints.fingerprint_vector(text).alias("own"),
        fingerprints.fingerprint_vector(edited).alias("changed"),
        fingerprints.fingerprint_vector(F.col("next_text")).alias("next"),
    )
    vectors = stored(vectors, "fingerprints")
    return vectors.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprints.written(F.col("own")).alias("fingerprint"),
        fingerprints.written(F.col("changed")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        fingerprints.likeness(F.col("own"), F.col("next")).alias("near_next"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document, learned from three quarters of them."""
    docs = _documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    dictionaries = language.learn_dictionaries(docs.where(~held_out).select("doc_id", "text", "lang"))
    found = language.identify(docs.select("doc_id", "text"), dictionaries)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all pages, as read back from the archives written for them."""
    records = warc.read_archives(*warc.write_archives(read_table(spark, folder, "pages")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def exact_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    marked = exact_copies.mark_copies(_documents(spark, folder))
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Per document (``doc_id``, ``text``) its longest run, and digests of all runs and of the text without repeats."""
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text"))
    # of equally long runs the first one, of these the one with the shortest period
    order = F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"]))
    best = F.array_max(order)
    length, start, period = best["length"], -best["col2"], -best["col3"]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
