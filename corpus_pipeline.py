"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)``, where ``docs`` is what the stage
before kept and ``folder`` holds the tables ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revue.llm import decontaminate, language, ngram_join, packing, quality
from revue.llm.shared import limit_batches, stored
from revue.llm.tokens import tokenizer_path
from revue.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that importance resampling keeps."""
    limit_batches(spark)
    return quality.resample(docs, read_table(spark, folder, "labels")).where("kept").select(*docs.columns)


def keep_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is clear."""
    limit_batches(spark)
    dictionaries = language.learn_dictionaries(docs.select("doc_id", "text", "lang"))
    return language.identify(docs, dictionaries).where("not rejected").select(*docs.columns)


def keep_one_of_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the lowest id of each group of near duplicates; repeated rows count once."""
    limit_batches(spark)
    return ngram_join.without_copies(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages."""
    limit_batches(spark)
    return decontaminate.clean_documents(docs, read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, packed into training sequences."""
    limit_batches(spark)
    return packing.pack(packing.token_pieces(docs, tokenizer_path("word_bpe_49k.json"), kept_words=150_000))


STAGES = [
    ("quality", keep_good),
    ("language", keep_known_language),
    ("near_duplicates", keep_one_of_group),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``, each written before the next one reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
