"""Record-level jobs: decode, validate and reshape each stream record.

Each job reads the retained stream (``stream_records`` in a table
folder), counts every ``(shard, seq)`` once and keeps the record's stream
position as its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revue.functions import records as R
from revue.schema import REVIEW_COLUMNS
from revue.operators.records import doc_columns, good_records, parsed_distinct, row_columns
from revue.sources.stream import distinct_records
from revue.sources.tables import read_table

KEY = ["shard", "seq"]


def stream_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stream_records")


def decode_record_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every record's bytes as UTF-8 text, invalid bytes replaced, with the number replaced."""
    recs = distinct_records(stream_table(spark, folder))
    text = R.decode_utf8(F.col("value"))
    return recs.select(*KEY, text.alias("text"), R.replaced_count(F.col("value"), text).alias("replaced"))


def json_parse_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Every record classified good or bad, with the first reason it is bad."""
    return parsed_distinct(stream_table(spark, folder)).select(*KEY, "good", "reason")


def json_field_text(spark: SparkSession, folder: str) -> DataFrame:
    """Plain values of keys id, reviews.id and brand of good records."""
    doc = F.col("doc")
    return good_records(stream_table(spark, folder)).select(
        *KEY,
        R.field_text(doc, "id").alias("id"),
        R.field_text(doc, "reviews.id").alias("reviewId"),
        R.field_text(doc, "brand").alias("brand"),
    )


def json_field_text_literal(spark: SparkSession, folder: str) -> DataFrame:
    """Compact JSON text of keys id, reviews.id and brand of good records ('' when missing)."""
    doc = F.col("doc")
    return good_records(stream_table(spark, folder)).select(
        *KEY,
        R.field_literal(doc, "id").alias("id"),
        R.field_literal(doc, "reviews.id").alias("reviewId"),
        R.field_literal(doc, "brand").alias("brand"),
    )


def json_field_int(spark: SparkSession, folder: str) -> DataFrame:
    """Rating and helpful count of good records as INT, truncated toward zero."""
    doc = F.col("doc")
    return good_records(stream_table(spark, folder)).select(
        *KEY,
        R.field_int(doc, "reviews.rating").alias("reviewRating"),
        R.field_int(doc, "reviews.numHelpful").alias("reviewNumHelpful"),
    )


def json_drop_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Each good record without its two id keys, other keys in their order."""
    return good_records(stream_table(spark, folder)).select(
        *KEY, R.drop_keys(F.col("doc"), ("id", "reviews.id")).alias("reviewJson")
    )


def json_to_review_row(spark: SparkSession, folder: str) -> DataFrame:
    """Each good record as the eleven-column review row (plain values)."""
    return good_records(stream_table(spark, folder)).select(*KEY, *row_columns(F.col("doc")))


def json_to_review_row_literal(spark: SparkSession, folder: str) -> DataFrame:
    """Each good record as the review row in literal form (JSON quotes kept)."""
    return good_records(stream_table(spark, folder)).select(*KEY, *row_columns(F.col("doc"), literal=True))


def json_to_review_doc(spark: SparkSession, folder: str) -> DataFrame:
    """Each good record as a wide-store document: id, review id, payload."""
    return good_records(stream_table(spark, folder)).select(*KEY, *doc_columns(F.col("doc")))


def stream_fan_out(spark: SparkSession, folder: str) -> DataFrame:
    """Both shapes of each good record from one parse: document and relational row.

    The record is decoded and validated once; the document columns and the
    row columns are two projections of the same parsed record, as the
    streaming job feeds its two sinks.
    """
    doc = F.col("doc")
    row = dict(zip(REVIEW_COLUMNS, row_columns(doc)))
    return good_records(stream_table(spark, folder)).select(
        *KEY, *doc_columns(doc), row["reviewRating"], row["reviewText"], row["reviewUsername"]
    )
