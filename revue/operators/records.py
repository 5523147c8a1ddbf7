"""DataFrame operators that turn stream envelopes into reviews.

``parse_records`` decodes and parses each record once; every later shape
(review row, wide-store document, quarantine entry) is a projection of
its output, so a micro-batch that feeds two sinks parses only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revue.functions import records as R
from revue.schema import DOC_ID_KEYS, INT_COLUMNS, RECORD_KEYS, REVIEW_COLUMNS
from revue.sources.stream import distinct_records

ORDER_COLUMNS = ["arrival_ts", "shard", "seq"]


def materialize(df: DataFrame, name: str, expr: F.Column) -> DataFrame:
    """Add column ``name`` computed once per row.

    Filters over an expensive projected column are otherwise pushed below
    the projection with the expression copied into them, so a JSON parse
    would run once per reference.  A one-element ``inline`` generator is a
    boundary the optimizer does not push filters or projections through.
    """
    return df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))


def parse_records(records: DataFrame) -> DataFrame:
    """Envelopes plus ``text``, ``doc`` (map<string, variant>), ``reason`` and ``good``.

    The text is decoded and the JSON parsed exactly once per record; the
    reason and every later projection read the parsed map.  The session is
    set to read nested objects that repeat a key, of which the last one counts.
    """
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    decoded = materialize(records, "text", R.decode_utf8(F.col("value")))
    parsed = materialize(decoded, "doc", R.parse_document(F.col("text")))
    return parsed.withColumn(
        "reason", R.bad_reason(F.col("value"), F.col("text"), F.col("doc"))
    ).withColumn("good", F.col("reason").isNull())


def parsed_distinct(records: DataFrame) -> DataFrame:
    """Each distinct record parsed and classified."""
    return parse_records(distinct_records(records))


def good_records(records: DataFrame) -> DataFrame:
    """Distinct records that can become reviews."""
    return parsed_distinct(records).filter(F.col("good"))


def row_columns(doc: F.Column, literal: bool = False) -> list[F.Column]:
    """The eleven review-row columns read from a parsed record."""
    cols = []
    for name in REVIEW_COLUMNS:
        key = RECORD_KEYS[name]
        if name in INT_COLUMNS:
            c = R.field_int(doc, key)
        elif literal:
            c = R.field_literal(doc, key)
        else:
            c = R.field_text(doc, key)
        cols.append(c.alias(name))
    return cols


def to_review_rows(parsed_good: DataFrame, literal: bool = False, keep: list[str] | None = None) -> DataFrame:
    """Review rows of good parsed records; ``keep`` names envelope columns to carry along.

    Plain form (default): strings as their value, numbers and booleans as
    JSON text, NULL for null or missing.  ``literal=True`` renders text
    columns as compact JSON (quotes kept), '' for a missing key, as older
    loads stored them.
    """
    keep = keep or []
    return parsed_good.select(*[F.col(c) for c in keep], *row_columns(F.col("doc"), literal))


def doc_columns(doc: F.Column) -> list[F.Column]:
    return [
        R.field_text(doc, "id").alias("id"),
        R.field_text(doc, "reviews.id").alias("reviewId"),
        R.drop_keys(doc, DOC_ID_KEYS).alias("reviewJson"),
    ]


def to_review_docs(parsed_good: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Wide-store documents: product id, review id, and the payload without them."""
    keep = keep or []
    return parsed_good.select(*[F.col(c) for c in keep], *doc_columns(F.col("doc")))


def latest_per_review(rows: DataFrame, order: list[str] | None = None) -> DataFrame:
    """One row per (id, reviewId): the one whose record is latest by ``order``.

    An aggregation (``max_by`` over a struct) rather than a window: Spark
    combines map-side, so a product holding a large share of the rows
    never lands in one task.
    """
    order = order or ORDER_COLUMNS
    rest = [c for c in rows.columns if c not in ("id", "reviewId")]
    latest = F.max_by(F.struct(*rest), F.struct(*order)).alias("r")
    return (
        rows.filter(F.col("id").isNotNull() & F.col("reviewId").isNotNull())
        .groupBy("id", "reviewId")
        .agg(latest)
        .select("id", "reviewId", "r.*")
    )


def current_reviews(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Latest version of every streamed review, with its record's arrival time.

    ``columns`` names the review columns to keep beside the key.  Only those
    are shuffled then, and redelivered copies are not removed first: a copy
    has the position of its record, so it cannot change which one is latest.
    """
    if columns is None:
        rows = to_review_rows(good_records(records), keep=ORDER_COLUMNS)
        columns = REVIEW_COLUMNS[2:]
    else:
        good = parse_records(records).filter(F.col("good"))
        rows = to_review_rows(good, keep=ORDER_COLUMNS).select(*ORDER_COLUMNS, "id", "reviewId", *columns)
    return latest_per_review(rows).select("id", "reviewId", "arrival_ts", *columns)
