"""Names and layouts shared by every job.

The relational review row has eleven columns.  Stream records carry the
review as one flat JSON object whose keys contain dots (``reviews.id`` is a
single key); CSV files carry the same keys as header names.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Relational review columns, in table order.
REVIEW_COLUMNS = [
    "id",
    "reviewId",
    "name",
    "brand",
    "reviewDate",
    "reviewDoRecommend",
    "reviewNumHelpful",
    "reviewRating",
    "reviewText",
    "reviewTitle",
    "reviewUsername",
]

# The two integer columns of the review row; every other column is text.
INT_COLUMNS = ("reviewNumHelpful", "reviewRating")

# Relational column -> top-level JSON key of a stream record (also the CSV header name).
RECORD_KEYS = {
    "id": "id",
    "reviewId": "reviews.id",
    "name": "name",
    "brand": "brand",
    "reviewDate": "reviews.date",
    "reviewDoRecommend": "reviews.doRecommend",
    "reviewNumHelpful": "reviews.numHelpful",
    "reviewRating": "reviews.rating",
    "reviewText": "reviews.text",
    "reviewTitle": "reviews.title",
    "reviewUsername": "reviews.username",
}

# Header names a review CSV file must hold, in the order reports list them.
REQUIRED_HEADERS = [
    "id",
    "name",
    "brand",
    "reviews.date",
    "reviews.doRecommend",
    "reviews.id",
    "reviews.numHelpful",
    "reviews.rating",
    "reviews.text",
    "reviews.title",
    "reviews.username",
]

# Normalized header name (dots written as underscores) -> relational column.
HEADER_TO_COLUMN = {
    "id": "id",
    "reviews_id": "reviewId",
    "name": "name",
    "brand": "brand",
    "reviews_date": "reviewDate",
    "reviews_doRecommend": "reviewDoRecommend",
    "reviews_numHelpful": "reviewNumHelpful",
    "reviews_rating": "reviewRating",
    "reviews_text": "reviewText",
    "reviews_title": "reviewTitle",
    "reviews_username": "reviewUsername",
}

# Keys removed from a record to form the wide-store payload.
DOC_ID_KEYS = ("id", "reviews.id")

REVIEW_SCHEMA = T.StructType(
    [
        T.StructField(c, T.IntegerType() if c in INT_COLUMNS else T.StringType())
        for c in REVIEW_COLUMNS
    ]
)

# Every stream source is adapted to this envelope.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("shard", T.StringType()),
        T.StructField("partition_key", T.StringType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# Wide-store cell layout (long form).
CELL_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("review_id", T.StringType()),
        T.StructField("review_json", T.StringType()),
    ]
)


def normalize_header_name(name: str) -> str:
    """Header name with every '.' written '_' (nothing else changes)."""
    return name.replace(".", "_")
