"""Property tests: review rows survive JSON records and CSV files unchanged.

Each example is a whole batch of generated rows (one Spark job per example).
"""

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revue.functions.records import row_json
from revue.operators.records import parse_records, to_review_rows
from revue.schema import REVIEW_COLUMNS, REVIEW_SCHEMA

TEXT = st.one_of(
    st.none(),
    st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\r\x00"), max_size=40),
    st.sampled_from(['say "hi", ok', "line one\nline two", "  padded  ", "", "naïve café", "null", '"quoted"']),
)
INT = st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1))
ROW = st.tuples(*[INT if c in ("reviewNumHelpful", "reviewRating") else TEXT for c in REVIEW_COLUMNS])
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=st.lists(ROW, min_size=1, max_size=30))
def test_rows_survive_json_records(spark, rows):
    df = spark.createDataFrame(rows, REVIEW_SCHEMA)
    keys = {"reviewId": "reviews.id", "reviewDate": "reviews.date", "reviewDoRecommend": "reviews.doRecommend",
            "reviewNumHelpful": "reviews.numHelpful", "reviewRating": "reviews.rating", "reviewText": "reviews.text",
            "reviewTitle": "reviews.title", "reviewUsername": "reviews.username"}
    named = df.select(*[F.col(c).alias(keys.get(c, c)) for c in REVIEW_COLUMNS])
    records = named.select(
        F.monotonically_increasing_id().alias("seq"), F.lit("s").alias("shard"), F.lit("k").alias("partition_key"),
        F.current_timestamp().alias("arrival_ts"),
        F.encode(row_json(*[keys.get(c, c) for c in REVIEW_COLUMNS]), "UTF-8").alias("value"),
    )
    parsed = parse_records(records)
    assert parsed.filter(~F.col("good")).count() == 0
    back = [tuple(r) for r in to_review_rows(parsed).collect()]
    assert sorted(back, key=repr) == sorted(rows, key=repr)
