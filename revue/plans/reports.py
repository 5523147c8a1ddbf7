"""Business reports over the current version of every streamed review.

All of them start from :func:`current_reviews`: good records, each
``(shard, seq)`` once, reduced to the latest version per ``(id, reviewId)``.
Aggregations are plain ``groupBy``s, so Spark combines map-side before the
shuffle and a product holding a large share of reviews costs one partial
row per task.  Top-k reports rank with ``row_number`` and a filter, which
Spark plans as a per-task group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revue.functions.text import code_points, day_prefix, is_true_text, trimmed_or_null, utc_day
from revue.operators.records import current_reviews as current_of
from revue.operators.records import ORDER_COLUMNS, good_records, to_review_rows
from revue.schema import REVIEW_COLUMNS
from revue.sources.tables import read_table


def current_reviews(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Latest version of every streamed review (resends and redeliveries removed).

    Reports name the ``columns`` they read, so that no others are shuffled.
    """
    return current_of(read_table(spark, folder, "stream_records"), columns)


def product_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: current reviews, rated reviews, mean rating, recommend share, helpful votes.

    One pass: partial sums per (product, name), then per product the sums
    are added up and the most frequent non-null name (ties to the smallest)
    is picked from the same rows, so the reviews are read once.
    """
    cur = current_reviews(spark, folder, ["name", "reviewRating", "reviewDoRecommend", "reviewNumHelpful"])
    per_name = cur.groupBy("id", "name").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("reviewRating").alias("rated"),
        F.sum("reviewRating").alias("rating_sum"),
        F.count("reviewDoRecommend").alias("answered"),
        F.count_if(is_true_text(F.col("reviewDoRecommend"))).alias("yes"),
        F.sum("reviewNumHelpful").alias("helpful"),
    )
    named = F.when(F.col("name").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("name").alias("v")))
    stats = per_name.groupBy("id").agg(
        F.sum("n").alias("reviews"),
        F.sum("rated").alias("rated"),
        F.sum("rating_sum").alias("rating_sum"),
        F.sum("answered").alias("answered"),
        F.sum("yes").alias("yes"),
        F.sum("helpful").alias("helpful"),
        F.min(named).alias("top"),
    )
    return stats.select(
        "id",
        F.col("top.v").alias("name"),
        F.col("reviews").cast("bigint").alias("reviews"),
        F.col("rated").cast("bigint").alias("rated"),
        F.when(F.col("rated") > 0, F.col("rating_sum") / F.col("rated")).alias("avg_rating"),
        F.when(F.col("answered") > 0, F.col("yes") / F.col("answered")).alias("recommend_share"),
        F.coalesce(F.col("helpful"), F.lit(0)).cast("bigint").alias("helpful_votes"),
    )


def brand_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per brand (trimmed; empty as NULL): products, reviews, mean rating, share of 1-2 star ratings."""
    cur = current_reviews(spark, folder, ["brand", "reviewRating"]).withColumn("brand", trimmed_or_null(F.col("brand")))
    rated = F.count("reviewRating")
    return cur.groupBy("brand").agg(
        F.count_distinct("id").alias("products"),
        F.count(F.lit(1)).alias("reviews"),
        F.avg("reviewRating").alias("avg_rating"),
        F.when(rated > 0, F.count_if(F.col("reviewRating").isin(1, 2)) / rated).alias("low_share"),
    )


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and star rating 1..5: current reviews and their share of the product's rated ones."""
    cur = current_reviews(spark, folder, ["reviewRating"]).filter(F.col("reviewRating").between(1, 5))
    counts = cur.groupBy("id", F.col("reviewRating").alias("rating")).agg(F.count(F.lit(1)).alias("reviews"))
    total = F.sum("reviews").over(Window.partitionBy("id"))
    return counts.select("id", "rating", "reviews", (F.col("reviews") / total).alias("share"))


def daily_review_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per day the review was written: reviews, products and mean rating."""
    cur = current_reviews(spark, folder, ["reviewDate", "reviewRating"]).withColumn("review_day", day_prefix(F.col("reviewDate")))
    return (
        cur.filter(F.col("review_day").isNotNull())
        .groupBy("review_day")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count_distinct("id").alias("products"),
            F.avg("reviewRating").alias("avg_rating"),
        )
    )


def top_helpful_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, the three current reviews with most helpful votes (ties by review id)."""
    cur = current_reviews(spark, folder, ["reviewNumHelpful", "reviewRating", "reviewTitle"]).filter(F.col("reviewNumHelpful").isNotNull())
    rank = F.row_number().over(
        Window.partitionBy("id").orderBy(F.col("reviewNumHelpful").desc(), F.col("reviewId").asc())
    )
    return (
        cur.withColumn("place", rank)
        .filter(F.col("place") <= 3)
        .select(
            "id",
            F.col("place").cast("int").alias("place"),
            "reviewId",
            F.col("reviewNumHelpful").alias("helpful"),
            F.col("reviewRating").alias("rating"),
            F.col("reviewTitle").alias("title"),
        )
    )


def reviewer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per reviewer name: reviews, products, mean rating, first and last review day."""
    cur = current_reviews(spark, folder, ["reviewUsername", "reviewDate", "reviewRating"])
    cur = cur.withColumn("reviewer", trimmed_or_null(F.col("reviewUsername"))).withColumn(
        "day", day_prefix(F.col("reviewDate"))
    )
    return (
        cur.filter(F.col("reviewer").isNotNull())
        .groupBy("reviewer")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count_distinct("id").alias("products"),
            F.avg("reviewRating").alias("avg_rating"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )


def recommend_rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly recommend share per brand, plus brand '*' for all brands together."""
    cur = current_reviews(spark, folder, ["reviewDate", "reviewDoRecommend", "brand"])
    cur = cur.withColumn("day", day_prefix(F.col("reviewDate"))).filter(
        F.col("reviewDoRecommend").isNotNull() & F.col("day").isNotNull()
    )
    cur = cur.select(
        F.trunc("day", "month").alias("month"),
        trimmed_or_null(F.col("brand")).alias("brand"),
        is_true_text(F.col("reviewDoRecommend")).alias("yes"),
    )
    grouped = cur.rollup("month", "brand").agg(
        F.grouping_id("month", "brand").alias("level"),
        F.count(F.lit(1)).alias("answered"),
        F.count_if("yes").alias("recommend"),
    )
    return grouped.filter(F.col("level") < 3).select(
        "month",
        F.when(F.col("level") == 1, F.lit("*")).otherwise(F.col("brand")).alias("brand"),
        "answered",
        "recommend",
        (F.col("recommend") / F.col("answered")).alias("share"),
    )


def top_products_by_reviews(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` products with most current reviews (ties by id), with their mean rating."""
    cur = current_reviews(spark, folder, ["reviewRating"])
    counts = cur.groupBy("id").agg(F.count(F.lit(1)).alias("reviews"), F.avg("reviewRating").alias("avg_rating"))
    top = counts.orderBy(F.col("reviews").desc(), F.col("id").asc()).limit(k)
    place = F.row_number().over(Window.orderBy(F.col("reviews").desc(), F.col("id").asc()))
    return top.select(place.cast("int").alias("place"), "id", "reviews", "avg_rating")


def review_length_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per star rating (NULL its own group): review count, mean and longest text, empty texts."""
    cur = current_reviews(spark, folder, ["reviewRating", "reviewText"])
    length = code_points(F.col("reviewText"))
    blank = F.col("reviewText").isNull() | F.col("reviewText").rlike(r"(?U)^\s*$")
    return cur.groupBy(F.col("reviewRating").alias("rating")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(length).alias("avg_length"),
        F.max(length).cast("int").alias("max_length"),
        F.count_if(blank).alias("empty"),
    )


def review_edit_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each streamed review with the time it held; the last one has no end.

    A record starts a version when any column differs from the review's
    record before it.  Both windows share one partitioning by review key,
    so the rows are shuffled and sorted once.
    """
    rows = to_review_rows(good_records(read_table(spark, folder, "stream_records")), keep=ORDER_COLUMNS)
    rows = rows.filter(F.col("id").isNotNull() & F.col("reviewId").isNotNull())
    review = Window.partitionBy("id", "reviewId").orderBy(*ORDER_COLUMNS)
    content = F.struct(*REVIEW_COLUMNS[2:])
    starts = rows.withColumn("same", content.eqNullSafe(F.lag(content).over(review))).filter(~F.col("same"))
    return starts.select(
        "id",
        "reviewId",
        F.row_number().over(review).alias("version"),
        F.col("arrival_ts").alias("valid_from"),
        F.lead("arrival_ts").over(review).alias("valid_to"),
        *REVIEW_COLUMNS[2:],
    )


def late_review_report(spark: SparkSession, folder: str, min_lag_days: int = 7) -> DataFrame:
    """Streamed reviews that arrived more than ``min_lag_days`` after the day they were written."""
    rows = to_review_rows(good_records(read_table(spark, folder, "stream_records")),
                          keep=["shard", "seq", "arrival_ts"])
    rows = rows.withColumn("review_day", day_prefix(F.col("reviewDate"))).filter(F.col("review_day").isNotNull())
    lag = F.datediff(utc_day(F.col("arrival_ts")), F.col("review_day"))
    return rows.select(
        "shard", "seq", "id", "reviewId", "review_day", "arrival_ts", lag.cast("int").alias("lag_days")
    ).filter(F.col("lag_days") > min_lag_days)
