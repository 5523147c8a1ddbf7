"""Text, graph and time-window analytics over current and streamed reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revue.functions import records as R
from revue.functions.text import day_prefix, trimmed_or_null, utc_day
from revue.operators.graph import connected_components
from revue.operators.overlap import sharing_pairs
from revue.operators.similarity import near_duplicate_pairs
from revue.operators.records import good_records
from revue.plans.reports import current_reviews
from revue.sources.tables import read_table


def top_terms_per_product(spark: SparkSession, folder: str, k: int = 5, min_length: int = 3) -> DataFrame:
    """The ``k`` most used words of each product's current reviews (ties by word).

    Words are the lower-cased text split at every non-letter.  Counting
    (product, word) pairs combines map-side; ranking then sees one row per
    distinct word of a product and keeps ``k`` per task before its shuffle.
    """
    cur = current_reviews(spark, folder, ["reviewText"]).select("id", "reviewText")
    words = cur.select("id", F.explode(F.split(F.lower(F.col("reviewText")), r"[^\p{L}]+")).alias("term"))
    counts = (
        words.filter(F.char_length("term") >= min_length)
        .groupBy("id", "term")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.col("occurrences").desc(), F.col("term").asc()))
    return counts.withColumn("place", place).filter(F.col("place") <= k).select(
        "id", F.col("place").cast("int").alias("place"), "term", "occurrences"
    )


def normalized_text(text: F.Column) -> F.Column:
    """Lower-cased text with every run of white space as one space, trimmed; NULL when empty."""
    t = F.regexp_replace(F.regexp_replace(F.lower(text), r"(?U)\s+", " "), r"^ | $", "")
    return F.when(t != "", t)


def duplicate_review_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Review texts posted more than once across different products or reviewers."""
    cur = current_reviews(spark, folder, ["reviewText", "reviewUsername"]).select(
        "id",
        normalized_text(F.col("reviewText")).alias("norm"),
        F.regexp_replace(F.col("reviewUsername"), r"(?U)^\s+|\s+$", "").alias("reviewer"),
    ).filter(F.col("norm").isNotNull())
    # Distinct authors per text count NULL as a value of its own.
    author = F.struct("id", "reviewer")
    return (
        cur.groupBy("norm")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count_distinct("id").alias("products"),
            F.count_distinct("reviewer").alias("reviewers"),
            F.count_distinct(author).alias("authors"),
        )
        .filter(F.col("authors") > 1)
        .select("norm", "reviews", "products", "reviewers")
    )


def near_duplicate_reviews(spark: SparkSession, folder: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of current reviews of 30+ words whose word 3-shingle sets are nearly the same."""
    cur = current_reviews(spark, folder, ["reviewText"]).select("id", "reviewId", "reviewText")
    return near_duplicate_pairs(cur, threshold=threshold)


def _reviewer_edges(spark: SparkSession, folder: str) -> DataFrame:
    cur = current_reviews(spark, folder, ["reviewUsername"])
    return (
        cur.select("id", trimmed_or_null(F.col("reviewUsername")).alias("reviewer"))
        .filter(F.col("reviewer").isNotNull())
        .distinct()
    )


def reviewer_product_components(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of products linked by shared reviewers: smallest product id and size per cluster."""
    products = current_reviews(spark, folder, []).select("id").distinct()
    labels = connected_components(products, _reviewer_edges(spark, folder), node="id", via="reviewer")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("id", "component", "size")


def co_reviewed_products(spark: SparkSession, folder: str, min_shared: int = 3) -> DataFrame:
    """Pairs of products sharing at least ``min_shared`` reviewers, with their Jaccard index.

    Pairs are counted in blocks of products, so a reviewer of very many
    products adds no row for each pair of them.
    """
    pairs = sharing_pairs(_reviewer_edges(spark, folder), "id", "reviewer", min_shared)
    return pairs.select(
        F.col("a").alias("id_a"), F.col("b").alias("id_b"), "shared",
        (F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared"))).alias("jaccard"),
    )


def sliding_product_rating(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Per product, reviews and mean rating over ``days``-day windows starting on every day.

    Reviews are first summed per (product, day); each day's sums then feed
    the ``days`` windows that cover it, so the fan-out is on the small
    daily table rather than on reviews.
    """
    cur = current_reviews(spark, folder, ["reviewDate", "reviewRating"]).withColumn("day", day_prefix(F.col("reviewDate")))
    daily = (
        cur.filter(F.col("day").isNotNull() & F.col("reviewRating").isNotNull())
        .groupBy("id", "day")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("reviewRating").alias("s"))
    )
    spread = daily.select("id", "n", "s", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("back"), "day")
    windows = spread.select("id", "n", "s", F.date_sub("day", F.col("back")).alias("window_start"))
    return windows.groupBy("window_start", "id").agg(
        F.sum("n").alias("reviews"), (F.sum("s") / F.sum("n")).alias("avg_rating")
    )


# A session window still joins events exactly one gap apart; half an hour must already split them.
SESSION_GAP = "1799999999 microseconds"


def reviewer_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each reviewer's streamed reviews grouped into sessions closed by 30 minutes without a review."""
    good = good_records(read_table(spark, folder, "stream_records"))
    events = good.select(
        "arrival_ts",
        trimmed_or_null(R.field_text(F.col("doc"), "reviews.username")).alias("reviewer"),
        R.field_text(F.col("doc"), "id").alias("id"),
    ).filter(F.col("reviewer").isNotNull())
    sessions = events.groupBy("reviewer", F.session_window("arrival_ts", SESSION_GAP).alias("s")).agg(
        F.min("arrival_ts").alias("session_start"),
        F.max("arrival_ts").alias("session_end"),
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("id").alias("products"),
    )
    return sessions.select("reviewer", "session_start", "session_end", "records", "products")


def rating_drop_alert(spark: SparkSession, folder: str, min_records: int = 5, below: float = 3.0) -> DataFrame:
    """Products whose ratings arriving in one UTC day average below ``below`` stars over enough records."""
    good = good_records(read_table(spark, folder, "stream_records"))
    rated = good.select(
        utc_day(F.col("arrival_ts")).alias("arrival_day"),
        R.field_text(F.col("doc"), "id").alias("id"),
        R.field_int(F.col("doc"), "reviews.rating").alias("rating"),
    ).filter(F.col("id").isNotNull() & F.col("rating").isNotNull())
    daily = rated.groupBy("arrival_day", "id").agg(
        F.count(F.lit(1)).alias("records"),
        F.avg("rating").alias("avg_rating"),
        F.count_if(F.col("rating").isin(1, 2)).alias("low"),
    )
    return daily.filter((F.col("records") >= min_records) & (F.col("avg_rating") < below))
