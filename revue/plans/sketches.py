"""Estimates with mergeable sketches: distinct counts, quantiles and heavy hitters.

Sketches are built per task and merged (HLL for distinct counts, the
Greenwald-Khanna summary behind ``percentile_approx`` for quantiles), so
memory per group is fixed however many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revue.functions import records as R
from revue.functions.text import trimmed_or_null, utc_day
from revue.operators.records import good_records
from revue.plans.reports import current_reviews
from revue.sources.tables import read_table

# log2 of the HLL register count: 2^12 registers give about 1.6% relative error;
# below a few thousand distinct values the sketch keeps exact coupons.
HLL_LG_K = 12
# log2 register count for daily product counts (about 0.8% relative error).
DAILY_LG_K = 14
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, an HLL estimate of its distinct reviewers and the exact count of reviewed rows."""
    cur = current_reviews(spark, folder, ["reviewUsername"])
    cur = cur.select("id", trimmed_or_null(F.col("reviewUsername")).alias("reviewer"))
    named = cur.filter(F.col("reviewer").isNotNull())
    return named.groupBy("id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("reviewer", HLL_LG_K)).alias("reviewers"),
        F.count(F.lit(1)).alias("exact_reviews"),
    )


def approx_helpful_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per brand (trimmed, empty as NULL): row count and estimated median and 90th percentile of helpful votes."""
    cur = current_reviews(spark, folder, ["brand", "reviewNumHelpful"]).filter(F.col("reviewNumHelpful").isNotNull())
    cur = cur.select(trimmed_or_null(F.col("brand")).alias("brand"), "reviewNumHelpful")
    q = F.percentile_approx("reviewNumHelpful", [0.5, 0.9], QUANTILE_ACCURACY)
    return cur.groupBy("brand").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "brand", "n", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")
    )


def _good_ids(spark: SparkSession, folder: str) -> DataFrame:
    good = good_records(read_table(spark, folder, "stream_records"))
    return good.select("arrival_ts", R.field_text(F.col("doc"), "id").alias("id")).filter(F.col("id").isNotNull())


def heavy_hitter_products(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all good records, with their record counts.

    Counts per product combine map-side, so each task keeps one counter
    per product it sees and the shuffle carries one partial count per
    (task, product); the total is a one-value subquery over those counts.
    """
    counts = _good_ids(spark, folder).groupBy("id").agg(F.count(F.lit(1)).alias("records"))
    total = counts.agg(F.sum("records")).scalar()
    return counts.filter(F.col("records") >= F.lit(share) * total)


def approx_daily_products(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC arrival day, an HLL estimate of distinct products and the exact record count."""
    ids = _good_ids(spark, folder).select(utc_day(F.col("arrival_ts")).alias("arrival_day"), "id")
    return ids.groupBy("arrival_day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id", DAILY_LG_K)).alias("products"),
        F.count(F.lit(1)).alias("records"),
    )
