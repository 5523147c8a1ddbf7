"""Wide-store jobs: pivots, per-product maps, the stored items and replace mode."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revue.functions import records as R
from revue.functions.text import utc_day
from revue.operators.pivot import pivot_first as pivot_docs
from revue.operators.pivot import review_map
from revue.operators.records import ORDER_COLUMNS, good_records, to_review_docs
from revue.session import run_folder
from revue.sinks.wide_store import WideStore, batch_cells, explode_items
from revue.sources.tables import read_table

# Review ids pivoted by pivot_first.
PIVOT_VALUES = ["1", "2", "3"]


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return to_review_docs(good_records(read_table(spark, folder, "stream_records")), keep=ORDER_COLUMNS)


def pivot_first(spark: SparkSession, folder: str, values: list[str] | None = None) -> DataFrame:
    """One row per product, a column per listed review id with its first payload by arrival."""
    return pivot_docs(_docs(spark, folder), values or PIVOT_VALUES, ORDER_COLUMNS)


def review_map_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """One row per product mapping every review id to its first payload by arrival."""
    return review_map(_docs(spark, folder), ORDER_COLUMNS)


def wide_items_explode(spark: SparkSession, folder: str) -> DataFrame:
    """The stored wide items as long cells with plain review ids."""
    return explode_items(read_table(spark, folder, "wide_items"))


def wide_item_replace(spark: SparkSession, folder: str) -> DataFrame:
    """The wide store in replace mode after daily batches of the stream.

    Each UTC day of arrival is one batch; a product with documents in a
    batch keeps only that batch's cells (the first document per review id).
    All days are written in one job, one store load per day.
    """
    store = WideStore(spark, os.path.join(run_folder(spark, "wide-replace"), "wide"))
    store.seed(read_table(spark, folder, "wide_items"))
    docs = _docs(spark, folder).withColumn("batch", F.unix_date(utc_day(F.col("arrival_ts"))).cast("long"))
    store.write_batches(batch_cells(docs, ORDER_COLUMNS, pick="first", by=["batch"]))
    return store.cells("replace")


def new_product_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One alert per product the wide store never held, at its first streamed record."""
    good = good_records(read_table(spark, folder, "stream_records"))
    recs = good.select(
        *ORDER_COLUMNS,
        R.field_text(F.col("doc"), "id").alias("id"),
        R.field_text(F.col("doc"), "name").alias("name"),
    ).filter(F.col("id").isNotNull())
    known = read_table(spark, folder, "wide_items").select("id")
    fresh = recs.join(known, "id", "left_anti")
    first = F.min_by(F.struct("shard", "seq", "arrival_ts", "name"), F.struct(*ORDER_COLUMNS))
    return fresh.groupBy("id").agg(first.alias("f"), F.count(F.lit(1)).alias("records")).select(
        "id", "f.shard", "f.seq", "f.arrival_ts", "f.name", "records"
    )


# Reference SQL (DuckDB) for wide_items_explode over the wide_items table.
WIDE_ITEMS_EXPLODE_SQL = """
WITH cells AS (
  SELECT id, batch_id, unnest(reviews) AS c, unnest(generate_series(1, len(reviews))) AS pos FROM wide_items),
decoded AS (
  SELECT id, batch_id, pos, c.review_json AS review_json,
         CASE WHEN len(c.review_id) >= 2 AND starts_with(c.review_id, '"') AND suffix(c.review_id, '"')
                   AND json_valid(c.review_id)
              THEN json_extract_string(c.review_id::JSON, '$') ELSE c.review_id END AS review_id
  FROM cells)
SELECT id, review_id, arg_max(review_json, pos) AS review_json, arg_max(batch_id, pos) AS batch_id
FROM decoded GROUP BY id, review_id
"""
