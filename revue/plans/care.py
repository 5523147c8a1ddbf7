"""Jobs that mend or clear both stores: erasing a person's reviews, restoring lost cells."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revue.functions import records as R
from revue.functions.text import decode_string_literal, trimmed_or_null, unquote_literal
from revue.schema import INT_COLUMNS, RECORD_KEYS, REVIEW_COLUMNS
from revue.session import run_folder
from revue.sinks.versions import VersionedTable
from revue.sinks.wide_store import WideStore, explode_items
from revue.sources.tables import read_table

ERASED_USER = "guest_reviewer"


def _cell_user(review_json: Column) -> Column:
    return R.field_text(R.parse_document(review_json), "reviews.username", review_json)


def erase_reviewer(rows: VersionedTable, items: VersionedTable, user: str) -> DataFrame:
    """Remove every review of ``user`` from the relational rows and the wide items.

    White space around a stored name does not count.  Only files that hold
    such a review are written anew, and each table changes in one step.
    Returns what was removed: ``store, id, review_id, removed``.
    """

    def is_user(name: Column) -> Column:
        return F.coalesce(trimmed_or_null(name) == user, F.lit(False))

    def is_theirs(cell: Column) -> Column:
        return is_user(_cell_user(cell["review_json"]))

    own_row = is_user(unquote_literal(F.col("reviewUsername")))
    from_rows = rows.read().where(own_row).select(
        F.lit("relational").alias("store"), unquote_literal(F.col("id")).alias("id"), unquote_literal(F.col("reviewId")).alias("review_id")
    )
    cells = items.read().select("id", F.explode("reviews").alias("cell")).where(is_theirs(F.col("cell")))
    from_items = cells.select(F.lit("wide").alias("store"), "id", decode_string_literal(F.col("cell.review_id")).alias("review_id"))
    # both reports read the versions from before the removal
    report = from_rows.union(from_items).groupBy("store", "id", "review_id").agg(F.count("*").alias("removed"))
    path = run_folder(rows.spark, "erasure-report")
    report.write.parquet(path)

    rows.rewrite(own_row, lambda part: part.where(~own_row))
    items.rewrite(
        F.exists("reviews", is_theirs), lambda part: part.withColumn("reviews", F.filter("reviews", lambda cell: ~is_theirs(cell)))
    )
    return rows.spark.read.schema(report.schema).parquet(path)


def reviewer_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """What was removed from both stores when one person's reviews were erased."""
    root = run_folder(spark, "erasure")
    rows, items = VersionedTable(spark, os.path.join(root, "relational")), VersionedTable(spark, os.path.join(root, "wide"))
    rows.adopt(read_table(spark, folder, "review_rows"))
    items.adopt(read_table(spark, folder, "wide_items"))
    return erase_reviewer(rows, items, ERASED_USER)


def streamed_cells(rows: DataFrame) -> DataFrame:
    """Wide-store cells rebuilt from the relational rows that the stream wrote in literal form.

    Such a row holds one JSON value or an empty string in each text column.
    Its ids must be strings or numbers.  Of rows with one key the greatest counts.
    """
    literal = F.lit(True)
    for c in REVIEW_COLUMNS:
        if c not in INT_COLUMNS:
            literal &= (F.col(c) == "") | R.is_single_json(F.col(c))

    def key(column: str) -> Column:
        value = F.try_parse_json(column)
        text = F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
        return text.when(R.is_number(value), F.trim(F.col(column)))

    def member(column: str) -> Column:
        name = F.lit(f'"{RECORD_KEYS[column]}":')
        if column in INT_COLUMNS:
            return F.concat(name, F.coalesce(F.col(column).cast("string"), F.lit("null")))
        return F.when(F.col(column) != "", F.concat(name, column))

    keyed = rows.where(F.coalesce(literal, F.lit(False))).select(key("id").alias("key"), key("reviewId").alias("review_id"), *REVIEW_COLUMNS)
    best = keyed.where("key is not null and review_id is not null").groupBy("key", "review_id").agg(F.max(F.struct(*REVIEW_COLUMNS)).alias("r"))
    best = best.select(F.col("key"), "review_id", "r.*")
    members = F.concat_ws(",", *(member(c) for c in REVIEW_COLUMNS[2:]))
    return best.select(F.col("key").alias("id"), "review_id", F.concat(F.lit("{"), members, F.lit("}")).alias("review_json"))


def repair(store: WideStore, rows: DataFrame, load: str) -> DataFrame:
    """Add to ``store`` the cells that it lacks and ``rows`` still hold; returns them.  Present cells are not touched."""
    lost = streamed_cells(rows).join(store.cells().select("id", "review_id"), ["id", "review_id"], "left_anti")
    path = run_folder(store.spark, "restored-cells")
    lost.write.parquet(path)
    lost = store.spark.read.schema(lost.schema).parquet(path)
    # below every batch, so that later records still replace these cells
    store.write_cells(lost, -1, load)
    return lost


def wide_store_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Review cells that whole-item replacement lost, restored from the relational table."""
    store = WideStore(spark, os.path.join(run_folder(spark, "repair"), "wide"))
    store.seed(read_table(spark, folder, "wide_items"))
    return repair(store, read_table(spark, folder, "review_rows"), "repair")
