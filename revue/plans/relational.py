"""Jobs over the relational review table: encode, clean, merge and reconcile."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revue.functions.records import row_json
from revue.functions.text import unquote_literal
from revue.operators import backfill as B
from revue.plans.reports import current_reviews
from revue.schema import INT_COLUMNS, REVIEW_COLUMNS
from revue.session import run_folder
from revue.sinks.relational import RelationalTable
from revue.sinks.versions import VersionedTable
from revue.sources.tables import read_table

KEY = ["id", "reviewId"]


def row_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each relational row as one flat JSON object keyed by column name, nulls written."""
    rows = read_table(spark, folder, "review_rows")
    return rows.select("id", "reviewId", row_json(*REVIEW_COLUMNS).alias("json"))


def clean_rows(rows: DataFrame) -> DataFrame:
    """Rows in one plain form (JSON string literals unwrapped, 'null' as NULL), exact repeats removed."""
    plain = rows.select(
        *[(F.col(c) if c in INT_COLUMNS else unquote_literal(F.col(c))).alias(c) for c in REVIEW_COLUMNS]
    )
    return plain.dropDuplicates(REVIEW_COLUMNS)


def review_table_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """The relational table rewritten in plain form without repeated rows.

    The cleaned rows become the table's next version, so readers never see
    a half-written one.
    """
    return _replaced(spark, folder, "review_rows", clean_rows)


def _replaced(spark: SparkSession, folder: str, name: str, change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """A stored table after ``change`` replaced its rows in one step."""
    table = VersionedTable(spark, os.path.join(run_folder(spark, name), "relational"))
    table.adopt(read_table(spark, folder, name))
    table.replace(change(table.read()))
    return table.read()


def _greatest_per_key(rows: DataFrame) -> DataFrame:
    """Per (id, reviewId), the greatest row comparing columns in table order (NULL lowest)."""
    rest = [c for c in REVIEW_COLUMNS if c not in KEY]
    best = F.max(F.struct(*[F.col(c) for c in REVIEW_COLUMNS])).alias("r")
    return (
        rows.filter(F.col("id").isNotNull() & F.col("reviewId").isNotNull())
        .groupBy(*KEY)
        .agg(best)
        .select(*KEY, *[F.col(f"r.{c}").alias(c) for c in rest])
    )


def relational_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned table merged with the current streamed reviews by review key, the stream winning.

    The merge is an anti-join plus a union and replaces the table in one
    step, so rerunning it with the same stream gives the same table.
    """
    new = current_reviews(spark, folder).select(*REVIEW_COLUMNS)

    def merged(rows: DataFrame) -> DataFrame:
        kept = _greatest_per_key(clean_rows(rows)).join(new.select(*KEY), KEY, "left_anti")
        return new.withColumn("source", F.lit("stream")).unionByName(kept.withColumn("source", F.lit("table")))

    return _replaced(spark, folder, "review_rows", merged).select(*REVIEW_COLUMNS, "source")


def relational_dedup_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """The relational table without the rows that replayed appends inserted again.

    Rows of one stream position come from one record, so the earliest
    appended stays (ties to the smallest row).  Rows loaded from files have
    no position and all stay.  The result replaces the table in one step.
    """
    positioned = F.col("shard").isNotNull() & F.col("seq").isNotNull()

    def once(rows: DataFrame) -> DataFrame:
        earliest = F.min(F.struct(F.col("appended_at").alias("first_at"), *rows.columns)).alias("r")
        first = rows.filter(positioned).groupBy("shard", "seq").agg(earliest).select(*[f"r.{c}" for c in rows.columns])
        return first.unionByName(rows.filter(~positioned))

    return _replaced(spark, folder, "appended_rows", once)


def latest_landed(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """Per review key of the accepted landing files, ``columns`` of the line that landed last."""
    files = read_table(spark, folder, "landing_files")
    lines = read_table(spark, folder, "landing_rows").join(files.select("file_id", "landed_at"), "file_id")
    rows = B.load_rows(files, lines, keep=["file_id", "line_no", "landed_at"])
    latest = F.max_by(F.struct(*columns), F.struct("landed_at", "file_id", "line_no")).alias("r")
    keyed = rows.filter(F.col("id").isNotNull() & F.col("reviewId").isNotNull())
    return keyed.groupBy(*KEY).agg(latest).select(*KEY, "r.*")


def backfill_missed_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews of the landing files that neither the stream nor the relational table holds, appended to it."""
    streamed = current_reviews(spark, folder, []).select(*KEY)
    stored = clean_rows(read_table(spark, folder, "review_rows")).select(*KEY)
    landed = latest_landed(spark, folder, REVIEW_COLUMNS[2:])
    missed = landed.join(streamed, KEY, "left_anti").join(stored, KEY, "left_anti")
    table = RelationalTable(spark, os.path.join(run_folder(spark, "missed"), "relational"))
    table.append(missed, "missed")
    return table.rows()


def batch_stream_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Review keys the stream and the CSV backfill hold, and whether their rating and text agree."""
    stream = current_reviews(spark, folder, ["reviewRating", "reviewText"]).drop("arrival_ts")
    batch = latest_landed(spark, folder, ["reviewRating", "reviewText"]).withColumnsRenamed(
        {"reviewRating": "b_rating", "reviewText": "b_text"}
    )
    both = stream.withColumn("in_stream", F.lit(True)).join(
        batch.withColumn("in_batch", F.lit(True)), KEY, "full_outer"
    )
    in_both = F.col("in_stream").isNotNull() & F.col("in_batch").isNotNull()
    return both.select(
        *KEY,
        F.coalesce("in_stream", F.lit(False)).alias("in_stream"),
        F.coalesce("in_batch", F.lit(False)).alias("in_batch"),
        F.when(in_both, F.col("reviewRating").eqNullSafe(F.col("b_rating"))).alias("same_rating"),
        F.when(in_both, F.col("reviewText").eqNullSafe(F.col("b_text"))).alias("same_text"),
    )


def _unquote_sql(col: str) -> str:
    return (f"CASE WHEN {col} = 'null' THEN NULL "
            f"WHEN len({col}) >= 2 AND starts_with({col}, '\"') AND suffix({col}, '\"') AND json_valid({col}) "
            f"THEN json_extract_string({col}::JSON, '$') ELSE {col} END AS {col}")


# Reference SQL (DuckDB) for review_table_cleanup over the review_rows table.
REVIEW_TABLE_CLEANUP_SQL = "SELECT DISTINCT " + ", ".join(
    c if c in INT_COLUMNS else _unquote_sql(c) for c in REVIEW_COLUMNS
) + " FROM review_rows"

# Reference SQL (DuckDB) for row_to_json over the review_rows table.
ROW_TO_JSON_SQL = "SELECT id, reviewId, json_object(" + ", ".join(
    f"'{c}', {c}" for c in REVIEW_COLUMNS
) + ")::VARCHAR AS json FROM review_rows"
