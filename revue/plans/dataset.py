"""Preparing the raw review export, and replaying it as stream records.

The export (``review_dump``) is one line per review in file order
(``row_no``), with no review numbers yet.  Preparing it numbers the
reviews of each product 1..n in file order; the numbered set feeds the
CSV backfill and, published one JSON record per row, the stream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revue.functions.text import decimal_value, is_decimal
from revue.operators.backfill import cast_review_row, normalize_column_names, select_review_columns
from revue.schema import REVIEW_COLUMNS
from revue.session import run_folder
from revue.sinks.relational import RelationalTable
from revue.sources.csv_files import read_csv, write_csv
from revue.sources.stream import stream_records
from revue.sources.tables import read_table
from revue.streaming.ingest import IngestSinks

# Export columns that hold numbers and are sent as JSON numbers when they read as one.
NUMERIC_EXPORT_COLUMNS = ("reviews_id", "reviews_numHelpful", "reviews_rating")
# Number of shards the replay spreads records over.
REPLAY_SHARDS = 4
# Rows in the prepared sample.
SAMPLE_SIZE = 1000
# Width of the row-number ranges that split a product's rows for numbering.
NUMBERING_CHUNK = 1 << 20

_JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def export_key(column: str) -> str:
    """Export column name as the producer's JSON key: ``reviews_x`` is ``reviews.x``."""
    return "reviews." + column[len("reviews_"):] if column.startswith("reviews_") else column


def number_per_key(df: DataFrame, key: str, order: str, out: str, chunk: int = NUMBERING_CHUNK) -> DataFrame:
    """Set ``out`` to 1..n within each ``key`` in ``order``, as text.

    Rows are first split into ranges of ``order`` so that one key with a
    large share of the rows is numbered by many tasks: a small aggregated
    table gives each (key, range) the count of the key's rows in earlier
    ranges, and each range numbers its own rows from there.
    """
    part = F.floor(F.col(order) / F.lit(chunk))
    ranged = df.withColumn("_range", part)
    counts = ranged.groupBy(key, "_range").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    within = F.row_number().over(Window.partitionBy(key, "_range").orderBy(order))
    numbered = ranged.join(offsets, [key, "_range"]).withColumn(out, (within + F.col("_offset")).cast("string"))
    return numbered.select(*df.columns)


def prepare_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """The export with ``reviews_id`` numbered 1..n per product in file order."""
    dump = read_table(spark, folder, "review_dump")
    return number_per_key(dump, "id", "row_no", "reviews_id")


def prepare_sample(spark: SparkSession, folder: str, n: int = SAMPLE_SIZE) -> DataFrame:
    """The first ``n`` numbered rows in file order (a top-n, not a random sample).

    Earlier rows alone decide a row's number, so only these rows are numbered.
    """
    first = read_table(spark, folder, "review_dump").orderBy("row_no").limit(n)
    return number_per_key(first, "id", "row_no", "reviews_id")


def write_prepared(spark: SparkSession, folder: str, out: str, n: int = SAMPLE_SIZE) -> tuple[str, str]:
    """Write the numbered dataset and its first ``n`` rows as CSV files with a dotted header.

    The export is numbered once, into the table ``numbered`` beside them.
    Returns the folders of the full set and of the sample.
    """
    prepare_dataset(spark, folder).write.parquet(os.path.join(out, "numbered"))
    numbered = spark.read.parquet(os.path.join(out, "numbered"))
    full, sample = os.path.join(out, "full"), os.path.join(out, "sample")
    for frame, path in ((numbered, full), (numbered.orderBy("row_no").limit(n), sample)):
        export = frame.orderBy("row_no").drop("row_no")
        write_csv(export.toDF(*[export_key(c) for c in export.columns]), path)
    return full, sample


def prepared_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """The numbered dataset, after writing it and its sample as the CSV input of backfill and replay."""
    out = run_folder(spark, "prepared")
    write_prepared(spark, folder, out)
    return spark.read.parquet(os.path.join(out, "numbered"))


def record_value(df: DataFrame) -> F.Column:
    """Each row as one flat JSON object keyed by the producer's dotted names, NULL as null."""
    fields = []
    for c in df.columns:
        if c == "row_no":
            continue
        cell = F.col(c)
        as_text = cell.cast("variant")
        if c in NUMERIC_EXPORT_COLUMNS:
            number = F.when(cell.rlike(_JSON_NUMBER), F.try_parse_json(cell)).otherwise(
                decimal_value(cell).cast("variant")
            )
            value = F.when(is_decimal(cell), number).otherwise(as_text)
        else:
            value = as_text
        fields.append(value.alias(export_key(c)))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def as_stream_records(numbered: DataFrame, shards: int = REPLAY_SHARDS) -> DataFrame:
    """Numbered rows as stream records: seq = row_no, shard chosen by product id."""
    return numbered.select(
        F.col("row_no").alias("seq"),
        F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"),
        F.col("id").alias("partition_key"),
        record_value(numbered).alias("value"),
    )


def replay_as_records(spark: SparkSession, folder: str) -> DataFrame:
    """The numbered dataset published as stream records, spread over shards by product."""
    return as_stream_records(prepare_dataset(spark, folder))


def to_envelopes(records: DataFrame) -> DataFrame:
    """Published records in the stream envelope, stamped with the time they are accepted."""
    return records.select(
        "seq",
        F.format_string("shardId-%012d", F.col("shard")).alias("shard"),
        "partition_key",
        F.current_timestamp().alias("arrival_ts"),
        F.encode(F.col("value"), "UTF-8").alias("value"),
    )


def publish(records: DataFrame, path: str) -> None:
    """Write records to a stream folder as envelope files, one file group per shard."""
    to_envelopes(records).repartition("shard").write.mode("append").parquet(path)


def load_prepared_csv(spark: SparkSession, numbered: DataFrame, path: str) -> DataFrame:
    """Write the numbered set as CSV (dotted header), read it back as text and map it to review rows."""
    export = numbered.drop("row_no")
    write_csv(export.toDF(*[export_key(c) for c in export.columns]), path)
    text = read_csv(spark, path)
    return cast_review_row(select_review_columns(normalize_column_names(text)))


def prepared_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared dataset loaded through the CSV backfill path into the relational table."""
    root = run_folder(spark, "prepared-backfill")
    rows = load_prepared_csv(spark, prepare_dataset(spark, folder), os.path.join(root, "prepared-csv"))
    table = RelationalTable(spark, os.path.join(root, "relational"))
    table.append(rows, "prepared")
    return table.rows()


def replay_ingest_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared sample published as stream records and ingested by the streaming job.

    Each ingested row keeps its record's sequence number, which is the
    sample row's ``row_no``.
    """
    root = run_folder(spark, "replay")
    stream_dir = os.path.join(root, "stream")
    publish(as_stream_records(prepare_sample(spark, folder)), stream_dir)
    sinks = IngestSinks(spark, os.path.join(root, "sinks"), app_name="replay")
    sinks.run_available(stream_records(spark, stream_dir))
    rows = sinks.streamed_rows()
    return rows.select(F.col("seq").alias("row_no"), *REVIEW_COLUMNS)


def product_name_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose name or brand differs between lines of the raw export."""
    dump = read_table(spark, folder, "review_dump").select("id", "name", "brand")
    lines = dump.groupBy("id").agg(F.count(F.lit(1)).alias("lines"))
    names = dump.filter(F.col("name").isNotNull()).select("id", F.col("name").alias("v"), F.lit("n").alias("k"))
    brands = dump.filter(F.col("brand").isNotNull()).select("id", F.col("brand").alias("v"), F.lit("b").alias("k"))
    distinct = names.unionByName(brands).distinct()
    sets = distinct.groupBy("id").agg(
        F.array_sort(F.collect_list(F.when(F.col("k") == "n", F.col("v")))).alias("names"),
        F.array_sort(F.collect_list(F.when(F.col("k") == "b", F.col("v")))).alias("brands"),
    )
    drift = sets.filter((F.size("names") > 1) | (F.size("brands") > 1))
    return drift.join(lines, "id").select("id", "names", "brands", "lines")


# Reference SQL (DuckDB) for product_name_drift over the review_dump table.
PRODUCT_NAME_DRIFT_SQL = """
SELECT id,
       coalesce(list_sort(list_distinct(list(name) FILTER (WHERE name IS NOT NULL))), []) AS names,
       coalesce(list_sort(list_distinct(list(brand) FILTER (WHERE brand IS NOT NULL))), []) AS brands,
       count(*) AS lines
FROM review_dump
GROUP BY id
HAVING len(names) > 1 OR len(brands) > 1
"""
