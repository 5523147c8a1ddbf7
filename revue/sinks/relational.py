"""The relational review table: one row per review, eleven columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from revue.schema import REVIEW_COLUMNS, REVIEW_SCHEMA
from revue.sinks.tables import LOAD_COLUMN, LoadTable

# Stored beside each row: the stream position it came from (NULL for file loads).
POSITION_COLUMNS = [T.StructField("_shard", T.StringType()), T.StructField("_seq", T.LongType())]
STORED_SCHEMA = T.StructType(list(REVIEW_SCHEMA.fields) + POSITION_COLUMNS)


def as_review_row(df: DataFrame) -> DataFrame:
    """Project and cast a frame to the review row, in table order."""
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in REVIEW_SCHEMA.fields]
    )


class RelationalTable(LoadTable):
    """Review rows stored as Parquet, appended one load at a time.

    ``append`` never rewrites earlier loads; appending the same load name
    again (a replayed micro-batch) replaces that load only.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, STORED_SCHEMA)

    def append(self, rows: DataFrame, load: str) -> bool:
        """Append ``rows`` as load ``load``; an empty load writes nothing. Returns whether it wrote.

        When ``rows`` has ``shard`` and ``seq`` columns they are kept as the
        rows' stream position.
        """
        self.write_load(self._stored_form(rows), load)
        return not self.read_all().where(F.col(LOAD_COLUMN) == load).isEmpty()

    def append_loads(self, rows: DataFrame) -> None:
        """Append rows of many loads at once, each named in column ``_load``."""
        self.write_loads(self._stored_form(rows, LOAD_COLUMN))

    def _stored_form(self, rows: DataFrame, *keep: str) -> DataFrame:
        has_position = "shard" in rows.columns and "seq" in rows.columns
        position = [
            (F.col("shard") if has_position else F.lit(None)).cast("string").alias("_shard"),
            (F.col("seq") if has_position else F.lit(None)).cast("long").alias("_seq"),
        ]
        return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in REVIEW_SCHEMA.fields], *position, *keep)

    def rows(self) -> DataFrame:
        """The table's review rows, in table order."""
        return self.read().select(*REVIEW_COLUMNS)

    def rows_with_position(self) -> DataFrame:
        """Review rows with the stream position (``shard``, ``seq``) and load they came from."""
        return self.read_all().select(
            F.col("_shard").alias("shard"), F.col("_seq").alias("seq"), *REVIEW_COLUMNS, "_load"
        )


def jdbc_append(rows: DataFrame, url: str, table: str, properties: dict[str, str],
                batch_size: int = 10_000, num_partitions: int | None = None) -> bool:
    """Append review rows to a JDBC table; an empty frame writes nothing and creates no table.

    JDBC appends are at least once: a task retried after a lost executor
    may insert its rows again, so downstream readers should deduplicate
    by review key (see the table cleanup job).
    """
    if rows.isEmpty():
        return False
    writer = as_review_row(rows)
    if num_partitions:
        writer = writer.coalesce(num_partitions)
    props = dict(properties)
    props.setdefault("batchsize", str(batch_size))
    writer.write.jdbc(url, table, mode="append", properties=props)
    return True
