"""Parquet tables written one load at a time.

Each load (a micro-batch, a backfill run, the initial rows) owns one
``_load=<name>`` partition.  Writing a load replaces only its own
partition, so replaying a micro-batch after a failure writes the same
files again instead of appending twice, and a write costs only the load.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOAD_COLUMN = "_load"


class LoadTable:
    """A folder of Parquet files partitioned by load name, after the columns ``by``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, by: tuple[str, ...] = ()):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.by = by

    def _stored(self) -> DataFrame | None:
        # The first write creates the folder; until then the table is empty.
        full = T.StructType(list(self.schema.fields) + [T.StructField(LOAD_COLUMN, T.StringType())])
        try:
            return self.spark.read.schema(full).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def exists(self) -> bool:
        """Whether any load has been written."""
        stored = self._stored()
        return stored is not None and not stored.isEmpty()

    def write_load(self, df: DataFrame, load: str) -> None:
        """Replace partition ``load`` with ``df``; without rows nothing changes."""
        self.write_loads(df.withColumn(LOAD_COLUMN, F.lit(load)))

    def write_loads(self, df: DataFrame) -> None:
        """Replace each load that ``df`` names in its column ``_load`` by the rows that name it."""
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*self.by, LOAD_COLUMN)
            .parquet(self.path)
        )

    def read_all(self) -> DataFrame:
        """Every stored row with its load name."""
        stored = self._stored()
        if stored is None:
            empty = self.spark.createDataFrame([], self.schema)
            return empty.withColumn(LOAD_COLUMN, F.lit(None).cast("string"))
        return stored

    def read(self) -> DataFrame:
        return self.read_all().select(*[F.col(f"`{f.name}`") for f in self.schema.fields])
