"""Windowed counts over the record stream, exact across micro-batches.

Streaming aggregations cannot count distinct values exactly, so each
micro-batch writes its partial counts per (hour, shard) and its distinct
(hour, shard, product) keys to load-partitioned tables; the result sums
the partial counts and counts the distinct keys over all batches.  Both
tables are keyed by batch id, so a replayed batch overwrites its own rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revue.functions import records as R
from revue.operators.records import parse_records
from revue.sinks.tables import LoadTable
from revue.sinks.taken import TakenRecords

COUNT_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("shard", T.StringType()),
        T.StructField("records", T.LongType()),
        T.StructField("good", T.LongType()),
        T.StructField("bad", T.LongType()),
    ]
)
KEY_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("shard", T.StringType()),
        T.StructField("id", T.StringType()),
    ]
)


class HourlyArrivals:
    """Records per shard in tumbling windows of arrival time, good and bad apart."""

    def __init__(self, spark: SparkSession, root: str, width: str = "1 hour"):
        self.spark = spark
        self.root = root
        self.width = width
        self.counts = LoadTable(spark, os.path.join(root, "counts"), COUNT_SCHEMA)
        self.keys = LoadTable(spark, os.path.join(root, "products"), KEY_SCHEMA)
        self.taken = TakenRecords(spark, os.path.join(root, "taken"))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        load = f"batch-{batch_id:012d}"
        parsed = parse_records(self.taken.fresh(batch, batch_id)).select(
            F.window("arrival_ts", self.width).start.alias("window_start"),
            "shard",
            "seq",
            "good",
            F.when(F.col("good"), R.field_text(F.col("doc"), "id")).alias("id"),
        ).persist()
        try:
            self._count(parsed, load)
            self.taken.note(parsed, batch_id)
        finally:
            parsed.unpersist()

    def _count(self, parsed: DataFrame, load: str) -> None:
        counts = parsed.groupBy("window_start", "shard").agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if("good").alias("good"),
            F.count_if(~F.col("good")).alias("bad"),
        )
        self.counts.write_load(counts, load)
        ids = parsed.filter(F.col("id").isNotNull()).select("window_start", "shard", "id").distinct()
        self.keys.write_load(ids, load)

    def run_available(self, envelopes: DataFrame) -> None:
        query = (
            envelopes.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", os.path.join(self.root, "checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"windowed count failed: {query.exception()}")

    def result(self) -> DataFrame:
        key = ["window_start", "shard"]
        counts = self.counts.read().groupBy(*key).agg(
            F.sum("records").alias("records"), F.sum("good").alias("good"), F.sum("bad").alias("bad")
        )
        products = self.keys.read().distinct().groupBy(*key).agg(F.count(F.lit(1)).alias("products"))
        return counts.join(products, key, "left").select(
            *key,
            F.col("records").cast("bigint").alias("records"),
            F.col("good").cast("bigint").alias("good"),
            F.col("bad").cast("bigint").alias("bad"),
            F.coalesce(F.col("products"), F.lit(0)).cast("bigint").alias("products"),
        )
