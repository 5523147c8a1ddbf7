"""The sharded record stream, as batch or streaming DataFrames of envelopes.

Every source is adapted to the envelope ``seq, shard, partition_key,
arrival_ts, value``.  ``(shard, seq)`` names one record; a redelivered
copy repeats the whole row.  Offline, the stream is a folder of Parquet
envelope files; a Kafka or other connector is plugged in through
:func:`connector_stream`, projected to the same envelope.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revue.schema import ENVELOPE_SCHEMA

RECORD_KEY = ["shard", "seq"]


def _split(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Folder and file-name filter for a path that may name one file, on any file system Spark knows."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    if target.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(target).isFile():
        return os.path.dirname(path), os.path.basename(path)
    return path, None


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All retained records as a batch DataFrame (copies included)."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def stream_records(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Records as a streaming DataFrame, from the earliest retained file.

    ``path`` is a folder of envelope files, or one envelope file.
    """
    folder, name = _split(spark, path)
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def connector_stream(spark: SparkSession, fmt: str, options: dict[str, str]) -> DataFrame:
    """A connector stream (for example ``kafka``) projected to the envelope.

    Kafka's ``partition`` and ``offset`` become shard and sequence number,
    its ``key`` the partition key and ``timestamp`` the arrival time.
    """
    raw = spark.readStream.format(fmt).options(**options).load()
    return raw.select(
        F.col("offset").cast("long").alias("seq"),
        F.col("partition").cast("string").alias("shard"),
        F.col("key").cast("string").alias("partition_key"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("value").cast("binary").alias("value"),
    )


def union_streams(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL of several envelope streams (or batches); duplicates kept."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def distinct_records(records: DataFrame) -> DataFrame:
    """Each (shard, seq) once.

    A redelivered copy repeats the whole envelope, so removing whole-row
    duplicates keeps each record once; grouping on every column lets Spark
    use a hash aggregate (a binary payload cannot sit in a hash-aggregate
    buffer, so keeping "any" payload per key would force a sort).
    """
    return records.distinct()
