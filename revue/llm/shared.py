"""Helpers the operators share: intermediate tables, file access, sorted-boundary lookup."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revue.session import run_folder

#: Most bits in a table of marked keys, which is broadcast: 128 MB.
MARK_BITS = 1 << 30


def limit_batches(spark: SparkSession) -> None:
    """Let rows travel to Python a thousand at a time instead of Spark's ten thousand.

    Texts are long: ten thousand of them fill tens of megabytes in several
    buffers of each running task.  A session with a number of its own keeps it.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(name) == "10000":
        spark.conf.set(name, "1000")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    Cuts lineage: later steps survive lost executors without recomputing it,
    and see the same rows however often they read it.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_folder(spark: SparkSession, name: str) -> str:
    """URI of a new folder for files that tasks write themselves."""
    path = run_folder(spark, name)
    return path if ":" in path.split("/")[0] else f"file://{os.path.abspath(path)}"


def open_folder(uri: str):
    """(file system, path) of a folder URI, for reading and writing inside a task."""
    from pyarrow import fs

    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(uri)


def range_index(value: Column, splitters: list) -> Column:
    """How many of the ascending ``splitters`` are <= ``value``: a binary search in SQL functions."""
    if not splitters:
        return F.lit(0)
    table = F.lit(list(splitters))
    steps = [1 << k for k in reversed(range(len(splitters).bit_length()))]
    return F.aggregate(
        F.lit(steps),
        F.lit(0),
        lambda at, step: F.when(
            (at + step <= len(splitters)) & (F.get(table, at + step - 1) <= value), at + step
        ).otherwise(at),
    )


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores before it as long as ``rows`` has a column of that name."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def set_aside(rows: DataFrame, *names: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``rows`` without columns of these names, which go by others meanwhile, and a function that gives them back."""
    other = {c: free_name(rows, c) for c in rows.columns if c.lower() in names}
    return rows.withColumnsRenamed(other), lambda result: result.withColumnsRenamed({new: old for old, new in other.items()})


def split_by_keys(rows: DataFrame, column: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows whose hash in ``column`` may be among ``keys``, rows for which it is not), without a shuffle.

    ``keys`` has the same column.  They are marked in a table of bits, 16 or
    more for each up to a fixed size, so the first part holds few others; it
    grows beyond that size, but never misses one.
    """
    bits = min(MARK_BITS, max(1 << 15, 1 << (16 * keys.count()).bit_length()))
    names, number, marks = rows.columns, free_name(rows, "part"), free_name(rows, "marks")
    part, at = F.expr(f"pmod(`{column}`, {bits}L) div 32768"), F.expr(f"pmod(`{column}`, 32768L)")
    table = keys.groupBy(part.alias(number)).agg(F.bitmap_construct_agg(at).alias(marks))
    # the byte that holds the key's bit
    byte = F.conv(F.hex(F.substring(marks, (at / 8).cast("int") + 1, 1)), 16, 10).cast("int")
    marked = F.coalesce(F.getbit(byte, at % 8) == 1, F.lit(False))
    joined = rows.withColumn(number, part).join(F.broadcast(table), number, "left")
    return joined.where(marked).select(*names), joined.where(~marked).select(*names)
