"""Exact copies of texts, with frequent ones taken out before the shuffle.

Grouping rows by a digest of their text sends all copies of one text to one
task.  Misra-Gries counters therefore look for frequent digests while each
task reads its rows.  There are never more than a fixed number of them, so
the row that each one keeps is broadcast and settles its copies where they
lie.  The other digests are grouped by an ordinary shuffle.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revue.llm.shared import stored

#: Counters that a task keeps.  A digest held by more than three COUNTERS-ths of all rows is always found.
COUNTERS = 10_000


def digest(text_column: str = "text") -> Column:
    """SHA-256 of the text in UTF-8, 32 bytes; a null text reads as an empty one."""
    return F.unhex(F.sha2(F.coalesce(F.col(text_column), F.lit("")).cast("binary"), 256))


def _shrink(counts: Counter, counters: int) -> Counter:
    least = heapq.nlargest(counters + 1, counts.values())[-1]
    return Counter({value: n - least for value, n in counts.items() if n > least})


def count_frequent(counters: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Values of a partition that may be frequent, each with a count that is too low by 2 / ``counters`` of its rows at most."""
    counts, rows = Counter(), 0
    for batch in batches:
        found = batch.column(0).value_counts()
        counts.update(dict(zip(found.field(0).to_pylist(), found.field(1).to_pylist())))
        rows += len(batch)
        if len(counts) > 2 * counters:
            counts = _shrink(counts, counters)
    if len(counts) > counters:
        counts = _shrink(counts, counters)
    kept = {value: n for value, n in counts.items() if n * counters > rows}
    yield pa.record_batch([pa.array(kept, pa.binary()), pa.array(kept.values(), pa.int64())], ["digest", "n"])


def _frequent(digests: DataFrame, counters: int) -> DataFrame:
    """At most ``counters`` digests, among them every one with more than 3 / ``counters`` of all rows."""
    counted = digests.select("digest").mapInArrow(partial(count_frequent, counters), "digest binary, n long")
    # counts are never too high, so fewer than `counters` of them can exceed this share
    share = max(1.0, digests.count() / counters)
    return counted.groupBy("digest").agg(F.sum("n").alias("n")).where(F.col("n") > share).select("digest")


def _winner() -> Column:
    """The largest id, null last, and one row among those that repeat it."""
    return F.max(F.struct(F.col("id").isNotNull().alias("named"), "id", "row"))


def mark_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", counters: int = COUNTERS) -> DataFrame:
    """Which row of each group of equal texts stays: the one with the largest id.

    Returns a row for every row of ``docs``: ``id_column``, ``digest``,
    ``keep_id`` (id of the row that stays), ``group_size`` and ``kept``.  A null
    text equals an empty one.  Of rows that repeat the largest id exactly one
    is kept; a null id stays only where its group has no other.  An empty
    table gives an empty result.  Other columns are not read.
    """
    rows = docs.select(F.col(id_column).alias("id"), digest(text_column).alias("digest"))
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "copies-digests")
    frequent = F.broadcast(_frequent(rows, counters))
    winners = rows.join(frequent, "digest").groupBy("digest").agg(_winner().alias("first"), F.count("*").alias("group_size"))
    winners = stored(winners, "copies-frequent")

    settled = rows.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    rest = rows.join(F.broadcast(winners), "digest", "left_anti")
    rest = rest.select("*", _winner().over(group).alias("first"), F.count("*").over(group).alias("group_size"))
    return settled.unionByName(rest).select(
        F.col("id").alias(id_column),
        "digest",
        F.col("first.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
    )
