"""Splitting a corpus into shards of nearly equal size.

Rows are ordered by a hash of their text, so equal texts lie together.
Splitters come from a sample that prefers large rows and cut that order into
many ranges of similar size.  A range that turns out overfull is divided
further by text, and only a text whose copies alone overfill a range by id.  Consecutive ranges
then fill the shards.  Everything is SQL functions, and only the tables of
ranges are ever held in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revue.llm.shared import range_index, set_aside, stored
from revue.session import run_folder

#: Ranges for each shard; a shard's size is off by at most about one of them.
RANGES_PER_SHARD = 64
#: Rows drawn, on average, for each splitter.
DRAWN_PER_RANGE = 50
#: Bytes of text that one task numbers at a time.
CELL_BYTES = 256 << 20


def row_size(text: str = "text"):
    """Bytes of the UTF-8 text, none for null, and eight for the id."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def write_shards(docs: DataFrame, shards: int = 24, folder: str | None = None) -> DataFrame:
    """Write all columns of ``docs`` to one folder per shard, and return the rows as read from there.

    Adds ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard);
    columns of these names in ``docs`` are replaced.  Shards differ in bytes by
    little more than a range or the largest row.  Copies of a text share a
    shard unless they alone hold more bytes than a range.  Null
    texts count as one text; every repeated row is kept; an empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    docs, named = set_aside(docs.drop("shard", "slot"), "_key", "_part", "_cell", "_first")
    key = F.xxhash64(F.coalesce("text", F.lit("")))
    keys = stored(docs.select("doc_id", key.alias("key"), row_size().alias("size")), "shard-keys")

    ranges = shards * RANGES_PER_SHARD
    total = keys.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("n")).first()["n"]
    chance = F.col("size") * ranges * DRAWN_PER_RANGE / max(total, 1)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1 << 30)) / (1 << 30)
    drawn = keys.where(draw < chance)
    cuts = drawn.agg(F.percentile_approx("key", [k / ranges for k in range(1, ranges)], 100 * ranges).alias("at")).first()["at"]
    cuts = sorted(set(cuts or []))

    part = range_index(F.col("key"), cuts)
    target = max(min(total // ranges, CELL_BYTES), 1)
    sizes = keys.groupBy(part.alias("part")).agg(F.sum("size").alias("bytes"))
    rest = {r["part"]: r["bytes"] for r in sizes.where(F.col("bytes") > 2 * target).collect()}
    large = []
    if rest:
        within = keys.select(part.alias("part"), "key", "size").where(F.col("part").isin(list(rest)))
        texts = within.groupBy("part", "key").agg(F.sum("size").alias("bytes"))
        large = sorted(texts.where(F.col("bytes") > target).collect())
    for r in large:
        rest[r["part"]] -= r["bytes"]
    # cells of an overfull range: first those of its small texts, then those of each large one
    shared = {p: max(1, -(-size // target)) for p, size in rest.items()}
    ends, first, count = dict(shared), {}, {}
    for r in large:
        first[r["key"]], count[r["key"]] = ends[r["part"]], -(-r["bytes"] // target)
        ends[r["part"]] += count[r["key"]]

    def found(table, value):
        if not table:
            return F.lit(None).cast("long")
        return F.try_element_at(F.create_map(*(F.lit(x).cast("long") for pair in table.items() for x in pair)), value.cast("long"))

    def cell(part, key, doc):
        own = found(first, key) + F.pmod(F.xxhash64(doc), found(count, key))
        return part.cast("long") * (1 << 32) + F.coalesce(own, F.pmod(F.xxhash64(key), F.coalesce(found(shared, part), F.lit(1))))

    cells = keys.select(part.alias("part"), "key", "doc_id", "size")
    cells = cells.groupBy(cell(F.col("part"), F.col("key"), F.col("doc_id")).alias("cell"))
    cells = cells.agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    before = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.coalesce(F.sum("bytes").over(before), F.lit(0)) + F.col("bytes") / 2
    cells = cells.withColumn("shard", F.least(F.floor(middle * shards / max(total, 1)), F.lit(shards - 1)).cast("int"))
    within = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select(
        F.col("cell").alias("_cell"), "shard", F.coalesce(F.sum("rows").over(within), F.lit(0)).alias("_first")
    )

    # a written table has a known size, so the join moves no text while the table of cells is small
    cells = stored(cells, "shard-cells")
    placed = docs.withColumn("_key", key).withColumn("_part", range_index(F.col("_key"), cuts))
    placed = placed.withColumn("_cell", cell(F.col("_part"), F.col("_key"), F.col("doc_id"))).join(cells, "_cell")
    order = Window.partitionBy("_cell").orderBy("_key", "doc_id")
    placed = placed.repartitionByRange("_cell").withColumn("slot", F.col("_first") + F.row_number().over(order) - 1)
    path = folder or run_folder(spark, "shards")
    placed = named(placed.select(*docs.columns, "slot", "shard"))
    placed.write.partitionBy("shard").parquet(path)
    return spark.read.schema(placed.schema).parquet(path)
