"""Wide views of review documents: pivot to columns, or gather into one map.

``pivot_first`` needs the list of review ids up front: without it Spark
runs an extra job to find the values and caps them, and a pivot's width
grows with the data.  ``review_map`` needs no list: it first keeps one
cell per (product, review id) with an aggregation that combines map-side,
then gathers the cells of each product into a map.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_cell(docs: DataFrame, order: list[str] | None) -> DataFrame:
    """One row per (id, reviewId): the payload of its first document by ``order``."""
    pick = F.min_by("reviewJson", F.struct(*order)) if order else F.first("reviewJson")
    return docs.groupBy("id", "reviewId").agg(pick.alias("reviewJson"))


def pivot_first(docs: DataFrame, values: list[str], order: list[str] | None = None) -> DataFrame:
    """One row per product, one column per listed review id, holding the first payload.

    Only the listed review ids are pivoted; a product with none of them
    still gets its row, with NULL in every column.  ``values`` must not
    hold NULL or the name ``id``.
    """
    if any(v is None or v == "id" for v in values):
        raise ValueError("pivot values must be non-null and not 'id'")
    docs = docs.filter(F.col("id").isNotNull())
    cells = first_per_cell(docs.filter(F.col("reviewId").isin(*values)), order)
    wide = cells.groupBy("id").pivot("reviewId", values).agg(F.first("reviewJson"))
    products = docs.select("id").distinct()
    return products.join(wide, "id", "left").select("id", *[F.col(f"`{v}`") for v in values])


def review_map(docs: DataFrame, order: list[str] | None = None) -> DataFrame:
    """One row per product: ``reviews`` maps each review id to its first payload."""
    docs = docs.filter(F.col("id").isNotNull() & F.col("reviewId").isNotNull())
    cells = first_per_cell(docs, order).filter(F.col("reviewJson").isNotNull())
    return cells.groupBy("id").agg(
        F.map_from_entries(F.collect_list(F.struct("reviewId", "reviewJson"))).alias("reviews")
    )
