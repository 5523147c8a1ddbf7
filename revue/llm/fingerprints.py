"""Order-independent fingerprints of documents that can be updated in place.

Each paragraph is hashed to a wide vector of small numbers, and a document's
fingerprint is their sum, lane by lane, modulo 2 ** 16.  The same paragraphs
in any order give the same fingerprint; adding or removing one is a vector
addition.  Because the vectors of different paragraphs are nearly orthogonal,
the angle between two fingerprints tells how much two documents share.
Everything is SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revue.llm.shared import range_index, set_aside

#: 64-bit hashes for a paragraph; each gives eight lanes, one a byte.
WORDS = 16
LANES = 8 * WORDS
MODULUS = 1 << 16
#: Paragraphs end at line ends and after sentences.
BREAKS = r"\n+|(?<=[.!?]) +"
#: Documents that one task puts in order.
ORDERED_ROWS = 5_000
#: Ranges at most; beyond that each one grows and sorts on disk.
MOST_RANGES = 10_000


def _packed_lanes(paragraph: Column) -> Column:
    """Bytes of seeded hashes, two to a 64-bit word, so that one addition serves two lanes."""
    hashes = F.transform(F.lit(list(range(WORDS))), lambda seed: F.xxhash64(paragraph, seed))
    mask = F.lit(0x000000FF_000000FF)
    return F.flatten(
        F.transform(hashes, lambda h: F.array(*(F.shiftrightunsigned(h, 8 * k).bitwiseAND(mask) for k in range(4))))
    )


def fingerprint_vector(text: Column) -> Column:
    """Sum of the vectors of all paragraphs of a text; zeros for a null text or one without paragraphs.

    A paragraph's vector holds bytes of its hashes less 127, so that its mean is near zero.
    """
    paragraphs = F.filter(F.split(F.coalesce(text, F.lit("")), BREAKS), lambda p: p != "")
    total = F.aggregate(
        paragraphs,
        F.struct(F.lit(0).alias("n"), F.lit([0] * (LANES // 2)).cast("array<bigint>").alias("sum")),
        lambda state, p: F.struct(
            (state["n"] + 1).alias("n"), F.zip_with(state["sum"], _packed_lanes(p), lambda a, b: a + b).alias("sum")
        ),
        lambda state: F.flatten(
            F.transform(
                state["sum"],
                lambda w: F.array(
                    centered(w.bitwiseAND(F.lit(0xFFFFFFFF)) - 127 * state["n"]),
                    centered(F.shiftrightunsigned(w, 32) - 127 * state["n"]),
                ),
            )
        ),
    )
    return total


def centered(lane: Column) -> Column:
    """A lane modulo 2 ** 16, from -32768 to 32767."""
    return (F.pmod(lane + MODULUS // 2, F.lit(MODULUS)) - MODULUS // 2).cast("int")


def add(a: Column, b: Column) -> Column:
    """Fingerprint of the paragraphs of both."""
    return F.zip_with(a, b, lambda x, y: centered(x + y))


def remove(a: Column, b: Column) -> Column:
    """Fingerprint of ``a`` after the paragraphs of ``b`` are taken out."""
    return F.zip_with(a, b, lambda x, y: centered(x - y))


def written(vector: Column) -> Column:
    """The vector as text, four hexadecimal digits a lane."""
    return F.array_join(F.transform(vector, lambda x: F.lpad(F.hex(F.pmod(x, F.lit(MODULUS))), 4, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Cosine of two fingerprints, from 0 to 1: 1 for equal ones, also if both are empty, and 0 if one is empty."""

    def dot(x, y):
        return F.aggregate(F.zip_with(x, y, lambda p, q: p.cast("double") * q), F.lit(0.0), lambda s, v: s + v)

    size = F.sqrt(dot(a, a) * dot(b, b))
    return F.when(a == b, 1.0).when(size == 0, 0.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), dot(a, b) / size)))


def with_next_text(docs: DataFrame) -> DataFrame:
    """``docs`` with ``next_text``, the text of the next document by ascending ``doc_id``; the last one gets the first's.

    Rows are put in order range by range.  Only the first text of each range
    crosses over to another.  Rows without an id come first; of rows that share an
    id, the order follows their text.
    """
    docs, named = set_aside(docs.drop("next_text"), "_range", "_first", "_following", "_next")
    n, tasks = docs.count(), 8 * docs.sparkSession.sparkContext.defaultParallelism
    ranges = min(MOST_RANGES, max(n // ORDERED_ROWS, min(n // 50, tasks))) + 1
    cuts = docs.agg(F.percentile_approx("doc_id", [k / ranges for k in range(1, ranges)] or [0.5], 100 * ranges).alias("at"))
    cuts = sorted(set(cuts.first()["at"] or []))
    part = F.coalesce(range_index(F.col("doc_id"), cuts), F.lit(0))
    ranged = docs.withColumn("_range", part)

    key = F.struct(F.col("doc_id"), F.coalesce("text", F.lit("")))
    firsts = ranged.groupBy("_range").agg(F.min_by(F.coalesce("text", F.lit("")), key).alias("_first"))
    # one row per range; the last range continues at the first one
    order = Window.orderBy("_range")
    start = F.first("_first").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    following = firsts.select("_range", F.coalesce(F.lead("_first").over(order), start).alias("_following"))
    within = Window.partitionBy("_range").orderBy("doc_id", F.coalesce("text", F.lit("")))
    ranged = ranged.withColumn("_next", F.lead(F.coalesce("text", F.lit(""))).over(within))
    joined = ranged.join(following, "_range")
    return named(joined.select(*docs.columns, F.coalesce("_next", "_following").alias("next_text")))
