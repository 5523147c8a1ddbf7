"""Near-duplicate texts by MinHash with banding (locality-sensitive hashing).

A text's features are its set of word 3-shingles, hashed to 64 bits.
Texts with identical shingle sets are grouped first, so exact copies cost
one signature.  Each distinct set gets ``bands * rows`` min-hashes; two
sets become a candidate pair when all ``rows`` hashes of some band agree,
which happens with probability ``1 - (1 - s**rows)**bands`` for Jaccard
similarity ``s`` (above 0.9996 for s = 0.8 with the defaults).  Every
candidate's Jaccard index is then computed exactly from the two sets, so
no reported pair is below the threshold.

Every joined side grows with the texts, so all joins are sort-merge joins:
Spark's estimate of a checkpoint's size is far too low, and a broadcast
would pass it through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revue.session import ensure_checkpoint_dir


def words_of(text: F.Column) -> F.Column:
    """Lower-cased words of a text, split at white space."""
    return F.filter(F.split(F.lower(text), r"(?U)\s+"), lambda w: w != "")


def shingle_hashes(words: F.Column, width: int = 3) -> F.Column:
    """Distinct 64-bit hashes of the ``width``-shingles of a word array column.

    ``words`` must be a column reference, not an expression: a lambda
    re-evaluates any expression it captures once per element.
    """
    starts = F.sequence(F.lit(0), F.size(words) - width)
    return F.array_distinct(
        F.transform(starts, lambda i: F.xxhash64(F.concat_ws(" ", F.slice(words, i + 1, width))))
    )


def near_duplicate_pairs(docs: DataFrame, threshold: float = 0.8, min_words: int = 30,
                         bands: int = 20, rows: int = 5) -> DataFrame:
    """Pairs ``id_a, review_a, id_b, review_b, similarity`` of texts with Jaccard index >= threshold.

    ``docs`` has ``id, reviewId, reviewText``; texts under ``min_words``
    words are left out.  Pairs are ordered so (id_a, review_a) comes first.
    """
    members = (
        docs.filter(F.col("reviewText").isNotNull())
        .select("id", "reviewId", words_of(F.col("reviewText")).alias("words"))
        .filter(F.size("words") >= min_words)
        .select("id", "reviewId", F.array_sort(shingle_hashes(F.col("words"))).alias("sh"))
        .withColumn("set_id", F.xxhash64("sh"))
    )
    # Several branches read the shingle sets; a reliable checkpoint computes them
    # once and cuts the lineage back to the text.
    ensure_checkpoint_dir(docs.sparkSession)
    members = members.checkpoint()
    sets = members.groupBy("set_id", "sh").agg(F.count(F.lit(1)).alias("n")).select("set_id", "sh")
    # Min-hash j of a set is the least xxhash64(shingle, j) over its shingles: one
    # aggregation over (set, shingle) rows computes all of them in generated code.
    shingles = sets.select("set_id", F.explode("sh").alias("h"))
    mins = shingles.groupBy("set_id").agg(
        *[F.min(F.xxhash64("h", F.lit(j))).alias(f"m{j}") for j in range(bands * rows)]
    )
    buckets = [F.xxhash64(*[F.col(f"m{b * rows + r}") for r in range(rows)]) for b in range(bands)]
    keys = mins.select("set_id", F.posexplode(F.array(*buckets)).alias("band", "bucket"))
    signed = sets
    a = keys.select(F.col("set_id").alias("a"), "band", "bucket")
    b = keys.select(F.col("set_id").alias("b"), "band", "bucket")
    candidates = a.join(b.hint("merge"), ["band", "bucket"]).filter(F.col("a") < F.col("b")).select("a", "b").distinct()
    sa = signed.select(F.col("set_id").alias("a"), F.col("sh").alias("sh_a"))
    sb = signed.select(F.col("set_id").alias("b"), F.col("sh").alias("sh_b"))
    inter = F.size(F.array_intersect("sh_a", "sh_b"))
    union = F.size(F.array_union("sh_a", "sh_b"))
    similar = (
        candidates.join(sa.hint("merge"), "a").join(sb.hint("merge"), "b")
        .select("a", "b", (inter / union).alias("similarity"))
        .filter(F.col("similarity") >= threshold)
    )
    same = signed.select(F.col("set_id").alias("a"), F.col("set_id").alias("b"), F.lit(1.0).alias("similarity"))
    set_pairs = similar.unionByName(same)
    ma = members.select(F.col("set_id").alias("a"), F.col("id").alias("id_a"), F.col("reviewId").alias("review_a"))
    mb = members.select(F.col("set_id").alias("b"), F.col("id").alias("id_b"), F.col("reviewId").alias("review_b"))
    pairs = set_pairs.join(ma.hint("merge"), "a").join(mb.hint("merge"), "b")
    first = F.struct("id_a", "review_a") < F.struct("id_b", "review_b")
    ordered = pairs.select(
        F.when(first, F.col("id_a")).otherwise(F.col("id_b")).alias("id_a"),
        F.when(first, F.col("review_a")).otherwise(F.col("review_b")).alias("review_a"),
        F.when(first, F.col("id_b")).otherwise(F.col("id_a")).alias("id_b"),
        F.when(first, F.col("review_b")).otherwise(F.col("review_a")).alias("review_b"),
        "similarity",
    )
    distinct_review = (F.col("id_a") != F.col("id_b")) | (F.col("review_a") != F.col("review_b"))
    return ordered.filter(distinct_review).dropDuplicates(["id_a", "review_a", "id_b", "review_b"])
