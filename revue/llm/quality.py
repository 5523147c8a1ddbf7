"""Choosing good documents by importance resampling.

Two bag-of-n-grams models are counted over hashed words and word pairs: one
of the target, documents labelled good, and one of the whole corpus.  A
document's log weight is the log ratio of its probabilities under the two.
Adding Gumbel noise and keeping the top k draws k documents without
replacement, with chances that follow the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revue.llm.shared import stored
from revue.llm.words import ALPHANUMERIC, SPACED, text_slices, window_hashes, word_hashes

#: Bits of an n-gram's hash: the model has 2 ** BITS counts.
BITS = 20
#: The model is summed in this many pieces.
PIECES = 64
#: Most labelled documents that the target model learns from; more are thinned out by a hash of their id.
LABELLED = 200_000
#: An n-gram counts only when its target count lies this many standard deviations from what chance gives.
DEVIATIONS = 5


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(hashed n-grams, first one of each document) for some documents at a time.

    Words are read twice, with and without the punctuation around them.
    """
    for _, data, offsets in text_slices(texts):
        grams, owners = [], []
        for table in (ALPHANUMERIC, SPACED):
            words, first = word_hashes(data, offsets, table)
            doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
            inside = doc[1:] == doc[:-1]
            grams += [words, window_hashes(words, 2)[inside]]
            owners += [doc, doc[1:][inside]]
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        grams = (np.concatenate(grams)[order] >> np.uint64(64 - BITS)).astype(np.int64)
        yield grams, np.searchsorted(owner[order], np.arange(len(offsets)))


def _count(good: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 1 << BITS), np.int64)
    for batch in batches:
        chosen = np.isin(batch.column(0).fill_null(-1).to_numpy(zero_copy_only=False), good)
        at = 0
        for grams, first in _features(batch.column(1)):
            own = np.repeat(chosen[at : at + len(first) - 1], np.diff(first))
            counts[0] += np.bincount(grams, minlength=1 << BITS)
            counts[1] += np.bincount(grams[own], minlength=1 << BITS)
            at += len(first) - 1
    pieces = [c.tobytes() for c in np.split(counts, PIECES, axis=1)]
    yield pa.RecordBatch.from_arrays([pa.array(range(PIECES), pa.int32()), pa.array(pieces, pa.binary())], ["piece", "counts"])


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for piece, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            total[piece] = total.get(piece, 0) + np.frombuffer(counts, np.int64)
    if total:
        values = [v.tobytes() for v in total.values()]
        yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()), pa.array(values, pa.binary())], ["piece", "counts"])


class Model:
    """Log ratios of n-grams, the usual number of them in a document, and the share of good documents."""

    def __init__(self, ratios: np.ndarray, usual: float, share: float):
        self.ratios, self.usual, self.share = ratios, usual, share


def learn(docs: DataFrame, labels: DataFrame) -> Model:
    """Count both models: the corpus over all ``docs``, the target over those labelled good and not toxic.

    Null labels teach nothing.  Without a good label all documents weigh the same.
    """
    known = labels.where("doc_id is not null and quality is not null and toxic is not null")
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    n, n_good = known.agg(F.count("*"), F.count_if(good)).first()
    draw = F.pmod(F.xxhash64("doc_id", F.lit("labelled")), F.lit(1 << 30)) / (1 << 30)
    ids = known.where(good & (draw < min(1.0, LABELLED / max(n_good, 1)))).select("doc_id").toPandas()["doc_id"]

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    counted = texts.mapInArrow(partial(_count, ids.to_numpy("int64")), "piece int, counts binary")
    summed = counted.repartition(PIECES, "piece").mapInArrow(_add, "piece int, counts binary").orderBy("piece").collect()
    half = (1 << BITS) // PIECES
    parts = [np.frombuffer(r["counts"], np.int64).reshape(2, half) for r in summed]
    corpus, target = np.concatenate(parts, axis=1) if parts else np.zeros((2, 1 << BITS), np.int64)
    expected = corpus * (target.sum() / max(corpus.sum(), 1))
    ratios = np.log((target + 1) / (expected + 1))
    ratios[(target - expected) ** 2 <= DEVIATIONS**2 * (expected + 1)] = 0
    return Model(ratios.astype(np.float32), corpus.sum() / max(docs.count(), 1), n_good / n if n_good else 1.0)


def _weigh(model: Model, column: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        weights = []
        for grams, first in _features(batch.column(column)):
            sums = np.concatenate(([0.0], np.cumsum(model.ratios[grams], dtype=np.float64)))
            n = np.diff(first)
            weight = (sums[first[1:]] - sums[first[:-1]]) * np.sqrt(model.usual / np.maximum(n, 1))
            weights += [w if k else None for w, k in zip(weight.tolist(), n.tolist())]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(weights, pa.float64())], [*batch.schema.names, "log_weight"])


def weigh(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``log_weight`` and ``draw``, the log weight plus Gumbel noise that ``doc_id`` fixes.

    Long documents repeat themselves, so weights are scaled by the square
    root of the length.  A null text or one without words has neither value.
    """
    docs = docs.drop("log_weight", "draw")
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    weighed = docs.mapInArrow(partial(_weigh, model, docs.columns.index("text")), f"{types}, log_weight double")
    chance = (F.pmod(F.xxhash64("doc_id", F.lit("gumbel")), F.lit(1 << 52)) + 0.5) / (1 << 52)
    return weighed.withColumn("draw", F.col("log_weight") - F.log(-F.log(chance)))


def top_k_limit(draws: DataFrame, k: int) -> tuple[float, int] | None:
    """(draw, doc_id) of the k-th largest draw, the lower id first among equals; None when there are no more than k."""
    draws = draws.where("draw is not null")
    n = draws.count()
    if n <= k:
        return None
    around = [min(1.0, max(0.0, 1 - k / n + d)) for d in (-0.001, 0.001)]
    low, high = draws.agg(F.percentile_approx("draw", around, 100_000).alias("at")).first()["at"]
    above = draws.where(F.col("draw") > high).count()
    row = draws.where(F.col("draw").between(low, high)).orderBy(F.desc("draw"), "doc_id").offset(max(k - above - 1, 0)).limit(1)
    return tuple(row.select("draw", "doc_id").first())


def resample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``log_weight``, ``draw`` and ``kept``: a draw of as large a share as labels call good.

    Documents without words are never kept.  Every row gets a result, and
    rows that repeat an id share their fate when their texts are equal.
    """
    model = learn(docs, labels)
    weighed = weigh(docs, model)
    draws = stored(weigh(docs.select("doc_id", "text"), model).select("doc_id", "draw"), "quality-draws")
    limit = top_k_limit(draws, round(model.share * docs.count()))
    kept = F.col("draw").isNotNull()
    if limit:
        kept &= (F.col("draw") > limit[0]) | ((F.col("draw") == limit[0]) & (F.col("doc_id") <= limit[1]))
    return weighed.withColumn("kept", F.coalesce(kept, F.lit(False)))
