"""Packing tokenized documents into fixed-size training sequences.

Lengths are whole numbers up to the capacity, so the plan depends only on how
many pieces there are of each length: a table of at most ``capacity`` counts,
whatever the size of the corpus.  Sequences are planned by best two fit: fill
greedily with the longest pieces that fit, then, if room is left, replace the
smallest piece by two unpacked ones that fill the widened gap more tightly.
One such pattern is used as often as the counts allow.  Pieces then look up
their place by length and rank among pieces of that length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revue.llm.shared import set_aside, stored
from revue.llm.tokens import KEPT_WORDS, encoder

#: Pieces of one length that one task numbers at a time.
RANKED_PIECES = 50_000


def _cut(path: str, capacity: int, kept_words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encode = encoder(path, kept_words)
    for batch in batches:
        ids, texts = batch.column(0).to_pylist(), batch.column(1)
        for at in range(0, len(ids), 500):
            rows = []
            for doc, text in zip(ids[at : at + 500], texts.slice(at, 500).to_pylist()):
                tokens = encode(text or "") + bytes(4)
                for piece, start in enumerate(range(0, len(tokens), 4 * capacity)):
                    part = tokens[start : start + 4 * capacity]
                    rows.append((doc, piece, start // 4, len(part) // 4, part))
            yield pa.record_batch(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                names=["doc_id", "piece", "start", "length", "ids"],
            )


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, kept_words: int = KEPT_WORDS) -> DataFrame:
    """Whole texts as token ids plus the end id 0, cut where longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids
    before it), ``length`` and ``ids`` (little-endian unsigned 32-bit).  A null
    or empty text is the end id alone.  Tasks remember the ids of ``kept_words`` words.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    cut = partial(_cut, tokenizer, capacity, kept_words)
    return docs.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def fill(left: np.ndarray, capacity: int, exchange: bool = True) -> Counter:
    """Lengths in the next sequence; ``left`` holds the unpacked pieces of each length."""
    taken, room = Counter(), capacity
    lengths = np.flatnonzero(left)
    while room and len(lengths := lengths[lengths <= room]):
        n = int(lengths[-1])
        count = min(int(left[n]), room // n)
        taken[n] += count
        room -= n * count
        lengths = lengths[:-1]
    if exchange and room and sum(taken.values()) > 1:
        least = min(taken)
        rest = left.copy()
        for n, count in taken.items():
            rest[n] -= count
        gap = room + least
        first = np.flatnonzero(rest[: gap + 1])
        if len(first):
            # for each first piece the longest second one that still fits, other than its only copy
            at = np.searchsorted(first, gap - first, "right") - 1
            alone = (at >= 0) & (first[at] == first) & (rest[first] < 2)
            at = at - alone
            total = np.where(at >= 0, first + first[at], 0)
            best = int(total.argmax())
            if total[best] > least:
                taken[least] -= 1
                taken[int(first[best])] += 1
                taken[int(first[at[best]])] += 1
    return +taken


def _plan(counts: dict[int, int], capacity: int, exchange: bool) -> tuple[int, list[tuple]]:
    left = np.zeros(capacity + 1, np.int64)
    for n, count in counts.items():
        left[n] = count
    used, rows, sequence = np.zeros_like(left), [], 0
    while left.any():
        taken = fill(left, capacity, exchange)
        times = min(int(left[n]) // count for n, count in taken.items())
        offset = 0
        for n, count in taken.items():
            rows.append((n, used[n], count, sequence, offset))
            offset += n * count
            used[n] += count * times
            left[n] -= count * times
        sequence += times
    return sequence, sorted(rows)


def plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Rows (length, first rank, per sequence, first sequence, offset): where pieces of a length go, by rank.

    Exchanges can use up small pieces too soon, so the plan without them is
    taken when it needs fewer sequences.
    """
    best = min((_plan(counts, capacity, exchange) for exchange in (True, False)), key=lambda p: p[0])
    return np.array(best[1], np.int64).reshape(-1, 5)


def _place(rows: np.ndarray, columns: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys = np.zeros(len(rows), [("length", "i8"), ("rank", "i8")])
    keys["length"], keys["rank"] = rows[:, 0], rows[:, 1]
    first = np.searchsorted(rows[:, 0], np.arange(rows[-1, 0] + 2) if len(rows) else [0])
    for batch in batches:
        length, rank = (batch.column(columns + k).to_numpy() for k in range(2))
        at = np.zeros(len(length), np.int64)
        for n in np.unique(length):
            own, here = length == n, rows[first[n] : first[n + 1], 1]
            at[own] = first[n] + np.searchsorted(here, rank[own], "right") - 1
        found = rows[at]
        ahead, within = np.divmod(rank - found[:, 1], found[:, 2])
        placed = [found[:, 3] + ahead, found[:, 4] + within * length]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:columns], *map(pa.array, placed)], [*batch.schema.names[:columns], "sequence_id", "offset"]
        )


def pack(pieces: DataFrame, capacity: int = 2048, length: str = "length", order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: its place in sequences of at most ``capacity`` tokens.

    Needs lengths from 1 to ``capacity``; every row is packed, repeated rows
    too, and sequences have no gaps.  Other columns are kept; ones already
    named ``sequence_id`` or ``offset`` are replaced.  An empty table stays empty.
    """
    pieces, named = set_aside(pieces.drop("sequence_id", "offset"), "_length", "_part", "_n", "_before", "_within", "_rank")
    pieces = stored(pieces, "packing-pieces")
    names = pieces.columns
    spread = int(pieces.count() // RANKED_PIECES) + 1
    pieces = pieces.select(
        *names, F.col(length).cast("long").alias("_length"), F.pmod(F.xxhash64(*order), F.lit(spread)).alias("_part")
    )
    parts = pieces.groupBy("_length", "_part").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("_length").orderBy("_part")
    parts = parts.withColumn("_before", F.sum("_n").over(before) - F.col("_n"))
    counts = {r["_length"]: r["n"] for r in parts.groupBy("_length").agg(F.sum("_n").alias("n")).collect()}
    within = F.row_number().over(Window.partitionBy("_length", "_part").orderBy(*order))
    ranked = pieces.withColumn("_within", within).join(parts.drop("_n"), ["_length", "_part"])
    ranked = ranked.select(*names, "_length", (F.col("_before") + F.col("_within") - 1).alias("_rank"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema if f.name in names)
    place = partial(_place, plan(counts, capacity), len(names))
    return named(ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long"))
