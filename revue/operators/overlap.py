"""Pairs of sets that share members, counted block by block.

Joining all memberships with themselves makes one row for every pair and
every member it shares, and a member of very many sets makes most of them.
Here the sets are dealt into blocks, and each pair of blocks is one group of
rows: an index from member to sets in one block counts what every set of the
other shares with them, so only pairs that share enough become rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revue.session import ensure_checkpoint_dir

#: Memberships in a block, on average.
BLOCK_LINKS = 500_000
#: Members of a set that travel in one row.
ROW_MEMBERS = 50_000
#: Most tasks that the pairs of blocks are dealt to.
TASKS = 2_000

_PAIR = pa.schema([("a", pa.string()), ("b", pa.string()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("shared", pa.int64())])


def _block_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of each pair of blocks, from rows sorted by ``low, high``."""
    waiting, last = [], None
    for batch in batches:
        pair = np.stack((batch["low"].to_numpy(), batch["high"].to_numpy()))
        edges = np.flatnonzero((pair[:, 1:] != pair[:, :-1]).any(axis=0)) + 1
        for start, end in zip([0, *edges], [*edges, len(batch)]):
            if start == end:
                continue
            now = tuple(pair[:, start])
            if waiting and now != last:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(start, end - start))
            last = now
    if waiting:
        yield pa.Table.from_batches(waiting)


def _sets(rows: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """(names, sizes, members, the place of each member's set) of a block."""
    names = rows["name"].combine_chunks().dictionary_encode()
    place = names.indices.to_numpy()
    sizes = np.zeros(len(names.dictionary), np.int64)
    sizes[place] = rows["n"].to_numpy()
    lists = rows["members"].combine_chunks()
    owner = np.repeat(place, lists.value_lengths().to_numpy())
    order = np.argsort(owner, kind="stable")
    return names.dictionary, sizes, lists.flatten().to_numpy()[order], owner[order]


def _count_shared(least: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _block_pairs(batches):
        low, high = rows["low"][0].as_py(), rows["high"][0].as_py()
        names_a, sizes_a, members, owner = _sets(rows.filter(pc.equal(rows["block"], low)))
        names_b, sizes_b, others, holders = _sets(rows.filter(pc.equal(rows["block"], high)))
        if not len(names_a) or not len(names_b):
            continue
        order = np.argsort(others, kind="stable")
        others, holders = others[order], holders[order]
        first = np.searchsorted(others, members)
        count = np.searchsorted(others, members, "right") - first
        edges = np.searchsorted(owner, np.arange(len(names_a) + 1))
        found, waiting = [], 0
        for k in range(len(names_a)):
            start, n = first[edges[k] : edges[k + 1]], count[edges[k] : edges[k + 1]]
            at = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
            shared = np.bincount(holders[at], minlength=len(names_b))
            if low == high:
                shared[: k + 1] = 0
            met = np.flatnonzero(shared >= least)
            if len(met):
                found.append((np.full(len(met), k), met, shared[met]))
                waiting += len(met)
            if waiting >= 100_000:
                yield _named(names_a, sizes_a, names_b, sizes_b, found)
                found, waiting = [], 0
        if found:
            yield _named(names_a, sizes_a, names_b, sizes_b, found)


def _named(names_a, sizes_a, names_b, sizes_b, found) -> pa.RecordBatch:
    a, b, shared = (np.concatenate(c) for c in zip(*found))
    left, right, n_left, n_right = names_a.take(pa.array(a)), names_b.take(pa.array(b)), sizes_a[a], sizes_b[b]
    swap = pc.greater(left, right)
    turn = swap.to_numpy(zero_copy_only=False)
    columns = (
        pc.if_else(swap, right, left), pc.if_else(swap, left, right),
        np.where(turn, n_right, n_left), np.where(turn, n_left, n_right), shared,
    )
    return pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns], schema=_PAIR)


def sharing_pairs(links: DataFrame, name: str, member: str, least: int, block_links: int = BLOCK_LINKS) -> DataFrame:
    """``a, b, n_a, n_b, shared``: pairs of sets that share at least ``least`` (1 or more) members, with their sizes.

    ``links`` has one row for each set (the string ``name``) and ``member``
    of it.  ``a`` comes before ``b`` by code point.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.select(F.col(name).alias("name"), F.col(member).alias("member")).distinct().checkpoint()
    # smaller sets cannot share enough, and members of a single set are never shared
    sizes = links.groupBy("name").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    large = links.join(sizes, "name")
    numbers = large.groupBy("member").agg(F.count("*").alias("sets")).where("sets > 1")
    numbers = numbers.select("member", "sets", F.monotonically_increasing_id().alias("number")).checkpoint()
    blocks = -(-(numbers.agg(F.sum("sets")).first()[0] or 0) // block_links) or 1

    row = F.pmod("number", F.ceil(F.col("n") / ROW_MEMBERS))
    rows = large.join(numbers, "member").groupBy("name", "n", row.alias("row")).agg(F.collect_list("number").alias("members"))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("name"), F.lit(blocks)))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    rows = rows.select(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "name", "n", "members")
    rows = rows.repartition(min(TASKS, blocks * (blocks + 1) // 2), "low", "high").sortWithinPartitions("low", "high")
    return rows.mapInArrow(partial(_count_shared, least), "a string, b string, n_a long, n_b long, shared long")
