"""Hard negatives of anchor vectors: rows of another label that score nearly as high as a positive.

Vectors are read as whole numbers, so scores are exact and ties are real.
Inner products come from a residue number system: both matrices are taken
modulo a few small primes, multiplied in single precision, which is exact for
such small numbers, and the signed scores are put together again by the
Chinese remainder theorem.

Tasks hold a block of rows each and read the anchors file by file from the
shared folder.  Only the best few rows of a block leave it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import dataset
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revue.llm.shared import new_folder, open_folder

#: Vector components that a task holds at a time, and the size of the score tables that it fills.
BLOCK_COMPONENTS = 8_000_000
TILE_ANCHORS, TILE_ROWS = 256, 4096
#: Components multiplied before the next reduction modulo the primes.
DEPTH = 4096
#: Scores must stay below this, so that all steps fit 64 bits.
LARGEST = 1 << 61

_FOUND = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("positive_score", pa.int64()), ("id", pa.int64()), ("score", pa.int64())])
_FOUND_DDL = "anchor_id long, positive_id long, positive_score long, id long, score long"


def choose_primes(width: int, largest: int) -> list[int]:
    """Primes whose residues multiply exactly in single precision and whose product tells all scores up to ±``largest`` apart."""
    depth = max(1, min(width, DEPTH))
    top = min(4096, 2 * math.isqrt(((1 << 24) - 1) // depth) + 1)
    primes, product = [], 1
    for p in range(top, 2, -1):
        if product > 2 * largest:
            break
        if all(p % q for q in range(2, math.isqrt(p) + 1)):
            primes.append(p)
            product *= p
    return primes


def residues(numbers: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """The matrix modulo each prime, as the remainders closest to 0."""
    return [((numbers + p // 2) % p - p // 2).astype(np.float32) for p in primes]


def scores(a: list[np.ndarray], b: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Exact inner products of the rows of two matrices, given by their residues."""
    total, product = None, 1
    for x, y, p in zip(a, b, primes):
        parts = (x[:, k : k + DEPTH] @ y[:, k : k + DEPTH].T for k in range(0, x.shape[1], DEPTH))
        rest = sum((part.astype(np.int64) % p for part in parts), np.zeros((), np.int64))
        if total is None:
            total = rest % p
        else:
            total = total + product * ((rest - total) % p * pow(product, -1, p) % p)
        product *= p
    return np.where(total > product // 2, total - product, total)


def first_of_rows(values: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``count`` highest allowed values of each row, the leftmost of equal ones first."""
    k = min(count, values.shape[1])
    masked = np.where(allowed, values, np.iinfo(np.int64).min)
    bar = np.partition(masked, -k, axis=1)[:, -k]
    row, column = np.nonzero(allowed & (masked >= bar[:, None]))
    return _first(row, column, values[row, column], count)


def _first(row: np.ndarray, column: np.ndarray, value: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((column, -value, row))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < count
    return row[kept], column[kept]


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of whole numbers; shorter ones end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Rows of a partition in ascending order of id, so many at a time."""
    waiting, count = [], 0
    for batch in batches:
        waiting.append(batch)
        count += len(batch)
        if count >= size:
            yield pa.Table.from_batches(waiting).sort_by("id")
            waiting, count = [], 0
    if count:
        yield pa.Table.from_batches(waiting).sort_by("id")


def _search(
    uri: str,
    width: int,
    primes: list[int],
    count: int,
    window: tuple[int, int] | None,
    held: tuple[int, int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """The best rows of each block for every anchor (without ``window``) or for each of its positives (with it)."""
    files, path = open_folder(uri)
    for block in _blocks(batches, held[0] // width):
        ids, labels = block["id"].to_numpy(), block["label"].to_numpy()
        own = residues(_matrix(block["numbers"], width), primes)
        for anchors in dataset.dataset(path, filesystem=files, format="parquet").to_batches(batch_size=TILE_ANCHORS):
            if not len(anchors):
                continue
            anchor_ids, anchor_labels = (anchors.column(c).to_numpy()[:, None] for c in ("id", "label"))
            theirs = residues(_matrix(anchors.column("numbers"), width), primes)
            # the rows that may be chosen: once per anchor, or once per positive of it
            slots = anchors.column("positives").to_pylist() if window else []
            found: dict[int, list[tuple[np.ndarray, ...]]] = {}
            for at in range(0, len(ids), held[1]):
                part = slice(at, at + held[1])
                table = scores(theirs, [r[part] for r in own], primes)
                same = anchor_labels == labels[part]
                if not window:
                    row, column = first_of_rows(table, same & (anchor_ids != ids[part]), count)
                    found.setdefault(0, []).append((row, column + at, table[row, column]))
                for k in range(max(map(len, slots), default=0)):
                    least = np.array([-(-window[0] * s[k]["score"] // 100) if k < len(s) else 1 for s in slots])
                    most = np.array([window[1] * s[k]["score"] // 100 if k < len(s) else 0 for s in slots])
                    row, column = first_of_rows(table, ~same & (table >= least[:, None]) & (table <= most[:, None]), count)
                    found.setdefault(k, []).append((row, column + at, table[row, column]))
            for k, parts in found.items():
                row, column, value = (np.concatenate(x) for x in zip(*parts))
                score = {(r, c): v for r, c, v in zip(row.tolist(), column.tolist(), value.tolist())}
                row, column = _first(row, column, value, count)
                positive = [slots[r][k] if window else {} for r in row]
                columns = [
                    anchor_ids[row, 0],
                    [p.get("id") for p in positive],
                    [p.get("score") for p in positive],
                    ids[column],
                    [score[x] for x in zip(row.tolist(), column.tolist())],
                ]
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], schema=_FOUND)


def _best(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine(
    vectors: DataFrame,
    anchors: Column,
    id_column: str = "vec_id",
    label_column: str = "label",
    vector_column: str = "embedding",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 5,
    window: tuple[int, int] = (80, 100),
    held: tuple[int, int] = (BLOCK_COMPONENTS, TILE_ROWS),
) -> DataFrame:
    """For each anchor and each of its best ``positives`` rows of the same label, the hardest ``negatives`` of other labels.

    ``anchors`` says which rows are anchors.  A component x counts as
    floor(``scale`` * x) and a score is the inner product of these numbers.  A
    negative's score lies within ``window`` percent of the positive's.  Higher
    scores come first, equal ones by id; anchors and positives with fewer
    rows return what there is.  ``held`` bounds a task's memory: components
    that it holds and rows that it scores at a time.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.  Rows without id, label or vector, or with a null or
    non-finite component, take no part; shorter vectors end in zeros.  Of rows
    that repeat an id, one counts: the least by label, then vector.  Raises
    ValueError when a score could exceed 2 ** 61.
    """
    spark = vectors.sparkSession
    vector = F.col(vector_column)
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    rows = vectors.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & vector.isNotNull() & usable).select(
        F.col(id_column).cast("long").alias("id"),
        F.struct(
            F.col(label_column).cast("long").alias("label"),
            F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("numbers"),
            anchors.alias("anchor"),
        ).alias("row"),
    )
    stored_rows = new_folder(spark, "negatives-rows")
    rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*").write.parquet(stored_rows)
    rows = spark.read.schema("id long, label long, numbers array<long>, anchor boolean").parquet(stored_rows)

    squares = F.aggregate("numbers", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    width, longest = rows.agg(F.max(F.size("numbers")), F.max(squares)).first()
    width, largest = width or 1, math.ceil((longest or 0) * (1 + 1e-9))
    if largest > LARGEST:
        raise ValueError(f"scores of up to {largest} do not fit; use a smaller scale than {scale}")
    primes = choose_primes(width, largest)

    def search(chosen: DataFrame, name: str, count: int, limits: tuple[int, int] | None) -> DataFrame:
        folder = new_folder(spark, name)
        chosen.hint("rebalance").write.parquet(folder)
        task = partial(_search, folder, width, primes, count, limits, held)
        return rows.select("id", "label", "numbers").mapInArrow(task, _FOUND_DDL)

    chosen = rows.where("anchor").select("id", "label", "numbers")
    near = _best(search(chosen, "negatives-anchors", positives, None), ["anchor_id"], positives)
    near = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "id", "score"))).alias("positives"))
    chosen = chosen.join(near.withColumnRenamed("anchor_id", "id"), "id")
    found = _best(search(chosen, "negatives-positives", negatives, window), ["anchor_id", "positive_id"], negatives)
    return found.select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
