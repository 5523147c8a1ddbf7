"""Finding benchmark passages in training documents with suffix arrays.

Each slice of the corpus gets a suffix array over its words, sorted by as many
words as a window has.  Every suffix of every benchmark item is looked up
there by binary search, which gives all places of its window; windows that
follow one another in both texts are joined into one verbatim match.  Documents
never leave their task, so copies and frequent passages cost no shuffle.

The benchmark is prepared by tasks too, in files of bounded size in the shared
folder.  A search holds one of them at a time, and the driver only their names.
"""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revue.llm.shared import new_folder, open_folder
from revue.llm.words import ALPHANUMERIC, text_slices, word_hashes

WINDOW = 10
#: Benchmark words in one file, about 110 bytes each; a single longer item has a file of its own.
BLOCK_WORDS = 500_000
#: Bytes of documents that each file is searched for at a time where there are several.
GROUP_BYTES = 32 << 20

_MATCH = pa.struct([("item_id", pa.string()), ("start", pa.int64()), ("item_start", pa.int64()), ("length", pa.int64())])
_MATCHES = "array<struct<item_id: string, start: long, item_start: long, length: long>>"


class _Suffixes:
    """The different windows of benchmark items as rows of word hashes, and where each item has them."""

    def __init__(self, items: list[tuple[str | None, np.ndarray]]):
        self.names = [name for name, _ in items]
        rows = [np.empty((0, WINDOW + 1), np.uint64)]
        for _, words in items:
            size = min(WINDOW, len(words))
            starts = np.arange(len(words) - size + 1 if size else 0)
            padded = np.append(words, np.zeros(WINDOW, np.uint64))
            own = [padded[starts + k] if k < size else np.zeros(len(starts), np.uint64) for k in range(WINDOW)]
            rows.append(np.stack([*own, np.full(len(starts), size, np.uint64)], axis=1))
        table, window = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
        self.words, self.depth = table[:, :WINDOW], table[:, WINDOW].astype(np.int64)
        #: numbers of the windows of all items in order, and where each item's begin
        self.windows = window.reshape(-1).astype(np.int32)
        self.first = np.cumsum([len(r) for r in rows])
        # for each window the items that hold it, with its first place there
        item = np.repeat(np.arange(len(items), dtype=np.int32), np.diff(self.first))
        order = np.argsort(self.windows, kind="stable")
        window, item = self.windows[order], item[order]
        fresh = np.concatenate(([True], (window[1:] != window[:-1]) | (item[1:] != item[:-1])))
        self.holders, self.places = item[fresh], (order - self.first[item])[fresh]
        self.held = np.searchsorted(window[fresh], np.arange(len(table) + 1))
        # suffixes of the corpus that start with none of these words pairs can't match
        self.shift = np.uint64(64 - max(20, (16 * len(table)).bit_length()))
        pair = self.words[:, 0] + np.where(self.depth > 1, self.words[:, 1] * np.uint64(3), np.uint64(0))
        self.pairs = np.zeros(1 << (64 - int(self.shift)), bool)
        self.pairs[pair >> self.shift] = True
        self.single = bool((self.depth == 1).any())

    def items_with(self, window: int) -> list[tuple[int, int]]:
        """(item, first place there) of each item that holds the window."""
        own = slice(self.held[window], self.held[window + 1])
        return list(zip(self.holders[own].tolist(), self.places[own].tolist()))

    def follows(self, item: int, place: int, window: int) -> bool:
        """Whether the item has this window right after ``place``."""
        at = self.first[item] + place + 1
        return at < self.first[item + 1] and self.windows[at] == window

    def candidates(self, words: np.ndarray) -> np.ndarray:
        after = np.append(words[1:], np.uint64(0))[: len(words)]
        keep = self.pairs[(words + after * np.uint64(3)) >> self.shift]
        return np.flatnonzero(keep | self.pairs[words >> self.shift] if self.single else keep)

    def _before(self, table: np.ndarray, at: np.ndarray, equal: bool) -> np.ndarray:
        """Whether the corpus suffixes ``at`` sort before the items' windows, or match them if ``equal``."""
        done, less = np.zeros(len(at), bool), np.zeros(len(at), bool)
        for k in range(WINDOW):
            here, own = table[at, k], self.words[:, k]
            open_ = ~done & (k < self.depth)
            less |= open_ & (here < own)
            done |= open_ & (here != own)
        return less | (~done if equal else False)

    def search(self, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each window the first and the end of its rows in a sorted ``table``."""
        found = []
        for equal in (False, True):
            low, high = np.zeros(len(self.words), np.int64), np.full(len(self.words), len(table))
            while (low < high).any():
                middle = (low + high) // 2
                before = self._before(table, np.minimum(middle, len(table) - 1), equal) & (low < high)
                low, high = np.where(before, middle + 1, low), np.where(before | (low >= high), high, middle)
            found.append(low)
        return found[0], found[1]


def _runs(suffixes: _Suffixes, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, dict]]:
    """(document, match) for each longest verbatim match in a slice of documents."""
    at = suffixes.candidates(words)
    if not len(at):
        return
    doc = np.searchsorted(first, at, "right") - 1
    left = first[doc + 1] - at
    padded = np.append(words, np.zeros(WINDOW, np.uint64))
    table = np.stack([np.where(k < left, padded[at + k], np.uint64(0)) for k in range(WINDOW)], axis=1)
    order = np.lexsort(table.T[::-1])
    table, at = table[order], at[order]
    low, high = suffixes.search(table)
    found = np.flatnonzero(high > low)
    places = np.concatenate([at[low[w] : high[w]] for w in found] or [at[:0]])
    windows = np.repeat(found, (high - low)[found])
    order = np.argsort(places, kind="stable")
    places, windows = places[order], windows[order]
    docs = np.searchsorted(first, places, "right") - 1
    holders = {w: suffixes.items_with(w) for w in found.tolist()}
    # [document, item, first place, last place, item's place there, end] of the match that each item is in
    open_: dict[int, list[int]] = {}
    for d, p, w in zip(docs.tolist(), places.tolist(), windows.tolist()):
        end = p + int(suffixes.depth[w])
        for item, start in holders[w]:
            match = open_.get(item)
            if match and match[0] == d and match[3] == p - 1 and suffixes.follows(item, match[4], w):
                match[3:] = p, match[4] + 1, end
                continue
            if match:
                yield match[0], _match(suffixes, match, first)
            open_[item] = [d, item, p, p, start, end]
    for match in open_.values():
        yield match[0], _match(suffixes, match, first)


def _match(suffixes: _Suffixes, match: list[int], first: np.ndarray) -> dict:
    d, item, begin, last, place, end = match
    return {"item_id": suffixes.names[item], "start": begin - int(first[d]), "item_start": place - (last - begin), "length": end - begin}


def _write_blocks(folder: str, block_words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write the items of a partition to files of about ``block_words`` words, and return their names."""
    files, root = open_folder(folder)
    files.create_dir(root, recursive=True)

    def write(items):
        name = uuid.uuid4().hex
        with files.open_output_stream(f"{root}/{name}") as out:
            out.write(pickle.dumps(_Suffixes(items), protocol=5))
        return pa.record_batch({"name": [name]})

    block, count = [], 0
    for batch in batches:
        names = batch.column(0).to_pylist()
        for at, data, offsets in text_slices(batch.column(1)):
            words, first = word_hashes(data, offsets, ALPHANUMERIC)
            for k in np.flatnonzero(np.diff(first)).tolist():
                block.append((names[at + k], words[first[k] : first[k + 1]]))
                count += len(block[-1][1])
                if count >= block_words:
                    yield write(block)
                    block, count = [], 0
    if block:
        yield write(block)


def _prepare(items: DataFrame, folder: str) -> list[str]:
    """Names of the files that hold the benchmark, one for each BLOCK_WORDS words or so."""
    items = items.select(F.col("item_id").cast("string"), "text")
    # a word and the space after it take six bytes or so
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    items = items.repartition(1 + size // (6 * BLOCK_WORDS))
    return [r["name"] for r in items.mapInArrow(partial(_write_blocks, folder, BLOCK_WORDS), "name string").collect()]


def _groups(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[list[pa.RecordBatch]]:
    """Batches that follow one another, together at least ``size`` bytes."""
    group, held = [], 0
    for batch in batches:
        group.append(batch)
        held += batch.nbytes
        if held >= size:
            yield group
            group, held = [], 0
    if group:
        yield group


def _search(folder: str, names: list[str], text_column: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    files, root = open_folder(folder)

    def load(name: str) -> _Suffixes:
        with files.open_input_stream(f"{root}/{name}") as file:
            return pickle.loads(file.read())

    only = load(names[0]) if len(names) == 1 else None
    for group in _groups(batches, 0 if only else GROUP_BYTES):
        slices = [word_hashes(d, o, ALPHANUMERIC) for batch in group for _, d, o in text_slices(batch.column(text_column))]
        counts = [n for _, first in slices for n in np.diff(first).tolist()]
        matches = [[] for _ in counts]
        for name in names:
            suffixes, row = only or load(name), 0
            for words, first in slices:
                for d, match in _runs(suffixes, words, first):
                    matches[row + d].append(match)
                row += len(first) - 1
        row = 0
        for batch in group:
            own = slice(row, row + len(batch))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(counts[own], pa.int64()), pa.array(matches[own], pa.list_(_MATCH))],
                [*batch.schema.names, "n_words", "matches"],
            )
            row += len(batch)


def hit_words(matches: Column) -> Column:
    """Words that lie in any of the matches, counted once."""
    ordered = F.sort_array(F.transform(matches, lambda m: F.struct(m["start"], (m["start"] + m["length"]).alias("end"))))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    total = F.aggregate(
        ordered,
        start,
        lambda a, m: F.struct(
            (a["n"] + F.greatest(m["end"] - F.greatest(m["start"], a["end"]), F.lit(0))).alias("n"),
            F.greatest(a["end"], m["end"]).alias("end"),
        ),
    )
    return total["n"]


def find_matches(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` with ``n_words`` and ``matches``, the benchmark passages that each text holds.

    A match is ``item_id``, ``start`` in the document, ``item_start`` and
    ``length``, all in words, and at least ten words long, or a whole item of fewer.  Words are
    runs of ASCII letters, digits and non-ASCII characters, A-Z read as a-z.
    Where an item repeats itself, its first fitting place counts.  Null, empty
    and wordless texts and items match nothing; repeated items
    each match; without items no document has a match.  Columns of ``docs``
    named ``n_words`` or ``matches`` are replaced.
    """
    docs = docs.drop("n_words", "matches")
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    folder = new_folder(docs.sparkSession, "benchmark")
    search = partial(_search, folder, _prepare(items, folder), docs.columns.index("text"))
    return docs.mapInArrow(search, f"{types}, n_words long, matches {_MATCHES}")


def clean_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark passage; columns as given."""
    return find_matches(docs, items).where(F.size("matches") == 0).select(*docs.columns)
