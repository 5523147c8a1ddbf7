"""Stretches of text that repeat themselves word for word, such as looping output of a crawler or a model.

A run is a longest stretch of words with one period that fits at least twice.
All runs of a text are found while reading it once.  The states of its suffix
automaton form a tree by suffix links; each state remembers the last word at
which its strings ended.  Appending a word renews that memory on one path to
the root, which falls into segments of equal memory.  A segment whose strings
ended d words ago and are at least d words long shows a square of period d,
and the longest of them says where its run begins.  The tree is a link-cut
tree whose preferred paths are those segments, so a word costs a logarithmic
number of steps on average.

Only words inside repeated windows can lie in a run, so other words never
reach the automaton.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from revue.llm.words import SPACED, text_slices, window_hashes, word_hashes

#: Words in the shortest run.
LEAST_WORDS = 12


def _repeating(words: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """Which words lie in a window of ``size`` words that its document holds twice."""
    windows = window_hashes(words, size)
    doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.flatnonzero(doc[size - 1 :] == doc[: len(windows)]) if len(windows) else np.empty(0, np.int64)
    order = at[np.lexsort((windows[at], doc[at]))]
    same = (windows[order[1:]] == windows[order[:-1]]) & (doc[order[1:]] == doc[order[:-1]])
    twice = np.concatenate((order[1:][same], order[:-1][same]))
    edges = np.zeros(len(words) + 1, np.int64)
    edges[np.unique(twice)] += 1
    edges[np.unique(twice) + size] -= 1
    return np.cumsum(edges[:-1]) > 0


def _sorted_prefixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(ends of all prefixes sorted by their reversed text, common length of each with the next)."""
    n = len(symbols)
    text = symbols[::-1]
    ranks = [np.append(np.unique(text, return_inverse=True)[1], -1)]
    step = 1
    while True:
        behind = np.full(n, -1)
        behind[: max(n - step, 0)] = ranks[-1][step:n]
        keys = ranks[-1][:n] * (n + 1) + behind
        order = np.argsort(keys, kind="stable")
        rank = np.empty(n + 1, np.int64)
        rank[order] = np.cumsum(np.concatenate(([0], keys[order][1:] != keys[order][:-1])))
        rank[n] = -1
        ranks.append(rank)
        step *= 2
        if rank.max() == n - 1:
            break
    a, b = order[:-1], order[1:]
    common = np.zeros(n - 1, np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        same = ranks[level][np.minimum(a + common, n)] == ranks[level][np.minimum(b + common, n)]
        common[same] += 1 << level
    return n - 1 - order, np.append(common, 0)


def _suffix_links(symbols: np.ndarray, least: int) -> tuple[list[int], list[int], list[int]]:
    """Branching states of the automaton with strings of at least ``least`` words.

    Returns each state's longest string, its suffix link (-1: shorter than
    ``least``) and, per word, the deepest state that the prefix ending there is in.
    """
    ends, common = _sorted_prefixes(symbols)
    length, link, state, open_states = [], [], [-1] * len(symbols), []
    for end, n in zip(ends.tolist(), np.where(common < least, 0, common).tolist()):
        if n and (not open_states or length[open_states[-1]] < n):
            open_states.append(len(length))
            length.append(n)
            link.append(-1)
        if open_states:
            state[end] = open_states[-1]
        while open_states and length[open_states[-1]] > n:
            done = open_states.pop()
            if n and (not open_states or length[open_states[-1]] < n):
                open_states.append(len(length))
                length.append(n)
                link.append(-1)
            link[done] = open_states[-1] if open_states else -1
    return length, link, state


def find_runs(symbols: np.ndarray, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least ``least`` symbols, by start, then period."""
    if not len(symbols):
        return []
    length, up, state = _suffix_links(symbols, (least + 1) // 2)
    # a splay tree per segment, ordered by depth; its root knows where the segment's strings last ended
    left, right, last = [-1] * len(length), [-1] * len(length), [-1] * len(length)
    ends: dict[tuple[int, int], int] = {}

    def lift(v: int, p: int) -> None:
        g = up[p]
        if left[p] == v:
            child = left[p] = right[v]
            right[v] = p
        else:
            child = right[p] = left[v]
            left[v] = p
        if child >= 0:
            up[child] = p
        if g >= 0:
            if left[g] == p:
                left[g] = v
            elif right[g] == p:
                right[g] = v
        up[p], up[v], last[v] = v, g, last[p]

    for i, v in enumerate(state):
        below = -1
        while v >= 0:
            while (p := up[v]) >= 0 and (left[p] == v or right[p] == v):
                g = up[p]
                if g >= 0 and (left[g] == p or right[g] == p):
                    if (left[g] == p) == (left[p] == v):
                        lift(p, g)
                    else:
                        lift(v, p)
                        p = g
                lift(v, p)
            before, n = last[v], length[v]
            if before >= 0 and i - before <= n:
                ends[before - n + 1, i - before] = i
            if right[v] >= 0:
                last[right[v]] = before
            right[v] = below
            below, v = v, up[v]
        if below >= 0:
            last[below] = i
    return sorted((start, end - start + 1, period) for (start, period), end in ends.items() if end - start + 1 >= least)


def runs_of_documents(words: np.ndarray, first: np.ndarray, least: int = LEAST_WORDS) -> dict[int, list[tuple[int, int, int]]]:
    """Runs by document; ``first`` holds each document's first word, with the total last."""
    inside = _repeating(words, first, (least + 1) // 2)
    if not inside.any():
        return {}
    at = np.flatnonzero(inside)
    doc = np.searchsorted(first, at, "right") - 1
    # stretches are read one after another, with a symbol of its own between any two
    fresh = np.flatnonzero(np.concatenate(([False], (at[1:] != at[:-1] + 1) | (doc[1:] != doc[:-1]))))
    symbols = np.unique(words[at], return_inverse=True)[1]
    places = np.insert(at, fresh, -1)
    found: dict[int, list[tuple[int, int, int]]] = {}
    for start, length, period in find_runs(np.insert(symbols, fresh, -1 - np.arange(len(fresh))), least):
        place = places[start]
        owner = int(np.searchsorted(first, place, "right")) - 1
        found.setdefault(owner, []).append((int(place - first[owner]), length, period))
    return found


def _without_repeats(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    words = text.split()
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[k] for k in np.flatnonzero(kept)]
    return b" ".join(words)


_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _collapse(column: int, least: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs, texts = [], []
        for _, data, offsets in text_slices(batch.column(column)):
            found = runs_of_documents(*word_hashes(data, offsets, SPACED, fold=False), least)
            for k, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
                own = found.get(k, [])
                runs.append([dict(zip(("start", "length", "period"), run)) for run in own])
                texts.append(_without_repeats(data[a:b].tobytes(), own))
        columns = [*batch.columns, pa.array(runs, _RUNS), pa.array(texts, pa.binary()).cast(pa.string())]
        yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "runs", "collapsed"])


def collapse_runs(docs: DataFrame, text_column: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed``, the text in which each run keeps its first period only.

    Words end at ASCII white space and are compared by case; ``collapsed``
    joins those that stay by single blanks.  A run holds at least ``least``
    words and its period twice; ``start`` counts words from 0.  Runs come by
    start, then period, and may overlap: a word goes when any of them drops
    it.  A null text or one without words has no runs and collapses to an
    empty string.  Columns of ``docs`` with these two names are replaced.
    """
    docs = docs.drop(*{"runs", "collapsed"} - {text_column})
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    out = f"{types}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.mapInArrow(partial(_collapse, docs.columns.index(text_column), least), out)
