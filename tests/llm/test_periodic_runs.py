import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from revue.llm.periodic_runs import collapse_runs, find_runs


def plain_runs(words, least=12):
    """Every longest stretch per period, by comparing words; only the smallest period of a stretch counts."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            if i > start and length >= max(least, 2 * q):
                found.setdefault((start, length), q)
            i += 1
    return sorted((start, length, q) for (start, length), q in found.items())


def collapsed(text, runs):
    words = (text or "").encode().split()
    gone = {k for start, length, q in runs for k in range(start + q, start + length)}
    return b" ".join(w for k, w in enumerate(words) if k not in gone).decode()


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 4), st.sampled_from([2, 5, 12]))
def test_runs_of_few_symbols(symbols, times, least):
    symbols = symbols * times
    assert find_runs(np.array(symbols, np.int64), least) == plain_runs(symbols, least)


def test_runs_inside_other_runs():
    inner = [1, 2] * 7 + [3]
    symbols = [9, *inner * 3, 4, *[5] * 20, *inner]
    assert find_runs(np.array(symbols)) == plain_runs(symbols)


def test_a_long_text_of_equal_words():
    assert find_runs(np.zeros(200_000, np.int64)) == [(0, 200_000, 1)]


@pytest.mark.parametrize("partitions", [1, 4])
def test_documents(spark, partitions):
    draw = random.Random(5)
    texts = [None, "", " \n ", "one", "a " * 11, "a " * 12, "A a " * 12, "ä ö\tü\x0b" * 9 + "end"]
    for _ in range(250):
        words = [draw.choice(["to", "be", "or", "not", "that"]) for _ in range(draw.randrange(80))]
        at, p = draw.randrange(len(words) + 1), draw.randrange(1, 30)
        texts.append(" ".join(words + words[at : at + p] * draw.randrange(5)))
    # the caller's own columns share names with results
    docs = spark.createDataFrame([(k, t, "mine", k) for k, t in enumerate(texts)], "doc_id int, text string, runs string, symbols int")
    rows = collapse_runs(docs.repartition(partitions)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts))) and all(r.symbols == r.doc_id for r in rows)
    for r in rows:
        assert [tuple(x) for x in r.runs] == plain_runs((texts[r.doc_id] or "").encode().split())
        assert r.collapsed == collapsed(r.text, r.runs)


def test_no_documents(spark):
    assert collapse_runs(spark.createDataFrame([], "text string")).collect() == []
