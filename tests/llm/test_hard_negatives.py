import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revue.llm.hard_negatives import choose_primes, mine, residues, scores

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def expected(rows, every=10):
    """Every pair of rows compared, one anchor at a time."""
    known = {}
    for i, vector, label, _ in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            known[i] = [math.floor(256 * float(np.float32(x))) for x in vector], label
    out = set()
    for a, (v, label) in known.items():
        if a % every:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(v, w)), i, kind == label) for i, (w, kind) in known.items() if i != a)
        for p, i, _ in [r for r in ranked if r[2]][:5]:
            hard = [r for r in ranked if not r[2] and 80 * -p <= 100 * -r[0] <= 100 * -p][:5]
            out |= {(a, i, k + 1, r[1], -p, -r[0]) for k, r in enumerate(hard)}
    return out


def made_up_vectors(n, width=8):
    draw = random.Random(3)
    rows = [(i, [draw.uniform(-1, 1) for _ in range(width)], draw.randrange(3), "mine") for i in range(n)]
    rows[5:60] = [(i, rows[5][1], i % 3, "") for i in range(5, 60)]  # copies of one vector tie
    odd = [None, [None] * width, [math.nan] * width, [math.inf] * width, [], [0.5]]
    return rows + [(n + k, v, k % 3, None) for k, v in enumerate(odd * 2)] + [(n + 20, rows[3][1], None, None)]


@pytest.mark.parametrize("held", [(8_000_000, 4096), (300, 7)])
def test_all_pairs(spark, held):
    rows = made_up_vectors(400)
    found = mine(spark.createDataFrame(rows + rows[:30], SCHEMA).repartition(3), F.col("vec_id") % 10 == 0, held=held).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == expected(rows) and len(found) > 500


def test_tables_without_anchors_or_rows(spark):
    rows = made_up_vectors(20)
    assert mine(spark.createDataFrame(rows, SCHEMA), F.lit(False)).collect() == []
    assert mine(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []


def test_scores_that_do_not_fit(spark):
    rows = [(1, [1e30], 1, ""), (2, [1e30], 1, "")]
    with pytest.raises(ValueError, match="smaller scale"):
        mine(spark.createDataFrame(rows, SCHEMA), F.lit(True))


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 9000), st.integers(0, 20), st.randoms(use_true_random=False))
def test_scores_are_exact(width, bits, draw):
    size = 1 << bits
    a, b = (np.array([[draw.randint(-size, size) for _ in range(width)] for _ in range(2)]) for _ in range(2))
    a[0] = b[0] = size
    a[1] = -size
    primes = choose_primes(width, width * size**2)
    assert (scores(residues(a, primes), residues(b, primes), primes) == a @ b.T).all()
