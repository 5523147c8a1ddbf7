"""What jobs read again and shuffle: neither whole payloads nor anything that passes the driver."""

import json
from datetime import datetime

import pytest

from revue.operators.similarity import near_duplicate_pairs
from revue.plans.models import rating_predictor, recommend_classifier
from revue.session import run_folder


@pytest.fixture(scope="module")
def folder(spark):
    """Made-up reviews: the first is delivered twice, sent again under a new number, and then edited."""
    def record(seq, review, text, rating):
        value = {"id": "p", "reviews.id": str(review), "reviews.text": text, "reviews.rating": rating, "reviews.doRecommend": str(rating > 3)}
        return seq, "s", "p", datetime(2026, 1, 1, 0, seq), bytearray(json.dumps(value).encode())

    rows = [record(k, k, "good" if k % 2 else "bad", 5 if k % 2 else 1) for k in range(1, 30)]
    rows += [rows[0], record(40, 1, "good", 5), record(41, 1, "better", 5)]
    path = run_folder(spark, "made-up-reviews")
    spark.createDataFrame(rows, "seq long, shard string, partition_key string, arrival_ts timestamp, value binary").write.parquet(
        f"{path}/stream_records.parquet")
    return path


@pytest.mark.parametrize("job", [rating_predictor, recommend_classifier])
def test_models_derive_current_reviews_once(spark, folder, job):
    scored = job(spark, folder)
    assert scored.count() == 29
    assert not [f for f in scored.inputFiles() if "stream_records" in f]


def test_near_duplicates_are_joined_without_broadcasts(spark, capsys):
    words = [f"w{k}" for k in range(60)]
    rows = [("a", "1", " ".join(words)), ("b", "2", " ".join(words[1:])), ("c", "3", " ".join(words[::-1]))]
    pairs = near_duplicate_pairs(spark.createDataFrame(rows, "id string, reviewId string, reviewText string"))
    pairs.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert [(r.id_a, r.id_b) for r in pairs.collect()] == [("a", "b")]
