import pytest
from pyspark.sql import functions as F

from revue.llm import shared


@pytest.mark.parametrize("bits", [1 << 15, 1 << 30])
def test_rows_are_split_by_marked_keys(spark, monkeypatch, bits):
    monkeypatch.setattr(shared, "MARK_BITS", bits)
    rows = spark.range(60_000).select(F.xxhash64("id").alias("key"), "id")
    keys = rows.where("id % 10 = 3").select("key")
    hit, clear = shared.split_by_keys(rows, "key", keys)
    assert hit.count() + clear.count() == 60_000 and clear.where("id % 10 = 3").count() == 0
    assert hit.where("id % 10 <> 3").count() < (54_000 if bits == 1 << 15 else 6_000)
    assert shared.split_by_keys(rows, "key", keys.limit(0))[1].count() == 60_000
