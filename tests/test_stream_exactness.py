import os

import pytest
from pyspark.sql import functions as F

from revue.operators.graph import connected_components
from revue.operators.records import parse_records
from revue.plans import analytics
from revue.session import run_folder
from revue.sources.stream import stream_records
from revue.sources.tables import table_path


@pytest.fixture(scope="module")
def cut(spark, data_root):
    """The stream with one file per shard, under a path with a scheme."""
    root = "file://" + os.path.abspath(run_folder(spark, "cut").removeprefix("file:"))
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "stream_records.parquet"))
    shards = [r["shard"] for r in raw.select("shard").distinct().orderBy("shard").collect()]
    for shard in shards:
        raw.where(F.col("shard") == shard).coalesce(1).write.mode("append").parquet(f"{root}/stream_records.parquet")
    return root


def test_long_chain_is_one_component(spark):
    # smallest ids at both ends, so that labels have to travel the whole way
    ids = [1, *range(1000, 1300), 0]
    edges = spark.createDataFrame([(a, k) for k in range(len(ids) - 1) for a in ids[k : k + 2]], "id long, via long")
    labels = connected_components(edges, edges).collect()
    assert len(labels) == len(ids)
    assert {r.component for r in labels} == {0}


# made-up stream values, some deliberately broken
@pytest.mark.parametrize(
    "value, reason",
    [
        ('{"id":"a"}', None), (' {"id":"a"} ', None), ('{"id":"a"}]', "malformed"), ('{"id":"a"}] junk', "malformed"),
        ("{'id':'a'}", "malformed"), ('{"id":"a"} {"id":"b"}', "malformed"), ('["a"]', "not_object"), ("", "empty"),
        ('{"id":"a","o":{"x":1,"x":2}}', None), ('{"id":"a","id":"b"}', "duplicate_key"),
    ],
)
def test_only_one_complete_object_is_good(spark, value, reason):
    row = spark.createDataFrame([(bytearray(value.encode()),)], "value binary")
    assert parse_records(row).first()["reason"] == reason


def test_half_an_hour_starts_a_new_session(spark):
    times = ["2026-06-01 10:00:00", "2026-06-01 10:29:59.999999", "2026-06-01 10:59:59.999999"]
    value = bytearray(b'{"id":"a","reviews.id":"1","reviews.username":"someone"}')
    rows = spark.createDataFrame([(k, "s", "a", t, value) for k, t in enumerate(times)], "seq long, shard string, partition_key string, t string, value binary")
    folder = run_folder(spark, "sessions")
    rows.select("seq", "shard", "partition_key", F.to_timestamp("t").alias("arrival_ts"), "value").write.parquet(table_path(folder, "stream_records"))
    assert sorted(r.records for r in analytics.reviewer_sessions(spark, folder).collect()) == [1, 2]
