import numpy as np
import pytest
from pyspark.sql import functions as F

from revue.llm import fingerprints, licenses, ngram_join, packing, sharding
from revue.llm.token_files import _Sequences

HELPERS = ["_key", "_part", "_cell", "_first", "_range", "_following", "_next", "_words", "_all", "_length", "_n", "_rank", "key", "goes"]


@pytest.mark.parametrize(
    "operator", [sharding.write_shards, fingerprints.with_next_text, licenses.scan, packing.pack, ngram_join.without_copies]
)
def test_the_callers_columns_come_back_unchanged(spark, operator):
    docs = spark.range(40).select(
        F.col("id").alias("doc_id"), F.lit(0).alias("piece"), F.lit(9).alias("length"), F.concat(F.lit("under the mit license "), "id").alias("text"),
        *(F.concat(F.lit(f"{h} "), "id").alias(h) for h in HELPERS),
    )
    rows = operator(docs).collect()
    assert len(rows) == 40 and all(r[h] == f"{h} {r.doc_id}" for r in rows for h in HELPERS)


def test_token_ids_that_do_not_fit(tmp_path):
    with open(tmp_path / "ids", "wb") as sink, pytest.raises(ValueError, match="70000"):
        _Sequences(sink, 8, 2).add(np.array([1, 70_000], np.uint32))
