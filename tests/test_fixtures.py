"""Single records and small CSV files exercising the review mappings.

All records and files here are made up for the tests.
"""

import json
import os

import pytest
from revue.operators.records import parse_records, to_review_docs, to_review_rows
from revue.session import run_folder

RECORD = {
    "id": "P-100", "name": "Desk Lamp, 40 cm, Green", "brand": "Lumo", "reviews.date": "2020-03-04T00:00:00.000Z",
    "reviews.doRecommend": "true", "reviews.id": "1", "reviews.numHelpful": 2, "reviews.rating": 4,
    "reviews.text": "Bright and steady.", "reviews.title": "Good lamp", "reviews.username": "reader7",
}


def parsed(spark, values):
    rows = [(i, "s", "k", None, v if isinstance(v, bytes) else v.encode()) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "seq long, shard string, partition_key string, arrival_ts timestamp, value binary")
    return parse_records(df)


def test_record_to_doc_and_row(spark):
    p = parsed(spark, [json.dumps(RECORD, separators=(",", ":"))])
    doc = to_review_docs(p).first()
    assert (doc.id, doc.reviewId) == ("P-100", "1")
    want_payload = {k: v for k, v in RECORD.items() if k not in ("id", "reviews.id")}
    assert json.loads(doc.reviewJson, object_pairs_hook=list) == list(want_payload.items())
    row = to_review_rows(p).first()
    assert tuple(row) == ("P-100", "1", "Desk Lamp, 40 cm, Green", "Lumo", "2020-03-04T00:00:00.000Z", "true", 2, 4,
                          "Bright and steady.", "Good lamp", "reader7")
    lit = to_review_rows(p, literal=True).first()
    assert (lit.id, lit.reviewId, lit.reviewDoRecommend, lit.reviewNumHelpful) == ('"P-100"', '"1"', '"true"', 2)


@pytest.mark.parametrize("change, plain, literal", [
    ({"reviews.id": 7}, ("reviewId", "7"), ("reviewId", "7")),
    ({"reviews.doRecommend": True}, ("reviewDoRecommend", "true"), ("reviewDoRecommend", "true")),
    ({"brand": None}, ("brand", None), ("brand", "null")),
    ({"name": 'a"b'}, ("name", 'a"b'), ("name", '"a\\"b"')),
    ({"reviews.rating": 5.0}, ("reviewRating", 5), ("reviewRating", 5)),
    ({"reviews.rating": 4.7}, ("reviewRating", 4), ("reviewRating", 4)),
    ({"reviews.rating": None}, ("reviewRating", None), ("reviewRating", None)),
    ({"o": {"id": 2}}, ("id", "P-100"), ("id", '"P-100"')),
])
def test_json_cases(spark, change, plain, literal):
    rec = dict(RECORD, **change)
    p = parsed(spark, [json.dumps(rec)])
    assert p.first().good
    assert to_review_rows(p).first()[plain[0]] == plain[1]
    assert to_review_rows(p, literal=True).first()[literal[0]] == literal[1]


def test_missing_brand(spark):
    rec = {k: v for k, v in RECORD.items() if k != "brand"}
    p = parsed(spark, [json.dumps(rec)])
    assert to_review_rows(p).first().brand is None
    assert to_review_rows(p, literal=True).first().brand == ""


def test_nested_payload_kept_and_bad_records(spark):
    good = json.dumps(dict(RECORD, o={"id": 2}))
    values = [good, json.dumps(dict(RECORD, **{"reviews.rating": "5"})), json.dumps(dict(RECORD, **{"reviews.rating": True})),
              good[:-5], "[1]", '{"a":1,"a":2}', b"", b'{"id":"x\xffy"}', '{"a":1} x',
              json.dumps(dict(RECORD, **{"reviews.rating": 3e10}))]
    got = [r.reason for r in parsed(spark, values).orderBy("seq").collect()]
    assert got == [None, "bad_number", "bad_number", "malformed", "not_object", "duplicate_key", "empty", None,
                   "malformed", "bad_number"]
    doc = to_review_docs(parsed(spark, [good])).first()
    assert json.loads(doc.reviewJson)["o"] == {"id": 2}
    row = to_review_rows(parsed(spark, [b'{"id":"x\xffy"}'])).first()
    assert row.id == "x�y"


CSV = (
    "id,name,brand,extra,reviews.date,reviews.doRecommend,reviews.id,reviews.numHelpful,reviews.rating,"
    "reviews.text,reviews.title,reviews.username\n"
    'P-100,"Desk Lamp, Green",Lumo,x,2020-03-04T00:00:00.000Z,True,1,2.0,4.0,"Sold as ""warm"", and it is",Good,reader7\n'
    'P-100,"Desk Lamp, Green",Lumo,y,2020-03-05T00:00:00.000Z,,2,,5,"Line one\nline two",Fine,reader8\n'
)


def write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write(text)


def test_streamed_csv_reads_each_file_once(spark):
    from revue.sources.csv_files import stream_csv

    root = run_folder(spark, "csv-stream")
    landing = os.path.join(root, "landing")
    write(landing, "a.csv", CSV)
    header = CSV.splitlines()[0].split(",")

    def run():
        out = os.path.join(root, "out")
        q = (stream_csv(spark, landing, header).writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", os.path.join(root, "ck")).trigger(availableNow=True).start())
        q.awaitTermination()
        return spark.read.parquet(out).count()

    assert run() == 2
    assert run() == 2
    write(landing, "b.csv", CSV)
    assert run() == 4


def test_jdbc_append_skips_empty_frames(spark):
    from revue.sinks.relational import jdbc_append
    from revue.schema import REVIEW_SCHEMA

    empty = spark.createDataFrame([], REVIEW_SCHEMA)
    # The URL names no reachable database: an empty frame must not open a connection.
    assert jdbc_append(empty, "jdbc:unreachable://nowhere/db", "reviews", {}) is False


def test_column_types_inferred_from_all_cells(spark):
    from revue.sources.csv_files import infer_column_types

    cells = spark.createDataFrame(
        [("1", "4.0", "TRUE", "2020-03-04T00:00:00.000Z", "x"), ("22", "5", "false", None, "7"), (None, None, None, "2021-01-01", None)],
        "n string, r string, b string, d string, t string",
    )
    typed = infer_column_types(cells, keep_text=("d",))
    assert dict(typed.dtypes) == {"n": "bigint", "r": "double", "b": "boolean", "d": "string", "t": "string"}
    assert [tuple(r) for r in typed.orderBy("n").collect()][1:] == [
        (1, 4.0, True, "2020-03-04T00:00:00.000Z", "x"), (22, 5.0, False, None, "7")]
