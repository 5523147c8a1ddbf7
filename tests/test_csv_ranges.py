import csv
import io
import random

import pytest

from revue.sources.csv_ranges import csv_cells, csv_records, read_folder

NAMES = ["id", "reviews.text", "brand"]


def plain_cells(content):
    rows = [r for r in csv.reader(io.StringIO(content.decode("utf-8-sig"), newline="")) if r]
    header = rows[0]
    return [tuple((r[header.index(n)] or None) if header.index(n) < len(r) else None for n in NAMES) for r in rows[1:]]


def made_up_file(draw, end):
    header = draw.sample([*NAMES, "extra"], 4)
    rows = [header]
    for _ in range(draw.randrange(1, 40)):
        cell = lambda: "".join(draw.choice(['"', "\n", "\r\n", ",", " ", "é", "€", "ab", "\U0001f600"]) for _ in range(draw.randrange(5)))
        rows.append(["x" + cell(), *(cell() for _ in range(draw.randrange(1, 6)))])
    out = io.StringIO(newline="")
    csv.writer(out, lineterminator=end).writerows(rows)
    return (b"\xef\xbb\xbf" if draw.random() < 0.5 else b"") + (out.getvalue() + end * draw.randrange(3)).encode()


@pytest.mark.parametrize("range_bytes", [3, 61, 1 << 20])
def test_rows_do_not_depend_on_ranges(spark, range_bytes):
    draw = random.Random(11)
    files = {f"{k}.csv": made_up_file(draw, draw.choice(["\n", "\r\n"])) for k in range(12)}
    table = spark.createDataFrame([(n, bytearray(c)) for n, c in files.items()], "file_name string, content binary")
    rows, headers = csv_cells(csv_records(table, range_bytes), NAMES)
    found = sorted(((r.file_name, *r.cells) for r in rows.collect()), key=str)
    assert found == sorted(((n, *row) for n, c in files.items() for row in plain_cells(c)), key=str)
    assert all(not r.missing and not r.repeated for r in headers.collect())


def test_headers_and_empty_files(spark):
    files = {"a": b"id,brand\n1,b", "b": b"id,id,brand,reviews.text\n1,2,3\n", "c": b"", "d": b"\n\nbrand,reviews.text,id\n"}
    table = spark.createDataFrame([(n, bytearray(c)) for n, c in files.items()], "file_name string, content binary")
    rows, headers = csv_cells(csv_records(table), NAMES)
    assert {(r.file_name, *r.missing, "|", *r.repeated) for r in headers.collect()} == {
        ("a", "reviews.text", "|"), ("b", "|", "id"), ("d", "|")}
    assert {(r.file_name, *r.cells) for r in rows.collect()} == {("a", "1", None, "b"), ("b", "1", None, "3")}


def test_a_folder_with_subfolders(spark, tmp_path):
    (tmp_path / "2026" / "05").mkdir(parents=True)
    (tmp_path / "2026" / "05" / "a.csv").write_bytes(b"id\n1\n")
    (tmp_path / "b.csv").write_bytes(b"id\n2\n")
    rows, _ = csv_cells(csv_records(read_folder(spark, str(tmp_path))), ["id"])
    assert sorted(r.cells[0] for r in rows.collect()) == ["1", "2"]
