"""Reading quoted CSV files in byte ranges.

A line break inside a quoted cell ends no record, so a range of a file
cannot be read without knowing whether it starts inside such a cell.  It
does when the ranges before it hold an odd number of quotes.  Counting
quotes needs no order, so ranges are counted in parallel, the counts are
added up, and then every range is cut into records in parallel too.  A
record that crosses ranges is put together from its pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revue.session import run_folder
from revue.sources.csv_files import EMPTY_MARK, hadoop_path

RANGE_BYTES = 32 << 20

#: Bytes are handled as ISO-8859-1 characters, one for each, so a character beyond them can mark record ends.
_BYTES, _END = "ISO-8859-1", "\u2028"
_BYTE_ORDER_MARK = "\xef\xbb\xbf"
_CELL_OPTIONS = {
    "quote": '"', "escape": '"', "mode": "PERMISSIVE", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, landed_at, content`` of every file under ``path``, in all subfolders; files of up to 2 GB."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(hadoop_path(path))
    return files.select(F.col("path").alias("file_name"), F.col("modificationTime").alias("landed_at"), "content")


def csv_records(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``file_name, record, text``: the records of each file (``file_name, content``), numbered from 0.

    Records end in LF or CRLF outside quotes; a byte order mark at the start
    is left out.  Blank lines are numbered but not returned.
    """
    spark = files.sparkSession
    starts = F.sequence(F.lit(0), F.greatest(F.length("content") - 1, F.lit(0)), F.lit(range_bytes))
    ranges = files.select("file_name", "content", F.posexplode(starts).alias("part", "start"))
    ranges = ranges.select("file_name", "part", F.decode(F.expr(f"substring(content, start + 1, {range_bytes})"), _BYTES).alias("text"))
    before = Window.partitionBy("file_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)

    quotes = ranges.select("file_name", "part", (F.length("text") - F.length(F.replace("text", F.lit('"'), F.lit("")))).alias("quotes"))
    inside = quotes.select("file_name", "part", (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2).alias("inside"))
    # between two quotes a line break belongs to a cell, elsewhere it ends a record
    sections = F.transform(
        F.split("text", '"', -1),
        lambda s, k: F.when((k + F.col("inside")) % 2 == 0, F.replace(s, F.lit("\n"), F.lit(_END))).otherwise(s),
    )
    pieces = ranges.join(inside, ["file_name", "part"]).select(
        "file_name", "part", F.posexplode(F.split(F.array_join(sections, '"'), _END, -1)).alias("piece", "text")
    )
    path = run_folder(spark, "csv-pieces")
    pieces.write.parquet(path)
    pieces = spark.read.schema(pieces.schema).parquet(path)

    ends = pieces.groupBy("file_name", "part").agg(F.max("piece").alias("ends"))
    ends = ends.select("file_name", "part", "ends", F.coalesce(F.sum("ends").over(before), F.lit(0)).alias("before"))
    pieces = pieces.join(ends, ["file_name", "part"]).withColumn("record", F.col("before") + F.col("piece"))
    whole = (F.col("piece") > 0) & (F.col("piece") < F.col("ends"))
    crossing = pieces.where(~whole).groupBy("file_name", "record").agg(F.array_sort(F.collect_list(F.struct("part", "text"))).alias("parts"))
    crossing = crossing.select("file_name", "record", F.array_join(F.transform("parts", lambda p: p["text"]), "").alias("text"))
    records = pieces.where(whole).select("file_name", "record", "text").union(crossing)

    text = F.regexp_replace("text", "\r\\z", "")
    text = F.when((F.col("record") == 0) & text.startswith(_BYTE_ORDER_MARK), F.substring(text, 4, 1 << 30)).otherwise(text)
    return records.select("file_name", "record", F.encode(text, _BYTES).cast("string").alias("text")).where("text <> ''")


def _parsed_headers(records: DataFrame, range_limit: int, empty: str = ""):
    """(``file_name, first, header`` of each file with a header, a function from a record's text to its cells).

    An empty cell is NULL; one that is quoted reads as ``empty``.
    """
    first = records.groupBy("file_name").agg(F.min_by("text", "record").alias("header"), F.min("record").alias("first"))
    most = first.agg(F.max(F.length("header") - F.length(F.replace("header", F.lit(","), F.lit(""))))).first()[0]
    width = min(range_limit, (most or 0) + 1)

    def cells(text):
        row = F.from_csv(text, ", ".join(f"c{k} string" for k in range(width)), {**_CELL_OPTIONS, "emptyValue": empty})
        return F.array(*(F.nullif(row[f"c{k}"], F.lit("")) for k in range(width)))

    return first.select("file_name", "first", cells(F.col("header")).alias("header")), cells


def csv_cells(records: DataFrame, names: list[str], range_limit: int = 20_000, empty: str = "") -> tuple[DataFrame, DataFrame]:
    """(``file_name, cells`` of each data record, ``file_name, missing, repeated`` of each file with a header).

    A file's first record names its columns.  ``cells`` holds the columns
    ``names`` in this order, whatever the file's own order: NULL where a cell
    is empty or missing at the record's end.  Columns that the header lacks
    or repeats are listed, and their cells are those of the first one or NULL.
    A quoted empty cell reads as ``empty``, and as NULL without it.
    """
    found, cells = _parsed_headers(records, range_limit, empty)
    wanted = F.array(*map(F.lit, names))
    files = found.select(
        "file_name",
        "first",
        F.transform(wanted, lambda n: F.coalesce(F.array_position("header", n), F.lit(0)).cast("int")).alias("places"),
        F.filter(wanted, lambda n: F.coalesce(F.array_position("header", n), F.lit(0)) == 0).alias("missing"),
        F.filter(wanted, lambda n: F.size(F.filter("header", lambda h: h == n)) > 1).alias("repeated"),
    )
    rows = records.join(files, "file_name").where("record > first").select("file_name", "places", cells(F.col("text")).alias("row"))
    rows = rows.select("file_name", F.transform("places", lambda p: F.when(p > 0, F.get("row", p - 1))).alias("cells"))
    return rows, files.select("file_name", "missing", "repeated")


def read_csv_groups(spark: SparkSession, path: str) -> DataFrame:
    """Every file under ``path``, each by its own header: ``file_name`` and all columns that any header names, as text.

    Files with different headers are read together, so the plan is the same
    however many headers there are.  An unquoted empty cell is NULL, and so is
    a column that a file lacks; ``""`` is the empty string.
    """
    records = csv_records(read_folder(spark, path))
    headers = _parsed_headers(records, 20_000)[0].select(F.array_join("header", ",").alias("header"), F.posexplode("header").alias("place", "name"))
    # one row for each column name, in the order of the first header that has it
    first = headers.where("name is not null").groupBy("name").agg(F.min(F.struct("header", "place")).alias("first"))
    names = [r["name"] for r in first.orderBy("first").collect()]
    rows, _ = csv_cells(records, names, empty=EMPTY_MARK)
    cells = (F.get("cells", F.lit(k)) for k in range(len(names)))
    return rows.select("file_name", *(F.when(c == EMPTY_MARK, F.lit("")).otherwise(c).alias(n) for c, n in zip(cells, names)))
