"""Reading and writing review CSV files.

Files follow RFC 4180 as pandas writes them: a header line, fields quoted
with '"' and doubled quotes inside, newlines inside quoted fields.  Cells
are read as text; an empty unquoted cell is NULL and ``""`` is the empty
string.  ``multiLine`` files cannot be split, so each file is one task;
many files still read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Read in place of a quoted empty cell (""), then turned back into the empty string, so that only
# an unquoted empty cell reads as NULL.
EMPTY_MARK = "\u0001empty\u0001"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def hadoop_path(path: str) -> str:
    """Object-store paths in the scheme Spark's Hadoop connector reads (``s3://`` becomes ``s3a://``)."""
    return "s3a://" + path[len("s3://"):] if path.startswith("s3://") else path


def read_csv(spark: SparkSession, path: str, only_csv: bool = True, multi_line: bool = True) -> DataFrame:
    """Every ``.csv`` file of a folder (or one file) sharing one header, all columns text.

    Names come from the header; ``enforceSchema=false`` makes Spark check
    each file's header against the first one, so files that order their
    columns differently fail loudly instead of binding by position.
    """
    path = hadoop_path(path)
    reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", str(multi_line).lower())
    if only_csv:
        reader = reader.option("pathGlobFilter", "*.csv")
    first = reader.csv(path)
    schema = ", ".join(f"`{c}` STRING" for c in first.columns)
    cells = reader.option("emptyValue", EMPTY_MARK).schema(schema).csv(path)
    return cells.select(
        *[F.when(F.col(f"`{c}`") == EMPTY_MARK, F.lit("")).otherwise(F.col(f"`{c}`")).alias(c) for c in first.columns]
    )


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with ``df`` as CSV with a header, whitespace kept."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


_INT = r"^[+-]?[0-9]+$"
_FLOAT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_BOOL = r"^(?i)(true|false)$"


def infer_column_types(df: DataFrame, keep_text: tuple[str, ...] = ()) -> DataFrame:
    """Cast each text column to the narrowest type that fits all of its non-null cells.

    One aggregation pass counts, per column, the cells that read as an
    integer, a decimal number or a boolean; a column becomes BIGINT,
    DOUBLE or BOOLEAN when every non-null cell does, else it stays text.
    Columns in ``keep_text`` (dates, ids) always stay text.
    """
    cols = [c for c in df.columns if c not in keep_text]
    checks = []
    for c in cols:
        v = F.col(f"`{c}`")
        checks += [
            F.count(v).alias(f"{c}\u0000n"),
            F.count_if(v.rlike(_INT) & v.try_cast("bigint").isNotNull()).alias(f"{c}\u0000i"),
            F.count_if(v.rlike(_FLOAT)).alias(f"{c}\u0000f"),
            F.count_if(v.rlike(_BOOL)).alias(f"{c}\u0000b"),
        ]
    stats = df.agg(*checks).first() if checks else None
    out = []
    for c in df.columns:
        v = F.col(f"`{c}`")
        if c in keep_text or stats is None:
            out.append(v)
            continue
        n, i, f, b = (stats[f"{c}\u0000{s}"] for s in "nifb")
        if n and i == n:
            out.append(v.try_cast("bigint").alias(c))
        elif n and f == n:
            out.append(v.try_cast("double").alias(c))
        elif n and b == n:
            out.append((F.lower(v) == "true").alias(c))
        else:
            out.append(v)
    return df.select(*out)


def stream_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """New ``.csv`` files of a folder as a stream of text rows with their file path.

    With a checkpoint, each file is read once: rerunning the query
    (``trigger(availableNow=True)``) picks up only files that landed since.
    """
    schema = ", ".join(f"`{c}` STRING" for c in columns)
    reader = spark.readStream.options(**CSV_READ_OPTIONS).option("pathGlobFilter", "*.csv").option(
        "emptyValue", EMPTY_MARK).schema(schema)
    cells = reader.csv(hadoop_path(path)).withColumn("file_path", F.col("_metadata.file_path"))
    return cells.select(
        *[F.when(F.col(f"`{c}`") == EMPTY_MARK, F.lit("")).otherwise(F.col(f"`{c}`")).alias(c) for c in columns],
        "file_path",
    )
