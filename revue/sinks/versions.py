"""Tables that are replaced in one step.

Rows lie in Parquet files that are never changed.  A version is a list of
such files, and a reader takes the latest one.  New files are written first;
then the list is moved to the next version number, which fails if that
number exists.  Readers therefore see either the old table or the new one, a
job that stops midway changes nothing, and two writers cannot both publish
the same version.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionedTable:
    """A folder of data files and of the versions that list them."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        hadoop = spark._jvm.org.apache.hadoop.fs
        self._at = lambda *parts: hadoop.Path("/".join((path, *parts)))
        self._files = self._at().getFileSystem(spark._jsc.hadoopConfiguration())
        self._renames = hadoop.FileContext.getFileContext(self._files.makeQualified(self._at()).toUri(), spark._jsc.hadoopConfiguration())
        self._never_replace = hadoop.Options.Rename.NONE

    def version(self) -> int:
        """Number of the latest version; 0 before the first."""
        folder = self._at("versions")
        if not self._files.exists(folder):
            return 0
        return max((int(f.getPath().getName()) for f in self._files.listStatus(folder) if f.getPath().getName().isdigit()), default=0)

    def _content(self, version: int) -> dict:
        source = self._files.open(self._at("versions", str(version)))
        try:
            return json.loads(bytes(source.readAllBytes()))
        finally:
            source.close()

    def files(self, version: int | None = None) -> list[str]:
        version = self.version() if version is None else version
        return self._content(version)["files"] if version else []

    def read(self, version: int | None = None) -> DataFrame:
        """Rows of a version, by default the latest, whatever is published later."""
        content = self._content(self.version() if version is None else version)
        reader = self.spark.read.schema(content["schema"])
        return reader.parquet(*content["files"]) if content["files"] else self.spark.createDataFrame([], content["schema"])

    def _write(self, rows: DataFrame) -> list[str]:
        folder = os.path.join(self.path, "data", uuid.uuid4().hex)
        rows.write.parquet(folder)
        return sorted(self.spark.read.schema(rows.schema).parquet(folder).inputFiles())

    def _publish(self, after: int, schema: str, files: list[str]) -> int:
        draft = self._at("versions", f"draft-{uuid.uuid4().hex}")
        out = self._files.create(draft, False)
        out.write(bytearray(json.dumps({"schema": schema, "files": files}).encode()))
        out.close()
        options = self.spark._sc._gateway.new_array(self.spark._jvm.org.apache.hadoop.fs.Options.Rename, 1)
        options[0] = self._never_replace
        self._renames.rename(draft, self._at("versions", str(after + 1)), options)
        return after + 1

    def adopt(self, rows: DataFrame) -> int:
        """Publish the files of a stored table where they lie, without copying them."""
        return self._publish(self.version(), _ddl(rows), sorted(rows.inputFiles()))

    def replace(self, rows: DataFrame) -> int:
        """Publish ``rows`` as the whole table; they may come from the table itself."""
        after = self.version()
        return self._publish(after, _ddl(rows), self._write(rows))

    def rewrite(self, touched: Column, change: Callable[[DataFrame], DataFrame]) -> int:
        """Apply ``change`` to the files that hold a row for which ``touched`` is true; all other files stay as they are."""
        after, rows = self.version(), self.read()
        found = rows.where(touched).select(F.col("_metadata.file_path").alias("file")).distinct().collect()
        names = {_plain(r["file"]) for r in found}
        if not names:
            return after
        files = self.files(after)
        old = [f for f in files if _plain(f) in names]
        new = self._write(change(self.spark.read.schema(rows.schema).parquet(*old)))
        return self._publish(after, _ddl(rows), [f for f in files if f not in old] + new)


def _plain(uri: str) -> str:
    """A file's path without scheme and repeated slashes, which Spark writes in more than one way."""
    return "/" + uri.split(":", 1)[-1].lstrip("/")


def _ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
