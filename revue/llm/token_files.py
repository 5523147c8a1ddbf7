"""Token-id files for training: equal-length sequences and masks in Arrow stream files.

Every file holds record batches of two fixed-size-list columns, ``ids`` and
``mask``, so a reader maps the file and slices any sequence without copying
or decoding.  A document may cross sequences; only the last one of a file is
padded, which its mask shows.  Beside each file lies a small one that says
where its documents start and end.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revue.llm.shared import new_folder, open_folder, stored
from revue.llm.tokens import encoder

SEQUENCE = 2048
#: Sequences in a record batch.
BATCH = 64


def _schema(length: int, width: int) -> pa.Schema:
    ids = pa.uint16() if width == 2 else pa.uint32()
    return pa.schema([("ids", pa.list_(ids, length)), ("mask", pa.list_(pa.bool_(), length))])


class _Sequences:
    """Cuts a run of ids into equal sequences and writes them batch by batch."""

    def __init__(self, sink, length: int, width: int):
        self.schema, self.length, self.type = _schema(length, width), length, np.dtype(f"<u{width}")
        self.writer = pa.ipc.new_stream(sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.count = 0

    def add(self, ids: np.ndarray) -> None:
        if len(ids) and ids.max() > np.iinfo(self.type).max:
            raise ValueError(f"token id {ids.max()} needs more than {self.type.itemsize} bytes")
        self.waiting.append(ids.astype(self.type))
        self.count += len(ids)
        if self.count >= BATCH * self.length:
            self.flush(self.count // (BATCH * self.length) * BATCH * self.length)

    def flush(self, n: int) -> None:
        ids = np.concatenate(self.waiting)
        self.waiting, self.count = [ids[n:]], len(ids) - n
        for at in range(0, n, BATCH * self.length):
            self.write(ids[at : min(n, at + BATCH * self.length)])

    def write(self, ids: np.ndarray) -> None:
        mask = np.ones(len(ids), bool)
        if pad := -len(ids) % self.length:
            ids, mask = np.pad(ids, (0, pad)), np.pad(mask, (0, pad))
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, mask)]
        self.writer.write_batch(pa.record_batch(columns, schema=self.schema))

    def close(self) -> None:
        if self.count:
            self.flush(self.count)
        self.writer.close()


def _write(path: str, folder: str, length: int, width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    encode, sequences, rows, at = encoder(path), None, [], 0
    files, root = open_folder(folder)
    name = uuid.uuid4().hex
    for batch in batches:
        if sequences is None:
            files.create_dir(root, recursive=True)
            sink = files.open_output_stream(f"{root}/{name}.arrow")
            sequences = _Sequences(sink, length, width)
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = np.frombuffer(encode(text.as_py() or "") + bytes(4), "<u4")
            sequences.add(ids)
            rows.append((doc, at, len(ids)))
            at += len(ids)
    if sequences is None:
        return
    sequences.close()
    sink.close()
    docs = pa.table([pa.array(c, pa.int64()) for c in zip(*rows)], ["doc_id", "start", "n_tokens"])
    with files.open_output_stream(f"{root}/{name}.docs.arrow") as out, pa.ipc.new_stream(out, docs.schema) as writer:
        writer.write_table(docs)
    ids = [r[0] for r in rows if r[0] is not None]
    yield pa.RecordBatch.from_pylist(
        [{"file": name, "first_doc": min(ids, default=None), "n_docs": len(rows), "n_tokens": at}],
        pa.schema([("file", pa.string()), ("first_doc", pa.int64()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]),
    )


def write_token_files(
    docs: DataFrame, tokenizer: str, folder: str | None = None, length: int = SEQUENCE, width: int = 2
) -> tuple[str, DataFrame]:
    """Write whole texts, each ended by id 0, in ascending ``doc_id`` order.

    Returns the folder and its manifest: ``file``, ``first_doc``, ``n_docs``,
    ``n_tokens`` and ``before``, the ids in all earlier files.  Only files in
    the manifest count; a task that ran again leaves a file outside it.
    ``width`` is the bytes of an id: 2 serves vocabularies up to 65,536.  A
    null or empty text is the end id alone; repeated ids stay separate
    documents; an empty table gives no file.
    """
    folder = folder or new_folder(docs.sparkSession, "token-files")
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    written = ordered.mapInArrow(
        partial(_write, tokenizer, folder, length, width), "file string, first_doc long, n_docs long, n_tokens long"
    )
    manifest = stored(written, "token-manifest")
    # one row per file
    earlier = Window.orderBy(F.asc_nulls_first("first_doc")).rowsBetween(Window.unboundedPreceding, -1)
    return folder, manifest.withColumn("before", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def open_sequences(folder: str, file: str) -> pa.Table:
    """The sequences of one file, mapped into memory without copying where the file system allows it."""
    files, root = open_folder(folder)
    path = f"{root}/{file}.arrow"
    source = pa.memory_map(path) if files.type_name == "local" else files.open_input_file(path)
    return pa.ipc.open_stream(source).read_all()


def _flat(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [c.flatten().to_numpy() for c in column.chunks]


def _read(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    files, root = open_folder(folder)
    for batch in batches:
        for file, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            parts = _flat(open_sequences(folder, file)["ids"])
            ends = np.cumsum([len(p) for p in parts])
            with files.open_input_stream(f"{root}/{file}.docs.arrow") as source:
                docs = pa.ipc.open_stream(source).read_all()
            for rows in docs.to_batches(max_chunksize=1000):
                found = []
                for start, n in zip(rows.column(1).to_pylist(), rows.column(2).to_pylist()):
                    a, b = np.searchsorted(ends, [start, start + n - 1], "right")
                    ids = parts[a] if a == b else np.concatenate(parts[a : b + 1])
                    begin = start - int(ends[a]) + len(parts[a])
                    found.append(ids[begin : begin + n].astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(rows.column(1).to_numpy() + before), rows.column(2), pa.array(found, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"],
                )


def read_token_files(folder: str, manifest: DataFrame) -> DataFrame:
    """Documents of the files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids`` (unsigned 32-bit)."""
    files = manifest.select("file", "before").repartition(max(1, manifest.count()), "file")
    return files.mapInArrow(partial(_read, folder), "doc_id long, start long, n_tokens long, ids binary")
