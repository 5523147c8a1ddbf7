"""Language identification by compression.

Text compresses best with a dictionary of its own language.  Each language's
dictionary is raw text from labelled documents; a document is compressed with
every one of them, block by block, and takes the language with the smallest total.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Raw text in each language's dictionary, in bytes: the bound of the training sample.
DICTIONARY_BYTES = 64 << 10
#: Labelled texts drawn for each language, on average, and the characters that each one gives.
DRAWN = 400
PIECE_CHARS = 1000
#: Text compressed at a time: short enough for the dictionary to matter in every block.
BLOCK_BYTES = 4 << 10
LEVEL = 5
#: A document is rejected when the runner-up needs less than this share of bytes more.
MARGIN = 0.005

#: ASCII characters that say little about the language.
_MARKS = bytes(b for b in range(0x21, 0x7F) if not chr(b).isalpha())


def plain_bytes(text: str) -> bytes:
    """The text as it is compressed: lower case, without ASCII digits and punctuation."""
    return text.lower().encode().translate(None, _MARKS)


def learn_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """Per value of ``lang`` a dictionary from pieces of a drawn sample of its different texts.

    ``DRAWN``, ``PIECE_CHARS`` and ``DICTIONARY_BYTES`` bound the sample.  The
    draw and the place of the piece depend on the text alone, so copies count
    once and any part of a text may be learned.  Rows without language or text
    teach nothing.
    """
    labelled = labelled.where("lang is not null and length(text) > 0")
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return {}
    chance = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, DRAWN / n))))
    labelled = labelled.select("lang", "text", F.xxhash64("text").alias("hash"))
    draw = F.pmod("hash", F.lit(1 << 30)) / (1 << 30)
    start = F.pmod(F.xxhash64("hash"), F.greatest(F.length("text") - PIECE_CHARS, F.lit(0)) + 1).cast("int") + 1
    sample = labelled.where(draw < F.element_at(chance, F.col("lang")))
    sample = sample.select("lang", "hash", F.substring("text", start, F.lit(PIECE_CHARS)).alias("piece")).distinct()
    texts: dict[str, list[bytes]] = {}
    for row in sample.orderBy("lang", F.xxhash64("hash", F.lit("order"))).collect():
        texts.setdefault(row["lang"], []).append(plain_bytes(row["piece"]))
    return {lang: b"\n".join(parts)[:DICTIONARY_BYTES] for lang, parts in sorted(texts.items())}


@lru_cache(maxsize=2)
def _compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> list[tuple[str, zstandard.ZstdCompressor]]:
    out = []
    for lang, data in dictionaries:
        known = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=LEVEL)
        out.append((lang, zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False, write_checksum=False)))
    return out


def _classify(dictionaries: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compressors = _compressors(dictionaries)
    for batch in batches:
        langs, scores, margins = [], [], []
        for value in batch.column(batch.schema.get_field_index("text")):
            text = value.as_py()
            if not compressors or text is None or not any(map(str.isalpha, text)):
                langs.append(UNKNOWN)
                scores.append(0.0)
                margins.append(0.0)
                continue
            data = plain_bytes(text)
            blocks = [data[k : k + BLOCK_BYTES] for k in range(0, len(data), BLOCK_BYTES)]
            sizes = sorted((sum(len(c.compress(b)) for b in blocks), lang) for lang, c in compressors)
            margin = (sizes[1][0] - sizes[0][0]) / sizes[1][0] if len(sizes) > 1 else 1.0
            langs.append(sizes[0][1])
            margins.append(margin)
            scores.append(min(1.0, 0.5 + 5 * margin))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(margins, pa.float64())],
            [*batch.schema.names, "lang_pred", "score", "margin"],
        )


def identify(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1), ``margin`` and ``rejected``.

    Only ``text`` is looked at, and all of it.  A null text or one without a
    letter is ``und`` and rejected; so is every text when nothing was learned.
    A text whose best two languages lie within ``MARGIN`` keeps the
    better one (of equals the first by name) but is rejected.  Columns of ``docs`` with these names are replaced.
    """
    docs = docs.drop("lang_pred", "score", "margin", "rejected")
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    found = docs.mapInArrow(
        partial(_classify, tuple(dictionaries.items())), f"{types}, lang_pred string, score double, margin double"
    )
    return found.withColumn("rejected", (F.col("lang_pred") == UNKNOWN) | (F.col("margin") < MARGIN))
