"""Column expressions that decode, validate and read stream records.

A record's value is UTF-8 bytes of one flat JSON object.  The object is
parsed once into ``map<string, variant>``: the map keeps the top-level keys
in their original order (and any repeated key), and each variant keeps its
JSON type, so one parse serves validation, field access and re-rendering.
All functions here are built-in Spark expressions; nothing runs in Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

REPLACEMENT_CHAR = "�"

# Reasons a record is bad, in the order they are tested.
BAD_REASONS = ("empty", "malformed", "not_object", "duplicate_key", "bad_number")

# Keys whose values must be numbers that fit a 32-bit integer after truncation.
NUMERIC_KEYS = ("reviews.rating", "reviews.numHelpful")

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


# One well-formed UTF-8 sequence, its bytes written as ISO-8859-1 characters.
_UTF8_SEQUENCE = (
    r"[\x00-\x7F]++"
    r"|[\xC2-\xDF][\x80-\xBF]"
    r"|\xE0[\xA0-\xBF][\x80-\xBF]"
    r"|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}"
    r"|\xED[\x80-\x9F][\x80-\xBF]"
    r"|\xF0[\x90-\xBF][\x80-\xBF]{2}"
    r"|[\xF1-\xF3][\x80-\xBF]{3}"
    r"|\xF4[\x80-\x8F][\x80-\xBF]{2}"
)
# Well-formed sequences, then a byte that starts none.
_STRAY_BYTE = rf"\G((?:{_UTF8_SEQUENCE})*+)[\x80-\xFF]"

# JSON text up to its next number outside strings, and the number.
_NUMBER_LITERAL = r'(?s)\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][-+.0-9eE]*+)'


def decode_utf8(value: Column) -> Column:
    """Bytes as UTF-8 text; each byte outside a well-formed sequence becomes U+FFFD, never an error."""
    text = value.cast("string")
    replacement = REPLACEMENT_CHAR.encode("utf-8").decode("iso-8859-1")
    mended = F.regexp_replace(F.decode(value, "ISO-8859-1"), _STRAY_BYTE, f"$1{replacement}")
    return F.when(F.is_valid_utf8(text), text).otherwise(F.encode(mended, "ISO-8859-1").cast("string"))


def _count_char(text: Column, char: str) -> Column:
    width = len(char.encode("utf-8"))
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(char), F.lit("")))) / width


def replaced_count(value: Column, text: Column) -> Column:
    """Number of U+FFFD in ``text`` that replaced invalid bytes of ``value``.

    Replacement characters already present as valid bytes are not counted.
    """
    return (
        _count_char(text, REPLACEMENT_CHAR) - _count_char(value.cast("string"), REPLACEMENT_CHAR)
    ).cast("int")


def parse_document(text: Column) -> Column:
    """Top-level JSON object as ``map<string, variant>``; NULL when not an object."""
    return F.from_json(text, "map<string,variant>", {"allowSingleQuotes": "false"})


def is_single_json(text: Column) -> Column:
    """True when the text holds exactly one complete JSON value.

    Wrapping the text in brackets turns trailing garbage or a second value
    into an invalid or longer array, so this also rejects ``{..} x``.  A text
    that closes the bracket itself hides what follows; with another
    element after it, the array is then too short.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.coalesce(alone & followed, F.lit(False))


def is_number(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).rlike(_NUMBER_TYPES), F.lit(False))


def _bad_number(v: Column) -> Column:
    present = v.isNotNull() & ~F.is_variant_null(v)
    return present & (~is_number(v) | F.try_variant_get(v, "$", "int").isNull())


def bad_reason(value: Column, text: Column, doc: Column) -> Column:
    """First reason that makes the record bad, or NULL for a good record."""
    keys = F.map_keys(doc)
    numbers_bad = F.lit(False)
    for key in NUMERIC_KEYS:
        numbers_bad = numbers_bad | _bad_number(doc[key])
    return (
        F.when(F.octet_length(value) == 0, F.lit("empty"))
        .when(~is_single_json(text), F.lit("malformed"))
        .when(~text.rlike(r"^\s*\{"), F.lit("not_object"))
        .when(doc.isNull(), F.lit("malformed"))
        .when(F.size(keys) != F.size(F.array_distinct(keys)), F.lit("duplicate_key"))
        .when(numbers_bad, F.lit("bad_number"))
    )


def field_text(doc: Column, key: str, text: Column | None = None) -> Column:
    """Plain text of a top-level key: a string's value, other JSON as its text, NULL for null or missing.

    A number keeps the spelling it has in the record (``12.0``, ``1.50``),
    which a parsed fraction or very long number has lost.  It is read again from the record's
    ``text`` (by default the column of that name) with its numbers in quotes.
    """
    text = F.col("text") if text is None else text
    spelled = F.from_json(F.regexp_replace(text, _NUMBER_LITERAL, '$1"$2"'), "map<string,string>")[key]
    v = doc[key]
    respell = is_number(v) & (F.schema_of_variant(v) != "BIGINT")
    return F.when(respell, spelled).otherwise(F.try_variant_get(v, "$", "string"))


def field_literal(doc: Column, key: str) -> Column:
    """Compact JSON text of a top-level key (strings keep their quotes); '' when missing."""
    return F.coalesce(F.to_json(doc[key]), F.lit(""))


def field_int(doc: Column, key: str) -> Column:
    """A numeric top-level key truncated toward zero to INT; NULL for null, missing or out of range."""
    v = doc[key]
    return F.when(is_number(v), F.try_variant_get(v, "$", "int")).cast("int")


def drop_keys(doc: Column, keys: Iterable[str]) -> Column:
    """The object without the given top-level keys, as compact JSON, other keys in order."""
    keys = list(keys)
    return F.to_json(F.map_filter(doc, lambda k, _v: ~k.isin(*keys)))


def row_json(*cols: str) -> Column:
    """One flat JSON object keyed by column name, NULL values written as null."""
    return F.to_json(F.struct(*[F.col(f"`{c}`") for c in cols]), {"ignoreNullFields": "false"})


def variant_kind(v: Column) -> Column:
    """JSON kind of a variant: string, number, boolean, null or nested."""
    t = F.schema_of_variant(v)
    return (
        F.when(F.is_variant_null(v), F.lit("null"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t.rlike(_NUMBER_TYPES), F.lit("number"))
        .otherwise(F.lit("nested"))
    )
