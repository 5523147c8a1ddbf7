"""Text, date and number helpers shared by reports and loaders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# A decimal number as written in a CSV cell: optional sign, digits, optional fraction or exponent.
_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def day_prefix(text: Column) -> Column:
    """Calendar date in the first ten characters (YYYY-MM-DD), NULL when not a valid date."""
    head = F.substring(text, 1, 10)
    return F.when(head.rlike(_DAY_PATTERN), F.try_to_date(head, "yyyy-MM-dd"))


def utc_day(ts: Column) -> Column:
    """UTC calendar day of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour holding an instant."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))


def trimmed_or_null(text: Column) -> Column:
    """Text without surrounding white space; NULL when nothing is left."""
    t = F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
    return F.when(t != "", t)


def is_decimal(text: Column) -> Column:
    return F.coalesce(text.rlike(_DECIMAL_PATTERN), F.lit(False))


def decimal_value(text: Column) -> Column:
    """Cell text read as a decimal number, NULL when it is not one."""
    return F.when(is_decimal(text), text.try_cast("decimal(38,10)"))


def is_whole(text: Column) -> Column:
    """Whether a cell that holds a decimal number holds a whole one, judged by its digits, so never rounded."""
    digits = F.regexp_replace(F.regexp_extract(text, _DECIMAL_PATTERN, 1), r"\.0*$|(\.[0-9]*?)0+$", "$1")
    places = F.length(F.regexp_extract(digits, r"\.([0-9]*)$", 1))
    zeros = F.length(F.regexp_extract(digits, r"(0*)$", 1))
    power = F.regexp_extract(text, r"[eE]([+-]?[0-9]+)$", 1).try_cast("decimal(38,0)")
    shift = F.coalesce(power, F.lit(0)) - places
    return digits.rlike(r"^[0.]*$") | (shift >= 0) | ((places == 0) & (shift + zeros >= 0))


def truncated_int(text: Column) -> Column:
    """Cell text read as a decimal number and truncated toward zero to INT; NULL otherwise.

    Values with more than 28 integer digits, or outside the INT range, give NULL.
    """
    d = decimal_value(text)
    whole = F.when(d >= 0, F.floor(d)).otherwise(F.ceil(d))
    return whole.try_cast("int")


def is_true_text(text: Column) -> Column:
    """'true' ignoring case and surrounding blanks."""
    return F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", "")) == "true"


def is_string_literal(text: Column) -> Column:
    """True when the value is exactly one JSON string literal (quotes at both ends, nothing else)."""
    single = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    quoted = text.startswith('"') & text.endswith('"') & (F.length(text) >= 2)
    return F.coalesce(quoted & single, F.lit(False))


def decode_string_literal(text: Column) -> Column:
    """The string a value denotes when it is exactly one JSON string literal, else the value."""
    decoded = F.try_variant_get(F.try_parse_json(text), "$", "string")
    return F.when(is_string_literal(text) & decoded.isNotNull(), decoded).otherwise(text)


def unquote_literal(text: Column) -> Column:
    """Plain form of a value that may hold a JSON literal.

    A value that is exactly one JSON string literal becomes the string it
    denotes, the text ``null`` becomes NULL, anything else is kept as is.
    """
    return F.when(text == "null", F.lit(None).cast("string")).otherwise(decode_string_literal(text))


def code_points(text: Column) -> Column:
    """Number of Unicode code points; 0 for NULL."""
    return F.coalesce(F.char_length(text), F.lit(0))
