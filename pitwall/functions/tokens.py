"""Tokenize log lines and parse the tokens strictly.

Spark's casts are more permissive than the log format: they accept ``1d``, ``NaN`` and ``0x1p3`` as doubles.
Each token is therefore validated against a regex before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
LINE_END_PATTERN = r"\r\n|\r|\n"
INTEGER_PATTERN = r"[+-]?+[0-9]++"
NUMBER_PATTERN = r"[+-]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def split_lines(text: Column) -> Column:
    """Split text into lines without terminators. The final terminator is optional, and empty text yields no lines."""
    return F.regexp_extract_all(
        text, F.lit(rf"(?!\z)([^\r\n]*+)(?:{LINE_END_PATTERN})?"), 1
    )


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` only removes plain spaces."""
    return F.regexp_extract(
        text, rf"(?s)\A{WHITESPACE_PATTERN}*+(.*[^{WHITESPACE_PATTERN}])", 1
    )


def is_blank(text: Column) -> Column:
    """Return whether the text is null, empty or only whitespace."""
    return text.isNull() | ~text.rlike(f"[^{WHITESPACE_PATTERN}]")


def split_tokens(line: Column, limit: int = -1) -> Column:
    """Split a stripped line on whitespace. With ``limit``, the last token contains the rest of the line."""
    return F.split(line, f"{WHITESPACE_PATTERN}+", limit)


def to_integer(token: Column, data_type: str = "int") -> Column:
    """Parse an optionally signed ASCII integer. Returns null if the token is invalid or overflows ``data_type``."""
    return F.when(token.rlike(rf"\A{INTEGER_PATTERN}\z"), token.try_cast(data_type))


def to_number(token: Column) -> Column:
    """Parse a finite decimal number with an optional exponent. Returns null for any other token."""
    value = token.try_cast("double")
    return F.when(
        token.rlike(rf"\A{NUMBER_PATTERN}\z") & (F.abs(value) < float("inf")), value
    )
