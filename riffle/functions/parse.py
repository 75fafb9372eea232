"""Strict parsers for the text fields of the feeds.

Each parser returns null for text that does not fit, so callers can both type a
field and tell why a record is invalid. The rules follow the record formats the
producers write, not the looser behaviour of Spark's own casts (which accept
padded integers, `yes` as a boolean and so on).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp layout of every event time in the feeds, with a zone offset or Z.
TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
# The same layout as a regular expression: exactly three fraction digits and an
# offset of Z or +hh:mm / -hh:mm, nothing before or after.
TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}(Z|[+-][0-9]{2}:[0-9]{2})\z"
# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_SHAPE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# A decimal number that may be surrounded by white space.
PADDED_DECIMAL_SHAPE = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*\z"
# A 32-bit integer as written: optional sign and digits, no spaces.
INTEGER_SHAPE = r"^[+-]?[0-9]+\z"


def strict_timestamp(text: Column) -> Column:
    """Instant named by `text`, or null unless it matches TIME_PATTERN exactly
    and names a real calendar time (30 February gives null)."""
    return F.when(text.rlike(TIME_SHAPE), F.try_to_timestamp(text, F.lit(TIME_PATTERN)))


def padded_decimal(text: Column) -> Column:
    """Double value of a decimal number with optional surrounding white space, else null."""
    return F.when(text.rlike(PADDED_DECIMAL_SHAPE),
                  F.regexp_replace(text, r"\s", "").try_cast("double"))


def exact_decimal(text: Column) -> Column:
    """Double value of a decimal number written without spaces, else null."""
    return F.when(text.rlike(DECIMAL_SHAPE), text.try_cast("double"))


def int32(text: Column) -> Column:
    """32-bit integer written as optional sign and digits; null otherwise or on overflow."""
    return F.when(text.rlike(INTEGER_SHAPE), text.try_cast("int"))


def int64(text: Column) -> Column:
    """64-bit integer written as optional sign and digits; null otherwise or on overflow."""
    return F.when(text.rlike(INTEGER_SHAPE), text.try_cast("bigint"))


def boolean_word(text: Column) -> Column:
    """True or false written in any letter case; anything else is null."""
    low = F.lower(text)
    return F.when(low == F.lit("true"), F.lit(True)).when(low == F.lit("false"), F.lit(False))


def utf8_text(value: Column) -> Column:
    """Binary payload as text; invalid UTF-8 sequences become replacement characters."""
    return F.make_valid_utf8(value.cast("string"))


def is_utf8(value: Column) -> Column:
    """Whether the binary payload is valid UTF-8."""
    return F.is_valid_utf8(value.cast("string"))
