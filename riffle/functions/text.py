"""Splitting text the way line-oriented record parsers do."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fields(text: Column, separator_regex: str) -> Column:
    """Split at every match of a one-character separator, dropping trailing empty
    fields, as delimited-record parsers do: 'a,b,,' gives [a, b] and ',a' gives
    ['', 'a']. Quotes have no meaning. Returns null for null text."""
    trimmed = F.regexp_replace(text, f"({separator_regex})+\\z", "")
    return F.when(text.isNull(), F.lit(None)).when(
        (F.length(trimmed) == 0) & (F.length(text) > 0), F.array().cast("array<string>")
    ).otherwise(F.split(trimmed, separator_regex, -1))


def field(fields: Column, index: int) -> Column:
    """Field at a 0-based position, or null past the end."""
    return F.get(fields, index)


def space_tokens(line: Column) -> Column:
    """Tokens of a text line split at U+0020 only, keeping inner and leading
    empty tokens: an empty line gives [''], a line of spaces gives []."""
    stripped = F.rtrim(line, F.lit(" "))
    return (F.when(F.length(line) == 0, F.array(F.lit("")))
            .when(F.length(stripped) == 0, F.array().cast("array<string>"))
            .otherwise(F.split(stripped, " ", -1)))
