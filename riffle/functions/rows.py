"""Evaluating costly per-row expressions exactly once.

A filter on a derived column is normally rewritten by the optimizer into a
filter on the column's defining expression, placed below the projection. For a
parser that splits a line once and then reads a dozen fields and checks from
the split, that rewrite repeats the split inside every check. Emitting the
derived columns from a generator (`inline` over a one-element array) keeps the
optimizer from moving filters below them, so each expression runs once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, keep: list[str], columns: list[Column]) -> DataFrame:
    """`keep` columns plus the named `columns`, each evaluated once per row."""
    return df.select(*keep, F.inline(F.array(F.struct(*columns))))
