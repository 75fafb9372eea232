"""Comma-separated card transactions: validation, typing and quarantine.

A payload is `cc_num,trans_id,trans_time,category,merchant,amt,merch_lat,merch_long`
with no quoting; labeled payloads add a ninth field, the integer fraud flag.
Parsing is one projection of built-in expressions, so it stays in generated code
and runs the same on a table or a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riffle.functions.parse import int32, is_utf8, padded_decimal, strict_timestamp
from riffle.functions.rows import with_columns_once
from riffle.functions.text import field, split_fields

TRANSACTION_FIELDS = ["cc_num", "trans_id", "trans_time", "category", "merchant",
                      "amt", "merch_lat", "merch_long"]
TRANSACTION_COLUMNS = ["topic", "partition", "offset", "cc_num", "trans_id", "trans_time",
                       "category", "merchant", "amt", "merch_lat", "merch_long"]

ON_ERROR_MODES = ("drop", "quarantine", "fail")


def judge_transactions(records: DataFrame, labeled: bool = False) -> DataFrame:
    """Adds `_f` (the split fields), `trans_time`, further typed columns and `reason` (null when valid)."""
    passthrough = [c for c in records.columns]
    df = records.select(*passthrough, split_fields(F.col("value").cast("string"), ",").alias("_f"))
    f = F.col("_f")
    typed = [strict_timestamp(field(f, 2)).alias("trans_time"), padded_decimal(field(f, 5)).alias("_amt"),
             padded_decimal(field(f, 6)).alias("_lat"), padded_decimal(field(f, 7)).alias("_long"),
             (~is_utf8(F.col("value"))).alias("_bad_utf8")]
    if labeled:
        typed.append(int32(field(f, 8)).alias("_fraud"))
    df = with_columns_once(df, [*passthrough, "_f"], typed)
    reason = (F.when(F.col("value").isNull(), "null_value")
              .when(F.length("value") == 0, "empty")
              .when(F.col("_bad_utf8"), "not_utf8")
              .when(F.size(f) < 8, "too_few_fields")
              .when(F.col("trans_time").isNull(), "bad_time")
              .when(F.col("_amt").isNull(), "bad_amount")
              .when(F.col("_lat").isNull() | F.col("_long").isNull(), "bad_coordinate"))
    if labeled:
        reason = reason.when(F.col("_fraud").isNull(), "bad_label")
    return df.withColumn("reason", reason)


def _typed(df: DataFrame, labeled: bool, raw_numbers: bool = False) -> list[Column]:
    f = F.col("_f")
    cols = [F.col("topic"), F.col("partition"), F.col("offset"),
            field(f, 0).alias("cc_num"), field(f, 1).alias("trans_id"),
            F.col("trans_time"), field(f, 3).alias("category"),
            field(f, 4).alias("merchant"), F.col("_amt").alias("amt"),
            F.col("_lat").alias("merch_lat"), F.col("_long").alias("merch_long")]
    if labeled:
        cols.append(F.col("_fraud").alias("fraud"))
    if raw_numbers:
        cols += [field(f, 5).alias("amt_text"), field(f, 6).alias("merch_lat_text"),
                 field(f, 7).alias("merch_long_text"), F.col("timestamp")]
    return cols


def _fail_on_invalid(df: DataFrame) -> DataFrame:
    """Rows pass through unchanged; the first invalid record stops the job with its position."""
    check = F.when(F.col("reason").isNotNull(), F.raise_error(F.concat(
        F.lit("invalid transaction record at "), F.col("topic"), F.lit("/"),
        F.col("partition").cast("string"), F.lit("/"), F.col("offset").cast("string"),
        F.lit(": "), F.col("reason"))))
    return df.where(F.coalesce(check.isNull(), F.lit(True)))


def parse_transactions(records: DataFrame, on_error: str = "drop", labeled: bool = False,
                       raw_numbers: bool = False, keep: list[str] = ()) -> DataFrame:
    """Typed transactions from topic records (one row per record given).

    on_error: `drop` or `quarantine` keep only valid records (quarantined rows
    come from `transaction_rejects`); `fail` raises on the first invalid record.
    raw_numbers also keeps the three numbers as written and the envelope timestamp;
    `keep` names further input columns to carry through.
    """
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}")
    df = judge_transactions(records, labeled)
    if on_error == "fail":
        df = _fail_on_invalid(df)
    return df.where(F.col("reason").isNull()).select(*_typed(df, labeled, raw_numbers), *keep)


def transaction_rejects(records: DataFrame, labeled: bool = False) -> DataFrame:
    """Quarantine rows: position, the payload as text and the first rule it breaks."""
    df = judge_transactions(records, labeled)
    return df.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset",
        F.make_valid_utf8(F.col("value").cast("string")).alias("value_text"), "reason")
