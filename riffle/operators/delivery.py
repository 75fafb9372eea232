"""Per-batch delivery bookkeeping: offset ranges, keyed upserts and text output.

Batches are epoch-aligned intervals of the envelope arrival time. On stored
data the batch is a column; on a stream the same functions run inside
`foreachBatch` (see `riffle.streaming.delivery`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riffle.operators.scan import keyed_scan

CARD_KEY = ["cc_num", "trans_time"]


def offset_ranges(records: DataFrame, batch_cols: list[str] = ("batch_start",)) -> DataFrame:
    """Half-open offset range and record count per batch and topic partition."""
    return (records.groupBy(*batch_cols, "topic", "partition")
            .agg(F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"),
                 F.countDistinct("offset").alias("record_count")))


def latest_per_key(rows: DataFrame, key: list[str], order: Column, columns: list[str]) -> DataFrame:
    """One row per key: the row with the greatest `order` value (last write wins)."""
    latest = rows.groupBy(*key).agg(F.max_by(F.struct(*columns), order).alias("_w"))
    return latest.select(*key, *[F.col("_w").getField(c).alias(c) for c in columns])


def card_table_rows(transactions: DataFrame, keep: list[str] = ()) -> DataFrame:
    """The keyed card table: per (card, time), the record with the greatest
    (batch_start, partition, offset), so later corrections win. `keep` names further
    columns of the winning record to carry through."""
    cols = ["trans_id", "category", "merchant", "amt", "merch_lat", "merch_long", "partition", "offset", *keep]
    order = F.struct("batch_start", "partition", "offset")
    out = latest_per_key(transactions, CARD_KEY, order, cols)
    return out.select(*CARD_KEY, "trans_id", "category", "merchant", "amt", "merch_lat", "merch_long",
                      F.col("partition").alias("source_partition"),
                      F.col("offset").alias("source_offset"), *keep)


def card_recency(table: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Adds `recency_rank`: 1 for a card's latest transaction time, then 2, 3, ...

    Ranks come from a keyed scan over time buckets (newest first), so a card
    holding a large share of all rows is still ranked by many tasks."""
    bucket = -F.floor(F.unix_micros("trans_time") / F.lit(bucket_seconds * 1_000_000))
    scanned = keyed_scan(table.withColumn("_one", F.lit(1)), ["cc_num"], [F.col("trans_time").desc()],
                         bucket, counts=["_one"])
    return scanned.withColumn("recency_rank", (F.col("_one_before") + 1).cast("int")).drop(
        "_one", "_one_before", "_one_total")


def card_history_layout(table: DataFrame, partitions: int | None = None) -> DataFrame:
    """Rows grouped by card, newest first: range partitioning on (card, time
    descending) keeps each card's rows contiguous and sorted across output
    files, and splits a very hot card over several files instead of one."""
    ordered = (table.repartitionByRange(partitions, "cc_num", F.col("trans_time").desc()) if partitions
               else table.repartitionByRange("cc_num", F.col("trans_time").desc()))
    return ordered.sortWithinPartitions("cc_num", F.col("trans_time").desc())


def utc_millis_text(ts: Column) -> Column:
    """An instant as yyyy-MM-dd'T'HH:mm:ss.SSS followed by Z, in UTC whatever the session zone."""
    return F.concat(F.date_format(F.to_utc_timestamp(ts, F.current_timezone()),
                                  "yyyy-MM-dd'T'HH:mm:ss.SSS"), F.lit("Z"))


def transaction_line() -> Column:
    """A parsed transaction as the comma-separated line the ingest reads back:
    the time in UTC with milliseconds, the numbers exactly as first written."""
    return F.concat_ws(",", F.col("cc_num"), F.col("trans_id"), utc_millis_text(F.col("trans_time")),
                       F.col("category"), F.col("merchant"), F.col("amt_text"),
                       F.col("merch_lat_text"), F.col("merch_long_text"))


def first_per_batch(rows: DataFrame, n: int = 10) -> DataFrame:
    """The first `n` rows of each batch by (partition, offset), with their rank.
    The planner turns the rank filter into a per-task top-n before the shuffle."""
    w = Window.partitionBy("batch_start").orderBy("partition", "offset")
    return rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
