"""Delivery jobs on the comma-separated transaction topic, as their results
stand once every five-second batch has been processed."""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle.operators import delivery as D
from riffle.plans import inputs as I
from riffle.session import run_folder
from riffle.sources.topic import batch_start, read_topic_archive_stream
from riffle.streaming.accounts import account_batches, folder_store, read_folder_store
from riffle.streaming.delivery import at_least_once_batch, at_most_once_batch, start_batches, start_topic_values
from riffle.tables import stream_path

# Offset ranges per five-second batch stated in SQL over the stored `txn_feed` table (DuckDB dialect).
OFFSET_RANGES_SQL = """
SELECT make_timestamp(CAST(floor(epoch_us("timestamp") / 5000000) * 5000000 AS BIGINT)) AS batch_start,
       topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset,
       count(DISTINCT "offset") AS record_count
FROM txn_feed
GROUP BY ALL
"""


def _batched_transactions(spark: SparkSession, base: str, raw_numbers: bool = False) -> DataFrame:
    txn = (I.transactions(spark, base, raw_numbers=True) if raw_numbers
           else I.transactions(spark, base, keep=["timestamp"]))
    return txn.withColumn("batch_start", batch_start(F.col("timestamp")))


def _archive_stream(spark: SparkSession, base: str, bytes_per_batch: int = I.BATCH_BYTES) -> DataFrame:
    return read_topic_archive_stream(spark, stream_path(base, I.CSV_FEED), bytes_per_batch=bytes_per_batch)


def _delivered(spark: SparkSession, base: str, batch_handler, row_action: Callable | None = None) -> DataFrame:
    """Runs a delivery stream over the whole archive into a folder of its own and reads what it
    wrote. `row_action` is called for every row on the executors."""
    folder = run_folder(spark, "delivery")
    out = posixpath.join(folder, "rows")
    start_batches(_archive_stream(spark, base), batch_handler(out, posixpath.join(folder, "offsets"), row_action),
                  posixpath.join(folder, "checkpoint"), available_now=True).awaitTermination()
    return spark.read.parquet(out)


def offset_ranges_per_batch(spark: SparkSession, base: str) -> DataFrame:
    """Offset range consumed per five-second batch and topic partition, valid or not."""
    recs = I.records(spark, base, I.CSV_FEED, ["topic", "partition", "offset", "timestamp"])
    return D.offset_ranges(recs.withColumn("batch_start", batch_start(F.col("timestamp"))))


def transactions_to_text_per_batch(spark: SparkSession, base: str) -> DataFrame:
    """Each valid record as a text line, tagged with the batch folder it goes to."""
    txn = _batched_transactions(spark, base, raw_numbers=True)
    return txn.select("batch_start", "topic", "partition", "offset", D.transaction_line().alias("line"))


def card_table_exactly_once(spark: SparkSession, base: str) -> DataFrame:
    """The keyed card table after every batch has been upserted."""
    return D.card_table_rows(_batched_transactions(spark, base))


def card_history(spark: SparkSession, base: str) -> DataFrame:
    """Each card's stored transactions ranked newest first."""
    ranked = D.card_recency(card_table_exactly_once(spark, base))
    return ranked.select("cc_num", "trans_time", "recency_rank", "trans_id", "merchant", "amt")


def card_accounts(spark: SparkSession, base: str) -> DataFrame:
    """The accounts that the account stream keeps from the archive: one per card, with its
    current customer and its spending so far."""
    folder = run_folder(spark, "accounts")
    accounts, customers = posixpath.join(folder, "accounts"), I.current_cardholders(spark, base).persist()
    handler = account_batches(customers, folder_store(accounts), posixpath.join(folder, "table"), posixpath.join(folder, "offsets"))
    start_batches(_archive_stream(spark, base), handler, posixpath.join(folder, "checkpoint"), available_now=True).awaitTermination()
    customers.unpersist()
    return read_folder_store(spark, accounts)


def deliver_at_most_once(spark: SparkSession, base: str, row_action: Callable | None = None) -> DataFrame:
    """What the at-most-once stream delivers from the archive, offsets recorded before each batch."""
    return _delivered(spark, base, at_most_once_batch, row_action)


def deliver_at_least_once(spark: SparkSession, base: str, row_action: Callable | None = None) -> DataFrame:
    """What the at-least-once stream delivers from the archive, offsets recorded after each batch."""
    return _delivered(spark, base, at_least_once_batch, row_action)


def topic_resume_from_checkpoint(spark: SparkSession, base: str) -> DataFrame:
    """Payloads that the checkpointed topic reader writes from the archive: each record once."""
    folder = run_folder(spark, "topic-values")
    out = posixpath.join(folder, "values")
    start_topic_values(_archive_stream(spark, base), out, posixpath.join(folder, "checkpoint"),
                       available_now=True).awaitTermination()
    return spark.read.parquet(out)


def transaction_preview_per_batch(spark: SparkSession, base: str) -> DataFrame:
    """First ten records of each five-second batch by partition and offset."""
    txn = _batched_transactions(spark, base)
    return D.first_per_batch(txn, 10).select(
        "batch_start", "rank", "topic", "partition", "offset", "cc_num", "trans_time", "merchant", "amt")
