"""Delivery guarantees for the transaction topic, built on `foreachBatch`.

Each micro-batch's offset ranges go to an offsets table (one folder of parquet
per job, tagged with the batch id). The order of recording and writing sets the
guarantee:

* at most once: record the ranges, then write; a batch found already recorded
  on restart is skipped, so a crash between the two loses that batch;
* at least once: write, then record; a crash between the two replays the
  batch, so its rows are written twice;
* exactly once: upsert the batch into the keyed card table (an idempotent
  overwrite of the batch's own folder), then record; replays change nothing.

Batch ids restart with a new checkpoint, so an offsets table belongs to exactly
one checkpoint. A `hook(batch_id, step)` callable may be passed to observe or
interrupt the steps; tests use it to inject failures.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riffle.operators.delivery import card_table_rows, latest_per_key, offset_ranges, transaction_line
from riffle.operators.transactions import parse_transactions
from riffle.sources.topic import batch_start, value_text
from riffle.streaming.offsets import records_once

DELIVERED = ["topic", "partition", "offset", "cc_num", "trans_id", "trans_time", "amt"]
CARD_TABLE_COLUMNS = ["trans_id", "category", "merchant", "amt", "merch_lat", "merch_long",
                      "source_partition", "source_offset"]

Hook = Callable[[int, str], None]


def _noop(batch_id: int, step: str) -> None:
    return None


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def holds_only_batch(spark: SparkSession, table_dir: str, batch_id: int) -> bool:
    """Whether a folder with one folder per batch holds no other batch, as on a first load."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_dir)
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    return all(entry.getPath().getName() == f"batch_id={batch_id}" for entry in found)


def recorded_batches(spark: SparkSession, offsets_dir: str) -> DataFrame | None:
    if not _path_exists(spark, offsets_dir):
        return None
    return spark.read.parquet(offsets_dir)


def is_recorded(spark: SparkSession, offsets_dir: str, batch_id: int) -> bool:
    return _path_exists(spark, os.path.join(offsets_dir, f"batch_id={batch_id}", "_SUCCESS"))


def record_ranges(batch: DataFrame, batch_id: int, offsets_dir: str) -> None:
    """Write the batch's offset ranges, by five-second interval of arrival, to its own folder
    of the offsets table, so that a replayed batch is listed once."""
    ranges = offset_ranges(batch.withColumn("batch_start", batch_start(F.col("timestamp"))))
    ranges.write.mode("overwrite").parquet(os.path.join(offsets_dir, f"batch_id={batch_id}"))


def _deliver_rows(batch: DataFrame, out_dir: str, row_action: Callable | None) -> None:
    rows = parse_transactions(batch).select(*DELIVERED)
    rows.write.mode("append").parquet(out_dir)
    if row_action is not None:
        rows.foreach(row_action)


def at_most_once_batch(out_dir: str, offsets_dir: str, row_action: Callable | None = None,
                       hook: Hook = _noop):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if is_recorded(spark, offsets_dir, batch_id):
            return
        batch = batch.persist()
        try:
            record_ranges(batch, batch_id, offsets_dir)
            hook(batch_id, "recorded")
            _deliver_rows(batch, out_dir, row_action)
            hook(batch_id, "written")
        finally:
            batch.unpersist()
    return run


def at_least_once_batch(out_dir: str, offsets_dir: str, row_action: Callable | None = None,
                        hook: Hook = _noop):
    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            _deliver_rows(batch, out_dir, row_action)
            hook(batch_id, "written")
            record_ranges(batch, batch_id, offsets_dir)
            hook(batch_id, "recorded")
        finally:
            batch.unpersist()
    return run


def exactly_once_batch(table_dir: str, offsets_dir: str, hook: Hook = _noop):
    """Upserts the batch's winners per (card, time) into its own folder of the
    keyed table; rewriting a replayed batch yields the same folder."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            parsed = parse_transactions(batch, keep=["timestamp"]).withColumn(
                "batch_start", batch_start(F.col("timestamp")))
            winners = card_table_rows(parsed, keep=["batch_start"]).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            winners.write.mode("overwrite").parquet(os.path.join(table_dir, f"batch_id={batch_id}"))
            hook(batch_id, "written")
            record_ranges(batch, batch_id, offsets_dir)
            hook(batch_id, "recorded")
        finally:
            batch.unpersist()
    return run


def read_card_table(spark: SparkSession, table_dir: str, columns: list[str] = CARD_TABLE_COLUMNS,
                    cards: DataFrame | None = None) -> DataFrame:
    """Current keyed card table: per (card, time), the row from the latest
    arrival interval, then the highest partition and offset. Of the columns beside the
    key, only `columns` are read, and only the rows of `cards` (cc_num), if given."""
    rows = spark.read.parquet(table_dir)
    if cards is not None:
        rows = rows.join(cards, "cc_num", "left_semi")
    order = F.struct("batch_start", "source_partition", "source_offset")
    return latest_per_key(rows, ["cc_num", "trans_time"], order, columns)


def text_per_batch(out_dir: str):
    """Writes each non-empty batch of parsed transactions as text lines into
    `out_dir/batch_id=N`, replacing that folder when a batch is rewritten."""
    def run(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_transactions(batch, raw_numbers=True)
        if parsed.isEmpty():
            return
        lines = parsed.select(transaction_line().alias("value"))
        lines.write.mode("overwrite").text(os.path.join(out_dir, f"batch_id={batch_id}"))
    return run


def _whole_batches(handler):
    """A stream's state is only saved if all of a batch is read, but a handler may skip
    the batch or look at its first rows alone. So the batch is read before."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            batch.count()
            handler(batch, batch_id)
        finally:
            batch.unpersist()
    return run


def start_batches(stream: DataFrame, handler, checkpoint_dir: str, trigger_seconds: int | None = 5,
                  available_now: bool = False, name: str | None = None,
                  once: bool = True) -> StreamingQuery:
    """Start a foreachBatch query with its own checkpoint. Copies of a (topic, partition,
    offset) record are passed on once, however far apart they arrive; with once=False,
    all are."""
    if once:
        stream, handler = records_once(stream), _whole_batches(handler)
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def start_topic_values(stream: DataFrame, out_dir: str, checkpoint_dir: str,
                       available_now: bool = False) -> StreamingQuery:
    """Each record's payload as text, written by the file sink, whose commit log
    in the checkpoint makes a replayed batch invisible: every record once, whatever its copies."""
    out = records_once(stream).select("topic", "partition", "offset", "timestamp", value_text().alias("value_text"))
    writer = (out.writeStream.format("parquet").option("path", out_dir)
              .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()
