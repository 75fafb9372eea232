"""Word counts on a stream of text lines."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riffle.operators.delivery import latest_per_key
from riffle.operators.words import word_count_per_batch, words


def start_per_batch_counts(lines: DataFrame, out_dir: str, checkpoint_dir: str, batch_seconds: int = 5,
                           available_now: bool = False) -> StreamingQuery:
    """Checkpointed counts of each word in each arrival interval. Every batch writes what it
    counted to a folder of its own, which a replay after a stop replaces, so that no line is
    lost or counted twice, however late it is. An interval may lie in several batches."""
    def write(batch: DataFrame, batch_id: int) -> None:
        word_count_per_batch(batch, batch_seconds).write.mode("overwrite").parquet(os.path.join(out_dir, f"batch_id={batch_id}"))
    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{batch_seconds} seconds")
    return writer.start()


def read_per_batch_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Count of each word in each interval, over all batches written so far."""
    return spark.read.parquet(out_dir).groupBy("batch_start", "word").agg(F.sum("count").alias("count"))


def start_running_counts(lines: DataFrame, out_dir: str, checkpoint_dir: str,
                         available_now: bool = False) -> StreamingQuery:
    """Running counts kept in state; each batch writes the words it changed into
    its own folder (rewritten whole on replay), so the table stays exact."""
    counts = words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").parquet(os.path.join(out_dir, f"batch_id={batch_id}")))

    writer = (counts.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_running_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Final count per word: its value in the latest batch that changed it."""
    return latest_per_key(spark.read.parquet(out_dir), ["word"], F.col("batch_id"), ["count"])
