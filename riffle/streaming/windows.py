"""Sliding merchant windows on a stream, with a raw copy of the parsed stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riffle.operators.windows import exact_total


def watermarked_totals_stream(transactions: DataFrame, delay: str = "10 minutes",
                              length: str = "30 seconds", slide: str = "5 seconds") -> DataFrame:
    """Per window and merchant: count and exact total, emitted once the
    watermark passes the window's end; window state is evicted behind the
    watermark and rows older than it are dropped.

    Spark drops late rows against the watermark in force before the current
    batch's update, so in the one batch right after the watermark advances a
    late row can still open a window that is emitted at once. The stored form,
    `riffle.operators.windows.watermarked_sliding_totals`, applies the current
    watermark to every batch."""
    return (transactions.withWatermark("trans_time", delay)
            .groupBy(F.window("trans_time", length, slide).alias("w"), "merchant")
            .agg(F.count(F.lit(1)).alias("txn_count"), exact_total(F.col("amt")).alias("total_amt"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "merchant", "txn_count", "total_amt"))


def pane_totals_stream(transactions: DataFrame, time_col: str = "trans_time", delay: str = "10 minutes",
                       length: str = "30 seconds", slide: str = "5 seconds", kind: str = "decimal(18,2)") -> DataFrame:
    """Per window and merchant: count and exact total, each window once the watermark has passed it.

    Transactions are first added up by pane, the length of a slide, and the panes then by
    window. State holds a row for each pane, not the transactions of every window that
    they fall in. A transaction whose pane has closed is dropped."""
    panes = (transactions.withWatermark(time_col, delay).groupBy(F.window(time_col, slide).alias("pane"), "merchant")
             .agg(F.count(F.lit(1)).alias("n"), exact_total(F.col("amt"), kind).alias("amount")))
    return (panes.groupBy(F.window(F.window_time("pane"), length, slide).alias("w"), "merchant")
            .agg(F.sum("n").alias("txn_count"), exact_total(F.col("amount"), kind).alias("total_amt"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "merchant", "txn_count", "total_amt"))


def start_windows_with_raw(transactions: DataFrame, totals_dir: str, raw_dir: str, checkpoint_dir: str,
                           time_col: str = "trans_time", delay: str = "10 minutes",
                           available_now: bool = False) -> list[StreamingQuery]:
    """Two queries on one source: window totals and the parsed rows unchanged,
    each with its own checkpoint."""
    def start(rows: DataFrame, path: str, name: str) -> StreamingQuery:
        writer = rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", f"{checkpoint_dir}/{name}")
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")).start()
    return [start(pane_totals_stream(transactions, time_col, delay), totals_dir, "totals"), start(transactions, raw_dir, "raw")]
