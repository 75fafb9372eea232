"""Windowed transaction reports on transaction time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle.operators import windows as W
from riffle.plans import inputs as I
from riffle.sources.topic import batch_start


def merchant_amount_sliding(spark: SparkSession, base: str) -> DataFrame:
    """Exact spend per merchant over 30 s windows sliding by 5 s."""
    return W.sliding_totals(I.transactions(spark, base, columns=["trans_time", "merchant", "amt"]), "trans_time", ["merchant"], "amt").select(
        "window_start", "window_end", "merchant", "total_amt")


def merchant_amount_incremental(spark: SparkSession, base: str) -> DataFrame:
    """Sliding merchant totals with counts, from what enters and leaves the window."""
    return W.incremental_totals(I.transactions(spark, base, columns=["trans_time", "merchant", "amt"]), "trans_time", ["merchant"], "amt")


def merchant_count_sliding(spark: SparkSession, base: str) -> DataFrame:
    """Transactions per merchant over 30 s windows sliding by 5 s."""
    return W.sliding_totals(I.transactions(spark, base, columns=["trans_time", "merchant"]), "trans_time", ["merchant"], None).select(
        "window_start", "window_end", "merchant", "txn_count")


def sliding_window_rows(spark: SparkSession, base: str) -> DataFrame:
    """Every transaction once per 30 s window (slide 5 s) holding its time."""
    txn = I.transactions(spark, base, columns=["topic", "partition", "offset", "cc_num", "trans_time", "merchant", "amt"])
    return W.window_rows(txn, "trans_time")


def tumbling_window_totals(spark: SparkSession, base: str) -> DataFrame:
    """Count and exact total per non-overlapping 5 s interval of transaction time."""
    return W.tumbling_totals(I.transactions(spark, base, columns=["trans_time", "amt"]), "trans_time", "amt", 5)


def merchant_amount_watermarked(spark: SparkSession, base: str, delay_seconds: int = 600) -> DataFrame:
    """Sliding merchant totals counting only rows that reach a window before the
    ten-minute watermark passes its end, batches being 5 s of arrival time."""
    txn = I.transactions(spark, base, keep=["timestamp"], columns=["trans_time", "merchant", "amt", "timestamp"]).withColumn(
        "_batch", batch_start(F.col("timestamp")))
    return W.watermarked_sliding_totals(txn, "trans_time", "_batch", ["merchant"], "amt", delay_seconds)


def merchant_distinct_cards_approx(spark: SparkSession, base: str) -> DataFrame:
    """Per hour and merchant: exact count and approximate distinct cards."""
    return W.hourly_distinct_approx(I.transactions(spark, base, columns=["trans_time", "merchant", "cc_num"]), "trans_time", "merchant", "cc_num")


def merchant_amount_quantiles_approx(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of amount per merchant.

    `percentile_approx` keeps a fixed-size quantile summary per merchant and
    merges summaries across tasks; each answer is one of the merchant's amounts
    with rank error at most n / accuracy."""
    q = F.percentile_approx("amt", [0.5, 0.95], accuracy)
    return (I.transactions(spark, base, columns=["merchant", "amt"]).groupBy("merchant")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("merchant", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


def merchant_spend_by_arrival(spark: SparkSession, base: str) -> DataFrame:
    """What each merchant took in the last 30 s of arrivals, every 5 s. Records are placed
    by the time they reached the topic, so none is late."""
    txn = I.transactions(spark, base, keep=["timestamp"], columns=["timestamp", "merchant", "amt"])
    return W.sliding_totals(txn, "timestamp", ["merchant"], "amt", kind="decimal(38,2)").select(
        "window_start", "window_end", "merchant", "txn_count", "total_amt")
