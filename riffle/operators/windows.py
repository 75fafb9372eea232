"""Time windows over event time: sliding, tumbling and watermarked.

Sliding windows are computed from slide-sized panes: rows are first summed per
(key, pane) with map-side combining. The pane sums are then dealt out by key and
hour, and each hour's windows are put together where its panes lie, so a pane is
shuffled once and not once per window. Windows are [start, start + length) with
start a multiple of the slide since the epoch. Money is summed as decimals, so
totals are exact to the cent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riffle.operators.scan import keyed_scan

MICROS = 1_000_000
PANES_PER_SPAN = 720  # an hour of five-second panes


def exact_total(amounts: Column, kind: str = "decimal(18,2)") -> Column:
    """Sum of amounts rounded to the cent; null if an amount is null or an amount
    or the sum is too large for `kind`."""
    cents = amounts.try_cast(kind)
    return F.when(F.count_if(cents.isNull()) == 0, F.try_sum(cents).try_cast(kind))


def pane_of(ts: Column, slide_seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(slide_seconds * MICROS))


def _window_bounds(pane_col: Column, k: Column, slide_seconds: int, length_seconds: int):
    start_us = (pane_col - k) * F.lit(slide_seconds * MICROS)
    return (F.timestamp_micros(start_us).alias("window_start"),
            F.timestamp_micros(start_us + F.lit(length_seconds * MICROS)).alias("window_end"))


def _in_windows(panes: DataFrame, keys: list[str], per_window: int) -> DataFrame:
    """Each pane once per window that holds it, with `_first`, the window's first pane.

    Panes are dealt out by key and span of windows; only those of a span's first few
    panes also go to the span before. What is grouped by key, `_span` and `_first`
    afterwards needs no further shuffle."""
    span = max(PANES_PER_SPAN, per_window)
    earliest = F.col("_pane") - (per_window - 1)
    spans = F.array_distinct(F.array(F.floor(earliest / span), F.floor(F.col("_pane") / span)))
    dealt = panes.withColumn("_span", F.explode(spans)).repartition(*keys, "_span")
    begin = F.col("_span") * span
    return dealt.withColumn("_first", F.explode(F.sequence(
        F.greatest(earliest, begin), F.least(F.col("_pane"), begin + (span - 1)))))


def sliding_totals(rows: DataFrame, time_col: str, keys: list[str], amount_col: str | None,
                   length_seconds: int = 30, slide_seconds: int = 5,
                   kind: str = "decimal(18,2)") -> DataFrame:
    """Per window and key with at least one row: `txn_count` and, when
    `amount_col` is given, `total_amt` (see `exact_total`)."""
    if length_seconds % slide_seconds:
        raise ValueError("window length must be a multiple of the slide")
    per_window = length_seconds // slide_seconds
    aggs = [F.count(F.lit(1)).alias("_n")]
    if amount_col:
        aggs.append(exact_total(F.col(amount_col), kind).alias("_s"))
    panes = (rows.where(F.col(time_col).isNotNull())
             .groupBy(*keys, pane_of(F.col(time_col), slide_seconds).alias("_pane")).agg(*aggs))
    out_aggs = [F.sum("_n").alias("txn_count")]
    if amount_col:
        out_aggs.append(exact_total(F.col("_s"), kind).alias("total_amt"))
    totals = _in_windows(panes, keys, per_window).groupBy(*keys, "_span", "_first").agg(*out_aggs)
    start, end = _window_bounds(F.col("_first"), F.lit(0), slide_seconds, length_seconds)
    return totals.select(start, end, *keys, "txn_count", *(["total_amt"] if amount_col else []))


def incremental_totals(rows: DataFrame, time_col: str, keys: list[str], amount_col: str,
                       length_seconds: int = 30, slide_seconds: int = 5, kind: str = "decimal(18,2)",
                       keep_idle: bool = False) -> DataFrame:
    """The windows of `sliding_totals`, kept by adding what enters and subtracting what leaves.

    A pane changes a key's total twice: where it enters the windows and where it has left
    them. Running sums of these changes are the totals, whatever the window's length, and hold
    until the next change. With `keep_idle`, a key keeps exact zeros from its first window
    to the last window of all keys.
    """
    per_window = length_seconds // slide_seconds
    cents = F.col(amount_col).try_cast(kind)
    panes = (rows.where(F.col(time_col).isNotNull()).groupBy(*keys, pane_of(F.col(time_col), slide_seconds).alias("_pane"))
             .agg(F.count(F.lit(1)).alias("_n"), F.count_if(cents.isNull()).alias("_bad"),
                  F.coalesce(F.sum(cents.cast("decimal(38,2)")), F.lit(0).cast("decimal(38,2)")).alias("_s")))

    def change(first: Column, sign: int) -> Column:
        return F.struct(first.alias("_first"), *[(F.col(c) * sign).cast(panes.schema[c].dataType).alias(c) for c in ("_n", "_bad", "_s")])
    changes = (panes.select(*keys, F.inline(F.array(change(F.col("_pane") - (per_window - 1), 1), change(F.col("_pane") + 1, -1))))
               .groupBy(*keys, "_first").agg(*[F.sum(c).cast(panes.schema[c].dataType).alias(c) for c in ("_n", "_bad", "_s")]))
    # All changes of a key add up to 0, so those still to come are the total with its sign turned.
    # Going back in time, the change seen before is the one that ends this total.
    named = changes.withColumn("_key", F.struct(*[F.col(k) for k in keys]))
    scanned = keyed_scan(named, ["_key"], [F.col("_first").desc()], -F.floor(F.col("_first") / PANES_PER_SPAN),
                         carry=["_first"], counts=["_n", "_bad", "_s"])
    until = F.col("prev__first")
    if keep_idle:
        last = panes.agg((F.max("_pane") + 1).alias("_end"))
        scanned = scanned.join(F.broadcast(last))
        until = F.coalesce(until, F.col("_end"))
    held = scanned.where(until > F.col("_first")).where(F.lit(keep_idle) | (F.col("_n_before") < 0)).select(
        *keys, F.explode(F.sequence(F.col("_first"), until - 1)).alias("_at"), (-F.col("_n_before")).alias("txn_count"),
        F.when(F.col("_bad_before") == 0, (-F.col("_s_before")).try_cast(kind)).alias("total_amt"))
    start, end = _window_bounds(F.col("_at"), F.lit(0), slide_seconds, length_seconds)
    return held.select(start, end, *keys, "txn_count", "total_amt")


def window_rows(rows: DataFrame, time_col: str, length_seconds: int = 30, slide_seconds: int = 5) -> DataFrame:
    """Every row once per window containing it, with `window_start, window_end`."""
    per_window = length_seconds // slide_seconds
    with_k = rows.where(F.col(time_col).isNotNull()).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(per_window - 1))).alias("_k"))
    start, end = _window_bounds(pane_of(F.col(time_col), slide_seconds), F.col("_k"),
                                slide_seconds, length_seconds)
    return with_k.select(start, end, *rows.columns)


def tumbling_totals(rows: DataFrame, time_col: str, amount_col: str, seconds: int = 5,
                    keys: list[str] = ()) -> DataFrame:
    """Non-overlapping epoch-aligned intervals: row count and exact sum per interval."""
    pane = pane_of(F.col(time_col), seconds)
    agg = (rows.where(F.col(time_col).isNotNull())
           .groupBy(*keys, pane.alias("_p"))
           .agg(F.count(F.lit(1)).alias("txn_count"),
                exact_total(F.col(amount_col)).alias("total_amt")))
    start, end = _window_bounds(F.col("_p"), F.lit(0), seconds, seconds)
    return agg.select(start, end, *keys, "txn_count", "total_amt")


def watermarked_sliding_totals(rows: DataFrame, time_col: str, batch_col: str, keys: list[str],
                               amount_col: str, delay_seconds: int = 600,
                               length_seconds: int = 30, slide_seconds: int = 5) -> DataFrame:
    """Sliding totals as a stream with an event-time watermark computes them.

    Batches are given by `batch_col`. The watermark in force for a batch is the
    greatest event time of all earlier batches minus `delay_seconds`; a row
    counts in one of its windows only if that window ends after the watermark.
    The per-batch maxima form a table with one row per batch interval, which is
    scanned in order to get the running maximum."""
    marks = running_max_before(rows.groupBy(batch_col).agg(F.max(time_col).alias("_bmax")),
                               batch_col, "_bmax")
    marks = marks.select(batch_col, (F.unix_micros("_prev_max") - F.lit(delay_seconds * MICROS)).alias("_wm"))
    per_window = length_seconds // slide_seconds
    panes = (rows.where(F.col(time_col).isNotNull()).join(marks, batch_col, "left")
             .groupBy(*keys, pane_of(F.col(time_col), slide_seconds).alias("_pane"), "_wm")
             .agg(F.count(F.lit(1)).alias("_n"), exact_total(F.col(amount_col)).alias("_s")))
    end_us = F.col("_first") * F.lit(slide_seconds * MICROS) + F.lit(length_seconds * MICROS)
    totals = (_in_windows(panes, keys, per_window).where(F.col("_wm").isNull() | (end_us > F.col("_wm")))
              .groupBy(*keys, "_span", "_first")
              .agg(F.sum("_n").alias("txn_count"), exact_total(F.col("_s")).alias("total_amt")))
    start, end = _window_bounds(F.col("_first"), F.lit(0), slide_seconds, length_seconds)
    return totals.select(start, end, *keys, "txn_count", "total_amt")


def running_max_before(per_batch: DataFrame, batch_col: str, value_col: str,
                       day_seconds: int = 86400, batches_per_group: int = 4096) -> DataFrame:
    """Adds `_prev_max`, the greatest `value_col` over all earlier batches.

    Two levels keep every step small: batches are scanned within their day (or,
    for numbered batches, their group of `batches_per_group`) in parallel, and
    only one summary row per day is scanned in order."""
    if isinstance(per_batch.schema[batch_col].dataType, T.TimestampType):
        day = F.floor(F.unix_micros(F.col(batch_col)) / F.lit(day_seconds * MICROS))
    else:
        day = F.floor(F.col(batch_col) / F.lit(batches_per_group))
    tagged = per_batch.withColumn("_day", day)
    in_day = Window.partitionBy("_day").orderBy(batch_col).rowsBetween(Window.unboundedPreceding, -1)
    tagged = tagged.withColumn("_in_day", F.max(value_col).over(in_day))
    days = tagged.groupBy("_day").agg(F.max(value_col).alias("_day_max"))
    before = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_before_day", F.max("_day_max").over(before)).drop("_day_max")
    out = tagged.join(days, "_day", "inner")
    prev = F.greatest(F.col("_in_day"), F.col("_before_day"))
    return out.withColumn("_prev_max", prev).drop("_day", "_in_day", "_before_day")


def hourly_distinct_approx(rows: DataFrame, time_col: str, key: str, distinct_col: str,
                           relative_sd: float = 0.01) -> DataFrame:
    """Per hour and key: exact row count and a HyperLogLog++ estimate of distinct
    values, whose per-group sketch has a fixed size however many rows arrive."""
    hour = F.timestamp_micros(F.floor(F.unix_micros(F.col(time_col)) / F.lit(3600 * MICROS))
                              * F.lit(3600 * MICROS))
    return (rows.where(F.col(time_col).isNotNull())
            .groupBy(hour.alias("window_start"), key)
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 F.approx_count_distinct(distinct_col, relative_sd).alias("approx_cards")))
