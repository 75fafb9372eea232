"""Ordered scans per key that stay parallel when one key is very hot.

A plain `Window.partitionBy(key).orderBy(...)` sends all rows of a key to one
task; when one user or card holds a large share of the rows that task becomes
the job. `keyed_scan` splits every key into ordered buckets (a caller-given
column that never decreases along the order, e.g. a range of arrival sequence
numbers), scans each (key, bucket) slice in parallel, summarises each slice in a
small table, scans that table per key, and joins the slice summaries back. All
shuffles are keyed by (key, bucket), so a hot key spreads over many tasks, and
the per-key step only sees one summary row per bucket.

For every `carry` column the output gains `prev_<col>`: the value on the
previous row of the same key. For every numeric `counts` column it gains
`<col>_before` (sum over earlier rows of the key) and `<col>_total` (sum over
all rows of the key).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keyed_scan(df: DataFrame, keys: list[str], order: list[Column], bucket: Column | None,
               carry: list[str] = (), counts: list[str] = (), keep_bucket: bool = False) -> DataFrame:
    """`bucket=None` reuses a `_bucket` column kept by an earlier scan
    (`keep_bucket=True`), so the second scan runs on the first one's
    partitioning without another shuffle of the rows."""
    carry, counts = list(carry), list(counts)
    rows = df if bucket is None else df.withColumn("_bucket", bucket)
    slice_keys = [*keys, "_bucket"]
    w_slice = Window.partitionBy(*slice_keys).orderBy(*order)
    cum_excl = w_slice.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_rn", F.row_number().over(w_slice))
    for c in carry:
        rows = rows.withColumn(f"_lag_{c}", F.lag(c).over(w_slice))
    for c in counts:
        rows = rows.withColumn(f"_cum_{c}", F.coalesce(F.sum(c).over(cum_excl), F.lit(0)))

    # One summary row per (key, bucket): its last row's carried values and its count sums.
    aggs = [F.max_by(F.struct(*[F.col(c).alias(c) for c in carry]), F.col("_rn")).alias("_tail")] if carry else []
    aggs += [F.sum(c).alias(f"_sum_{c}") for c in counts]
    aggs.append(F.count(F.lit(1)).alias("_n"))
    summary = rows.groupBy(*slice_keys).agg(*aggs)
    w_key = Window.partitionBy(*keys).orderBy("_bucket")
    before = w_key.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    if carry:
        summary = summary.withColumn("_prev_tail", F.lag("_tail").over(w_key))
    for c in counts:
        summary = (summary
                   .withColumn(f"_off_{c}", F.coalesce(F.sum(f"_sum_{c}").over(before), F.lit(0)))
                   .withColumn(f"{c}_total", F.sum(f"_sum_{c}").over(whole)))
    keep = [*slice_keys] + (["_prev_tail"] if carry else []) + \
        [x for c in counts for x in (f"_off_{c}", f"{c}_total")]
    summary = summary.select(*keep)

    out = rows.join(summary, on=slice_keys, how="inner")
    for c in carry:
        out = out.withColumn(f"prev_{c}", F.when(F.col("_rn") == 1, F.col("_prev_tail").getField(c))
                             .otherwise(F.col(f"_lag_{c}")))
    for c in counts:
        out = out.withColumn(f"{c}_before", F.col(f"_off_{c}") + F.col(f"_cum_{c}"))
    drop = ([] if keep_bucket else ["_bucket"]) + ["_rn", "_prev_tail"] + [f"_lag_{c}" for c in carry] + \
        [x for c in counts for x in (f"_cum_{c}", f"_off_{c}")]
    return out.drop(*[d for d in drop if d in out.columns])


def number_runs(df: DataFrame, keys: list[str], order: list[Column], bucket: Column, columns: list[str],
                begins: Callable[[Column, Column], Column], name: str) -> DataFrame:
    """Adds `name`, the number of the run that a row is in, from 1 within its key. A run
    begins at a key's first row and wherever `begins(previous, row)` holds for the
    structs of `columns` of two neighbouring rows.

    Runs are counted inside each (key, bucket) slice in parallel. Only the slices'
    first and last rows are then looked at per key."""
    slices = [*keys, "_bucket"]
    in_slice = Window.partitionBy(*slices).orderBy(*order)
    rows = (df.withColumn("_bucket", bucket).withColumn("_row", F.struct(*columns))
            .withColumn("_at", F.row_number().over(in_slice)).withColumn("_previous", F.lag("_row").over(in_slice)))
    rows = rows.withColumn("_begun", F.sum(F.when(
        F.col("_previous").isNotNull() & begins(F.col("_previous"), F.col("_row")), 1).otherwise(0)).over(
            in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    ends = rows.groupBy(*slices).agg(F.min_by("_row", "_at").alias("_head"), F.max_by("_row", "_at").alias("_tail"),
                                     F.max("_begun").alias("_inner"))
    in_key = Window.partitionBy(*keys).orderBy("_bucket")
    ends = ends.withColumn("_last", F.lag("_tail").over(in_key))
    ends = ends.withColumn("_opens", F.when(F.col("_last").isNull() | begins(F.col("_last"), F.col("_head")), 1).otherwise(0))
    before = F.sum(F.col("_opens") + F.col("_inner")).over(in_key.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ends = ends.select(*slices, (before - F.col("_inner")).alias("_base"))
    return (rows.join(ends, slices).withColumn(name, (F.col("_base") + F.col("_begun")).cast("bigint"))
            .drop("_bucket", "_row", "_at", "_previous", "_begun", "_base"))


def sequence_bucket(seq: Column, rows_per_bucket: int = 1_000_000) -> Column:
    """Bucket of a global arrival sequence number: a hot key never has more than
    `rows_per_bucket` rows in one slice."""
    return F.floor(seq / F.lit(rows_per_bucket))


def time_bucket(ts: Column, seconds: int = 600) -> Column:
    """Bucket of an instant: epoch-aligned ranges of `seconds`."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000))
