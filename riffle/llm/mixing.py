"""Mixes sources to target weights by systematic sampling.

Every document of a source is expected the same number of times: the source's
target over its size. The expected copies are summed along the source's
documents, one random offset is added, and a document is emitted once for each
whole number that its part of the sum crosses.

Documents are ordered by size, so that neighbours on the sum are alike and a
source's words come out close to its target. The running sum is taken in two
steps, within slices of a source and then over the slices' counts, so that a
source with a third of all rows is spread over many tasks. Texts are not shuffled
for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riffle.llm.common import with_columns, words

SLICES = 64


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, cap: float) -> DataFrame:
    """Target words for each row of `sizes` (source, source_size).

    Sources in code point order, null last, take the weights in turn. They split
    `share` times all words by weight, each up to `cap` times its own size; what
    a full source cannot take goes to the others by weight. That is a common
    level per unit of weight, found by filling the sources that fill up first.
    """
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights))
    room = sizes.withColumn("_weight", weight).withColumn("_cap", F.col("source_size") * F.lit(float(cap)))
    fill = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("_cap").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("_weight").over(fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    levels = room.withColumn("_level", (total - full) / open_weight)
    fits = F.when(F.col("_level") * F.col("_weight") <= F.col("_cap"), F.col("_level"))
    level = F.coalesce(F.max(fits).over(everything), F.lit(float("inf")))
    return levels.select("source", "source_size", F.least("_cap", F.col("_weight") * level).alias("target"))


def _unit(*columns: Column) -> Column:
    """A repeatable number in [0, 1) from the columns."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 52)) / F.lit(float(1 << 52))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, cap: float = 2.0,
                seed: int = 17, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) for every row of docs.

    `size` is the text's number of words (0 for null). `copies` is how often the
    mix takes the document, never more than `cap` rounded up. The same rows and
    seed give the same copies. Null sources form one source; rows that repeat an
    id count on their own.
    """
    sized = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                        F.size(words(F.col(text_col))).cast("long").alias("size"))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, cap)
    # Slices follow one another from the largest documents to the smallest.
    sliced = (sized.withColumn("_band", -F.floor(F.log2(F.col("size") + 1) * 8))
              .withColumn("_slice", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(SLICES))))
    slice_keys = ["source", "_band", "_slice"]
    before = (sliced.groupBy(*slice_keys).agg(F.count(F.lit(1)).alias("_rows"))
              .withColumn("_before", F.coalesce(F.sum("_rows").over(
                  Window.partitionBy("source").orderBy("_band", "_slice")
                  .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    starts = (before.alias("b").join(targets.alias("t"), F.expr("b.source <=> t.source"))
              .select("b.source", "b._band", "b._slice", "b._before", "t.source_size", "t.target"))
    ranked = sliced.withColumn("_rank", F.row_number().over(
        Window.partitionBy(*slice_keys).orderBy(F.desc("size"), "doc_id")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    crossed = F.floor(F.col("_offset") + F.col("_place") * F.col("_rate"))
    return (ranked.alias("r")
            .join(starts.alias("s"), F.expr("r.source <=> s.source AND r._band = s._band AND r._slice = s._slice"))
            .select("r.doc_id", "r.source", "r.size", "s.source_size", "s.target", rate.alias("_rate"),
                    (F.col("r._rank") + F.col("s._before")).alias("_place"),
                    _unit(F.lit(seed), F.col("r.source")).alias("_offset"))
            .withColumn("copies", crossed - F.floor(F.col("_offset") + (F.col("_place") - 1) * F.col("_rate")))
            .select("doc_id", "source", "size", "source_size", "target", F.col("copies").cast("long").alias("copies")))


def take_copies(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The mixed corpus: each document of docs once per copy, numbered in `copy` from 0.
    A repeated id counts as one document with the copies of its first row."""
    copies = mix.groupBy("doc_id").agg(F.max("copies").alias("_copies")).withColumnRenamed("doc_id", "_id")
    taken = docs.join(copies.where("_copies > 0"), F.col(id_col).eqNullSafe(F.col("_id")))
    repeated = taken.withColumn("_copy", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)))
    return with_columns(repeated, {"copy": F.col("_copy")}, docs.columns)
