"""Word tokens and counts over text lines.

Tokens are split at U+0020 only, keeping case, punctuation and empty tokens
(see `riffle.functions.text.space_tokens`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffle.functions.text import space_tokens
from riffle.sources.topic import batch_start

COUNTERS = 1 << 16


def tokenize(lines: DataFrame) -> DataFrame:
    """One row per token: `seq, position, word`."""
    return lines.select("seq", F.posexplode(space_tokens(F.col("line"))).alias("position", "word"))


def words(lines: DataFrame, extra: list[str] = ()) -> DataFrame:
    return lines.select(*extra, F.explode(space_tokens(F.col("line"))).alias("word"))


def word_count_per_batch(lines: DataFrame, batch_seconds: int = 5) -> DataFrame:
    """Occurrences of each word within each arrival interval; nothing carries over."""
    tokens = words(lines.withColumn("batch_start", batch_start(F.col("arrived_at"), batch_seconds)),
                   ["batch_start"])
    return tokens.groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("count"))


def word_count_total(lines: DataFrame) -> DataFrame:
    """Occurrences of each word over all lines."""
    return words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def frequent_words(lines: DataFrame, support: float = 0.001) -> DataFrame:
    """Words making up at least `support` of all tokens, with approximate counts.

    Each task keeps a sketch of COUNTERS counters whatever the number of distinct
    words, and the sketches are merged. A count is never too low, and too high by
    less than a ten-thousandth of all tokens, so no frequent word is missed."""
    # At most 1 / (support - error) words can reach the threshold.
    most = int(1 / (support - 0.0001)) + 1
    top = F.call_function("approx_top_k", F.col("word"), F.lit(most), F.lit(COUNTERS))
    sketch = words(lines).agg(top.alias("top"), F.count(F.lit(1)).alias("total"))
    return (sketch.select("total", F.explode("top").alias("t")).where(F.col("t.count") >= F.lit(support) * F.col("total"))
            .select(F.col("t.item").alias("word"), F.col("t.count").alias("approx_count")))
