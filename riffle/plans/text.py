"""Word-count jobs over socket text lines."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from riffle.operators import words as Wd
from riffle.plans import inputs as I
from riffle.session import run_folder
from riffle.sources.lines import read_arrival_lines_stream
from riffle.streaming.text import read_per_batch_counts, start_per_batch_counts
from riffle.tables import stream_path

# The same results stated in SQL over the stored `text_lines` table (DuckDB dialect).
_TOKENS = """CASE WHEN line = '' THEN ['']
                   WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                   ELSE string_split(rtrim(line, ' '), ' ') END"""

TOKENS_SQL = f"""
SELECT seq, CAST(pos - 1 AS INTEGER) AS position, tokens[pos] AS word
FROM (SELECT seq, {_TOKENS} AS tokens FROM text_lines) t,
     LATERAL (SELECT unnest(generate_series(1, len(t.tokens))) AS pos)
"""

WORD_COUNT_TOTAL_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest({_TOKENS}) AS word FROM text_lines)
GROUP BY word
"""

WORD_COUNT_PER_BATCH_SQL = f"""
SELECT make_timestamp(CAST(floor(epoch_us(arrived_at) / 5000000) * 5000000 AS BIGINT)) AS batch_start,
       word, count(*) AS count
FROM (SELECT arrived_at, unnest({_TOKENS}) AS word FROM text_lines)
GROUP BY ALL
"""


def tokenize_words(spark: SparkSession, base: str) -> DataFrame:
    return Wd.tokenize(I.text_lines(spark, base))


def word_count_per_batch(spark: SparkSession, base: str) -> DataFrame:
    return Wd.word_count_per_batch(I.text_lines(spark, base), 5)


def word_count_recoverable(spark: SparkSession, base: str) -> DataFrame:
    """Per-batch counts as the checkpointed stream writes them from the stored lines."""
    folder = run_folder(spark, "word-counts")
    out = posixpath.join(folder, "counts")
    lines = read_arrival_lines_stream(spark, stream_path(base, "text_lines"), bytes_per_batch=I.BATCH_BYTES)
    start_per_batch_counts(lines, out, posixpath.join(folder, "checkpoint"), available_now=True).awaitTermination()
    return read_per_batch_counts(spark, out)


def word_count_running(spark: SparkSession, base: str) -> DataFrame:
    return Wd.word_count_total(I.text_lines(spark, base))


def frequent_words_approx(spark: SparkSession, base: str) -> DataFrame:
    return Wd.frequent_words(I.text_lines(spark, base), 0.001)
