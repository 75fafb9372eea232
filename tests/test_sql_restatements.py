"""Jobs whose result has a plain SQL statement are compared with DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from riffle.plans import delivery, text

UTC = dt.timezone.utc


def _duck(base: str, sql: str, tables: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t + '.parquet')}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        return (v if v.tzinfo else v.replace(tzinfo=UTC)).astimezone(UTC).replace(tzinfo=None) \
            if v.tzinfo else v
    return v


CASES = [
    ("tokenize_words", text.tokenize_words, text.TOKENS_SQL, ["text_lines"]),
    ("word_count_running", text.word_count_running, text.WORD_COUNT_TOTAL_SQL, ["text_lines"]),
    ("word_count_per_batch", text.word_count_per_batch, text.WORD_COUNT_PER_BATCH_SQL, ["text_lines"]),
    ("word_count_recoverable", text.word_count_recoverable, text.WORD_COUNT_PER_BATCH_SQL, ["text_lines"]),
    ("offset_ranges_per_batch", delivery.offset_ranges_per_batch, delivery.OFFSET_RANGES_SQL, ["txn_feed"]),
]


@pytest.mark.parametrize("name,job,sql,tables", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_job_equals_sql(spark, data_root, scale, name, job, sql, tables):
    base = os.path.join(data_root, scale)
    spark_rows = sorted(tuple(_spark_value(v) for v in r) for r in job(spark, base).collect())
    duck_rows = sorted(tuple(_norm(v) for v in r) for r in _duck(base, sql, tables))
    assert spark_rows == duck_rows


def _spark_value(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(UTC).replace(tzinfo=None)
    return v
