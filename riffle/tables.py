"""Access to the stored input tables: one parquet dataset per table name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def stream_path(base_dir: str, name: str) -> str:
    """Path of a table for a stream, which reads one that is a single file only through a pattern."""
    return os.path.join(base_dir, f"{{{name}.parquet}}")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base_dir, name))
