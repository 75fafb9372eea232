"""Typed inputs shared by the named jobs, read from a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle.operators.cardholders import latest_cardholders, parse_cardholders, read_cardholders_csv
from riffle.operators.page_views import parse_user_events
from riffle.operators.transactions import parse_transactions
from riffle.sources.lines import read_arrival_lines, read_file_lines
from riffle.sources.topic import distinct_records, read_topic_archive
from riffle.tables import table_path

CSV_FEED = "txn_feed"
LABELED_FEED = "txn_labeled_feed"
JSON_FEED = "txn_json_feed"
AVRO_FEED = "txn_avro_feed"
SCHEMA_REGISTRY = "avro_schemas"
# How much of a stored table a replayed stream takes at a time.
BATCH_BYTES = 8 << 30


def raw_feed(spark: SparkSession, base: str, feed: str) -> DataFrame:
    return read_topic_archive(spark, table_path(base, feed))


def records(spark: SparkSession, base: str, feed: str, columns: list[str]) -> DataFrame:
    """Distinct records of a feed, with only the named envelope columns."""
    return distinct_records(raw_feed(spark, base, feed), columns)


def transactions(spark: SparkSession, base: str, keep: list[str] = (), raw_numbers: bool = False,
                 columns: list[str] | None = None) -> DataFrame:
    """Valid distinct comma-separated transactions. Copies of a record are removed after
    parsing, so that only the named `columns` (all by default) are shuffled for it."""
    parsed = parse_transactions(raw_feed(spark, base, CSV_FEED), keep=keep, raw_numbers=raw_numbers)
    return distinct_records(parsed, columns)


def labeled_transactions(spark: SparkSession, base: str, keep: list[str] = ()) -> DataFrame:
    return distinct_records(parse_transactions(raw_feed(spark, base, LABELED_FEED), labeled=True, keep=keep))


def registry(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(table_path(base, SCHEMA_REGISTRY))


def cardholder_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_file_lines(spark, table_path(base, "cardholder_lines"))


def cardholders(spark: SparkSession, base: str) -> DataFrame:
    return parse_cardholders(cardholder_lines(spark, base))


def current_cardholders(spark: SparkSession, base: str) -> DataFrame:
    return latest_cardholders(cardholders(spark, base))


def cardholders_standard(spark: SparkSession, base: str) -> DataFrame:
    return read_cardholders_csv(cardholder_lines(spark, base))


def page_view_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_arrival_lines(spark, table_path(base, "page_view_lines"))


def user_events(spark: SparkSession, base: str) -> DataFrame:
    return parse_user_events(page_view_lines(spark, base))


def text_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_arrival_lines(spark, table_path(base, "text_lines"))


def late_seconds(arrived: str, event: str):
    return (F.unix_micros(arrived) - F.unix_micros(event)) / F.lit(1_000_000.0)
