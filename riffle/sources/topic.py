"""Topic records in the message envelope.

A topic record carries `key, value` (binary), `topic, partition, offset`, the
arrival `timestamp` and `timestamp_type`. `(topic, partition, offset)` names one
record. Archives may hold a record more than once as identical rows, so every job
starts from `distinct_records`.

Batch form: a stored archive (parquet). Stream form: the same archive read as a
file stream, or a live subscription through Spark's Kafka source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riffle.functions.parse import utf8_text

RECORD_KEY = ["topic", "partition", "offset"]

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
])

# Length of one micro-batch of the topic jobs, in seconds.
BATCH_SECONDS = 5


def distinct_records(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (topic, partition, offset).

    Repeated archive rows are identical, so a plain DISTINCT over the needed
    columns is exact; it runs as a hash aggregate with map-side combining, which
    keeps the shuffle small and is not skewed because offsets spread every key.
    On a stream use `riffle.streaming.offsets.records_once`.
    """
    cols = columns or [c for c in records.columns]
    for k in RECORD_KEY:
        if k not in cols:
            cols = [k] + cols
    return records.select(*cols).distinct()


def value_text(value: Column | None = None) -> Column:
    """The payload decoded as UTF-8 text (null stays null)."""
    return utf8_text(F.col("value") if value is None else value)


def batch_start(ts: Column, seconds: int = BATCH_SECONDS) -> Column:
    """Start of the epoch-aligned interval of `seconds` holding the instant `ts`."""
    width = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(width)) * F.lit(width))


def read_topic_archive(spark: SparkSession, path: str) -> DataFrame:
    """A stored topic archive as a table."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def read_topic_archive_stream(spark: SparkSession, path: str, files_per_batch: int = 1,
                              bytes_per_batch: int | None = None) -> DataFrame:
    """A stored topic archive replayed as a stream, from the earliest file on. Batches
    take a number of files, or as many as fit into `bytes_per_batch`."""
    limit = ("maxBytesPerTrigger", bytes_per_batch) if bytes_per_batch else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(ENVELOPE_SCHEMA).option(*limit).parquet(path)


def kafka_options(bootstrap_servers: str, topic: str, starting: str = "earliest",
                  extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options for Spark's Kafka source: subscribe to one topic from the earliest
    offset when the checkpoint holds none. Offsets are tracked by the query's
    checkpoint, never by consumer-group commits."""
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting,
        "failOnDataLoss": "true",
    }
    opts.update(extra or {})
    return opts


def read_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      starting: str = "earliest") -> DataFrame:
    """Live subscription to a topic through the Kafka source, in envelope columns.

    Needs the spark-sql-kafka package on the cluster's classpath."""
    raw = (spark.readStream.format("kafka")
           .options(**kafka_options(bootstrap_servers, topic, starting)).load())
    return raw.select("key", "value", "topic", "partition", "offset",
                      "timestamp", F.col("timestampType").alias("timestamp_type"))
