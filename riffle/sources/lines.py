"""Line logs: customer CSV files stored one row per line, and socket line streams.

`cardholder_lines(file_name, line_no, line)` keeps each file's line order;
`page_view_lines` and `text_lines` are `(seq, arrived_at, line)` in arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

FILE_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

ARRIVAL_LINES_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])


def read_file_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FILE_LINES_SCHEMA).parquet(path)


def read_arrival_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ARRIVAL_LINES_SCHEMA).parquet(path)


def read_arrival_lines_stream(spark: SparkSession, path: str, files_per_batch: int = 1,
                              bytes_per_batch: int | None = None) -> DataFrame:
    """Stored socket lines replayed as a stream. Batches take a number of files, or as many
    as fit into `bytes_per_batch`."""
    limit = ("maxBytesPerTrigger", bytes_per_batch) if bytes_per_batch else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(ARRIVAL_LINES_SCHEMA).option(*limit).parquet(path)


def read_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """A live socket text stream; one receiver, not replayable. Prefer a file or
    topic source in production, which can be replayed from a checkpoint."""
    return (spark.readStream.format("socket").option("host", host)
            .option("port", port).option("includeTimestamp", "true").load()
            .withColumnRenamed("value", "line").withColumnRenamed("timestamp", "arrived_at"))


def read_files_as_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as `(file_name, line_no, line)`, numbering lines from 1 within each file.
    Lines end at line feeds only; a final one does not start another line.

    A large file is read by many tasks, each of which knows the order of its own lines. The
    lines of each piece are counted, and the counts of the pieces before it added up."""
    at = F.col("_metadata.file_block_start").alias("_at")
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"), at, F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line"))
    earlier = Window.partitionBy("file_name").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (lines.groupBy("file_name", "_at").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))))
    number = F.col("_id") - F.col("_first") + F.col("_before") + 1
    return lines.join(pieces, ["file_name", "_at"]).select("file_name", number.cast("int").alias("line_no"), "line")


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV files read the standard way: a header per file, quote-aware fields
    and column types inferred from the data (one extra pass over the files)."""
    return spark.read.csv(path, header=True, inferSchema=True, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSXXX")
