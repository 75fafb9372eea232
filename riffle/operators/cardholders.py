"""Customer (cardholder) CSV lines: positional parse, quarantine, current row per
card, and the standard quote-aware read with typed columns.

Input rows are `(file_name, line_no, line)`. Every file starts with the header
`cc_num,first,last,gender,street,city,state,zip,lat,long,job,dob`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riffle.functions.parse import DECIMAL_SHAPE, INTEGER_SHAPE, strict_timestamp
from riffle.functions.rows import with_columns_once
from riffle.functions.text import field, split_fields

# Header line of the customer files and the column names it declares.
HEADER = "cc_num,first,last,gender,street,city,state,zip,lat,long,job,dob"
TEXT_FIELDS = ["cc_num", "first", "last", "gender", "street", "city", "state", "zip",
               "lat", "long", "job"]


def _clean(lines: DataFrame) -> DataFrame:
    """Drops one trailing carriage return; removes header and empty lines."""
    text = F.regexp_replace(F.col("line"), "\r\\z", "")
    return (lines.select("file_name", "line_no", "line", text.alias("_text"))
            .where((F.col("_text") != F.lit(HEADER)) & (F.length("_text") > 0)))


def _parsed(lines: DataFrame) -> DataFrame:
    cleaned = _clean(lines)
    passthrough = list(cleaned.columns)
    df = cleaned.select(*passthrough, split_fields(F.col("_text"), ",").alias("_f"))
    df = with_columns_once(df, [*passthrough, "_f"],
                           [strict_timestamp(field(F.col("_f"), 11)).alias("_dob")])
    reason = (F.when(F.size("_f") < 12, "too_few_fields")
              .when(F.col("_dob").isNull(), "bad_dob"))
    return df.withColumn("reason", reason)


def parse_cardholders(lines: DataFrame) -> DataFrame:
    """One typed row per valid line, repeats and older addresses included: the
    eleven text fields exactly as written (quotes kept) and `dob` as an instant."""
    df = _parsed(lines).where(F.col("reason").isNull())
    return df.select("file_name", "line_no",
                     *[field(F.col("_f"), i).alias(n) for i, n in enumerate(TEXT_FIELDS)],
                     F.col("_dob").alias("dob"))


def cardholder_rejects(lines: DataFrame) -> DataFrame:
    """Quarantine rows: file, line number, the line as stored and the rule broken."""
    return _parsed(lines).where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason")


def latest_cardholders(cardholders: DataFrame) -> DataFrame:
    """One current row per card: the last valid line in (file_name, line_no) order.

    A single hash aggregate keyed by card with `max_by`; card keys are nearly
    unique, so the shuffle is even and partial aggregation trims repeats early."""
    cols = [c for c in cardholders.columns if c != "cc_num"]
    order = F.struct("file_name", "line_no")
    latest = cardholders.groupBy("cc_num").agg(
        F.max_by(F.struct(*cols), order).alias("_row"))
    return latest.select("cc_num", "_row.file_name", "_row.line_no",
                         *[F.col("_row").getField(c).alias(c) for c in cols
                           if c not in ("file_name", "line_no")])


def prepare_dimension(dimension: DataFrame, key: str = "cc_num", partitions: int | None = None) -> DataFrame:
    """Partition a lookup dimension by its key and cache it, so repeated lookups
    from every micro-batch reuse one shuffled, in-memory copy. The count forces
    the cache once at start-up."""
    shaped = (dimension.repartition(partitions, key) if partitions
              else dimension.repartition(key))
    shaped = shaped.cache()
    shaped.count()
    return shaped


def store_by_card(customers: DataFrame, table: str, buckets: int, key: str = "cc_num") -> None:
    """Stores customers as a table in `buckets` buckets by card. Joins on the card then read it
    as it lies, without a shuffle of the customers. Take as many buckets as a join has
    partitions, or more."""
    customers.write.mode("overwrite").bucketBy(buckets, key).sortBy(key).saveAsTable(table)


# Types the standard CSV read gives on clean data.
INFERRED_SCHEMA = T.StructType([
    T.StructField("cc_num", T.LongType()), T.StructField("first", T.StringType()),
    T.StructField("last", T.StringType()), T.StructField("gender", T.StringType()),
    T.StructField("street", T.StringType()), T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()), T.StructField("zip", T.IntegerType()),
    T.StructField("lat", T.DoubleType()), T.StructField("long", T.DoubleType()),
    T.StructField("job", T.StringType()), T.StructField("dob", T.TimestampType()),
])


def read_cardholders_csv(lines: DataFrame) -> DataFrame:
    """The standard read: the first line of each file is its header, fields are
    comma-separated with double quotes protecting commas, values are not
    trimmed, and a value that does not exactly fit its type is null."""
    text = F.regexp_replace(F.col("line"), "\r\\z", "")
    raw_schema = ", ".join(f"`{f.name}` STRING" for f in INFERRED_SCHEMA.fields)
    df = (lines.select("file_name", "line_no", text.alias("_text"))
          .where((F.col("line_no") > 1) & (F.length("_text") > 0))
          .select("file_name", "line_no",
                  F.from_csv(F.col("_text"), raw_schema,
                             {"quote": '"', "escape": '"', "mode": "PERMISSIVE",
                              "ignoreLeadingWhiteSpace": "false",
                              "ignoreTrailingWhiteSpace": "false"}).alias("_c")))
    typed = []
    for f in INFERRED_SCHEMA.fields:
        v = F.col("_c").getField(f.name)
        if isinstance(f.dataType, T.LongType):
            v = F.when(v.rlike(INTEGER_SHAPE), v.try_cast("bigint"))
        elif isinstance(f.dataType, T.IntegerType):
            v = F.when(v.rlike(INTEGER_SHAPE), v.try_cast("int"))
        elif isinstance(f.dataType, T.DoubleType):
            v = F.when(v.rlike(DECIMAL_SHAPE), v.try_cast("double"))
        elif isinstance(f.dataType, T.TimestampType):
            v = strict_timestamp(v)
        else:
            v = F.when(F.length(v) > 0, v)
        typed.append(v.alias(f.name))
    return df.select("file_name", "line_no", *typed)
