"""Registry-framed Avro transaction records.

A payload is byte 0 = 0, a 4-byte big-endian schema id, then one Avro binary
record written with that schema. Spark checks the frame, extracts the id and
joins the (small) schema registry; the registry table is tiny, so the planner
broadcasts it from its measured size. Decoding the record body runs in Arrow
batches inside the tasks with `avro_binary`, a schema-driven reader of the Avro
binary encoding, because the cluster may not ship Spark's Avro module.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riffle.functions import avro_binary
from riffle.functions.parse import strict_timestamp
from riffle.functions.shipping import ship_with_tasks

# The decoder runs inside Python workers, which need not have this package installed.
ship_with_tasks(avro_binary)

TRANSACTION_SUBJECT = "card-txn-avro-value"

# Writer fields picked by name, with the canonical column each becomes.
PICKED_FIELDS = [("cc_num", "cc_num", T.StringType()), ("transId", "trans_id", T.StringType()),
                 ("transTime", "trans_time", T.StringType()), ("category", "category", T.StringType()),
                 ("merchant", "merchant", T.StringType()), ("amt", "amt", T.DoubleType()),
                 ("merchLatitude", "merch_lat", T.DoubleType()),
                 ("merchLongitude", "merch_long", T.DoubleType())]


def framed(records: DataFrame, registry: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Frame checks and writer-schema lookup: adds `schema_id`, `payload`,
    `writer_schema` and `frame_error` (null when the frame is good)."""
    value = F.col("value")
    schema_id = F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("bigint")
    df = records.select("topic", "partition", "offset", "value", *keep,
                        F.when(F.length(value) >= 5, schema_id).alias("schema_id"),
                        F.when(F.length(value) >= 5, F.substring(value, 6, 1 << 30)).alias("payload"))
    reg = registry.select(F.col("schema_id").alias("_sid"), F.col("schema").alias("writer_schema"))
    df = df.join(reg, df["schema_id"] == reg["_sid"], "left").drop("_sid")
    error = (F.when(value.isNull(), "null_value")
             .when(F.length(value) < 5, "short_frame")
             .when(F.substring(value, 1, 1) != F.lit(b"\x00"), "bad_magic")
             .when(F.col("writer_schema").isNull(), "unknown_schema"))
    return df.withColumn("frame_error", error)


def _struct_of(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField("ok", T.BooleanType())]
                        + [T.StructField(n, t) for n, t in fields])


def decode_column(payload: Column, writer_schema: Column, fields: list[tuple[str, T.DataType]],
                  reader_schema: str | None = None) -> Column:
    """Struct `ok` plus the named fields, decoded from each payload with its own
    writer schema. With `reader_schema`, values are resolved into that schema by
    field name (missing fields take the reader's defaults). `ok` is false for a
    payload that does not decode to exactly one record."""
    out_type = _struct_of(fields)
    names = [n for n, _ in fields]

    @F.pandas_udf(out_type)
    def decode(payloads: pd.Series, schemas: pd.Series) -> pd.DataFrame:
        readers: dict[str, avro_binary.RecordReader] = {}
        rows = []
        for body, schema_text in zip(payloads, schemas):
            if body is None or schema_text is None:
                rows.append((False,) + (None,) * len(names))
                continue
            reader = readers.get(schema_text)
            if reader is None:
                reader = avro_binary.RecordReader(json.loads(schema_text),
                                                  json.loads(reader_schema) if reader_schema else None)
                readers[schema_text] = reader
            record = reader.read_exact(bytes(body))
            if record is None:
                rows.append((False,) + (None,) * len(names))
            else:
                rows.append((True,) + tuple(record.get(n) for n in names))
        return pd.DataFrame(rows, columns=["ok"] + names)

    return decode(payload, writer_schema)


def ingest_avro_transactions(records: DataFrame, registry: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Canonical transactions decoded with each record's writer schema, fields
    picked by name; records with a bad frame, unknown id, undecodable payload or
    bad time are left out (see `avro_rejects`)."""
    return (judge_avro(records, registry, keep).where(F.col("reason").isNull())
            .select("topic", "partition", "offset", "schema_id", "cc_num", "trans_id",
                    "trans_time", "category", "merchant", "amt", "merch_lat", "merch_long", *keep))


def judge_avro(records: DataFrame, registry: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Every record with its canonical columns and `reason`, the first rule it breaks (null when valid)."""
    fields = [(src, dtype) for src, _, dtype in PICKED_FIELDS]
    df = framed(records, registry, keep)
    df = df.withColumn("_d", F.when(F.col("frame_error").isNull(),
                                    decode_column(F.col("payload"), F.col("writer_schema"), fields)))
    cols = [F.col("_d").getField(src).alias(dst) for src, dst, _ in PICKED_FIELDS]
    df = df.select("topic", "partition", "offset", "value", "schema_id", "frame_error", *keep,
                   F.col("_d.ok").alias("_ok"), *cols)
    df = df.withColumn("trans_time", strict_timestamp(F.col("trans_time")))
    missing = F.greatest(*[F.col(dst).isNull().cast("int") for _, dst, _ in PICKED_FIELDS if dst != "trans_time"]) == 1
    reason = (F.when(F.col("frame_error").isNotNull(), F.col("frame_error"))
              .when(~F.col("_ok"), "bad_payload")
              .when(missing, "missing_field")
              .when(F.col("trans_time").isNull(), "bad_time"))
    return df.withColumn("reason", reason)


def avro_rejects(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Quarantine rows: position, schema id when readable, and the first rule broken."""
    return (judge_avro(records, registry).where(F.col("reason").isNotNull())
            .select("topic", "partition", "offset", "schema_id", "reason"))


def latest_reader_schema(registry: DataFrame, subject: str = TRANSACTION_SUBJECT) -> str:
    """Schema text of the highest registered version of `subject` (one small row)."""
    row = (registry.where(F.col("subject") == subject)
           .orderBy(F.col("version").desc()).select("schema").first())
    if row is None:
        raise ValueError(f"no schema registered for subject {subject}")
    return row["schema"]


def ingest_avro_with_reader_schema(records: DataFrame, registry: DataFrame,
                                   reader_schema: str) -> DataFrame:
    """Every well-framed record resolved into one reader schema by field name;
    output columns are the reader's fields under their own names and types."""
    fields = avro_binary.spark_fields(json.loads(reader_schema))
    df = framed(records, registry)
    df = df.withColumn("_d", F.when(F.col("frame_error").isNull(),
                                    decode_column(F.col("payload"), F.col("writer_schema"),
                                                  fields, reader_schema)))
    return (df.where(F.col("_d.ok"))
            .select("topic", "partition", "offset",
                    *[F.col("_d").getField(n).alias(n) for n, _ in fields]))
