"""Page-view lines `userId time page isLast` into typed user events.

The socket job splits at every white-space character; the stored-log loader
splits at the space character only. Either way trailing empty fields are dropped
and two separators in a row make an empty field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riffle.functions.parse import boolean_word, int32, strict_timestamp
from riffle.functions.rows import with_columns_once
from riffle.functions.text import field, split_fields

WHITESPACE = r"\s"
SPACE = " "

EVENT_STRUCT = "struct<seq:bigint,time:string,page:string,is_last:boolean>"


def _parsed(lines: DataFrame, separator: str) -> DataFrame:
    passthrough = list(lines.columns)
    df = lines.select(*passthrough, split_fields(F.col("line"), separator).alias("_f"))
    f = F.col("_f")
    df = with_columns_once(df, [*passthrough, "_f"], [
        int32(field(f, 0)).alias("_user"), field(f, 1).alias("_time"),
        strict_timestamp(field(f, 1)).alias("_event_time"), field(f, 2).alias("_page"),
        boolean_word(field(f, 3)).alias("_last")])
    reason = (F.when(F.size(f) < 4, "too_few_fields")
              .when(F.col("_event_time").isNull(), "bad_time")
              .when(F.col("_user").isNull(), "bad_user")
              .when(F.col("_last").isNull(), "bad_marker"))
    return df.withColumn("reason", reason)


def _fail_on_invalid(df: DataFrame) -> DataFrame:
    check = F.when(F.col("reason").isNotNull(), F.raise_error(F.concat(
        F.lit("invalid page-view line seq="), F.col("seq").cast("string"),
        F.lit(": "), F.col("reason"))))
    return df.where(F.coalesce(check.isNull(), F.lit(True)))


def parse_user_events(lines: DataFrame, separator: str = WHITESPACE, on_error: str = "drop") -> DataFrame:
    """Typed events `seq, arrived_at, user_id, time, event_time, page, is_last`
    from valid lines; `on_error="fail"` raises on the first invalid line."""
    df = _parsed(lines, separator)
    if on_error == "fail":
        df = _fail_on_invalid(df)
    keep = [c for c in ("seq", "arrived_at") if c in lines.columns]
    return df.where(F.col("reason").isNull()).select(
        *keep, F.col("_user").alias("user_id"), F.col("_time").alias("time"),
        F.col("_event_time").alias("event_time"), F.col("_page").alias("page"),
        F.col("_last").alias("is_last"))


def page_view_rejects(lines: DataFrame, separator: str = WHITESPACE) -> DataFrame:
    """Quarantine rows: seq, the line as stored and the first rule it breaks."""
    return _parsed(lines, separator).where(F.col("reason").isNotNull()).select("seq", "line", "reason")


def session_line() -> Column:
    """A session as one text line: its events oldest first, each as a page-view line
    `userId time page isLast`, with tabs between them."""
    return F.array_join(F.transform(F.reverse("events"), lambda e: F.concat_ws(
        " ", F.col("user_id").cast("string"), e["time"], e["page"], e["is_last"].cast("string"))), "\t")


def session_event_lines(sessions: DataFrame, column: str) -> DataFrame:
    """The page-view lines within session lines, for `parse_user_events`."""
    return sessions.select(F.explode(F.split(column, "\t")).alias("line"))


def event_struct():
    """The event as stored in session arrays: seq, time text, page, marker."""
    return F.struct(F.col("seq").cast("bigint").alias("seq"), F.col("time"),
                    F.col("page"), F.col("is_last"))
