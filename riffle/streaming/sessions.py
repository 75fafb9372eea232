"""Page-view sessions on a stream, kept in per-user state.

`applyInPandasWithState` groups each micro-batch by user and hands the user's
new events, in arrival order, to a small state function together with the
user's open session. A session closes after an end-marker event, or when the
user's next event arrives more than the timeout later; a user who goes quiet is
closed by an event-time timeout on arrival time, which fires once the
watermark (the latest arrival seen) passes the last event plus the timeout.
Only open sessions are kept in state, so state is bounded by what users are
doing right now; the checkpoint restores it after a restart.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from riffle.functions.shipping import ship_with_tasks
from riffle.operators.page_views import parse_user_events, session_event_lines, session_line

EVENT_TYPE = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("time", T.StringType()),
    T.StructField("page", T.StringType()), T.StructField("is_last", T.BooleanType())])

SESSION_SCHEMA = T.StructType([
    T.StructField("user_id", T.IntegerType()), T.StructField("start_seq", T.LongType()),
    T.StructField("close_reason", T.StringType()), T.StructField("event_count", T.LongType()),
    T.StructField("events", T.ArrayType(EVENT_TYPE))])

UPDATE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("user_id", T.IntegerType()),
    T.StructField("session", T.ArrayType(EVENT_TYPE))])

STATE_SCHEMA = T.StructType([T.StructField("events_json", T.StringType())])

INPUT_COLUMNS = ["user_id", "seq", "arrived_at", "time", "page", "is_last"]

# The state functions run inside Python workers, which need not have this package installed.
ship_with_tasks(sys.modules[__name__])


def _load(state: GroupState) -> list[dict]:
    return json.loads(state.get[0]) if state.exists else []


def _event(e: dict) -> dict:
    return {"seq": e["seq"], "time": e["time"], "page": e["page"], "is_last": e["is_last"]}


def _new_events(pdfs: Iterator[pd.DataFrame]) -> list[dict]:
    frames = [p for p in pdfs if len(p)]
    if not frames:
        return []
    rows = pd.concat(frames).sort_values("seq")
    return [{"seq": int(r.seq), "arrived_us": int(pd.Timestamp(r.arrived_at).value // 1_000),
             "time": r.time, "page": r.page, "is_last": bool(r.is_last)} for r in rows.itertuples()]


def _session_row(user_id: int, events: list[dict], reason: str) -> dict:
    return {"user_id": int(user_id), "start_seq": events[0]["seq"], "close_reason": reason,
            "event_count": len(events), "events": [_event(e) for e in reversed(events)]}


def marker_or_timeout_state(timeout_ms: int = 60_000):
    """State function: closed sessions out, the open one kept in state."""
    def fn(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        user_id = key[0]
        out: list[dict] = []
        if state.hasTimedOut:
            events = _load(state)
            if events:
                out.append(_session_row(user_id, events, "timeout"))
            state.remove()
        else:
            events = _load(state)
            for e in _new_events(pdfs):
                if events and e["arrived_us"] - events[-1]["arrived_us"] > timeout_ms * 1000:
                    out.append(_session_row(user_id, events, "timeout"))
                    events = []
                events.append(e)
                if e["is_last"]:
                    out.append(_session_row(user_id, events, "marker"))
                    events = []
            if events:
                state.update((json.dumps(events),))
                # Whole milliseconds, rounded up: an event just in time must find the session open.
                state.setTimeoutTimestamp(events[-1]["arrived_us"] // 1000 + 1 + timeout_ms)
            elif state.exists:
                state.remove()
        yield pd.DataFrame(out, columns=[f.name for f in SESSION_SCHEMA.fields])
    return fn


def event_updates_state(timeout_ms: int = 60_000):
    """State function: per event, the session so far (newest first), or null on the marker."""
    def fn(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        user_id = key[0]
        out: list[dict] = []
        if state.hasTimedOut:
            state.remove()
        else:
            events = _load(state)
            for e in _new_events(pdfs):
                if events and e["arrived_us"] - events[-1]["arrived_us"] > timeout_ms * 1000:
                    events = []
                events.append(e)
                if e["is_last"]:
                    out.append({"seq": e["seq"], "user_id": int(user_id), "session": None})
                    events = []
                else:
                    out.append({"seq": e["seq"], "user_id": int(user_id),
                                "session": [_event(x) for x in reversed(events)]})
            if events:
                state.update((json.dumps(events),))
                # Whole milliseconds, rounded up: an event just in time must find the session open.
                state.setTimeoutTimestamp(events[-1]["arrived_us"] // 1000 + 1 + timeout_ms)
            elif state.exists:
                state.remove()
        yield pd.DataFrame(out, columns=[f.name for f in UPDATE_SCHEMA.fields])
    return fn


def late_rows(query: StreamingQuery) -> int:
    """Rows that the query dropped as later than its watermark, over the batches whose progress Spark still keeps."""
    return sum(operator["numRowsDroppedByWatermark"] for progress in query.recentProgress
               for operator in progress["stateOperators"])


def sessions_stream(events: DataFrame, timeout_seconds: int = 60, delay: str = "1 minute") -> DataFrame:
    """Streaming sessions closed by marker or idle timeout (append mode). Events may reach
    the job up to `delay` out of order; `late_rows` counts those dropped beyond it."""
    return (events.select(*INPUT_COLUMNS).withWatermark("arrived_at", delay)
            .groupBy("user_id")
            .applyInPandasWithState(marker_or_timeout_state(timeout_seconds * 1000), SESSION_SCHEMA,
                                    STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout))


def session_updates_stream(events: DataFrame, timeout_seconds: int = 60, delay: str = "1 minute") -> DataFrame:
    """Streaming per-event session updates (append mode); `delay` as in `sessions_stream`."""
    return (events.select(*INPUT_COLUMNS).withWatermark("arrived_at", delay)
            .groupBy("user_id")
            .applyInPandasWithState(event_updates_state(timeout_seconds * 1000), UPDATE_SCHEMA,
                                    STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout))


def start_session_archive(events: DataFrame, archive_dir: str, checkpoint_dir: str,
                          timeout_seconds: int = 60, available_now: bool = False) -> StreamingQuery:
    """Appends each finished session to a shared archive as one text line."""
    lines = sessions_stream(events, timeout_seconds).select(session_line().alias("value"))
    writer = (lines.writeStream.format("text").option("path", archive_dir)
              .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def read_session_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """The archived sessions' events, read back by the page-view parser."""
    return parse_user_events(session_event_lines(spark.read.text(archive_dir), "value"))


def gap_sessions_stream(events: DataFrame, gap_seconds: int = 60, delay: str = "20 minutes") -> DataFrame:
    """Declarative gap sessions on event time with a watermark; each session is
    emitted once the watermark passes its end (append mode)."""
    ordered_pages = F.transform(F.sort_array(F.collect_list(F.struct("event_time", "seq", "page"))),
                                lambda x: x["page"])
    return (events.withWatermark("event_time", delay)
            .groupBy("user_id", F.session_window("event_time", f"{gap_seconds} seconds").alias("s"))
            .agg(F.count(F.lit(1)).alias("event_count"), ordered_pages.alias("pages"))
            .select("user_id", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"),
                    "event_count", "pages"))


ACCUMULATED_SCHEMA = T.StructType([
    T.StructField("user_id", T.IntegerType()), T.StructField("close_batch_start", T.TimestampType()),
    T.StructField("event_count", T.LongType()), T.StructField("events", T.ArrayType(EVENT_TYPE))])


class Accumulation(StatefulProcessor):
    """Gathers each user's events until an interval holds an end marker, without timeout.

    Events are taken in arrival intervals; one with a marker closes the session with all of
    the interval's events. An open session is a list in the state that new events are added
    to, so a batch costs as much as its own events, however long the sessions are."""

    def __init__(self, batch_seconds: int):
        self.width_us = batch_seconds * 1_000_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.open = handle.getListState("events", EVENT_TYPE)

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        by_interval: dict[int, list[dict]] = {}
        for e in _new_events(rows):
            by_interval.setdefault(e["arrived_us"] // self.width_us, []).append(e)
        closed = []
        for interval in sorted(by_interval):
            new = by_interval[interval]
            if any(e["is_last"] for e in new):
                events = [dict(zip(EVENT_TYPE.names, e, strict=True)) for e in self.open.get()] + [_event(e) for e in new]
                closed.append((int(key[0]), pd.Timestamp(interval * self.width_us, unit="us", tz="UTC"), len(events), events))
                self.open.clear()
            else:
                self.open.appendList([tuple(_event(e).values()) for e in new])
        yield pd.DataFrame(closed, columns=ACCUMULATED_SCHEMA.names)

    def close(self) -> None:
        pass


def start_accumulation(events: DataFrame, archive_dir: str, checkpoint_dir: str,
                       batch_seconds: int = 5, available_now: bool = False) -> StreamingQuery:
    """Appends the sessions that each batch closes to the archive, each once. Those still open
    stay in the query's state; `read_open_sessions` lists them."""
    spark = events.sparkSession
    # Lists in the state need this store; a query keeps the one that it was started with.
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        closed = events.select(*INPUT_COLUMNS).groupBy("user_id").transformWithStateInPandas(
            Accumulation(batch_seconds), ACCUMULATED_SCHEMA, "Append", "None")
        writer = (closed.writeStream.format("parquet").option("path", archive_dir)
                  .option("checkpointLocation", checkpoint_dir).outputMode("append"))
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")).start()
    finally:
        spark.conf.set(setting, before)


def read_open_sessions(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """Every user's open session after the last finished batch, oldest event first, from the query's state."""
    events = (spark.read.format("statestore").option("stateVarName", "events").load(checkpoint_dir)
              .select("key.user_id", F.col("list_element").alias("e")))
    return events.groupBy("user_id").agg(F.min("e.seq").alias("first_seq"), F.count(F.lit(1)).alias("event_count"),
                                         F.array_sort(F.collect_list("e")).alias("events"))
