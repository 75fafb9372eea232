"""User sessions over page-view events, on stored events.

Events are `seq, arrived_at, user_id, time, event_time, page, is_last`, with
`seq` the global arrival order. Session boundaries come from `keyed_scan`, so a
user holding a large share of all events is still split across many tasks; only
the final grouping by (user, session) gathers a session's events, and sessions
are bounded by their end marker or idle timeout.

The stream forms of these operators live in `riffle.streaming.sessions`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riffle.operators.page_views import event_struct
from riffle.operators.scan import keyed_scan, number_runs, sequence_bucket, time_bucket
from riffle.sources.topic import batch_start

ROWS_PER_BUCKET = 1_000_000


def _events_newest_first():
    return F.sort_array(F.collect_list(event_struct()), asc=False)


def _events_oldest_first():
    return F.sort_array(F.collect_list(event_struct()), asc=True)


def number_marker_sessions(events: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Adds `session_no` (end markers seen earlier for the user) and `closed`
    (a marker at or after this event ends its session)."""
    ev = events.withColumn("_m", F.col("is_last").cast("int"))
    scanned = keyed_scan(ev, ["user_id"], [F.col("seq")], sequence_bucket(F.col("seq"), rows_per_bucket),
                         counts=["_m"])
    return (scanned.withColumn("session_no", F.col("_m_before").cast("bigint"))
            .withColumn("closed", F.col("_m_before") < F.col("_m_total"))
            .drop("_m", "_m_before", "_m_total"))


def sessions_closed_by_marker(events: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Each session ended by an end marker, whole and newest first; a user's
    trailing run without a marker is still open and gives no row. Open runs are
    filtered out before any events are gathered."""
    numbered = number_marker_sessions(events, rows_per_bucket).where("closed")
    return numbered.groupBy("user_id", "session_no").agg(
        F.min("seq").alias("start_seq"), F.count(F.lit(1)).alias("event_count"),
        _events_newest_first().alias("events"))


def number_idle_sessions(events: DataFrame, timeout_seconds: int = 60,
                         rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Adds `session_idx`: sessions end after a marker event, or after an event
    whose successor arrived more than `timeout_seconds` later (strictly)."""
    def begins(previous, event):
        gap = F.unix_micros(event["arrived_at"]) - F.unix_micros(previous["arrived_at"])
        return previous["is_last"] | (gap > timeout_seconds * 1_000_000)

    return number_runs(events, ["user_id"], [F.col("seq")], sequence_bucket(F.col("seq"), rows_per_bucket),
                       ["is_last", "arrived_at"], begins, "session_idx")


def sessions_marker_or_timeout(events: DataFrame, timeout_seconds: int = 60,
                               rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Every session, closed by its marker or by idleness (a user's last session
    without a marker closes by timeout at the end of input), newest first."""
    numbered = number_idle_sessions(events, timeout_seconds, rows_per_bucket)
    return numbered.groupBy("user_id", "session_idx").agg(
        F.min("seq").alias("start_seq"),
        F.when(F.max(F.col("is_last").cast("int")) == 1, F.lit("marker"))
         .otherwise(F.lit("timeout")).alias("close_reason"),
        F.count(F.lit(1)).alias("event_count"),
        _events_newest_first().alias("events")).drop("session_idx")


def session_event_updates(events: DataFrame, timeout_seconds: int = 60,
                          rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Per event, its session so far (newest first), or null for the closing marker."""
    numbered = number_idle_sessions(events, timeout_seconds, rows_per_bucket)
    w = (Window.partitionBy("user_id", "session_idx").orderBy("seq")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    so_far = F.reverse(F.collect_list(event_struct()).over(w))
    return numbered.select("seq", "user_id",
                           F.when(F.col("is_last"), F.lit(None)).otherwise(so_far).alias("session"))


def user_session_stats(events: DataFrame, timeout_seconds: int = 60,
                       rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Per user: sessions by close reason, events, average and longest session."""
    numbered = number_idle_sessions(events, timeout_seconds, rows_per_bucket)
    per_session = numbered.groupBy("user_id", "session_idx").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.col("is_last").cast("int")).alias("marker"))
    return per_session.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("session_count"),
        F.sum("marker").cast("bigint").alias("marker_sessions"),
        F.sum(1 - F.col("marker")).cast("bigint").alias("timeout_sessions"),
        F.sum("n").cast("bigint").alias("event_count"),
        (F.sum("n") / F.count(F.lit(1))).cast("double").alias("avg_events"),
        F.max("n").cast("bigint").alias("max_events"))


def visitors_online(events: DataFrame, timeout_seconds: int = 60,
                    rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Per hour: the most sessions under way at one instant, the first such instant, and how many
    were under way on average. A session is under way from its first to its last arrival.

    Sessions are counted as they come and go, along all instants. The count is taken up at the
    start of every minute, so minutes are scanned side by side, however many visitors there are."""
    minute, hour = 60_000_000, 3_600_000_000
    arrived = F.unix_micros("arrived_at")
    spans = (number_idle_sessions(events, timeout_seconds, rows_per_bucket).groupBy("user_id", "session_idx")
             .agg(F.min(arrived).alias("_from"), F.max(arrived).alias("_to")))
    held = spans.select("_from", "_to", F.explode(
        F.sequence(F.floor(F.col("_from") / minute), F.floor(F.col("_to") / minute))).alias("_minute"))
    begin, end = F.greatest("_from", F.col("_minute") * minute), F.least("_to", (F.col("_minute") + 1) * minute)
    # Within each minute that it touches, a session comes at `begin` and has gone just after `end`.
    steps = (held.select("_minute", F.inline(F.array(
        F.struct(begin.alias("_at"), F.lit(1).alias("_step"), (end - begin).alias("_time")),
        F.struct((end + 1).alias("_at"), F.lit(-1).alias("_step"), F.lit(0).cast("long").alias("_time")))))
             .groupBy("_minute", "_at").agg(F.sum("_step").alias("_step"), F.sum("_time").alias("_time")))
    online = steps.withColumn("_online", F.sum("_step").over(Window.partitionBy("_minute").orderBy("_at")))
    return (online.groupBy(F.floor(F.col("_minute") * minute / hour).alias("_hour"))
            .agg(F.max(F.struct("_online", (-F.col("_at")).alias("_at"))).alias("_peak"), (F.sum("_time") / hour).alias("avg_sessions"))
            .select(F.timestamp_micros(F.col("_hour") * hour).alias("hour_start"), F.col("_peak._online").alias("peak_sessions"),
                    F.timestamp_micros(-F.col("_peak._at")).alias("peak_at"), "avg_sessions"))


def page_transitions(events: DataFrame, timeout_seconds: int = 60,
                     rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Per pair of pages: steps, sessions and users that took them, and the mean seconds
    between both views. Sessions enter from and leave to a null page.

    A session's first step between two pages is marked where its views are in order
    anyway, so sessions are counted without a table of them in memory. Steps are counted
    per user first, so a busy pair of pages is combined before it is shuffled. Pages can
    be long texts, so their digests stand for them until the pairs are counted."""
    digest = F.unhex(F.sha2("page", 256))
    numbered = number_idle_sessions(events.withColumn("page", digest), timeout_seconds, rows_per_bucket)
    w = Window.partitionBy("user_id", "session_idx").orderBy("seq")
    view = F.struct("page", F.unix_micros("arrived_at").alias("at"))
    seen = numbered.select("user_id", "session_idx", "seq", view.alias("to"), F.lag(view).over(w).alias("from"),
                           F.lead("seq").over(w).isNull().alias("leaves"))
    step = F.struct(F.col("from.page").alias("from_page"), F.col("to.page").alias("to_page"),
                    (F.col("to.at") - F.col("from.at")).alias("micros"))
    exit_step = F.struct(F.col("to.page").alias("from_page"), F.lit(None).cast("binary").alias("to_page"),
                         F.lit(None).cast("bigint").alias("micros"))
    steps = seen.select("user_id", "session_idx", "seq", F.explode(
        F.when(F.col("leaves"), F.array(step, exit_step)).otherwise(F.array(step))).alias("s")).select("user_id", "session_idx", "seq", "s.*")
    pages = ["from_page", "to_page"]
    again = F.row_number().over(Window.partitionBy("user_id", "session_idx", *pages).orderBy("seq")) > 1
    per_user = steps.withColumn("again", again).groupBy(*pages, "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~F.col("again")).alias("sessions"), F.sum("micros").alias("micros"))
    counted = per_user.groupBy(*pages).agg(
        F.sum("n").alias("step_count"), F.sum("sessions").alias("session_count"), F.count(F.lit(1)).alias("user_count"),
        (F.sum("micros") / F.sum("n") / 1_000_000).alias("avg_seconds"))
    texts = events.select("page").distinct().select(digest.alias("digest"), "page")
    for name in pages:
        counted = counted.join(texts.select(F.col("digest").alias(name), F.col("page").alias(f"{name}_text")), name, "left")
    return counted.select(*[F.col(f"{name}_text").alias(name) for name in pages],
                          "step_count", "session_count", "user_count", "avg_seconds")


def assign_closing_batches(events: DataFrame, batch_seconds: int = 5) -> DataFrame:
    """Batch-by-batch accumulation without timeout: adds `batch` (start of the
    arrival interval) and `close_batch`, the first batch at or after it in which
    the user sent an end marker (null while the session is still open).

    Only a per-(user, batch) summary is scanned per user, one row per interval
    in which the user was active, so the step stays small for hot users."""
    ev = events.withColumn("batch", batch_start(F.col("arrived_at"), batch_seconds))
    per_batch = ev.groupBy("user_id", "batch").agg(F.max(F.col("is_last").cast("int")).alias("_closes"))
    w = (Window.partitionBy("user_id").orderBy(F.col("batch").desc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    per_batch = per_batch.withColumn(
        "close_batch", F.min(F.when(F.col("_closes") == 1, F.col("batch"))).over(w)).drop("_closes")
    return ev.join(per_batch, ["user_id", "batch"], "inner")


def sessions_open_snapshot(events: DataFrame, batch_seconds: int = 5) -> DataFrame:
    """Users with an open session after the last batch, events oldest first."""
    open_events = assign_closing_batches(events, batch_seconds).where(F.col("close_batch").isNull())
    return open_events.groupBy("user_id").agg(
        F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("event_count"),
        _events_oldest_first().alias("events"))


def session_archive_by_batch(events: DataFrame, batch_seconds: int = 5) -> DataFrame:
    """Sessions closed by a batch holding the user's end marker, that batch's
    events included, oldest first."""
    closed = assign_closing_batches(events, batch_seconds).where(F.col("close_batch").isNotNull())
    return closed.groupBy("user_id", F.col("close_batch").alias("close_batch_start")).agg(
        F.count(F.lit(1)).alias("event_count"), _events_oldest_first().alias("events"))


def sessions_event_time_gap(events: DataFrame, gap_seconds: int = 60,
                            bucket_seconds: int = 600) -> DataFrame:
    """Gap sessions on event time: a new session starts where a user's events
    (ordered by event time, then seq) are more than `gap_seconds` apart; the
    session ends `gap_seconds` after its last event. Markers are ignored."""
    order = [F.col("event_time"), F.col("seq")]
    bucket = time_bucket(F.col("event_time"), bucket_seconds)

    def begins(previous, event):
        gap = F.unix_micros(event["event_time"]) - F.unix_micros(previous["event_time"])
        return gap > gap_seconds * 1_000_000

    numbered = number_runs(events, ["user_id"], order, bucket, ["event_time"], begins, "_idx")
    ordered_pages = F.transform(
        F.sort_array(F.collect_list(F.struct("event_time", "seq", "page"))), lambda x: x["page"])
    return numbered.groupBy("user_id", "_idx").agg(
        F.min("event_time").alias("session_start"),
        (F.max("event_time") + F.expr(f"INTERVAL {gap_seconds} SECONDS")).alias("session_end"),
        F.count(F.lit(1)).alias("event_count"),
        ordered_pages.alias("pages")).drop("_idx")


def late_events(events: DataFrame, min_delay_seconds: int = 30) -> DataFrame:
    """Events that arrived more than `min_delay_seconds` after their event time."""
    delay = (F.unix_micros("arrived_at") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    return (events.select("seq", "user_id", "event_time", "arrived_at", delay.alias("delay_seconds"))
            .where(F.col("delay_seconds") > F.lit(float(min_delay_seconds))))
