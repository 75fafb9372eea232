"""Clickstream jobs: page-view ingest, sessions and event-time reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle.operators import sessions as S
from riffle.operators.page_views import SPACE, page_view_rejects as reject_rows, parse_user_events, session_line
from riffle.operators.windows import sliding_totals
from riffle.plans import inputs as I


def ingest_user_events(spark: SparkSession, base: str) -> DataFrame:
    return I.user_events(spark, base)


def ingest_page_views_space(spark: SparkSession, base: str) -> DataFrame:
    """Stored page-view log split on the space character only."""
    return parse_user_events(I.page_view_lines(spark, base), separator=SPACE).drop("arrived_at")


def page_view_rejects(spark: SparkSession, base: str) -> DataFrame:
    return reject_rows(I.page_view_lines(spark, base))


def sessions_closed_by_marker(spark: SparkSession, base: str) -> DataFrame:
    return S.sessions_closed_by_marker(I.user_events(spark, base))


def sessions_marker_or_timeout(spark: SparkSession, base: str) -> DataFrame:
    return S.sessions_marker_or_timeout(I.user_events(spark, base), 60)


def session_event_updates(spark: SparkSession, base: str) -> DataFrame:
    return S.session_event_updates(I.user_events(spark, base), 60)


def sessions_open_snapshot(spark: SparkSession, base: str) -> DataFrame:
    return S.sessions_open_snapshot(I.user_events(spark, base), 5)


def session_archive_by_batch(spark: SparkSession, base: str) -> DataFrame:
    return S.session_archive_by_batch(I.user_events(spark, base), 5)


def user_session_stats(spark: SparkSession, base: str) -> DataFrame:
    return S.user_session_stats(I.user_events(spark, base), 60)


def session_archive_lines(spark: SparkSession, base: str) -> DataFrame:
    """One archive line per finished session (marker or one idle minute), whose events
    the page-view parser reads back."""
    sessions = S.sessions_marker_or_timeout(I.user_events(spark, base), 60)
    return sessions.select("user_id", "start_seq", "close_reason", "event_count", session_line().alias("line"))


def sessions_event_time_gap(spark: SparkSession, base: str) -> DataFrame:
    return S.sessions_event_time_gap(I.user_events(spark, base), 60)


def late_page_views(spark: SparkSession, base: str) -> DataFrame:
    return S.late_events(I.user_events(spark, base), 30)


def page_count_sliding(spark: SparkSession, base: str) -> DataFrame:
    """Page views per page over 30 s windows sliding by 5 s, on event time."""
    return sliding_totals(I.user_events(spark, base), "event_time", ["page"], None).select(
        "window_start", "window_end", "page", F.col("txn_count").alias("view_count"))


def page_transitions(spark: SparkSession, base: str) -> DataFrame:
    """Steps from page to page within sessions; a null page stands for outside the site."""
    return S.page_transitions(I.user_events(spark, base), 60)


def visitors_online(spark: SparkSession, base: str) -> DataFrame:
    """How many sessions were under way at once, hour by hour."""
    return S.visitors_online(I.user_events(spark, base), 60)
