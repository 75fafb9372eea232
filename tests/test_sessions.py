"""Sessions on stored events against a brute-force walk, and the keyed scan
against a plain per-key window."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from riffle.operators import sessions as S
from riffle.operators.scan import keyed_scan, sequence_bucket

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 5, 4, tzinfo=UTC)


def _events(spark, n=400, seed=3):
    rnd = random.Random(seed)
    rows, t = [], 0.0
    for seq in range(n):
        t += rnd.choice([1, 5, 30, 60, 61, 120])
        user = 1 if rnd.random() < 0.4 else rnd.randint(2, 6)   # user 1 is a hot key
        rows.append((seq, T0 + dt.timedelta(seconds=t), user, f"t{seq}",
                     T0 + dt.timedelta(seconds=t - rnd.choice([0, 0, 45])), f"/p{seq % 7}",
                     rnd.random() < 0.15 and user != 1))
    return spark.createDataFrame(rows, "seq long, arrived_at timestamp, user_id int, time string, "
                                       "event_time timestamp, page string, is_last boolean"), rows


def _walk(rows, timeout=60):
    by_user = {}
    for r in sorted(rows):
        by_user.setdefault(r[2], []).append(r)
    out = []
    for user, evs in by_user.items():
        cur = []
        for e in evs:
            if cur and (cur[-1][6] or (e[1] - cur[-1][1]).total_seconds() > timeout):
                out.append((user, cur[0][0], "marker" if cur[-1][6] else "timeout", len(cur)))
                cur = []
            cur.append(e)
        out.append((user, cur[0][0], "marker" if cur[-1][6] else "timeout", len(cur)))
    return sorted(out)


def test_marker_or_timeout_matches_walk(spark):
    df, rows = _events(spark)
    got = sorted(tuple(r) for r in S.sessions_marker_or_timeout(df, 60, rows_per_bucket=17)
                 .select("user_id", "start_seq", "close_reason", "event_count").collect())
    assert got == _walk(rows)


def test_marker_sessions_and_updates(spark):
    df, rows = _events(spark)
    closed = S.sessions_closed_by_marker(df, rows_per_bucket=13).collect()
    for r in closed:
        seqs = [e.seq for e in r.events]
        assert seqs == sorted(seqs, reverse=True) and r.events[0].is_last
        assert sum(e.is_last for e in r.events) == 1 and r.start_seq == seqs[-1]
    assert sum(r.is_last for *_, r in [(0, x) for x in df.select("is_last").collect()]) == len(closed)
    updates = {r.seq: r.session for r in S.session_event_updates(df, 60, rows_per_bucket=11).collect()}
    last = {r[0]: r[6] for r in rows}
    assert all((updates[s] is None) == last[s] for s in updates)
    assert all(updates[s][0].seq == s for s in updates if updates[s] is not None)


def test_batch_accumulation_small_case(spark):
    # one user: batch 0 holds a, b; batch 1 holds c (the marker) and then d
    rows = [(0, T0, 1, "a", T0, "/a", False), (1, T0 + dt.timedelta(seconds=1), 1, "b", T0, "/b", False),
            (2, T0 + dt.timedelta(seconds=6), 1, "c", T0, "/c", True),
            (3, T0 + dt.timedelta(seconds=7), 1, "d", T0, "/d", False)]
    df = spark.createDataFrame(rows, "seq long, arrived_at timestamp, user_id int, time string, "
                                     "event_time timestamp, page string, is_last boolean")
    archive = S.session_archive_by_batch(df).collect()
    assert [[e.time for e in r.events] for r in archive] == [["a", "b", "c", "d"]]
    assert S.sessions_open_snapshot(df).count() == 0
    open_only = S.sessions_open_snapshot(df.where("seq < 2")).collect()
    assert [[e.time for e in r.events] for r in open_only] == [["a", "b"]]
    marker = S.sessions_closed_by_marker(df).collect()
    assert [[e.time for e in r.events] for r in marker] == [["c", "b", "a"]]


def test_keyed_scan_equals_plain_window(spark):
    df, _ = _events(spark, 300, seed=9)
    df = df.withColumn("one", F.lit(1))
    scanned = keyed_scan(df, ["user_id"], [F.col("seq")], sequence_bucket(F.col("seq"), 7),
                         carry=["page"], counts=["one"])
    w = Window.partitionBy("user_id").orderBy("seq")
    plain = df.select("seq", F.lag("page").over(w).alias("p"),
                      (F.row_number().over(w) - 1).alias("b"), F.count("*").over(Window.partitionBy("user_id")).alias("t"))
    got = sorted((r.seq, r.prev_page, r.one_before, r.one_total) for r in scanned.collect())
    want = sorted((r.seq, r.p, r.b, r.t) for r in plain.collect())
    assert got == want


def test_event_time_gap_sessions(spark):
    df, rows = _events(spark, 200, seed=4)
    got = S.sessions_event_time_gap(df, 60, bucket_seconds=120).collect()
    assert sum(r.event_count for r in got) == len(rows)
    by_user = {}
    for r in rows:
        by_user.setdefault(r[2], []).append((r[4], r[0]))
    expect = 0
    for evs in by_user.values():
        evs.sort()
        expect += 1 + sum((b[0] - a[0]).total_seconds() > 60 for a, b in zip(evs, evs[1:]))
    assert len(got) == expect


def test_visitors_online(spark):
    df, rows = _events(spark, 900)
    spans, arrivals = [], {r[0]: r[1].timestamp() for r in rows}
    by_user = {}
    for r in sorted(rows):
        by_user.setdefault(r[2], []).append(r[0])
    for user, start, _, count in _walk(rows):
        seqs = by_user[user][by_user[user].index(start):][:count]
        spans.append((arrivals[seqs[0]], arrivals[seqs[-1]]))
    want = {}
    for hour in {int(t // 3600) for span in spans for t in range(int(span[0]), int(span[1]) + 1, 60)} | {int(t // 3600) for s in spans for t in s}:
        begin, end = hour * 3600, (hour + 1) * 3600
        inside = [(max(a, begin), min(b, end)) for a, b in spans if a < end and b >= begin]
        peak = max((sum(a <= t <= b for a, b in inside), -t) for t, _ in inside)
        want[begin] = (peak[0], -peak[1], round(sum(b - a for a, b in inside) / 3600, 6))
    got = S.visitors_online(df, 60, rows_per_bucket=50).collect()
    assert {r[0].timestamp(): (r[1], r[2].timestamp(), round(r[3], 6)) for r in got} == want and len(want) > 3
