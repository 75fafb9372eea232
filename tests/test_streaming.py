"""Streaming jobs over stored inputs replayed as files: delivery guarantees under
an injected failure, stateful sessions, word counts and resumable topic reads."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from riffle.operators import sessions as S
from riffle.operators.page_views import parse_user_events
from riffle.sources.lines import ARRIVAL_LINES_SCHEMA, read_arrival_lines_stream
from riffle.sources.topic import ENVELOPE_SCHEMA, read_topic_archive_stream
from riffle.streaming import delivery as D
from riffle.streaming import sessions as SS
from riffle.streaming import text as TX

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 5, 4, tzinfo=UTC)


def _stage_batches(spark, root, batches, schema):
    """Writes each batch as its own parquet folder, so a file stream reads one per trigger."""
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(root, f"part-{i:03d}"))
    return root


def _txn_batches():
    """Three batches of two records with distinct cards and times (made-up values)."""
    out = []
    for b in range(3):
        rows = []
        for j in range(2):
            n = b * 2 + j
            line = f"40000000000000{n:02d},t{n},2026-05-04T00:00:{n:02d}.000Z,grocery,m{j},1{n}.50,40.5,-74.25"
            rows.append((None, line.encode(), "card-txn", j, b, T0 + dt.timedelta(seconds=10 * b), 0))
        out.append(rows)
    return out


class Crash(Exception):
    pass


def _run_with_crash(spark, scratch, make_handler, crash_step):
    src = _stage_batches(spark, os.path.join(scratch, "src"), _txn_batches(), ENVELOPE_SCHEMA)
    ck = os.path.join(scratch, "ck")
    crashed = {"done": False}

    def hook(batch_id, step):
        if batch_id == 1 and step == crash_step and not crashed["done"]:
            crashed["done"] = True
            raise Crash("injected")

    for _ in range(2):
        stream = read_topic_archive_stream(spark, os.path.join(src, "*"))
        q = D.start_batches(stream, make_handler(hook), ck, available_now=True)
        try:
            q.awaitTermination(120)
        except Exception:
            pass
        q.stop()
    return crashed["done"]


def test_at_most_once_loses_the_crashed_batch(spark, scratch_dir):
    out, offs = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "offsets")
    assert _run_with_crash(spark, scratch_dir, lambda h: D.at_most_once_batch(out, offs, hook=h), "recorded")
    rows = spark.read.parquet(out)
    assert rows.count() == 4 and rows.select("offset").distinct().count() == 2


def test_at_least_once_repeats_the_crashed_batch(spark, scratch_dir):
    out, offs = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "offsets")
    assert _run_with_crash(spark, scratch_dir, lambda h: D.at_least_once_batch(out, offs, hook=h), "written")
    rows = spark.read.parquet(out)
    assert rows.count() == 8 and rows.distinct().count() == 6


def test_exactly_once_upsert_survives_replay(spark, scratch_dir):
    table, offs = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "offsets")
    assert _run_with_crash(spark, scratch_dir, lambda h: D.exactly_once_batch(table, offs, hook=h), "written")
    assert D.read_card_table(spark, table).count() == 6
    recorded = spark.read.parquet(offs)
    assert recorded.select("batch_id").distinct().count() == 3


def test_topic_values_resume_without_duplicates(spark, scratch_dir):
    src = _stage_batches(spark, os.path.join(scratch_dir, "src"), _txn_batches(), ENVELOPE_SCHEMA)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    for _ in range(2):
        q = D.start_topic_values(read_topic_archive_stream(spark, os.path.join(src, "*")), out, ck,
                                 available_now=True)
        q.awaitTermination(120)
    assert spark.read.parquet(out).count() == 6


def _page_batches():
    # made-up page views: user 1 closes with a marker, user 2 goes idle, user 3 stays open
    lines = [(0, 0, "1 2026-05-04T00:00:00.000Z /a false"), (1, 2, "2 2026-05-04T00:00:02.000Z /x false"),
             (2, 6, "1 2026-05-04T00:00:06.000Z /b false"), (3, 7, "1 2026-05-04T00:00:07.000Z /c true"),
             (4, 8, "1 2026-05-04T00:00:08.000Z /d false"), (5, 100, "2 2026-05-04T00:01:40.000Z /y false"),
             (6, 101, "3 2026-05-04T00:01:41.000Z /z false"),
             (7, 100000, "9 2026-05-05T03:46:40.000Z /end false")]
    rows = [(s, T0 + dt.timedelta(seconds=t), line) for s, t, line in lines]
    return [rows[:2], rows[2:5], rows[5:7], rows[7:]]


def test_stream_sessions_equal_stored_sessions(spark, scratch_dir):
    batches = _page_batches()
    src = _stage_batches(spark, os.path.join(scratch_dir, "src"), batches, ARRIVAL_LINES_SCHEMA)
    events = parse_user_events(read_arrival_lines_stream(spark, os.path.join(src, "*")))
    q = (SS.sessions_stream(events, 60).writeStream.format("memory").queryName("sessions_out")
         .option("checkpointLocation", os.path.join(scratch_dir, "ck")).outputMode("append")
         .trigger(availableNow=True).start())
    q.awaitTermination(180)
    assert SS.late_rows(q) == 0
    got = sorted((r.user_id, r.start_seq, r.close_reason, r.event_count)
                 for r in spark.sql("SELECT * FROM sessions_out").where("user_id <> 9").collect())
    stored = parse_user_events(spark.createDataFrame([r for b in batches for r in b], ARRIVAL_LINES_SCHEMA))
    want = sorted((r.user_id, r.start_seq, r.close_reason, r.event_count)
                  for r in S.sessions_marker_or_timeout(stored.where("user_id <> 9"), 60).collect())
    assert got == want


def test_running_word_count_equals_stored_count(spark, scratch_dir):
    rows = [(i, T0 + dt.timedelta(seconds=7 * i), line) for i, line in
            enumerate(["a b a", "b c", "", "  ", "c  c "])]
    src = _stage_batches(spark, os.path.join(scratch_dir, "src"), [rows[:2], rows[2:4], rows[4:]],
                         ARRIVAL_LINES_SCHEMA)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    q = TX.start_running_counts(read_arrival_lines_stream(spark, os.path.join(src, "*")), out, ck,
                                available_now=True)
    q.awaitTermination(180)
    got = {r.word: r["count"] for r in TX.read_running_counts(spark, out).collect()}
    assert got == {"a": 2, "b": 2, "c": 3, "": 2}


def test_text_folders_per_batch_read_back(spark, scratch_dir):
    src = _stage_batches(spark, os.path.join(scratch_dir, "src"), _txn_batches(), ENVELOPE_SCHEMA)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    q = D.start_batches(read_topic_archive_stream(spark, os.path.join(src, "*")), D.text_per_batch(out), ck,
                        available_now=True)
    q.awaitTermination(120)
    folders = sorted(d for d in os.listdir(out) if d.startswith("batch_id="))
    assert folders == ["batch_id=0", "batch_id=1", "batch_id=2"]
    lines = [r.value for r in spark.read.text(os.path.join(out, "batch_id=1")).collect()]
    assert sorted(lines) == ["4000000000000002,t2,2026-05-04T00:00:02.000Z,grocery,m0,12.50,40.5,-74.25",
                             "4000000000000003,t3,2026-05-04T00:00:03.000Z,grocery,m1,13.50,40.5,-74.25"]


def _txn_line(n, seconds, merchant="m1", amt="1.00"):
    t = T0 + dt.timedelta(seconds=seconds)
    return f"4{n:015d},t{n},{t.strftime('%Y-%m-%dT%H:%M:%S.%f')[:-3]}Z,grocery,{merchant},{amt},1.0,2.0"


def test_watermarked_stream_equals_stored_rule(spark, scratch_dir):
    from riffle.operators.windows import watermarked_sliding_totals
    from riffle.streaming.windows import watermarked_totals_stream
    from riffle.operators.transactions import parse_transactions
    # made-up transactions: batch 2 carries one row far behind the watermark and
    # one inside it; the last batch only moves the watermark far ahead
    plan = [[(0, 1000)], [(3, 1003)], [(1, 1000 - 700), (2, 1000 - 500)], [(4, 1010)], [(5, 100000)]]
    batches = [[(None, _txn_line(n, s).encode(), "card-txn", 0, n, T0 + dt.timedelta(seconds=1000 + b), 0)
                for n, s in rows] for b, rows in enumerate(plan)]
    src = _stage_batches(spark, os.path.join(scratch_dir, "src"), batches, ENVELOPE_SCHEMA)
    txn = parse_transactions(read_topic_archive_stream(spark, os.path.join(src, "*")))
    q = (watermarked_totals_stream(txn, "10 minutes").writeStream.format("memory").queryName("wm_out")
         .option("checkpointLocation", os.path.join(scratch_dir, "ck")).outputMode("append")
         .trigger(availableNow=True).start())
    q.awaitTermination(180)
    streamed = {(r.window_start, r.merchant): (r.txn_count, r.total_amt) for r in spark.sql("SELECT * FROM wm_out").collect()}
    stored_rows = spark.createDataFrame([r for b in batches for r in b], ENVELOPE_SCHEMA)
    stored = parse_transactions(stored_rows, keep=["timestamp"]).withColumn("b", F.col("timestamp"))
    expect = {(r.window_start, r.merchant): (r.txn_count, r.total_amt) for r in
              watermarked_sliding_totals(stored, "trans_time", "b", ["merchant"], "amt", 600).collect()}
    final_window_starts = {k for k in expect if k[0] >= T0.replace(tzinfo=None) + dt.timedelta(seconds=99000)}
    assert streamed == {k: v for k, v in expect.items() if k not in final_window_starts}


def test_ingest_job_splits_valid_and_rejected(spark, scratch_dir):
    from riffle.streaming.jobs import ingest_batches
    batches = _txn_batches()
    batches[1].append((None, b"not,a,transaction", "card-txn", 9, 9, T0, 0))
    src = _stage_batches(spark, os.path.join(scratch_dir, "src"), batches, ENVELOPE_SCHEMA)
    valid_dir, rej_dir = os.path.join(scratch_dir, "valid"), os.path.join(scratch_dir, "rejects")
    shown = []
    q = D.start_batches(read_topic_archive_stream(spark, os.path.join(src, "*")),
                        ingest_batches(valid_dir, rej_dir, show_preview=False), os.path.join(scratch_dir, "ck"),
                        available_now=True)
    q.awaitTermination(120)
    assert spark.read.parquet(valid_dir).count() == 6
    assert [r.reason for r in spark.read.parquet(rej_dir).collect()] == ["too_few_fields"]
    assert not shown


def test_running_count_recovers_after_restart(spark, scratch_dir):
    rows = [(i, T0 + dt.timedelta(seconds=7 * i), line) for i, line in enumerate(["a b", "b", "c a", "a"])]
    src = os.path.join(scratch_dir, "src")
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    _stage_batches(spark, src, [rows[:2]], ARRIVAL_LINES_SCHEMA)
    TX.start_running_counts(read_arrival_lines_stream(spark, os.path.join(src, "*")), out, ck,
                            available_now=True).awaitTermination(120)
    spark.createDataFrame(rows[2:], ARRIVAL_LINES_SCHEMA).coalesce(1).write.parquet(os.path.join(src, "part-late"))
    TX.start_running_counts(read_arrival_lines_stream(spark, os.path.join(src, "*")), out, ck,
                            available_now=True).awaitTermination(120)
    got = {r.word: r["count"] for r in TX.read_running_counts(spark, out).collect()}
    assert got == {"a": 3, "b": 2, "c": 1}


def test_stream_accumulation_equals_stored_snapshot_and_archive(spark, scratch_dir):
    batches = _page_batches()[:3]
    src = _stage_batches(spark, os.path.join(scratch_dir, "src"), batches, ARRIVAL_LINES_SCHEMA)
    events = parse_user_events(read_arrival_lines_stream(spark, os.path.join(src, "*")))
    ck, arch = os.path.join(scratch_dir, "ck"), os.path.join(scratch_dir, "archive")
    SS.start_accumulation(events, arch, ck, available_now=True).awaitTermination(180)
    stored = parse_user_events(spark.createDataFrame([r for b in batches for r in b], ARRIVAL_LINES_SCHEMA))

    def key(rows):
        return sorted((r.user_id, tuple(e.seq for e in r.events)) for r in rows)

    assert key(SS.read_open_sessions(spark, ck).collect()) == key(S.sessions_open_snapshot(stored).collect())
    assert key(spark.read.parquet(arch).collect()) == key(S.session_archive_by_batch(stored).collect())


def test_stream_gap_sessions_equal_stored(spark, scratch_dir):
    batches = _page_batches()
    src = _stage_batches(spark, os.path.join(scratch_dir, "src"), batches, ARRIVAL_LINES_SCHEMA)
    events = parse_user_events(read_arrival_lines_stream(spark, os.path.join(src, "*")))
    q = (SS.gap_sessions_stream(events, 60, "1 minute").writeStream.format("memory").queryName("gap_out")
         .option("checkpointLocation", os.path.join(scratch_dir, "ck")).outputMode("append")
         .trigger(availableNow=True).start())
    q.awaitTermination(180)
    got = sorted((r.user_id, r.event_count, tuple(r.pages)) for r in spark.sql("SELECT * FROM gap_out").collect())
    stored = parse_user_events(spark.createDataFrame([r for b in batches for r in b], ARRIVAL_LINES_SCHEMA))
    want = sorted((r.user_id, r.event_count, tuple(r.pages))
                  for r in S.sessions_event_time_gap(stored.where("user_id <> 9"), 60).collect())
    assert got == want


def test_checkpointed_per_batch_counts_equal_stored(spark, scratch_dir):
    from riffle.operators.words import word_count_per_batch
    rows = [(i, T0 + dt.timedelta(seconds=3 * i), line) for i, line in
            enumerate(["a b a", "b c", "", "  ", "c  c ", "a", "z"])]
    # An interval may lie in two batches, and a line may come long after its interval.
    src = _stage_batches(spark, os.path.join(scratch_dir, "src"), [rows[4:], rows[:1], rows[1:4]], ARRIVAL_LINES_SCHEMA)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    for _ in range(2):
        TX.start_per_batch_counts(read_arrival_lines_stream(spark, os.path.join(src, "*")), out, ck,
                                  available_now=True).awaitTermination(180)
    stored = word_count_per_batch(spark.createDataFrame(rows, ARRIVAL_LINES_SCHEMA)).select("batch_start", "word", "count")
    assert sorted(TX.read_per_batch_counts(spark, out).collect()) == sorted(stored.collect())


def test_saved_model_scores_a_stream(spark, scratch_dir, data_root):
    from riffle.plans import fraud, inputs as I
    from riffle.streaming.jobs import start_fraud_scoring
    base = os.path.join(data_root, "sf0.001")
    model_path = os.path.join(scratch_dir, "model")
    fraud.fraud_model_train(spark, base, model_path=model_path).count()
    src = _stage_batches(spark, os.path.join(scratch_dir, "src"), _txn_batches(), ENVELOPE_SCHEMA)
    out = os.path.join(scratch_dir, "scores")
    start_fraud_scoring(read_topic_archive_stream(spark, os.path.join(src, "*")),
                        I.current_cardholders(spark, base), model_path, out,
                        os.path.join(scratch_dir, "ck"), available_now=True).awaitTermination(180)
    scores = spark.read.parquet(out).collect()
    assert len(scores) == 6 and all(0.0 <= r.score <= 1.0 for r in scores)


def test_archive_copies_are_delivered_once(spark, scratch_dir):
    batches = _txn_batches()
    batches[2].append(batches[0][0])   # a stored copy of an earlier record
    src = _stage_batches(spark, os.path.join(scratch_dir, "src"), batches, ENVELOPE_SCHEMA)
    out, offs = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "offsets")
    q = D.start_batches(read_topic_archive_stream(spark, os.path.join(src, "*")),
                        D.at_least_once_batch(out, offs), os.path.join(scratch_dir, "ck"),
                        available_now=True)
    q.awaitTermination(120)
    assert spark.read.parquet(out).count() == 6


def test_late_partition_loses_nothing(spark, scratch_dir):
    # Partition 1 is two hours behind partition 0 and most records come again in a later batch.
    from riffle.streaming.offsets import BLOCK
    batches = [[(None, _txn_line(n, n).encode(), "card-txn", p, n * (BLOCK // 2), T0 + dt.timedelta(hours=2 * (1 - p), seconds=n), 0)
                for p in (0, 1) for n in range(first, first + 12)] for first in (0, 8, 4, 30)]
    src = _stage_batches(spark, os.path.join(scratch_dir, "src"), batches, ENVELOPE_SCHEMA)
    out, values = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "values")
    stream = read_topic_archive_stream(spark, os.path.join(src, "*"))
    D.start_batches(stream, D.at_least_once_batch(out, os.path.join(scratch_dir, "offsets")), os.path.join(scratch_dir, "ck"),
                    available_now=True).awaitTermination(180)
    D.start_topic_values(stream, values, os.path.join(scratch_dir, "ck-values"), available_now=True).awaitTermination(180)
    want = sorted({(r[3], r[4]) for batch in batches for r in batch})
    for folder in (out, values):
        assert sorted((r["partition"], r["offset"]) for r in spark.read.parquet(folder).collect()) == want


def test_ranges_merge_as_offsets_arrive():
    import numpy as np
    from riffle.streaming.offsets import BLOCK, LANES, merged, place_in_lane, seen
    rng = np.random.default_rng(1)
    starts = ends = np.zeros(0, np.int64)
    held = set()
    for _ in range(40):
        new = np.setdiff1d(rng.integers(0, 300, 12), sorted(held))
        starts, ends = merged(new, starts, ends)
        held |= set(new.tolist())
        assert [bool(x) for x in seen(np.arange(-2, 305), starts, ends)] == [i in held for i in range(-2, 305)]
        assert (starts[1:] > ends[:-1]).all()
    lane = np.concatenate([np.arange(BLOCK) + b * BLOCK for b in (0, LANES, 2 * LANES)])
    assert place_in_lane(lane).tolist() == list(range(3 * BLOCK))


def test_windows_over_panes_with_raw_copy(spark, scratch_dir):
    from riffle.operators.transactions import parse_transactions
    from riffle.operators.windows import sliding_totals
    from riffle.streaming.windows import start_windows_with_raw
    # Made-up transactions in three batches, then one far ahead that closes all windows before it.
    plan = [[(n, (7 * n) % 90 + 40 * b) for n in range(20 * b, 20 * b + 20)] for b in range(3)] + [[(99, 100_000)]]
    batches = [[(None, _txn_line(n, s, f"m{n % 3}", f"{n}.37").encode(), "card-txn", 0, n, T0, 0) for n, s in rows] for rows in plan]
    src = _stage_batches(spark, os.path.join(scratch_dir, "src"), batches, ENVELOPE_SCHEMA)
    txn = parse_transactions(read_topic_archive_stream(spark, os.path.join(src, "*")))
    totals, raw = os.path.join(scratch_dir, "totals"), os.path.join(scratch_dir, "raw")
    for q in start_windows_with_raw(txn, totals, raw, os.path.join(scratch_dir, "ck"), available_now=True):
        q.awaitTermination(180)
    stored = parse_transactions(spark.createDataFrame([r for b in batches for r in b], ENVELOPE_SCHEMA))
    want = sliding_totals(stored.where("trans_id <> 't99'"), "trans_time", ["merchant"], "amt")
    columns = ["window_start", "window_end", "merchant", "txn_count", "total_amt"]
    assert sorted(spark.read.parquet(totals).select(columns).collect()) == sorted(want.select(columns).collect())
    assert sorted(spark.read.parquet(raw).collect()) == sorted(stored.collect())


def test_stream_updates_and_archive_equal_stored_sessions(spark, scratch_dir):
    batches = _page_batches()
    src = _stage_batches(spark, os.path.join(scratch_dir, "src"), batches, ARRIVAL_LINES_SCHEMA)
    events = parse_user_events(read_arrival_lines_stream(spark, os.path.join(src, "*")))
    stored = parse_user_events(spark.createDataFrame([r for b in batches for r in b], ARRIVAL_LINES_SCHEMA))
    out, archive = os.path.join(scratch_dir, "updates"), os.path.join(scratch_dir, "archive")
    (SS.session_updates_stream(events).writeStream.format("parquet").option("path", out)
     .option("checkpointLocation", os.path.join(scratch_dir, "ck")).trigger(availableNow=True).start().awaitTermination(180))

    def updates(df):
        return sorted((r["seq"], r["user_id"], r["session"] and [e["seq"] for e in r["session"]]) for r in df.collect())
    assert updates(spark.read.parquet(out)) == updates(S.session_event_updates(stored))
    SS.start_session_archive(events, archive, os.path.join(scratch_dir, "ck-archive"), available_now=True).awaitTermination(180)
    # The last user's session is still open.
    want = sorted((r["user_id"], r["time"], r["page"]) for r in stored.where("user_id <> 9").collect())
    assert sorted((r["user_id"], r["time"], r["page"]) for r in SS.read_session_archive(spark, archive).collect()) == want
