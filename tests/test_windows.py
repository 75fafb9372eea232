"""Sliding, tumbling and watermarked windows against brute-force expectations."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from riffle.operators.windows import (incremental_totals, sliding_totals, tumbling_totals,
                                      watermarked_sliding_totals, window_rows)

UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)


def _ts(seconds: float) -> dt.datetime:
    return EPOCH + dt.timedelta(seconds=seconds)


def _rows(spark, data):
    return spark.createDataFrame([(_ts(t), m, a) for t, m, a in data],
                                 "trans_time timestamp, merchant string, amt double")


def test_sliding_windows_small_case(spark):
    df = _rows(spark, [(1, "m1", 10.00), (4, "m2", 5.50), (5, "m1", 2.25), (31, "m1", 1.00), (31, "m1", 4.00)])
    got = {(r.merchant, round(r.window_end.timestamp())): (r.total_amt, r.txn_count)
           for r in sliding_totals(df, "trans_time", ["merchant"], "amt").collect()}
    assert len(got) == 18
    assert got[("m1", 5)] == (Decimal("10.00"), 1)
    assert all(got[("m1", e)] == (Decimal("12.25"), 2) for e in (10, 15, 20, 25, 30))
    assert got[("m1", 35)] == (Decimal("7.25"), 3)
    assert all(got[("m1", e)] == (Decimal("5.00"), 2) for e in (40, 45, 50, 55, 60))
    assert all(got[("m2", e)] == (Decimal("5.50"), 1) for e in (5, 10, 15, 20, 25, 30))
    assert window_rows(df, "trans_time").count() == 30


def _brute_windows(data, length=30, slide=5):
    out = {}
    for t, m, a in data:
        first = (int(t // slide) - length // slide + 1) * slide
        for start in range(first, int(t // slide) * slide + 1, slide):
            n, s = out.get((start, m), (0, Decimal("0")))
            out[(start, m)] = (n + 1, s + Decimal(str(a)))
    return out


def test_sliding_and_tumbling_match_brute_force(spark):
    rnd = random.Random(5)
    # made-up amounts at random times, some before the epoch
    data = [(rnd.uniform(-100, 400), f"m{rnd.randint(0, 3)}", round(rnd.uniform(0, 50), 2)) for _ in range(300)]
    got = {(round(r.window_start.timestamp()), r.merchant): (r.txn_count, r.total_amt)
           for r in sliding_totals(_rows(spark, data), "trans_time", ["merchant"], "amt").collect()}
    assert got == _brute_windows(data)
    tumble = {round(r.window_start.timestamp()): r.txn_count
              for r in tumbling_totals(_rows(spark, data), "trans_time", "amt", 5).collect()}
    expect = {}
    for t, _, _ in data:
        expect[int(t // 5) * 5] = expect.get(int(t // 5) * 5, 0) + 1
    assert tumble == expect


def test_incremental_windows_match_brute_force(spark):
    rnd = random.Random(6)
    # Made-up amounts: some merchants pause for hours, one has no name.
    data = [(rnd.choice([0, 5000, 9000]) + rnd.uniform(-100, 200), rnd.choice(["a", "b", None]), round(rnd.uniform(-9, 50), 2)) for _ in range(150)]
    want = _brute_windows(data)

    def totals(**options):
        rows = incremental_totals(_rows(spark, data), "trans_time", ["merchant"], "amt", **options).collect()
        found = {(round(r.window_start.timestamp()), r.merchant): (r.txn_count, r.total_amt) for r in rows}
        assert len(found) == len(rows)
        return found
    assert totals() == want
    last = max(start for start, _ in want)
    idle = {(start, m): (0, Decimal("0.00")) for m in ("a", "b", None)
            for start in range(min(s for s, k in want if k == m), last + 1, 5)}
    assert totals(keep_idle=True) == idle | want


def test_windows_with_amounts_too_large(spark):
    df = _rows(spark, [(1, "m", 1e17), (31, "m", 2.0)])
    got = {round(r.window_start.timestamp()): r.total_amt for r in incremental_totals(df, "trans_time", ["merchant"], "amt").collect()}
    assert got[0] is None and got[5] == got[30] == Decimal("2.00")


def test_watermark_drops_rows_for_closed_windows(spark):
    # batch 0 sees time 1000; batch 1 then has a row at 1000 - 700 (late: its
    # windows ended before the watermark 1000 - 600) and one at 1000 - 500.
    data = [(1000, "m", 1.0, 0), (300, "m", 2.0, 1), (500, "m", 4.0, 1)]
    df = spark.createDataFrame([(_ts(t), m, a, b) for t, m, a, b in data],
                               "trans_time timestamp, merchant string, amt double, batch long")
    got = watermarked_sliding_totals(df, "trans_time", "batch", ["merchant"], "amt", 600).collect()
    totals = sorted({float(r.total_amt) for r in got})
    assert totals == [1.0, 4.0]
    assert len(got) == 12
