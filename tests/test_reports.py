"""Merchant, card and page reports against plain-Python restatements over the parsed tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from riffle.operators.card_activity import card_activity_features
from riffle.operators.page_views import parse_user_events, session_event_lines
from riffle.operators.sessions import number_idle_sessions
from riffle.plans import cards, clicks, delivery, fraud, inputs, merchants, windows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip("no such table set")
    return folder


def cents(amount):
    return Decimal(amount).quantize(Decimal("0.01"), ROUND_HALF_UP)


def utc_day(time):
    return time.astimezone(dt.timezone.utc).date()


def table_at(rows, in_time):
    """The keyed card table from the records for which `in_time` holds."""
    best = {}
    for r in rows:
        if in_time(r):
            key, order = (r.cc_num, r.trans_time), (int(r.timestamp.timestamp() // 5), r.partition, r.offset)
            if key not in best or order > best[key][0]:
                best[key] = (order, r)
    return {key: r for key, (_, r) in best.items()}


def test_settlement_restates_days(spark, base):
    rows = inputs.transactions(spark, base, keep=["timestamp"]).collect()
    sums = defaultdict(lambda: [0, Decimal(0), 0, Decimal(0)])
    for at, rule in ((0, lambda r: utc_day(r.timestamp) <= utc_day(r.trans_time)), (2, lambda r: True)):
        for r in table_at(rows, rule).values():
            entry = sums[(utc_day(r.trans_time), r.merchant)]
            entry[at] += 1
            entry[at + 1] += cents(r.amt)
    got = merchants.merchant_daily_settlement(spark, base).collect()
    assert {(r.day, r.merchant): [r.closing_count, r.closing_amt, r.final_count, r.final_amt] for r in got} == dict(sums)
    assert len(got) == len(sums) and all(r.adjustment == r.final_amt - r.closing_amt for r in got)


def test_accounts_sum_up_the_card_table(spark, base):
    table = table_at(inputs.transactions(spark, base, keep=["timestamp"]).collect(), lambda r: True)
    names = {r.cc_num: r.city for r in inputs.current_cardholders(spark, base).collect()}
    expect = {}
    for (card, _), r in sorted(table.items(), key=lambda item: item[0][1]):
        count, total = expect.get(card, (0, Decimal(0)))[:2]
        expect[card] = (count + 1, total + cents(r.amt), r.merchant, r.amt, names.get(card))
    got = delivery.card_accounts(spark, base).collect()
    assert {r.cc_num: (r.txn_count, r.total_amt, r.last_merchant, r.last_amt, r.city) for r in got} == expect
    assert len(got) == len(expect)


def test_exposure_counts_cards_before_their_first_fraud(spark, base):
    labeled = inputs.labeled_transactions(spark, base).collect()
    first = {}
    for r in labeled:
        if r.fraud == 1:
            first[r.cc_num] = min(first.get(r.cc_num, r.trans_time), r.trans_time)
    exposed = defaultdict(set)
    for r in [*labeled, *inputs.transactions(spark, base).collect()]:
        if r.cc_num not in first or r.trans_time < first[r.cc_num]:
            exposed[r.merchant].add(r.cc_num)
    got = {r.merchant: (r.exposed_cards, r.later_fraud_cards) for r in merchants.merchant_fraud_exposure(spark, base).collect()}
    assert got == {m: (len(cards), len(cards & set(first))) for m, cards in exposed.items()}


def test_page_steps_follow_sessions(spark, base):
    sessions = defaultdict(list)
    for r in number_idle_sessions(inputs.user_events(spark, base)).collect():
        sessions[(r.user_id, r.session_idx)].append((r.seq, r.page, r.arrived_at))
    steps = defaultdict(list)
    for session, views in sessions.items():
        path = [(None, None), *[(page, at) for _, page, at in sorted(views)], (None, None)]
        for (page, at), (following, then) in zip(path, path[1:], strict=False):
            steps[(page, following)].append((session, (then - at) / dt.timedelta(seconds=1) if at and then else None))
    got = {(r.from_page, r.to_page): r for r in clicks.page_transitions(spark, base).collect()}
    assert set(got) == set(steps)
    for pages, taken in steps.items():
        r = got[pages]
        assert r.step_count == len(taken)
        assert r.session_count == len({s for s, _ in taken}) and r.user_count == len({s[0] for s, _ in taken})
        if None in pages:
            assert r.avg_seconds is None
        else:
            assert r.avg_seconds == pytest.approx(sum(x for _, x in taken) / len(taken))


def test_page_steps_keep_no_table_of_sessions(spark, base, capsys):
    """Grouping by session would hold about every step in a task's memory."""
    clicks.page_transitions(spark, base).explain("extended")
    optimized = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    keys = re.findall(r"Aggregate \[([^\]]*)\]", optimized)
    assert any("user_id" in k and "to_page" in k for k in keys)
    assert not any("session_idx" in k for k in keys)


def test_arrival_windows_hold_each_record_six_times(spark, base):
    counts = defaultdict(int)
    for r in inputs.transactions(spark, base).collect():
        counts[r.merchant] += 6
    got = defaultdict(int)
    for r in windows.merchant_spend_by_arrival(spark, base).collect():
        got[r.merchant] += r.txn_count
    assert got == counts


def test_archived_sessions_parse_back_into_their_events(spark, base):
    def events(table):
        return sorted(map(tuple, table.select("user_id", "time", "event_time", "page", "is_last").collect()))

    lines = clicks.session_archive_lines(spark, base).select("line")
    read = parse_user_events(session_event_lines(lines, "line"))
    assert events(read) == events(inputs.user_events(spark, base))


@pytest.mark.parametrize("job, rows", [
    (delivery.deliver_at_most_once, inputs.transactions),
    (delivery.deliver_at_least_once, inputs.transactions),
    (delivery.topic_resume_from_checkpoint, cards.topic_record_values),
])
def test_streams_deliver_each_archived_record_once(spark, base, job, rows):
    got = job(spark, base)
    expect = rows(spark, base).select(*got.columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, expect.collect()))


def arc_km(a, b):
    """Distance by the dot product of unit vectors; None unless both places are on the globe."""
    def unit(place):
        lat, long = (float(x) for x in place)
        if abs(lat) > 90 or abs(long) > 180:
            raise ValueError
        lat, long = math.radians(lat), math.radians(long)
        return math.cos(lat) * math.cos(long), math.cos(lat) * math.sin(long), math.sin(lat)
    try:
        u, v = unit(a), unit(b)
    except (TypeError, ValueError):
        return None
    return 6371 * 2 * math.asin(min(1, math.dist(u, v) / 2))


def expected_features(rows, homes):
    by_card = defaultdict(list)
    for r in rows:
        by_card[r.cc_num].append(r)
    day = dt.timedelta(hours=24)
    for r in rows:
        past = [p for p in by_card[r.cc_num] if p.trans_time < r.trans_time]
        last = max(past, key=lambda p: (p.trans_time, p.topic, p.partition, p.offset), default=None)
        recent = [p.amt for p in past if r.trans_time - p.trans_time <= day]
        home = homes.get(r.cc_num)
        place = r.merch_lat, r.merch_long
        yield (r.topic, r.partition, r.offset), [
            last and (r.trans_time - last.trans_time).total_seconds(),
            last and arc_km((last.merch_lat, last.merch_long), place), len(recent), sum(recent),
            home and arc_km((home.lat, home.long), place),
            home and (r.trans_time - home.dob) / dt.timedelta(days=365.25)]


def assert_features(got, expect):
    names = ["prev_seconds", "prev_km", "txns_24h", "amt_24h", "home_km", "age_years"]
    assert len(got) == len(expect)
    for r in got:
        for name, value in zip(names, expect[(r.topic, r.partition, r.offset)], strict=True):
            assert r[name] == (None if value is None else pytest.approx(value, rel=1e-9, abs=1e-6)), name


def test_features_look_back_over_each_card(spark, base):
    rows = [*inputs.transactions(spark, base).collect(), *inputs.labeled_transactions(spark, base).collect()]
    homes = {r.cc_num: r for r in inputs.current_cardholders(spark, base).collect()}
    got = fraud.transaction_fraud_features(spark, base).collect()
    assert_features(got, dict(expected_features(rows, homes)))
    labels = {(r.topic, r.partition, r.offset): r.asDict().get("fraud") for r in rows}
    assert all(r.fraud == labels[(r.topic, r.partition, r.offset)] for r in got)


def test_features_count_exactly_a_day(spark):
    """Made-up transactions around the edges of hours and of the last 24 hours."""
    start = dt.datetime(2026, 5, 4, 10, tzinfo=dt.timezone.utc)
    seconds = [0, 0, 0.001, 3599.999, 3600, 86400, 86400.001, 86400.002, 90000, 90000, 172800.002, 500000]
    data = [("t", i % 2, i, card, start + dt.timedelta(seconds=s), float(i), 95.0 if i == 4 else 10.0 + i, 179.0 - i, None)
            for card in ("a", "") for i, s in enumerate(seconds, 0 if card else 100)]
    txn = spark.createDataFrame(data, "topic string, partition int, offset long, cc_num string, trans_time timestamp, "
                                      "amt double, merch_lat double, merch_long double, fraud int")
    people = spark.createDataFrame([("a", " 10.5 ", "x", start), ("", "1", " -2", start)],
                                   "cc_num string, lat string, long string, dob timestamp")
    homes = {r.cc_num: r for r in people.collect()}
    assert_features(card_activity_features(txn, people).collect(), dict(expected_features(txn.collect(), homes)))


def test_features_read_their_transactions_once(spark, sf_small):
    columns = ["topic", "partition", "offset", "cc_num", "trans_time", "amt", "merch_lat", "merch_long"]
    txn = inputs.transactions(spark, sf_small, columns=columns).selectExpr("*", "CAST(NULL AS int) AS fraud")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # shows the whole plan before it runs
    try:
        plan = card_activity_features(txn, inputs.current_cardholders(spark, sf_small))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum("FileScan" in line and "offset#" in line for line in plan.splitlines()) == 1, plan


def test_features_leave_out_rows_without_card_or_time(spark):
    """Made-up transactions: one has no card, one no time, one no amount, and one comes twice."""
    start = dt.datetime(1969, 12, 31, 23, 30, tzinfo=dt.timezone.utc)
    later = start + dt.timedelta(hours=1)
    data = [("t", 0, 1, None, start, 1.0), ("t", 0, 2, "a", None, 1.0), ("t", 0, 3, "a", start, None),
            ("t", 0, 4, "a", later, 5.0), ("t", 0, 4, "a", later, 5.0), ("t", 0, 5, "a", later + dt.timedelta(minutes=1), 2.0)]
    txn = spark.createDataFrame(data, "topic string, partition int, offset long, cc_num string, trans_time timestamp, amt double").selectExpr(
        "*", "1D AS merch_lat", "2D AS merch_long", "1 AS fraud")
    people = spark.createDataFrame([("b", "1", "2", start), (None, "1", "2", start)], "cc_num string, lat string, long string, dob timestamp")
    got = [(r.offset, r.prev_seconds, r.txns_24h, r.amt_24h, r.home_km) for r in card_activity_features(txn, people).collect()]
    assert sorted(got) == [(3, None, 0, 0.0, None), (4, 3600.0, 1, 0.0, None), (4, 3600.0, 1, 0.0, None), (5, 60.0, 3, 10.0, None)]
