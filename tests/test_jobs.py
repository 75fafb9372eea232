"""Named jobs on the stored tables: partition laws between valid and rejected
rows, and brute-force Python restatements of the record rules."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from riffle.plans import cards, clicks, delivery, text, windows

UTC = dt.timezone.utc
TIME_RE = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}(Z|[+-]\d{2}:\d{2})$")
NUM_RE = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$")


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def _table(base, name):
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def _time(s):
    if s is None or not TIME_RE.match(s) or not s.isascii():
        return None
    try:
        return dt.datetime.fromisoformat(s.replace("Z", "+00:00"))
    except ValueError:
        return None


def _java_split(text, sep):
    parts = text.split(sep)
    while parts and parts[-1] == "" and len(parts) > 1:
        parts.pop()
    if parts == [""] and text != "":
        return []
    return parts


def _brute_csv(base):
    """Valid comma-separated transactions by a plain Python reading of the rules."""
    seen, out = set(), {}
    for r in _table(base, "txn_feed"):
        key = (r["topic"], r["partition"], r["offset"])
        if key in seen:
            continue
        seen.add(key)
        v = r["value"]
        if not v:
            continue
        try:
            s = v.decode("utf-8")
        except UnicodeDecodeError:
            continue
        f = _java_split(s, ",")
        if len(f) < 8 or _time(f[2]) is None or not all(NUM_RE.match(x) for x in f[5:8]):
            continue
        out[key] = (f[0], f[1], _time(f[2]), f[3], f[4], float(f[5].strip()), float(f[6].strip()),
                    float(f[7].strip()))
    return seen, out


def test_csv_ingest_matches_brute_force_and_partitions_records(spark, base):
    records, expect = _brute_csv(base)
    got = {(r.topic, r.partition, r.offset): (r.cc_num, r.trans_id, r.trans_time.astimezone(UTC), r.category,
                                             r.merchant, r.amt, r.merch_lat, r.merch_long)
           for r in cards.ingest_transactions_csv(spark, base).collect()}
    assert got == expect
    rejects = {(r.topic, r.partition, r.offset) for r in cards.transaction_rejects(spark, base).collect()}
    assert not (rejects & set(got)) and rejects | set(got) == records


def test_page_views_and_cardholders_partition_their_input(spark, base):
    lines = {r["seq"] for r in _table(base, "page_view_lines")}
    valid = {r.seq for r in clicks.ingest_user_events(spark, base).collect()}
    bad = {r.seq for r in clicks.page_view_rejects(spark, base).collect()}
    assert not (valid & bad) and valid | bad == lines
    header = "cc_num,first,last,gender,street,city,state,zip,lat,long,job,dob"
    data_lines = {(r["file_name"], r["line_no"]) for r in _table(base, "cardholder_lines")
                  if r["line"].rstrip("\r") not in ("", header)}
    ok = {(r.file_name, r.line_no) for r in cards.ingest_cardholders(spark, base).collect()}
    rej = {(r.file_name, r.line_no) for r in cards.cardholder_rejects(spark, base).collect()}
    assert not (ok & rej) and ok | rej == data_lines


def test_lookup_keeps_every_transaction_once(spark, base):
    n = cards.ingest_transactions_csv(spark, base).count()
    looked = cards.enrich_broadcast_lookup(spark, base)
    assert looked.count() == n
    assert looked.select("topic", "partition", "offset").distinct().count() == n
    latest = cards.cardholder_latest(spark, base)
    assert latest.count() == latest.select("cc_num").distinct().count()
    unmatched = {r.cc_num for r in cards.unmatched_cards(spark, base).collect()}
    missing = {r.cc_num for r in looked.where("first IS NULL AND last IS NULL").collect()}
    assert missing == unmatched


def test_quality_report_counts(spark, base):
    report = {r.topic: r for r in cards.feed_quality_report(spark, base).collect()}
    csv = report["card-txn"]
    records, valid = _brute_csv(base)
    assert csv.records == len(records) and csv.valid == len(valid)
    assert csv.invalid == csv.records - csv.valid
    assert csv.archive_copies == len(_table(base, "txn_feed")) - len(records)


def test_word_counts_match_python(spark, base):
    lines = _table(base, "text_lines")

    def tokens(line):
        if line == "":
            return [""]
        stripped = line.rstrip(" ")
        return [] if stripped == "" else stripped.split(" ")

    expect = Counter(t for r in lines for t in tokens(r["line"]))
    got = {r.word: r["count"] for r in text.word_count_running(spark, base).collect()}
    assert got == dict(expect)
    n = sum(expect.values())
    frequent = {r.word: r.approx_count for r in text.frequent_words_approx(spark, base).collect()}
    assert {w for w, c in expect.items() if c >= 0.001 * n} <= set(frequent)
    assert all(expect[w] >= 0.0005 * n and abs(c - expect[w]) <= 0.0001 * n for w, c in frequent.items())


def test_card_table_and_history(spark, base):
    table = delivery.card_table_exactly_once(spark, base)
    assert table.count() == table.select("cc_num", "trans_time").distinct().count()
    hist = delivery.card_history(spark, base).collect()
    by_card = {}
    for r in hist:
        by_card.setdefault(r.cc_num, []).append((r.trans_time, r.recency_rank))
    for rows in by_card.values():
        rows.sort(reverse=True)
        assert [rank for _, rank in rows] == list(range(1, len(rows) + 1))


def test_approximate_reports_meet_their_bounds(spark, base):
    txn = cards.ingest_transactions_csv(spark, base).collect()
    amounts = {}
    cards_per = {}
    for r in txn:
        amounts.setdefault(r.merchant, []).append(r.amt)
        hour = r.trans_time.astimezone(UTC).replace(minute=0, second=0, microsecond=0)
        cards_per.setdefault((hour, r.merchant), set()).add(r.cc_num)
    for r in windows.merchant_amount_quantiles_approx(spark, base).collect():
        vals = sorted(amounts[r.merchant])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(p - math.ceil(q * n)) <= 0.01 * n + 1 for p in positions)
    for r in windows.merchant_distinct_cards_approx(spark, base).collect():
        exact = len(cards_per[(r.window_start.astimezone(UTC), r.merchant)])
        assert abs(r.approx_cards - exact) <= 0.10 * exact + 1


def test_text_lines_read_back(spark, base):
    from riffle.operators.transactions import parse_transactions
    out = delivery.transactions_to_text_per_batch(spark, base)
    original = {(r.topic, r.partition, r.offset): r for r in cards.ingest_transactions_csv(spark, base).collect()}
    back = spark.createDataFrame(
        [(None, r.line.encode(), r.topic, r.partition, r.offset, None, 0) for r in out.collect()],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
        "timestamp_type int")
    reread = {(r.topic, r.partition, r.offset): r for r in parse_transactions(back).collect()}
    assert set(reread) == set(original)
    for k, r in reread.items():
        o = original[k]
        assert (r.cc_num, r.trans_id, r.trans_time, r.category, r.merchant, r.amt) == \
               (o.cc_num, o.trans_id, o.trans_time, o.category, o.merchant, o.amt)


def test_quarantines_partition_every_feed(spark, base):
    for valid_job, reject_job, feed in [
            (cards.normalize_json_transactions, cards.json_transaction_rejects, "txn_json_feed"),
            (cards.ingest_transactions_avro, cards.avro_transaction_rejects, "txn_avro_feed"),
            (cards.ingest_transactions_labeled, cards.labeled_transaction_rejects, "txn_labeled_feed")]:
        records = {(r["topic"], r["partition"], r["offset"]) for r in _table(base, feed)}
        ok = {(r.topic, r.partition, r.offset) for r in valid_job(spark, base).collect()}
        bad = {(r.topic, r.partition, r.offset) for r in reject_job(spark, base).collect()}
        assert not (ok & bad) and ok | bad == records, feed


def test_auc_report_equals_pairwise_count(spark):
    from riffle.operators.fraud import auc_report
    rows = [(0.1, 0), (0.4, 1), (0.4, 0), (0.35, 1), (0.8, 1), (0.2, 0), (0.2, 0)]
    df = spark.createDataFrame(rows, "score double, fraud int")
    pos = [s for s, f in rows if f == 1]
    neg = [s for s, f in rows if f == 0]
    pairs = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    got = auc_report(df).first()
    assert got.rows == 7 and got.frauds == 3 and abs(got.auc - pairs / (len(pos) * len(neg))) < 1e-12


def test_record_reports_match_brute_force(spark, base):
    from decimal import Decimal
    _, valid = _brute_csv(base)
    arrival = {(r["topic"], r["partition"], r["offset"]): r["timestamp"] for r in _table(base, "txn_feed")}

    groups = {}
    for k, f in valid.items():
        groups.setdefault(f, []).append(k)
    expect_dedupe = {min(ks, key=lambda k: (arrival[k], k[1], k[2])): len(ks) for ks in groups.values()}
    got_dedupe = {(r.topic, r.partition, r.offset): r.copies
                  for r in cards.dedupe_transaction_records(spark, base).collect()}
    assert got_dedupe == expect_dedupe

    by_key = {}
    for f in valid.values():
        by_key.setdefault((f[0], f[2]), []).append(f)
    expect_corr = {}
    for key, fs in by_key.items():
        versions = {(f[1], f[3], f[4], f[5], f[6], f[7]) for f in fs}
        if len(versions) > 1:
            expect_corr[key] = (len(fs), len(versions), min(f[5] for f in fs), max(f[5] for f in fs))
    got_corr = {(r.cc_num, r.trans_time.astimezone(UTC)): (r.records, r.versions, r.min_amt, r.max_amt)
                for r in cards.transaction_corrections(spark, base).collect()}
    assert got_corr == expect_corr

    hours = {}
    for f in valid.values():
        h = f[2].astimezone(UTC).replace(minute=0, second=0, microsecond=0)
        n, total, top, merchants = hours.get((f[0], h), (0, Decimal("0"), None, set()))
        hours[(f[0], h)] = (n + 1, total + Decimal(f"{f[5]:.2f}"), f[5] if top is None else max(top, f[5]),
                            merchants | {f[4]})
    expect_hours = {k: (n, t, m, len(ms)) for k, (n, t, m, ms) in hours.items()}
    got_hours = {(r.cc_num, r.hour_start.astimezone(UTC)): (r.txn_count, r.total_amt, r.max_amt, r.merchants)
                 for r in cards.card_hourly_activity(spark, base).collect()}
    assert got_hours == expect_hours

    expect_late = {k for k, f in valid.items() if (arrival[k] - f[2]).total_seconds() > 600}
    got_late = {(r.topic, r.partition, r.offset) for r in cards.late_transactions(spark, base).collect()}
    assert got_late == expect_late


def _brute_cardholders(base):
    header = "cc_num,first,last,gender,street,city,state,zip,lat,long,job,dob"
    out = []
    for r in _table(base, "cardholder_lines"):
        line = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        if line in ("", header):
            continue
        f = _java_split(line, ",")
        if len(f) >= 12 and _time(f[11]) is not None:
            out.append((r["file_name"], r["line_no"], f))
    return out


def test_cardholder_joins_match_brute_force(spark, base):
    from decimal import Decimal
    holders = _brute_cardholders(base)
    latest = {}
    for file_name, line_no, f in sorted(holders, key=lambda x: (x[0].encode(), x[1])):
        latest[f[0]] = (file_name, line_no, f[6])
    got_latest = {r.cc_num: (r.file_name, r.line_no, r.state)
                  for r in cards.cardholder_latest(spark, base).collect()}
    assert got_latest == latest

    _, valid = _brute_csv(base)
    lines_per_card = Counter(f[0] for _, _, f in holders)
    assert cards.enrich_transactions(spark, base).count() == sum(lines_per_card[f[0]] for f in valid.values())

    spend = {}
    for f in valid.values():
        state = latest.get(f[0], (None, None, None))[2]
        n, cards_seen, total = spend.get((state, f[3]), (0, set(), Decimal("0")))
        spend[(state, f[3])] = (n + 1, cards_seen | {f[0]}, total + Decimal(f"{f[5]:.2f}"))
    expect = {k: (n, len(c), t) for k, (n, c, t) in spend.items()}
    got = {(r.state, r.category): (r.txn_count, r.card_count, r.total_amt)
           for r in cards.spend_by_state_category(spark, base).collect()}
    assert got == expect


WS = re.compile(r"[ \t\n\x0b\f\r]")


def _brute_events(base):
    events = []
    for r in _table(base, "page_view_lines"):
        line = r["line"]
        f = WS.split(line)
        while len(f) > 1 and f[-1] == "":
            f.pop()
        if f == [""] and line != "":
            f = []
        if len(f) < 4 or _time(f[1]) is None or not re.match(r"^[+-]?[0-9]+$", f[0]):
            continue
        if not -2**31 <= int(f[0]) < 2**31 or f[3].lower() not in ("true", "false"):
            continue
        events.append((r["seq"], r["arrived_at"], int(f[0]), f[1], _time(f[1]), f[2], f[3].lower() == "true"))
    return sorted(events)


def test_sessions_match_brute_force(spark, base):
    events = _brute_events(base)
    assert {r.seq for r in clicks.ingest_user_events(spark, base).collect()} == {e[0] for e in events}
    by_user = {}
    for e in events:
        by_user.setdefault(e[2], []).append(e)

    marker, archive, open_now, gaps = [], [], [], []
    for user, evs in by_user.items():
        run = []
        for e in evs:
            run.append(e)
            if e[6]:
                marker.append((user, sum(x[6] for x in evs if x[0] < run[0][0]), run[0][0], len(run)))
                run = []
        batches = {}
        for e in evs:
            batches.setdefault(int(e[1].timestamp() // 5), []).append(e)
        acc = []
        for b in sorted(batches):
            acc += batches[b]
            if any(x[6] for x in batches[b]):
                archive.append((user, b * 5, tuple(x[0] for x in acc)))
                acc = []
        if acc:
            open_now.append((user, tuple(x[0] for x in acc)))
        by_time = sorted(evs, key=lambda x: (x[4], x[0]))
        cur = [by_time[0]]
        for prev, e in zip(by_time, by_time[1:]):
            if (e[4] - prev[4]).total_seconds() > 60:
                gaps.append((user, len(cur), tuple(x[5] for x in cur)))
                cur = []
            cur.append(e)
        gaps.append((user, len(cur), tuple(x[5] for x in cur)))

    got_marker = sorted((r.user_id, r.session_no, r.start_seq, r.event_count)
                        for r in clicks.sessions_closed_by_marker(spark, base).collect())
    assert got_marker == sorted(marker)
    got_archive = sorted((r.user_id, round(r.close_batch_start.timestamp()), tuple(e.seq for e in r.events))
                         for r in clicks.session_archive_by_batch(spark, base).collect())
    assert got_archive == sorted(archive)
    got_open = sorted((r.user_id, tuple(e.seq for e in r.events))
                      for r in clicks.sessions_open_snapshot(spark, base).collect())
    assert got_open == sorted(open_now)
    got_gaps = sorted((r.user_id, r.event_count, tuple(r.pages))
                      for r in clicks.sessions_event_time_gap(spark, base).collect())
    assert got_gaps == sorted(gaps)


def test_standard_cardholder_read_matches_csv_module(spark, base):
    import csv
    int_re, num_re = re.compile(r"^[+-]?[0-9]+$"), re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")

    def typed(value, kind):
        if value is None or value == "":
            return None
        if kind == "int":
            return int(value) if int_re.match(value) and -2**31 <= int(value) < 2**31 else None
        if kind == "long":
            return int(value) if int_re.match(value) and -2**63 <= int(value) < 2**63 else None
        if kind == "double":
            return float(value) if num_re.match(value) else None
        if kind == "time":
            return _time(value)
        return value

    kinds = ["long"] + ["str"] * 6 + ["int", "double", "double", "str", "time"]
    expect = {}
    for r in _table(base, "cardholder_lines"):
        line = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        if r["line_no"] == 1 or line == "":
            continue
        fields = next(csv.reader([line]))
        fields += [None] * (12 - len(fields))
        expect[(r["file_name"], r["line_no"])] = tuple(typed(v, k) for v, k in zip(fields[:12], kinds))
    got = {}
    for r in cards.cardholders_inferred(spark, base).collect():
        vals = list(r)[2:]
        vals[11] = None if vals[11] is None else vals[11].astimezone(UTC)
        got[(r.file_name, r.line_no)] = tuple(vals)
    assert got == {k: tuple(v if not isinstance(v, dt.datetime) else v.astimezone(UTC) for v in vs)
                   for k, vs in expect.items()}


def _brute_json(base):
    """Snake-case records by partition and offset: text members as they are, numbers as decimals, null unless one object."""
    records = {}
    for r in _table(base, "txn_json_feed"):
        if r["topic"] == "card-txn-json-snake":
            try:
                members = json.loads((r["value"] or b"").decode(), parse_float=str, parse_int=str)
            except ValueError:
                members = None
            names = ["cc_num", "trans_num", "trans_time", "category", "merchant", "amt", "merch_lat", "merch_long"]
            records[r["partition"], r["offset"]] = tuple(members.get(n) if isinstance(members, dict) else None for n in names)
    return records


def test_json_members_and_joins_match_brute_force(spark, base):
    records = _brute_json(base)

    def plain(value):
        return value if value is None or not NUM_RE.match(value) else float(value)
    got = {(r["partition"], r["offset"]): tuple(r)[2:] for r in cards.json_snake_to_columns(spark, base).collect()}
    assert {k: tuple(map(plain, v)) for k, v in got.items()} == {k: tuple(map(plain, v)) for k, v in records.items()}
    standard = Counter(str(r["cc_num"]) for r in cards.cardholders_inferred(spark, base).collect())
    want = sum(standard[v[0]] for v in records.values() if v[0] is not None)
    joined = cards.enrich_json_transactions(spark, base).select("partition", "offset", "cc_num", "file_name", "line_no").collect()
    assert len(joined) == len(set(joined)) == want and all(records[r[0], r[1]][0] == r[2] for r in joined)

    typed = {k for k, v in records.items() if None not in v and _time(v[2]) and all(NUM_RE.match(x) for x in v[5:])}
    customers = Counter(r["cc_num"] for r in cards.ingest_cardholders(spark, base).collect())
    inferred = cards.enrich_inferred_json(spark, base).collect()
    assert Counter((r["partition"], r["offset"]) for r in inferred) == Counter({k: customers[records[k][0]] for k in typed if customers[records[k][0]]})
