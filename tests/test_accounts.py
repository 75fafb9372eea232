"""Card accounts kept by a stream, in a folder and in a database."""

from __future__ import annotations

import datetime as dt
import os
import sqlite3

from riffle.operators.accounts import ACCOUNT_COLUMNS
from riffle.sources.topic import ENVELOPE_SCHEMA, read_topic_archive_stream
from riffle.streaming.accounts import account_batches, database_store, folder_store, read_folder_store
from riffle.streaming.delivery import start_batches

T0 = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
# Made-up transactions (card, second, merchant, amount) in three batches: a correction in the second, a retry in the third.
BATCHES = [[("41", 1, "a", "10.50"), ("42", 2, "b", "1.00")], [("41", 1, "a", "8.25"), ("41", 5, "c", "2.00")],
           [("41", 5, "c", "2.00"), ("43", 7, "d", "3.10")]]
WANT = {"41": ("Ann", 2, 10.25, "c"), "42": (None, 1, 1.0, "b"), "43": ("Bo", 1, 3.1, "d")}


def _run(spark, folder, store):
    """Runs the stream; the second batch fails after its accounts are written, and is replayed."""
    for number, batch in enumerate(BATCHES):
        rows = [(None, f"{card},t{at},2026-05-04T00:00:{at:02d}.000Z,x,{merchant},{amt},1.0,2.0".encode(), "card-txn", 0, 10 * number + i,
                 T0 + dt.timedelta(seconds=10 * number), 0) for i, (card, at, merchant, amt) in enumerate(batch)]
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.parquet(f"{folder}/src/part-{number}")
    customers = spark.createDataFrame([("41", "Ann", "Lee", "Town", "NY"), ("43", "Bo", "Ray", "Ville", "TX"), ("99", "No", "One", "x", "y")],
                                      "cc_num string, first string, last string, city string, state string").persist()
    failures = []

    def fail_once(batch_id, step):
        if batch_id == 1 and step == "written" and not failures:
            failures.append(batch_id)
            raise RuntimeError("made up for the test")
    for _ in range(2):
        handler = account_batches(customers, store, f"{folder}/table", f"{folder}/offsets", fail_once)
        query = start_batches(read_topic_archive_stream(spark, f"{folder}/src/*"), handler, f"{folder}/ck", available_now=True)
        try:
            query.awaitTermination(180)
        except Exception:
            assert failures == [1]
    assert failures == [1] and spark.read.parquet(f"{folder}/offsets").select("batch_id").distinct().count() == 3


def test_accounts_in_a_folder(spark, scratch_dir):
    _run(spark, scratch_dir, folder_store(f"{scratch_dir}/accounts"))
    got = read_folder_store(spark, f"{scratch_dir}/accounts").collect()
    assert {r["cc_num"]: (r["first"], r["txn_count"], float(r["total_amt"]), r["last_merchant"]) for r in got} == WANT and len(got) == 3


def test_accounts_compare_only_rows_of_changed_cards(spark, scratch_dir):
    plans, keep = {}, folder_store(f"{scratch_dir}/accounts")

    def store(rows, batch_id):
        plans[batch_id] = rows._jdf.queryExecution().optimizedPlan().toString()
        keep(rows, batch_id)
    _run(spark, scratch_dir, store)
    # The first batch is all there is: the table is read once. Later, other cards leave before their rows are compared.
    assert plans[0].count(" parquet") == 1 and "LeftSemi" not in plans[0]
    for later in (plans[1], plans[2]):
        assert later.index("LeftSemi") > later.index("Aggregate [cc_num") and "trans_time" in later[:later.index("LeftSemi")].split("Aggregate [")[-1]


def test_accounts_in_a_database(spark, scratch_dir):
    # A local file stands for the database; each partition opens a connection of its own.
    path = os.path.join(scratch_dir, "accounts.db")

    def connect():
        import sqlite3
        sqlite3.register_adapter(__import__("decimal").Decimal, float)
        return sqlite3.connect(path, timeout=60)
    with sqlite3.connect(path) as db:
        db.execute(f"CREATE TABLE accounts ({', '.join(ACCOUNT_COLUMNS)}, UNIQUE (cc_num))")
    _run(spark, scratch_dir, database_store(connect, "accounts"))
    with sqlite3.connect(path) as db:
        got = db.execute("SELECT cc_num, first, txn_count, total_amt, last_merchant FROM accounts").fetchall()
    assert {r[0]: r[1:] for r in got} == WANT and len(got) == 3
