"""Stored layouts, file lines, row writers and keyed reductions."""

from __future__ import annotations

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from riffle.operators.cardholders import store_by_card
from riffle.operators.enrich import inner_enrich
from riffle.operators.reduce import reduce_by_key
from riffle.sources.lines import read_csv_inferred, read_files_as_lines
from riffle.sources.topic import ENVELOPE_SCHEMA, kafka_options, read_topic_archive_stream
from riffle.streaming import jobs
from riffle.streaming.offsets import progress_ranges

T0 = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)


def _archive(spark, folder, batches):
    """Made-up transactions, one file per batch."""
    for number, cards in enumerate(batches):
        rows = [(None, f"{c},t{i},2026-05-04T00:00:{i:02d}.000Z,x,m{i % 2},{i}.50,1.0,2.0".encode(), "card-txn", 0, 10 * number + i, T0, 0)
                for i, c in enumerate(cards)]
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.parquet(f"{folder}/part-{number}")
    return read_topic_archive_stream(spark, f"{folder}/*")


def test_stored_customers_are_joined_where_they_lie(spark):
    customers = spark.createDataFrame([(str(i), f"n{i}") for i in range(50)], "cc_num string, first string")
    store_by_card(customers, "customers_by_card", 8)
    txn = spark.createDataFrame([(i, str(i % 60)) for i in range(200)], "offset long, cc_num string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = inner_enrich(txn, spark.table("customers_by_card"), ["offset", "cc_num", "first"])
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1 and "Bucketed: true" in plan
        assert joined.count() == sum(i % 60 < 50 for i in range(200))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.sql("DROP TABLE customers_by_card")


def test_lines_of_a_file_read_by_many_tasks(spark, scratch_dir):
    lines = [f"line {i}" + " x" * (i % 7) + ("\r" if i % 50 == 0 else "") for i in range(3000)] + ["", ""]
    for name in ("a.txt", "b.txt"):
        with open(os.path.join(scratch_dir, name), "w", newline="") as out:
            out.write("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        got = read_files_as_lines(spark, scratch_dir)
        rows = sorted((os.path.basename(r["file_name"]), r["line_no"], r["line"]) for r in got.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert rows == [(name, i, line) for name in ("a.txt", "b.txt") for i, line in enumerate(lines, 1)]


def test_inferred_columns(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "customers.csv"), "w") as out:
        out.write('cc_num,first,job,dob\n4001,Ada,"Clerk, senior",1980-02-03T00:00:00.000+05:30\n')
    df = read_csv_inferred(spark, scratch_dir)
    assert dict(df.dtypes) == {"cc_num": "int", "first": "string", "job": "string", "dob": "timestamp"}
    assert df.first()["job"] == "Clerk, senior"


def test_reduction_with_a_function_of_ones_own(spark):
    # Two thirds of the rows have one key.
    rows = [("hot" if i % 3 else f"k{i % 5}", 6 * (i + 1)) for i in range(900)] + [("hot", None), (None, 8), (None, 12)]
    want = {}
    for key, value in rows:
        if value is not None:
            want[key] = math.gcd(want.get(key, 0), value)
    df = spark.createDataFrame(rows, "k string, v long").repartition(6)
    for held in (100_000, 2):
        assert {r["k"]: r["v"] for r in reduce_by_key(df, "k", "v", math.gcd, held).collect()} == want


def test_row_writer_sees_every_row(spark, scratch_dir):
    out = os.path.join(scratch_dir, "sent")
    os.mkdir(out)
    failed = os.path.join(scratch_dir, "failed")

    def connect(partition, batch):
        return open(os.path.join(out, f"{batch}-{partition}"), "a")

    def send(client, row):
        client.write(f"{row['offset']}\n")
    stream = _archive(spark, os.path.join(scratch_dir, "src"), [["1", "2", "3"], ["4"]])

    def fail_once(client, row):
        send(client, row)
        if row["offset"] == 1 and not os.path.exists(failed):
            open(failed, "w").close()
            client.flush()
            raise RuntimeError("made up for the test")
    for _ in range(2):
        query = (stream.writeStream.foreach(jobs.RowWriter(connect, fail_once)).trigger(availableNow=True)
                 .option("checkpointLocation", os.path.join(scratch_dir, "ck")).start())
        try:
            query.awaitTermination(120)
        except Exception:
            assert os.path.exists(failed)
    sent = sorted(int(line) for name in os.listdir(out) for line in open(os.path.join(out, name)))
    assert sent == [0, 0, 1, 1, 2, 10]


def test_batch_handlers(spark, scratch_dir):
    shown, kept = [], []
    handler = jobs.transform_batches(lambda df: df.where("offset <> 1"), jobs.chain(
        jobs.preview(2, show=lambda df: shown.append([r["offset"] for r in df.collect()])), lambda df, batch: kept.append((batch, df.count()))))
    stream = _archive(spark, os.path.join(scratch_dir, "src"), [["1", "2", "3", "4"], ["5"]])
    stream.writeStream.foreachBatch(handler).trigger(availableNow=True).option("checkpointLocation", os.path.join(scratch_dir, "ck")).start().awaitTermination(120)
    assert shown == [[0, 2], [10]] and kept == [(0, 3), (1, 1)]


def test_enriched_stream(spark, scratch_dir):
    customers = spark.createDataFrame([("f", i, str(i), "Ann", "Lee", "F", "Town", "NY", "clerk") for i in (1, 2, 2)],
                                      "file_name string, line_no int, cc_num string, first string, last string, gender string, city string, state string, job string")
    stream = _archive(spark, os.path.join(scratch_dir, "src"), [["1", "9"], ["2"]])
    out = os.path.join(scratch_dir, "out")
    jobs.start_enrichment(stream, customers, out, os.path.join(scratch_dir, "ck"), available_now=True).awaitTermination(120)
    assert sorted(r["cc_num"] for r in spark.read.parquet(out).collect()) == ["1", "2", "2"]


def test_card_history_is_stored_newest_first(spark, scratch_dir):
    rows = [(str(i % 3), T0 + dt.timedelta(minutes=i * 7 % 100)) for i in range(100)]
    jobs.write_card_history(spark.createDataFrame(rows, "cc_num string, trans_time timestamp"), scratch_dir + "/history", 4)
    files = spark.read.parquet(scratch_dir + "/history").select("*", F.input_file_name().alias("f")).collect()
    for name in {r["f"] for r in files}:
        own = [(r["cc_num"], -r["trans_time"].timestamp()) for r in files if r["f"] == name]
        assert own == sorted(own)


def test_offset_ranges_of_idle_partitions():
    # Made-up progress of a query on a topic with three partitions, one of them new.
    progress = {"batchId": 7, "sources": [{"startOffset": '{"card-txn":{"0":5,"1":9}}', "endOffset": '{"card-txn":{"0":8,"1":9,"2":4}}'}]}
    assert progress_ranges(progress) == [(7, "card-txn", 0, 5, 8), (7, "card-txn", 1, 9, 9), (7, "card-txn", 2, 0, 4)]
    assert kafka_options("host:1", "card-txn")["startingOffsets"] == "earliest"
