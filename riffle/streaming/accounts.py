"""Card accounts kept up to date in a keyed store as transactions arrive.

Each batch first goes to the card table, where a correction replaces the record that it
corrects. The accounts of the batch's cards are then computed anew from that table and
upserted. As they are whole values and not increments, a batch that is replayed after a
crash leaves the store as it was. The batch's offsets are recorded last.
"""

from __future__ import annotations

import posixpath
import sys
from collections.abc import Callable, Iterator
from itertools import islice

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riffle.functions.shipping import ship_with_tasks
from riffle.operators.accounts import ACCOUNT_COLUMNS, accounts_of
from riffle.operators.delivery import latest_per_key
from riffle.streaming.delivery import Hook, exactly_once_batch, holds_only_batch, read_card_table

Store = Callable[[DataFrame, int], None]


def folder_store(path: str) -> Store:
    """Upserts into a folder of the cluster's shared storage: each batch's rows in a folder of
    their own, which a replay replaces. `read_folder_store` gives the latest row of each key."""
    def upsert(rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(posixpath.join(path, f"batch_id={batch_id}"))
    return upsert


def read_folder_store(spark: SparkSession, path: str, key: str = "cc_num") -> DataFrame:
    rows = spark.read.parquet(path)
    columns = [c for c in rows.columns if c not in (key, "batch_id")]
    return latest_per_key(rows, [key], F.col("batch_id"), columns)


def database_store(connect: Callable[[], object], table: str, key: str = "cc_num", mark: str = "?", chunk: int = 1000) -> Store:
    """Upserts into a database table with a unique `key`, over one connection per partition.

    `connect` opens a DB-API connection inside the task, and `mark` is its placeholder. A
    partition is one transaction: a task that fails leaves nothing behind, and its retry
    writes all rows again."""
    def upsert(rows: DataFrame, batch_id: int) -> None:
        names = rows.columns
        changes = ", ".join(f"{c} = excluded.{c}" for c in names if c != key)
        statement = (f"INSERT INTO {table} ({', '.join(names)}) VALUES ({', '.join([mark] * len(names))}) "
                     f"ON CONFLICT ({key}) DO UPDATE SET {changes}")

        def write(partition: Iterator[Row]) -> None:
            connection = connect()
            try:
                cursor = connection.cursor()
                while some := [tuple(row) for row in islice(partition, chunk)]:
                    cursor.executemany(statement, some)
                connection.commit()
            finally:
                connection.close()
        rows.foreachPartition(write)
    return upsert


def account_batches(current_customers: DataFrame, store: Store, table_dir: str, offsets_dir: str,
                    hook: Hook = lambda batch_id, step: None) -> Callable[[DataFrame, int], None]:
    """Batch handler that keeps the accounts of `store` current. Load `current_customers` once
    and persist it: every batch looks customers up in it."""
    def run(batch: DataFrame, batch_id: int) -> None:
        def after(done: int, step: str) -> None:
            if step == "written":
                spark = batch.sparkSession
                changed = None  # all cards of the table
                if not holds_only_batch(spark, table_dir, done):
                    changed = spark.read.parquet(posixpath.join(table_dir, f"batch_id={done}")).select("cc_num").distinct()
                table = read_card_table(spark, table_dir, ["merchant", "amt"], changed)
                store(accounts_of(table, current_customers).select(*ACCOUNT_COLUMNS), done)
            hook(done, step)
        exactly_once_batch(table_dir, offsets_dir, after)(batch, batch_id)
    return run


ship_with_tasks(sys.modules[__name__])
