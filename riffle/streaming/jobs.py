"""Streaming ingest and enrichment jobs, per-batch previews and table writers."""

from __future__ import annotations

import os
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riffle.functions.shipping import ship_with_tasks
from riffle.operators import fraud as Fr
from riffle.operators.cardholders import prepare_dimension
from riffle.operators.delivery import card_history_layout
from riffle.operators.enrich import inner_enrich
from riffle.operators.transactions import parse_transactions, transaction_rejects

BatchHandler = Callable[[DataFrame, int], None]


def preview(n: int = 10, order: tuple[str, ...] = ("partition", "offset"),
            show: Callable[[DataFrame], None] | None = None) -> BatchHandler:
    """Console-style preview of each batch: its first `n` rows in a fixed order.
    The top-n is taken per task before rows meet, so only n rows per task move."""
    def run(batch: DataFrame, batch_id: int) -> None:
        head = batch.orderBy(*order).limit(n)
        if show is None:
            print(f"-------- batch {batch_id} --------")
            head.show(n, truncate=False)
        else:
            show(head)
    return run


class RowWriter:
    """Row writer for `writeStream.foreach`: opens a client per task, gives it every row and
    closes it. A task that fails is run again with all of its rows, so `send` must bear repeats.

    `connect(partition, batch)` returns the client, and `send(client, row)` delivers a row."""

    def __init__(self, connect: Callable[[int, int], object], send: Callable[[object, Row], None]):
        self.connect, self.send = connect, send

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self.client = self.connect(partition_id, epoch_id)
        return True

    def process(self, row: Row) -> None:
        self.send(self.client, row)

    def close(self, error: Exception | None) -> None:
        if hasattr(getattr(self, "client", None), "close"):
            self.client.close()


def transform_batches(fn: Callable[[DataFrame], DataFrame], then: BatchHandler) -> BatchHandler:
    """Applies a table-to-table function to each batch before `then`; for
    functions that only work on stored data (sorting, limits, joins with
    freshly read tables)."""
    def run(batch: DataFrame, batch_id: int) -> None:
        then(batch.transform(fn), batch_id)
    return run


def chain(*handlers: BatchHandler) -> BatchHandler:
    """Runs several batch handlers on one persisted copy of the batch."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for h in handlers:
                h(batch, batch_id)
        finally:
            batch.unpersist()
    return run


def ingest_batches(valid_dir: str, rejects_dir: str, on_error: str = "quarantine",
                   show_preview: bool = True) -> BatchHandler:
    """Per batch: typed transactions to `valid_dir`, invalid records with their
    reason to `rejects_dir` (each batch in its own folder, rewritten whole on
    replay), or a failure on the first invalid record when on_error="fail"."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            valid = parse_transactions(batch, on_error="fail" if on_error == "fail" else "drop")
            valid.write.mode("overwrite").parquet(os.path.join(valid_dir, f"batch_id={batch_id}"))
            if on_error == "quarantine":
                (transaction_rejects(batch).write.mode("overwrite")
                 .parquet(os.path.join(rejects_dir, f"batch_id={batch_id}")))
            if show_preview:
                preview()(valid, batch_id)
        finally:
            batch.unpersist()
    return run


def enrichment_stream(records: DataFrame, customers: DataFrame) -> DataFrame:
    """Stream-to-static inner join of parsed transactions with customer lines.
    Each batch's join is planned from its measured sizes."""
    txn = parse_transactions(records)
    return inner_enrich(txn, customers, [
        "topic", "partition", "offset", "file_name", "line_no", "cc_num", "trans_time", "category",
        "merchant", "amt", "first", "last", "gender", "city", "state", "job"])


def start_enrichment(records: DataFrame, customers: DataFrame, out_dir: str, checkpoint_dir: str,
                     trigger_seconds: int = 10, available_now: bool = False) -> StreamingQuery:
    """Writes enriched transactions. Customers are parsed and cached once, for all batches."""
    writer = (enrichment_stream(records, prepare_dimension(customers)).writeStream.format("parquet")
              .option("path", out_dir).option("checkpointLocation", checkpoint_dir).outputMode("append"))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=f"{trigger_seconds} seconds"))
    return writer.start()


def write_card_history(table: DataFrame, path: str, partitions: int | None = None) -> None:
    """Stores the keyed card table grouped by card, newest first within a card."""
    card_history_layout(table, partitions).write.mode("overwrite").parquet(path)


def start_fraud_scoring(records: DataFrame, current_customers: DataFrame, model_path: str, out_dir: str,
                        checkpoint_dir: str, threshold: float = 0.5,
                        available_now: bool = False) -> StreamingQuery:
    """Scores every incoming transaction with a saved fraud model and flags
    likely fraud. The customer dimension is static and prepared once; the
    fitted pipeline is a plain projection, so scoring runs inside each batch."""
    model = Fr.load_model(model_path)
    feats = Fr.fraud_features(parse_transactions(records), current_customers)
    scored = Fr.score(model, feats).select(
        "topic", "partition", "offset", "cc_num", "trans_time", "amt", "score",
        (F.col("score") >= F.lit(threshold)).alias("flagged"))
    writer = (scored.writeStream.format("parquet").option("path", out_dir)
              .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


ship_with_tasks(sys.modules[__name__])
