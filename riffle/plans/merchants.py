"""Reports per merchant that look at a card's or a day's whole history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle.operators.delivery import CARD_KEY
from riffle.operators.transactions import parse_transactions
from riffle.operators.windows import exact_total
from riffle.plans import inputs as I
from riffle.sources.topic import batch_start

TOTAL = "decimal(38,2)"


def merchant_fraud_exposure(spark: SparkSession, base: str) -> DataFrame:
    """Where cards may have been compromised: per merchant, the cards that paid there
    before their first fraud or had none, and how many of them saw a fraud later.

    Payments are first reduced to one row per merchant and card. Repeated records
    change neither the earliest payment nor the earliest fraud."""
    fraud = parse_transactions(I.raw_feed(spark, base, I.LABELED_FEED), labeled=True)
    plain = parse_transactions(I.raw_feed(spark, base, I.CSV_FEED))
    columns = ["cc_num", "merchant", "trans_time"]
    paid = (plain.select(*columns).union(fraud.select(*columns))
            .groupBy("merchant", "cc_num").agg(F.min("trans_time").alias("earliest")))
    first_fraud = fraud.where("fraud = 1").groupBy("cc_num").agg(F.min("trans_time").alias("defrauded"))
    exposed = paid.join(first_fraud, "cc_num", "left").where("defrauded IS NULL OR earliest < defrauded")
    return exposed.groupBy("merchant").agg(
        F.count(F.lit(1)).alias("exposed_cards"), F.count("defrauded").alias("later_fraud_cards"),
        (F.count("defrauded") / F.count(F.lit(1))).alias("fraud_share"))


def merchant_daily_settlement(spark: SparkSession, base: str) -> DataFrame:
    """Each merchant's takings per UTC day of payment: as known when the day closed, and
    after late arrivals and corrections, which may move an amount to another merchant."""
    txn = I.transactions(spark, base, keep=["timestamp"], columns=[*CARD_KEY, "merchant", "amt", "timestamp"])
    day_us = 86_400 * 1_000_000
    day = F.floor(F.unix_micros("trans_time") / F.lit(day_us))
    order = F.struct(batch_start(F.col("timestamp")), "partition", "offset")
    in_time = F.unix_micros("timestamp") < (day + 1) * day_us
    row = F.struct("merchant", "amt")
    table = txn.groupBy(*CARD_KEY).agg(F.max_by(row, F.when(in_time, order)).alias("closing"),
                                       F.max_by(row, order).alias("final"))
    states = table.select(day.alias("day"), F.explode(F.array(
        F.struct(F.lit(True).alias("closing"), F.col("closing").alias("row")),
        F.struct(F.lit(False).alias("closing"), F.col("final").alias("row")))).alias("s")).where("s.row IS NOT NULL")
    totals = states.groupBy("day", F.col("s.row.merchant").alias("merchant"), F.col("s.closing").alias("closing")).agg(
        F.count(F.lit(1)).alias("n"), exact_total(F.col("s.row.amt"), TOTAL).alias("amt"))

    def state(closing: bool, name: str):
        mine = F.col("closing") == closing
        rows = F.coalesce(F.sum(F.when(mine, F.col("n"))), F.lit(0))
        return (rows.alias(f"{name}_count"),
                F.when(rows == 0, F.lit(0).cast(TOTAL)).otherwise(F.max(F.when(mine, F.col("amt")))).alias(f"{name}_amt"))

    return (totals.groupBy("day", "merchant").agg(*state(True, "closing"), *state(False, "final"))
            .select(F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "merchant", "closing_count", "closing_amt",
                    "final_count", "final_amt", F.try_subtract("final_amt", "closing_amt").alias("adjustment")))
