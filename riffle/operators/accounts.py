"""One account per card: its current customer beside its spending so far."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffle.operators.windows import exact_total

ACCOUNT_COLUMNS = ["cc_num", "first", "last", "city", "state", "txn_count", "total_amt", "last_time", "last_merchant", "last_amt"]


def accounts_of(card_table: DataFrame, current_customers: DataFrame) -> DataFrame:
    """Accounts of all cards in the keyed card table; without a customer their columns are null."""
    spent = card_table.groupBy("cc_num").agg(
        F.count(F.lit(1)).alias("txn_count"), exact_total(F.col("amt"), "decimal(38,2)").alias("total_amt"),
        F.max_by(F.struct("trans_time", "merchant", "amt"), "trans_time").alias("_last"))
    customers = current_customers.select("cc_num", "first", "last", "city", "state")
    return (spent.join(customers, "cc_num", "left")
            .withColumns({"last_time": F.col("_last.trans_time"), "last_merchant": F.col("_last.merchant"), "last_amt": F.col("_last.amt")})
            .select(*ACCOUNT_COLUMNS))
