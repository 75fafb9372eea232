"""Enrichment of transactions with customer data, joined on card number.

Inner joins keep every matching pair (repeated customer lines multiply);
lookups keep every transaction and take one current customer per card. Adaptive
execution broadcasts the customers if they measure below the session's threshold,
and else splits skewed cards (one card may hold a large share of all traffic).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def inner_enrich(transactions: DataFrame, customers: DataFrame, columns: list[str],
                 key: str = "cc_num") -> DataFrame:
    """Every (transaction, customer line) pair with equal card text, as `columns`
    (the key is the transaction's; other names must be unique to one side)."""
    c = customers.select(F.col(key).alias("_ck"), *[x for x in customers.columns
                                                     if x != key and x in columns])
    joined = transactions.join(c, transactions[key] == c["_ck"], "inner")
    return joined.select(*columns)


def lookup_enrich(transactions: DataFrame, current_customers: DataFrame, txn_cols: list[str],
                  cust_cols: list[str], key: str = "cc_num", on_miss: str = "null") -> DataFrame:
    """Each transaction once, with its card's current customer columns; on a
    miss the columns are null, or with on_miss="fail" the job stops naming the card."""
    if on_miss not in ("null", "fail"):
        raise ValueError("on_miss must be 'null' or 'fail'")
    dim = current_customers.select(F.col(key).alias("_ck"), *cust_cols, F.lit(True).alias("_hit"))
    joined = transactions.join(dim, transactions[key] == dim["_ck"], "left")
    if on_miss == "fail":
        joined = joined.where(F.coalesce(F.col("_hit"), F.raise_error(
            F.concat(F.lit("unknown card: "), F.coalesce(F.col(key), F.lit("<null>")))).cast("boolean")))
    return joined.select(*txn_cols, *cust_cols)
