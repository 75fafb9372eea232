"""What a card did before each of its transactions: time and distance since the last
one, and the number and sum of those in the 24 hours before.

Only strictly earlier transactions count, so later arrivals of the card never change
a row. Work is dealt out by card and hour, so even a card with a large share of all
traffic spreads over many tasks. What lies before an hour, and the card's customer,
come from a table with one row per card and hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riffle.functions.parse import padded_decimal

HOUR = 3600 * 1_000_000
EARTH_RADIUS_KM = 6371.0
YEAR_SECONDS = 365.25 * 86400


def coordinate(value: Column, limit: int) -> Column:
    """The number of degrees, or null beyond `limit` on either side."""
    return F.when(F.abs(value) <= limit, value)


def great_circle_km(lat: Column, long: Column, other_lat: Column, other_long: Column) -> Column:
    """Distance on a sphere by the haversine formula; null if a coordinate is missing or out of range."""
    a, b = (F.radians(coordinate(c, 90)) for c in (lat, other_lat))
    across = F.radians(coordinate(other_long, 180)) - F.radians(coordinate(long, 180))
    half = F.sin((b - a) / 2) ** 2 + F.cos(a) * F.cos(b) * F.sin(across / 2) ** 2
    return F.asin(F.sqrt(F.when(half > 1, 1.0).otherwise(half))) * (2 * EARTH_RADIUS_KM)


def _in_hour(transactions: DataFrame) -> DataFrame:
    """Adds what the card did in the same hour before each transaction (`before`, `own_n`, `own_amt`)
    and in the same hour of the day before, unless more than 24 hours ago (`old_n`, `old_amt`)."""
    # A copy of each transaction, 24 hours later, counts until then.
    day = F.col("day")
    rows = transactions.withColumn("day", F.explode(F.array(F.lit(0), F.lit(1)))).select(
        "cc_num", "day", "amt", (F.col("hour") + 24 * day).alias("hour"), (F.col("at") + 24 * HOUR * day).alias("at"),
        *[F.when(day == 0, F.col(c)).alias(c) for c in ("topic", "partition", "offset", "merch_lat", "merch_long", "fraud")])
    in_hour = Window.partitionBy("cc_num", "hour")
    not_older = in_hour.orderBy(F.col("at").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select("*", F.sum("day").over(not_older).alias("old_n"),
                       F.coalesce(F.sum(F.when(day == 1, F.col("amt"))).over(not_older), F.lit(0)).alias("old_amt")).where("day = 0")
    earlier = in_hour.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    return rows.select("*", _latest().over(earlier).alias("before"), F.count(F.lit(1)).over(earlier).alias("own_n"),
                       F.coalesce(F.sum("amt").over(earlier), F.lit(0)).alias("own_amt")).drop("day", "amt")


def _latest() -> Column:
    """Time and place of the latest transaction; of several at one instant, the greatest topic position."""
    return F.max_by(F.struct("at", "merch_lat", "merch_long"), F.struct("at", "topic", "partition", "offset"))


def _before_hour(transactions: DataFrame) -> DataFrame:
    """One row per card and hour with a transaction: the latest one before that hour
    (`hour_before`), and the number and sum of those in the 23 hours before."""
    instants = transactions.groupBy("cc_num", "at").agg(F.count(F.lit(1)).alias("n"), F.sum("amt").alias("amt"), _latest().alias("here"))
    hours = instants.groupBy("cc_num", F.floor(F.col("at") / F.lit(HOUR)).alias("hour")).agg(
        F.sum("n").alias("n"), F.sum("amt").alias("amt"), F.max_by("here", "at").alias("here"))
    by_hour = Window.partitionBy("cc_num").orderBy("hour")
    between = by_hour.rangeBetween(-23, -1)
    return hours.select("cc_num", "hour", F.lag("here").over(by_hour).alias("hour_before"),
                        *[F.coalesce(F.sum(c).over(between), F.lit(0)).alias(f"hours_{c}") for c in ("n", "amt")])


def card_activity_features(transactions: DataFrame, current_customers: DataFrame) -> DataFrame:
    """One row per transaction with its card's history and its customer's distance and age.

    `prev_seconds` and `prev_km` lead back to the card's latest earlier transaction (of
    several at one instant, the greatest topic position), `home_km` to the customer's
    address. Without such a transaction, a customer or a usable coordinate they are null;
    the count and sum of the last 24 hours are then 0.
    """
    home = current_customers.select(F.col("cc_num").alias("_holder"), F.unix_micros("dob").alias("_born"),
                                    padded_decimal(F.col("lat")).alias("_lat"), padded_decimal(F.col("long")).alias("_long"))
    # Both uses below ask for a card and an hour, so that Spark reads the transactions once for both.
    timed = (transactions.withColumn("at", F.unix_micros("trans_time")).withColumn("hour", F.floor(F.col("at") / F.lit(HOUR)))
             .where("cc_num IS NOT NULL AND hour IS NOT NULL"))
    hours = _before_hour(timed).join(home, F.col("cc_num") == F.col("_holder"), "left")
    joined = _in_hour(timed).join(hours, ["cc_num", "hour"]).withColumn("_last", F.coalesce("before", "hour_before"))

    def total(c: str) -> Column:
        return F.col(f"own_{c}") + F.col(f"hours_{c}") + F.col(f"old_{c}")

    at, here = F.col("at"), (F.col("merch_lat"), F.col("merch_long"))
    return joined.select(
        "topic", "partition", "offset", "cc_num", F.timestamp_micros("at").alias("trans_time"), "fraud",
        ((at - F.col("_last.at")) / 1e6).alias("prev_seconds"),
        great_circle_km(F.col("_last.merch_lat"), F.col("_last.merch_long"), *here).alias("prev_km"),
        total("n").alias("txns_24h"), total("amt").cast("double").alias("amt_24h"),
        great_circle_km(F.col("_lat"), F.col("_long"), *here).alias("home_km"),
        ((at - F.col("_born")) / 1e6 / YEAR_SECONDS).alias("age_years"))
