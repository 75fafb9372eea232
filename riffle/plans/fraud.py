"""Fraud jobs: train on the labeled feed, report held-out quality, score the live feed."""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riffle.operators import fraud as Fr
from riffle.operators.card_activity import card_activity_features
from riffle.plans import inputs as I
from riffle.session import run_folder

# The held-out day: transactions on this UTC date are scored, never trained on.
TEST_DAY = dt.date(2026, 5, 5)
FLAG_THRESHOLD = 0.5


def _day_bounds(day: dt.date):
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    return F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")


def labeled_features(spark: SparkSession, base: str) -> DataFrame:
    labeled = I.labeled_transactions(spark, base).where(F.col("fraud").isin(0, 1))
    return Fr.fraud_features(labeled, I.current_cardholders(spark, base))


def split_by_day(features: DataFrame, day: dt.date = TEST_DAY) -> tuple[DataFrame, DataFrame]:
    lo, hi = _day_bounds(day)
    on_day = (F.col("trans_time") >= lo) & (F.col("trans_time") < hi)
    return features.where(~on_day), features.where(on_day)


def fraud_model_train(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Train on every labeled day but the held-out one and score the held-out day.
    With `model_path` the fitted pipeline is saved for the scoring job."""
    train, test = split_by_day(labeled_features(spark, base))
    model = Fr.train_fraud_model(train)
    if model_path:
        Fr.save_model(model, model_path)
    return Fr.score(model, test).select("topic", "partition", "offset", "fraud", "score")


def held_out_auc(spark: SparkSession, base: str) -> float:
    """Area under the ROC curve on the held-out day."""
    return Fr.area_under_roc(fraud_model_train(spark, base))


def fraud_model_auc(spark: SparkSession, base: str) -> DataFrame:
    """One-row report of the held-out day: rows, frauds and the area under the
    ROC curve, computed as a rank statistic by Spark (no rows reach the driver)."""
    scored = fraud_model_train(spark, base)
    return Fr.auc_report(scored)


def fraud_scoring_stream(spark: SparkSession, base: str, model_path: str | None = None) -> DataFrame:
    """Every valid comma-separated transaction scored by the fraud model (loaded
    from `model_path`, or trained on the whole labeled feed), with a flag for
    likely fraud. The same function scores a streaming DataFrame."""
    if model_path:
        model = Fr.load_model(model_path)
    else:
        model = Fr.train_fraud_model(labeled_features(spark, base))
    feats = Fr.fraud_features(I.transactions(spark, base), I.current_cardholders(spark, base))
    scored = Fr.score(model, feats)
    return scored.select("topic", "partition", "offset", "cc_num", "trans_time", "amt", "score",
                         (F.col("score") >= F.lit(FLAG_THRESHOLD)).alias("flagged"))


def transaction_fraud_features(spark: SparkSession, base: str) -> DataFrame:
    """Feature table for fraud models over both comma-separated feeds: each transaction
    with its card's recent activity, travel, distance from home and customer age. The
    table is written to a folder of its own and read back."""
    columns = ["topic", "partition", "offset", "cc_num", "trans_time", "amt", "merch_lat", "merch_long"]
    plain = I.transactions(spark, base, columns=columns).withColumn("fraud", F.lit(None).cast("int"))
    labeled = I.labeled_transactions(spark, base).select(*columns, "fraud")
    path = posixpath.join(run_folder(spark, "fraud-features"), "features")
    card_activity_features(plain.union(labeled), I.current_cardholders(spark, base)).write.parquet(path)
    return spark.read.parquet(path)
