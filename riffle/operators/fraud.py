"""Fraud model: features from a transaction and its current customer, a
regularised logistic regression trained with Spark ML, and scoring that works
on stored tables and on streams alike (a fitted pipeline is a plain projection).

Fraud is rare (one to two percent), so a small held-out day may hold only a
handful of positives; a low-variance linear model over the strongest signals
(the size of the amount, night-time use, the customer's age and distance) ranks them reliably, where deeper
tree ensembles overfit the few positives and take many Spark jobs to train.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riffle.operators.scan import keyed_scan

# Features the model is fitted on.
MODEL_FEATURES = ["log_amt", "night", "distance", "age_years", "has_customer"]


def fraud_features(transactions: DataFrame, current_customers: DataFrame) -> DataFrame:
    """Transactions with model features; the customer is looked up by card
    (null customer fields when the card is unknown)."""
    cust = current_customers.select(
        F.col("cc_num").alias("_ck"), F.col("dob").alias("_dob"),
        F.col("lat").try_cast("double").alias("_clat"), F.col("long").try_cast("double").alias("_clong"),
        F.col("gender").alias("_gender"))
    joined = transactions.join(cust, transactions["cc_num"] == F.col("_ck"), "left")
    seconds_of_day = F.pmod(F.unix_seconds("trans_time"), F.lit(86400))
    age = (F.unix_seconds("trans_time") - F.unix_seconds("_dob")) / F.lit(365.25 * 86400)
    dist = F.sqrt((F.col("_clat") - F.col("merch_lat")) ** 2 + (F.col("_clong") - F.col("merch_long")) ** 2)
    return (joined
            .withColumn("log_amt", F.log1p(F.greatest(F.col("amt"), F.lit(0.0))))
            .withColumn("hour", (seconds_of_day / 3600).cast("int").cast("double"))
            .withColumn("night", ((F.col("hour") < 6) | (F.col("hour") >= 22)).cast("double"))
            .withColumn("minute_of_day", (seconds_of_day / 60).cast("double"))
            .withColumn("age_years", F.coalesce(age, F.lit(-1.0)))
            .withColumn("distance", F.coalesce(dist, F.lit(-1.0)))
            .withColumn("has_customer", F.col("_ck").isNotNull().cast("double"))
            .withColumn("is_female", (F.upper(F.col("_gender")) == "F").cast("double"))
            .fillna(0.0, ["is_female"])
            .drop("_ck", "_dob", "_clat", "_clong", "_gender"))


def fraud_pipeline(features: list[str] = MODEL_FEATURES, reg_param: float = 0.01) -> Pipeline:
    assemble = VectorAssembler(inputCols=list(features), outputCol="_raw_features", handleInvalid="keep")
    scale = StandardScaler(inputCol="_raw_features", outputCol="features")
    model = LogisticRegression(labelCol="label", featuresCol="features", regParam=reg_param)
    return Pipeline(stages=[assemble, scale, model])


def train_fraud_model(features: DataFrame, columns: list[str] = MODEL_FEATURES) -> PipelineModel:
    """Fit on rows whose `fraud` label is 0 or 1.

    The optimizer passes over the training rows many times, so only the label
    and feature columns are kept in memory (spilling to disk) while it runs;
    a lost block is recomputed from its lineage."""
    train = (features.where(F.col("fraud").isin(0, 1))
             .select(F.col("fraud").cast("double").alias("label"), *columns)
             .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        return fraud_pipeline(columns).fit(train)
    finally:
        train.unpersist()


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Adds `score`, the predicted probability of fraud in [0, 1]."""
    out = model.transform(features)
    return out.withColumn("score", vector_to_array(F.col("probability"))[1]).drop(
        "features", "_raw_features", "rawPrediction", "probability", "prediction")


def area_under_roc(scored: DataFrame) -> float:
    """Area under the ROC curve of `score` against the `fraud` label."""
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                       metricName="areaUnderROC")
    return ev.evaluate(scored.withColumn("label", F.col("fraud").cast("double")))


def auc_report(scored: DataFrame, score_buckets: int = 1000) -> DataFrame:
    """`rows, frauds, auc`: the area under the ROC curve as the Mann-Whitney
    statistic, from average score ranks (ties share their mean rank).

    Ranks come from a keyed scan over score ranges, so no step holds all
    distinct scores in one task."""
    labeled = scored.where(F.col("fraud").isin(0, 1))
    per_score = labeled.groupBy("score").agg(F.count(F.lit(1)).alias("n"), F.sum("fraud").alias("pos"))
    bucket = F.floor(F.greatest(F.least(F.col("score"), F.lit(1.0)), F.lit(0.0)) * F.lit(score_buckets))
    ranked = keyed_scan(per_score, [], [F.col("score")], bucket, counts=["n"])
    ranked = ranked.withColumn("avg_rank", F.col("n_before") + (F.col("n") + 1) / 2.0)
    totals = ranked.agg(F.sum("n").alias("rows"), F.sum("pos").alias("frauds"),
                        F.sum(F.col("pos") * F.col("avg_rank")).alias("rank_sum"))
    pos, neg = F.col("frauds"), F.col("rows") - F.col("frauds")
    auc = (F.col("rank_sum") - pos * (pos + 1) / 2.0) / (pos * neg)
    return totals.select(F.col("rows").cast("bigint"), F.col("frauds").cast("bigint"),
                         F.when((pos > 0) & (neg > 0), auc).alias("auc"))


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
