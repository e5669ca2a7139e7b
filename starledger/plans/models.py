"""Fraud classifier and customer segmentation, with Spark ML.

Features are built with DataFrame expressions over the silver fact and its
dimensions; fitting and scoring are Spark ML estimators, so both scale out
with the data. The fraud label is never a feature, and test rows never
reach the fitted stages (the channel encoder learns its vocabulary from
training rows only).
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions.money import Measures
from starledger.plans.star import Star

TEST_FROM = dt.date(2025, 1, 1)
NUMERIC_FEATURES = [
    "log_amount", "amount_missing", "fee_amount", "risk_score", "log_balance",
    "event_hour", "event_weekday", "has_employee", "delay_hours",
]
CATEGORIES = ["channel_key"]


def fraud_features(star: Star) -> DataFrame:
    """One row per distinct transaction id with model features and the label (null when unknown).

    The fact is deduplicated on its id first (copies are identical). The
    features are the transaction's own columns; the channel enters as a
    one-hot encoded id, so no dimension lookup can repeat a transaction.
    """
    joined = star.fact.dropDuplicates(["transaction_id"])
    return joined.select(
        "transaction_id",
        "transaction_date",
        F.when(F.col("fraud_flag") == "Y", 1.0).when(F.col("fraud_flag") == "N", 0.0).alias("label"),
        F.log1p(F.coalesce(F.col("transaction_amount"), F.lit(0.0))).alias("log_amount"),
        F.col("transaction_amount").isNull().cast("double").alias("amount_missing"),
        F.col("fee_amount"),
        F.col("risk_score"),
        F.log1p(F.col("balance_after")).alias("log_balance"),
        F.hour(F.col("transaction_ts")).cast("double").alias("event_hour"),
        F.dayofweek(F.col("transaction_date")).cast("double").alias("event_weekday"),
        F.col("employee_id").isNotNull().cast("double").alias("has_employee"),
        ((F.unix_micros("loaded_at") - F.unix_micros("transaction_ts")) / F.lit(3.6e9)).alias("delay_hours"),
        F.coalesce(F.col("channel_id").cast("string"), F.lit("none")).alias("channel_key"),
    ).fillna(0.0, subset=NUMERIC_FEATURES)


def fraud_pipeline(reg_param: float = 0.01) -> Pipeline:
    """Channel encoder, assembler, standardisation and an L2-regularised logistic regression.

    Frauds are rare (under 1%), so a linear model with few, standardised
    features ranks more reliably than a tree ensemble on small histories
    and trains in a few distributed passes.
    """
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORIES]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORIES],
                            outputCols=[f"{c}_oh" for c in CATEGORIES], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=NUMERIC_FEATURES + [f"{c}_oh" for c in CATEGORIES],
                                outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features")
    classifier = LogisticRegression(labelCol="label", featuresCol="features", regParam=reg_param)
    return Pipeline(stages=[*indexers, encoder, assembler, scaler, classifier])


def store(df: DataFrame, path: str) -> DataFrame:
    """Write a table once and read it back, so that each pass of a fit scans the result, not its inputs."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def labelled(features: DataFrame) -> DataFrame:
    return features.where(F.col("label").isNotNull() & F.col("transaction_date").isNotNull())


def train_fraud_model(features: DataFrame, model_path: str, test_from: dt.date = TEST_FROM) -> DataFrame:
    """Fit on labelled transactions before ``test_from``, save the model, and report
    (train_rows, test_rows, test_auc) on labelled transactions from ``test_from``."""
    features = labelled(features)
    train = features.where(F.col("transaction_date") < F.lit(test_from))
    test = features.where(F.col("transaction_date") >= F.lit(test_from))
    fraud_pipeline().fit(train).write().overwrite().save(model_path)
    # A fitted model keeps its training summary and with it the session, which can't be sent to
    # executors once the session has observed metrics. The saved model has no summary.
    scored = PipelineModel.load(model_path).transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(scored) if test.take(1) else None
    counts = features.agg(
        F.count_if(F.col("transaction_date") < F.lit(test_from)).alias("train_rows"),
        F.count_if(F.col("transaction_date") >= F.lit(test_from)).alias("test_rows"),
    )
    return counts.select("train_rows", "test_rows", F.lit(auc).cast("double").alias("test_auc"))


def score_transactions(features: DataFrame, model_path: str) -> DataFrame:
    """Probability of fraud for every distinct transaction id, from the saved model."""
    model = PipelineModel.load(model_path)
    scored = model.transform(features)
    return scored.select(
        "transaction_id", vector_to_array("probability")[1].alias("fraud_score"))


SEGMENT_FEATURES = ["log_value", "log_transactions", "products_used", "avg_risk", "active_days"]


def customer_segments(star: Star, k: int = 5, seed: int = 11) -> DataFrame:
    """Behavioural segments of customers: k-means over lifetime value, activity, product
    breadth and risk, computed from the wide fact (repeated rows weighted)."""
    df, weight = star.joined(["calendar"])
    m = Measures(weight)
    per_customer = df.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        m.total("transaction_amount").alias("lifetime_value"),
        m.rows("transaction_id").alias("transactions"),
        m.distinct("product_id").alias("products_used"),
        m.mean("risk_score").alias("avg_risk"),
        F.count_distinct("transaction_date").alias("active_days"),
    ).fillna(0.0, subset=["lifetime_value", "avg_risk"])
    prepared = per_customer.withColumns({
        "log_value": F.log1p("lifetime_value"),
        "log_transactions": F.log1p("transactions"),
        "products_used": F.col("products_used").cast("double"),
        "active_days": F.col("active_days").cast("double"),
    })
    assembler = VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(prepared)
    return model.transform(prepared).select(
        F.col("customer_id").cast("long").alias("customer_id"),
        F.col("segment").cast("int").alias("segment"),
        "lifetime_value", "transactions", F.col("products_used").cast("long").alias("products_used"),
        "avg_risk", F.col("active_days").cast("long").alias("active_days"),
    )
