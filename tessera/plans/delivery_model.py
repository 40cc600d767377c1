"""Predicting late deliveries from past delivered orders.

Features are built per order with DataFrame aggregations (orders collapsed to
their most advanced record, payments summed per order), the model is a
Spark ML pipeline trained by distributed passes over the training rows, and
scoring is a plain projection. Orders purchased after a time cutoff (by default
the 80th percentile of purchase time) are scored by a model that was trained on
what was known at the cutoff, as it would be in use.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.shop import dedup_latest_orders, distinct_payments
from tessera.session import new_work_dir
from tessera.sources.tables import read_table

NUMERIC_FEATURES = [
    "estimate_days", "purchase_month", "purchase_dow", "purchase_hour", "paid_total", "payments", "max_installments",
]


def order_features(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per order: features known at purchase time and the late label.

    ``late`` is 1.0/0.0 for delivered orders with a delivery time, NULL
    otherwise (not yet known).
    """
    o = dedup_latest_orders(orders)
    pay = distinct_payments(payments).groupBy("order_id").agg(
        F.sum("payment_value").alias("paid_total"),
        F.count(F.lit(1)).cast("double").alias("payments"),
        F.max("payment_installments").cast("double").alias("max_installments"),
        F.max_by("payment_type", "payment_value").alias("main_payment_type"),
    )
    purchase = F.col("order_purchase_timestamp")
    delivered = (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()
    late = F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")
    return o.join(pay, "order_id", "left").select(
        "order_id",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        F.datediff(F.to_date("order_estimated_delivery_date"), F.to_date(purchase)).cast("double").alias(
            "estimate_days"
        ),
        F.month(purchase).cast("double").alias("purchase_month"),
        F.dayofweek(purchase).cast("double").alias("purchase_dow"),
        F.hour(purchase).cast("double").alias("purchase_hour"),
        F.coalesce("paid_total", F.lit(0.0)).alias("paid_total"),
        F.coalesce("payments", F.lit(0.0)).alias("payments"),
        F.coalesce("max_installments", F.lit(0.0)).alias("max_installments"),
        F.coalesce("main_payment_type", F.lit("none")).alias("main_payment_type"),
        F.when(delivered, late.cast("double")).alias("late"),
    )


def training_rows(features: DataFrame, cutoff: Column) -> DataFrame:
    """Orders that were delivered before ``cutoff`` and were due by then, with their label.

    Canceled orders and those still on their way teach nothing. Of orders due later,
    only the early ones would be known, so none of them is used.
    """
    known = F.col("late").isNotNull() & (F.col("order_delivered_customer_date") < cutoff)
    return features.where(known & (F.to_date("order_estimated_delivery_date") < F.to_date(cutoff)))


def late_delivery_pipeline() -> Pipeline:
    idx = StringIndexer(inputCol="main_payment_type", outputCol="pay_idx", handleInvalid="keep")
    enc = OneHotEncoder(inputCols=["pay_idx"], outputCols=["pay_vec"], handleInvalid="keep")
    vec = VectorAssembler(inputCols=NUMERIC_FEATURES + ["pay_vec"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="late", weightCol="weight", maxIter=50, regParam=0.01)
    return Pipeline(stages=[idx, enc, vec, lr])


def with_class_weights(train: DataFrame) -> DataFrame:
    """Weight rows so late and on-time orders count equally."""
    rate = train.agg(F.avg("late").alias("r")).collect()[0].r or 0.5
    rate = min(max(rate, 1e-6), 1 - 1e-6)
    return train.withColumn(
        "weight", F.when(F.col("late") == 1.0, F.lit(0.5 / rate)).otherwise(F.lit(0.5 / (1 - rate)))
    )


def fit_late_delivery_model(features: DataFrame, model_dir: str) -> PipelineModel:
    """Fit on labelled rows, save the pipeline to ``model_dir`` and return the saved model.

    Scoring uses the model as loaded from storage: it is what later jobs
    would use, and it carries no training summary that ties it to this
    session.
    """
    train = with_class_weights(features.filter(F.col("late").isNotNull()))
    late_delivery_pipeline().fit(train).write().overwrite().save(model_dir)
    return PipelineModel.load(model_dir)


def time_cutoff(features: DataFrame, quantile: float = 0.8):
    """Purchase time below which orders train the model (approximate quantile)."""
    secs = features.select(F.unix_seconds(F.col("order_purchase_timestamp").cast("timestamp")).alias("s"))
    cut = secs.approxQuantile("s", [quantile], 0.001)[0]
    return F.timestamp_seconds(F.lit(int(cut))).cast("timestamp_ntz")


def materialized_features(spark: SparkSession, base_dir: str, work: str) -> DataFrame:
    """Order features written once under ``work`` and read back.

    The cutoff, class weights, indexer, training passes and scoring all read
    the features; writing them once keeps the order de-duplication and the
    payment join from running again for each of those passes.
    """
    path = f"{work}/features"
    order_features(read_table(spark, base_dir, "shop_orders"), read_table(spark, base_dir, "payments")).write.parquet(
        path
    )
    return spark.read.parquet(path)


def order_late_delivery_model(spark: SparkSession, base_dir: str, quantile: float = 0.8) -> DataFrame:
    """Late-delivery probability for orders purchased after the training cutoff.

    Columns: order_id, order_purchase_timestamp, late_probability,
    predicted_late, actually_late (NULL while the order is not delivered).
    """
    work = new_work_dir(spark, "late_delivery_model")
    feats = materialized_features(spark, base_dir, work)
    cutoff = time_cutoff(feats, quantile)
    model = fit_late_delivery_model(training_rows(feats, cutoff), f"{work}/model")
    scored = model.transform(feats.filter(F.col("order_purchase_timestamp") >= cutoff))
    return scored.select(
        "order_id",
        "order_purchase_timestamp",
        vector_to_array("probability")[1].alias("late_probability"),
        (F.col("prediction") == 1.0).alias("predicted_late"),
        (F.col("late") == 1.0).alias("actually_late"),
    )


def held_out_auc(spark: SparkSession, base_dir: str, quantile: float = 0.8) -> float:
    """Area under the ROC curve on delivered orders after the cutoff."""
    work = new_work_dir(spark, "late_delivery_model")
    feats = materialized_features(spark, base_dir, work)
    cutoff = time_cutoff(feats, quantile)
    model = fit_late_delivery_model(training_rows(feats, cutoff), f"{work}/model")
    test = model.transform(feats.filter((F.col("order_purchase_timestamp") >= cutoff) & F.col("late").isNotNull()))
    return BinaryClassificationEvaluator(labelCol="late", rawPredictionCol="rawPrediction").evaluate(test)
