"""A model of negative-review risk from delivery, value and basket.

Orders with a review score are labelled negative when their mean score is
at most 2. A logistic regression (Spark ML, trained on the executors) learns
the label from delivery time and delay, order value, freight, payment and
basket size. Orders are split into training and held-out sets by a hash of
the order id, so the split is stable across runs and partitionings.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators import views
from marketlens.session import shared_dir
from marketlens.sources.tables import Tables

FEATURES = ["delivery_days", "delayed", "delivery_known", "revenue", "freight_value",
            "payment_value", "items_count", "distinct_products", "max_installments"]


def risk_features(summary: DataFrame) -> DataFrame:
    """Numeric features and the negative-review label of reviewed orders."""
    reviewed = summary.filter(F.col("avg_review_score").isNotNull())
    return reviewed.select(
        "order_id",
        F.col("delivery_days").cast("double").alias("delivery_days"),
        F.coalesce(F.col("is_delayed").cast("double"), F.lit(0.0)).alias("delayed"),
        F.col("delivery_days").isNotNull().cast("double").alias("delivery_known"),
        F.col("revenue").cast("double").alias("revenue"),
        F.col("freight_value").cast("double").alias("freight_value"),
        F.col("payment_value").cast("double").alias("payment_value"),
        F.col("items_count").cast("double").alias("items_count"),
        F.col("distinct_products").cast("double").alias("distinct_products"),
        F.col("max_installments").cast("double").alias("max_installments"),
        (F.col("avg_review_score") <= 2).cast("double").alias("label"))


def training(df: DataFrame, fraction_pct: int = 20) -> DataFrame:
    """Orders the model learns from: all but the held-out share, chosen by id hash."""
    return df.filter(~is_held_out(fraction_pct))


def fit_risk_model(features: DataFrame) -> PipelineModel:
    imputed = [f"{c}_filled" for c in FEATURES]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=FEATURES, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50,
                           regParam=0.001),
    ])
    return pipeline.fit(features)


def is_held_out(fraction_pct: int = 20):
    return F.pmod(F.xxhash64("order_id"), F.lit(100)) < fraction_pct


def negative_review_risk(tables: Tables, summary: DataFrame | None = None) -> DataFrame:
    """Every reviewed order with its label, predicted risk and whether it was held out.

    The model learns from the training share only; accuracy is judged on the
    held-out orders, which it never saw. Every step of the training and the
    scoring reads the features again, so they are computed once and kept.
    """
    s = summary if summary is not None else views.order_summary(tables)
    shared_dir(tables.shop_orders.sparkSession)
    features = risk_features(s).checkpoint()
    fitted = fit_risk_model(training(features))
    scored = fitted.transform(features)
    return scored.select(
        "order_id", (F.col("label") == 1).alias("is_negative"),
        vector_to_array("probability")[1].alias("negative_risk"),
        (F.col("prediction") == 1).alias("predicted_negative"),
        is_held_out().alias("held_out"))
