"""Queries that fit each model to the sales in a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spokehouse.models import outlook
from spokehouse.models.forecast import forecast_store_revenue
from spokehouse.models.lifetime import LifetimeModel, summarize_purchase_histories
from spokehouse.models.segments import segment_customers
from spokehouse.sources.dataset import Dataset


def ltv_revenue_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Return predicted and actual revenue per existing customer for the six months from ``cutoff``."""
    return outlook.predict_revenue(_load_customer_sales(spark, data_dir), cutoff)


def repeat_purchase_probability(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Return repeat purchase probability and outcome per existing customer for the six months from ``cutoff``."""
    return outlook.predict_repeat_probability(
        _load_customer_sales(spark, data_dir), cutoff
    )


def ltv_probabilistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's three-year residual lifetime value from a model of purchase rate, churn and spend."""
    histories = summarize_purchase_histories(_load_customer_sales(spark, data_dir))
    return LifetimeModel.fit(histories).score(histories)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(_load_customer_sales(spark, data_dir))


def store_revenue_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2024, 12, 1), days: int = 31
) -> DataFrame:
    """Return forecast and actual daily revenue per store for ``days`` days from ``start``."""
    return forecast_store_revenue(
        Dataset(spark, data_dir).sales().per_order("store_id", "order_date"),
        start,
        days,
    )


def _load_customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).sales().per_order("customer_id", "order_date")
