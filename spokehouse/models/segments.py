"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    datediff,
    lit,
    log1p,
    stddev_pop,
    struct,
    zeroifnull,
)

from spokehouse.functions.money import round_for_ranking, finite_or_null
from spokehouse.marts import kpis
from spokehouse.models.likelihood import MAX_PASSES, ConvergenceError
from spokehouse.storage.scratch import stage

DEFAULT_SEGMENTS = 5


def segment_customers(
    sales: DataFrame, segments: int = DEFAULT_SEGMENTS, seed: int = 1
) -> DataFrame:
    """Assign a segment to every customer with a non-null id, a dated order and positive revenue.

    Segments are numbered in ascending order of revenue. The RFM features are heavily skewed, so they are
    log-transformed and standardised before clustering.
    """
    customer_value = stage(kpis.customer_value(sales))
    last_sale_date = lit(customer_value.agg(F.max("last_purchase_date")).first()[0])
    rfm = (
        customer_value.dropna(subset=["customer_id", "last_purchase_date"])
        .where(round_for_ranking("total_revenue") > 0)
        .select(
            "customer_id",
            datediff(last_sale_date, "last_purchase_date").alias("recency_days"),
            "purchase_count",
            "total_revenue",
        )
    )
    features = _standardise_features(
        rfm, {f"log_{name}": finite_or_null(log1p(name)) for name in rfm.columns[1:]}
    )
    if not features:
        return rfm.withColumn("segment", lit(0))

    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(rfm.withColumns(features))
    model = KMeans(k=segments, seed=seed, maxIter=MAX_PASSES, tol=0.01).fit(assembled)
    if model.summary.numIter >= MAX_PASSES:
        raise ConvergenceError("the segments")
    by_revenue = sorted(
        range(len(centroids := model.clusterCenters())),
        key=lambda cluster: centroids[cluster][-1],
    )
    segment = array_position(lit(by_revenue), col("prediction")) - 1
    return model.transform(assembled).select(
        *rfm.columns, segment.cast("int").alias("segment")
    )


def _standardise_features(
    df: DataFrame, features: dict[str, Column]
) -> dict[str, Column]:
    """Scale features to zero mean and unit variance, filling nulls with 0 and dropping constant features."""
    moments = df.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in features.values())
    ).first()
    return {
        name: zeroifnull((feature - mean) / stddev)
        for (name, feature), (mean, stddev) in zip(features.items(), moments)
        if stddev
    }
