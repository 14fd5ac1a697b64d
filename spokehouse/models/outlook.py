"""Predict each customer's repeat purchase probability and revenue after a cut-off date from their order history.

The models are trained on earlier cut-offs, spaced one horizon apart across the whole history, whose label windows end
by the prediction cut-off. Actual outcomes after the prediction cut-off are returned alongside the predictions for
evaluation and never leak into a model.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count_if,
    datediff,
    exp,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    months_between,
    sequence,
    struct,
    transform,
    try_divide,
    var_pop,
    var_samp,
    when,
    zeroifnull,
)

from spokehouse.functions.money import finite_or_null, sum_or_zero
from spokehouse.models.likelihood import MAX_PASSES, ConvergenceError
from spokehouse.storage.scratch import Scratch, stage

HORIZON_MONTHS = 6

# Half-life in days for each exponentially decayed order count feature.
_HALF_LIVES = {"fresh_orders": 30, "recent_orders": 120, "lasting_orders": 480}

# Order count above which a customer's own order values outweigh the population average.
_SHRINKAGE_ORDERS = 5


class NothingToLearn(UserWarning):
    """Warns that the training labels are constant or absent, so every customer gets the same rate."""


@dataclass(frozen=True)
class _Snapshots:
    """Per-customer features and outcomes as of the training cut-offs and the prediction cut-off.

    ``stretch`` is the ratio of the prediction horizon to the training horizon.
    """

    training: DataFrame
    current: DataFrame
    stretch: float


def predict_repeat_probability(
    sales: DataFrame, cutoff: date, horizon_months: int = HORIZON_MONTHS
) -> DataFrame:
    """Predict each existing customer's repeat purchase probability using logistic regression on RFM features."""
    snapshots = _build_snapshots(sales, cutoff, horizon_months)
    features = [
        *map(log1p, ("recency_days", "tenure_days", "past_orders", *_HALF_LIVES)),
        zeroifnull("log_value"),
    ]
    bought_again = col("later_orders") > 0
    log_odds = _fit_linear(
        snapshots.training, features, bought_again, LogisticRegression
    )
    return snapshots.current.select(
        "customer_id",
        "past_orders",
        "recency_days",
        bought_again.alias("bought_again"),
        (1 - (1 + exp(log_odds)) ** -snapshots.stretch).alias("probability"),
    )


def predict_revenue(
    sales: DataFrame, cutoff: date, horizon_months: int = HORIZON_MONTHS
) -> DataFrame:
    """Predict each existing customer's revenue as predicted order count times expected order value.

    The order count is linear in the decayed counts of past orders, so it extrapolates to a walk-in account with a
    thousand times more orders than any other. Frequent buyers have higher variance and are down-weighted in the fit.
    Order values are averaged in log space, so a single bulk order has little effect while repeated ones count fully.
    The bias correction from the geometric to the arithmetic mean, per unit of log variance, is estimated from all
    customers.
    """
    snapshots = _build_snapshots(sales, cutoff, horizon_months)
    decayed_counts = [col(name) for name in _HALF_LIVES]
    weight = (1 + col("recent_orders")) ** -2
    predicted_orders = _fit_linear(
        snapshots.training,
        decayed_counts,
        col("later_orders"),
        LinearRegression,
        weight,
    )
    correction = try_divide(
        F.sum(log("mean_value") - col("log_value")), F.sum("log_scatter")
    )
    priors = snapshots.current.agg(
        avg("log_value"), zeroifnull(avg("log_variance")), zeroifnull(correction)
    )
    prior_mean, prior_var, correction = map(lit, priors.first())
    customer_weight = col("past_orders") / (col("past_orders") + _SHRINKAGE_ORDERS)

    def shrink(col_name: str, prior: Column) -> Column:
        return prior + customer_weight * zeroifnull(col(col_name) - prior)

    order_value = zeroifnull(
        exp(
            shrink("log_value", prior_mean)
            + correction * shrink("log_variance", prior_var)
        )
    )
    return snapshots.current.select(
        "customer_id",
        "past_revenue",
        col("later_revenue").alias("actual_revenue"),
        (snapshots.stretch * greatest(predicted_orders, lit(0.0)) * order_value).alias(
            "predicted_revenue"
        ),
    )


def _build_snapshots(sales: DataFrame, cutoff: date, horizon_months: int) -> _Snapshots:
    """Build the training and prediction snapshots.

    A history shorter than the horizon has no earlier cut-off, so it is split at its midpoint instead.
    """
    order_date = col("order_date")
    amount = col("net_amount")
    is_past = order_date < col("as_of")
    age = when(is_past, datediff("as_of", order_date))
    log_amount = when(is_past, log(finite_or_null(amount)))

    def cutoff_at(step: Column | int) -> Column:
        return add_months(lit(cutoff), horizon_months * step)

    with Scratch(sales.sparkSession) as scratch:
        orders = scratch.stage(
            sales.select("customer_id", order_date, amount).dropna(
                subset=["customer_id", "order_date"]
            )
        )
        start, prev_cutoff, end = orders.agg(
            least(F.min(order_date), lit(cutoff)), cutoff_at(-1), cutoff_at(1)
        ).first()
        half_span = timedelta(days=(cutoff - start).days // 2)
        if start < prev_cutoff or not half_span:
            period_index = floor(
                months_between(order_date, lit(cutoff)) / horizon_months
            ).cast("int")
            steps, horizon_ratio = sequence(least(period_index, lit(0)), lit(0)), 1.0
            periods = transform(
                steps, lambda step: struct(cutoff_at(step), cutoff_at(step + 1))
            )
        else:
            periods = array(
                *(
                    struct(*map(lit, period))
                    for period in ((cutoff - half_span, cutoff), (cutoff, end))
                )
            )
            horizon_ratio = (end - cutoff) / half_span
        snapshots = stage(
            orders.select("*", inline(periods).alias("as_of", "until"))
            .where(order_date < col("until"))
            .groupBy("customer_id", "as_of")
            .agg(
                F.count(age).alias("past_orders"),
                F.min(age).alias("recency_days"),
                F.max(age).alias("tenure_days"),
                *(
                    F.sum(0.5 ** (age / half_life)).alias(name)
                    for name, half_life in _HALF_LIVES.items()
                ),
                sum_or_zero(when(is_past, amount)).alias("past_revenue"),
                avg(log_amount).alias("log_value"),
                avg(exp(log_amount)).alias("mean_value"),
                var_samp(log_amount).alias("log_variance"),
                var_pop(log_amount).alias("log_scatter"),
                count_if(~is_past).alias("later_orders"),
                sum_or_zero(when(~is_past, amount)).alias("later_revenue"),
            )
            .where(col("past_orders") > 0)
        )
    return _Snapshots(
        snapshots.where(col("as_of") < cutoff),
        snapshots.where(col("as_of") == cutoff),
        horizon_ratio,
    )


def _fit_linear(
    training_df: DataFrame,
    features: list[Column],
    label: Column,
    estimator_cls: type[LinearRegression | LogisticRegression],
    weight: Column | float = 1.0,
) -> Column:
    """Fit a regression and return its linear predictor. For a constant label, warn and return only an intercept."""
    names = [f"feature_{index}" for index in range(len(features))]
    examples = training_df.select(*features, label.cast("double"), lit(weight)).toDF(
        *names, "label", "weight"
    )
    count, total, label_varies = examples.agg(
        F.count("*"), sum_or_zero("label"), F.min("label") < F.max("label")
    ).first()
    if not label_varies:
        warnings.warn(
            f"all {count} training examples have the same outcome",
            NothingToLearn,
            stacklevel=3,
        )
        if estimator_cls is LogisticRegression:
            return log(lit((total + 1) / (count - total + 1)))
        return lit(total / max(count, 1))
    examples = VectorAssembler(inputCols=names, outputCol="features").transform(
        examples
    )
    model = estimator_cls(
        weightCol="weight", regParam=1e-4, tol=1e-5, maxIter=MAX_PASSES
    ).fit(examples)
    if model.summary.totalIterations >= MAX_PASSES:
        raise ConvergenceError(estimator_cls.__name__)
    return sum(
        (
            feature * coef
            for feature, coef in zip(features, model.coefficients.tolist())
        ),
        model.intercept,
    )
