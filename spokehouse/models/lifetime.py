"""A probabilistic model of each customer's remaining lifetime value.

Purchases follow the BG/NBD model (Fader, Hardie and Lee, "Counting Your Customers the Easy Way", 2005): a customer
buys at an individual, gamma-distributed rate, and churns after each repeat purchase with an individual,
beta-distributed probability. Spend follows the gamma-gamma model (Fader and Hardie, 2013). A customer's orders on the
same day count as one purchase.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    datediff,
    exp,
    greatest,
    lit,
    log,
    log1p,
    when,
    zeroifnull,
)

from spokehouse.concurrency import run_steps_concurrently
from spokehouse.functions.money import round_for_ranking, finite_or_null
from spokehouse.functions.special import hypergeometric, log_gamma
from spokehouse.models.likelihood import maximize
from spokehouse.storage.scratch import Scratch, stage

DEFAULT_HORIZON_DAYS = 3 * 365


def summarize_purchase_histories(sales: DataFrame) -> DataFrame:
    """Compute each customer's recency, frequency and monetary (RFM) features as of the latest sale date.

    ``repeats`` counts the purchases after the first. ``active_days`` runs from the first purchase to the last, and
    ``observed_days`` from the first purchase to the end of the observation period. ``paid`` counts the purchases with
    positive spend, and ``mean_spend`` is their average value.
    """
    daily_spend = (
        sales.dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id", "order_date")
        .agg(F.sum(finite_or_null("net_amount")).alias("spend"))
    )
    positive_spend = when(round_for_ranking("spend") > 0, col("spend"))
    histories = stage(
        daily_spend.groupBy("customer_id").agg(
            (count("*") - 1).alias("repeats"),
            F.min("order_date").alias("first_purchase_date"),
            F.max("order_date").alias("last_purchase_date"),
            count(positive_spend).alias("paid"),
            avg(positive_spend).alias("mean_spend"),
        )
    )
    observation_end = lit(histories.agg(F.max("last_purchase_date")).first()[0])
    return histories.withColumns(
        {
            "active_days": datediff("last_purchase_date", "first_purchase_date"),
            "observed_days": datediff(observation_end, "first_purchase_date"),
        }
    )


@dataclass(frozen=True)
class LifetimeModel:
    """Fitted BG/NBD and gamma-gamma population parameters, named as in the papers.

    Attributes:
        r, alpha: Shape and rate of the gamma distribution of daily purchase rates.
        a, b: Shape parameters of the beta distribution of churn probabilities.
        p, q, gamma: The shape of a customer's spend per purchase, and shape and rate of the customers' spend levels.
    """

    r: float
    alpha: float
    a: float
    b: float
    p: float
    q: float
    gamma: float

    @classmethod
    def fit(cls, histories: DataFrame) -> LifetimeModel:
        """Fit the purchase and spend models to the full output of :func:`summarize_purchase_histories`."""
        spark = histories.sparkSession
        purchase_params, spend_params = run_steps_concurrently(
            spark, lambda: _fit_purchases(histories), lambda: _fit_spend(histories)
        )
        return cls(**purchase_params, **spend_params)

    def score(
        self, histories: DataFrame, horizon_days: int = DEFAULT_HORIZON_DAYS
    ) -> DataFrame:
        """Predict each customer's probability of being active, and expected purchases and value over the horizon."""
        r = self.r
        alpha = self.alpha
        a = self.a
        b = self.b
        repeats = col("repeats")
        paid_count = col("paid")
        probability_alive = 1 / (1 + exp(_churn_log_odds(r, alpha, a, b)))

        # Apply Euler's transformation to the paper's formula so the series does not overflow for frequent buyers.
        z = horizon_days / (col("observed_days") + (alpha + horizon_days))
        c = repeats + (a + b - 1)
        series = hypergeometric(
            a + b - 1 - r, a - 1, c, z, terms=ceil((15 + 3 * a) / (1 - z))
        )
        purchases_if_alive = c / (a - 1) * (1 - (1 - z) ** (a - 1) * series)

        expected_spend = (
            self.p
            * (self.gamma + paid_count * zeroifnull("mean_spend"))
            / (self.p * paid_count + (self.q - 1))
        )
        return histories.select(
            "customer_id",
            (repeats + 1).alias("past_purchases"),
            "last_purchase_date",
            probability_alive.alias("probability_alive"),
            (probability_alive * purchases_if_alive).alias("expected_purchases"),
            expected_spend.alias("expected_spend"),
        ).withColumn(
            "remaining_value", col("expected_purchases") * col("expected_spend")
        )


def _churn_log_odds(
    r: Column | float, alpha: Column | float, a: Column | float, b: Column | float
) -> Column:
    """Return the log odds that a customer churned after their last purchase. One-time buyers cannot churn in BG/NBD."""
    repeats = col("repeats")
    log_time_ratio = log((col("observed_days") + alpha) / (col("active_days") + alpha))
    return when(
        repeats > 0, log(a / (repeats - 1 + b)) + (repeats + r) * log_time_ratio
    ).otherwise(float("-inf"))


def _fit_purchases(histories: DataFrame) -> dict[str, float]:
    r, alpha, a, b, repeats = map(col, ("r", "alpha", "a", "b", "repeats"))
    alive_log_likelihood = (
        _log_rising_factorial(r, repeats)
        + _log_rising_factorial(b, repeats)
        - _log_rising_factorial(a + b, repeats)
        + r * log(alpha)
        - (r + repeats) * log(alpha + col("observed_days"))
    )
    log_odds = _churn_log_odds(r, alpha, a, b)
    log_likelihood = (
        alive_log_likelihood
        + greatest(log_odds, lit(0.0))
        + log1p(exp(-F.abs(log_odds)))
    )
    with Scratch(histories.sparkSession) as scratch:
        history_counts = scratch.stage(
            histories.groupBy("repeats", "active_days", "observed_days").count()
        )
        return maximize(
            history_counts,
            col("count") * log_likelihood,
            {"r": 0.5, "alpha": 50.0, "a": 0.8, "b": 2.5},
        )


def _fit_spend(histories: DataFrame) -> dict[str, float]:
    # The population mean spend is only defined for q > 1, so fit q - 1 instead of q.
    p = col("p")
    q = col("q_excess") + 1
    gamma = col("gamma")
    shape = p * col("paid")
    total_spend = col("paid") * col("mean_spend")
    log_likelihood = (
        _log_rising_factorial(q, shape)
        - log_gamma(shape)
        + q * log(gamma)
        + shape * log(total_spend)
        - (shape + q) * log(gamma + total_spend)
    )
    paying_customers = histories.where(col("paid") > 0).select("paid", "mean_spend")
    avg_spend = paying_customers.agg(avg("mean_spend")).first()[0] or 1.0
    params = maximize(
        paying_customers,
        log_likelihood,
        {"p": 1.0, "q_excess": 2.0, "gamma": 2 * avg_spend},
    )
    return {"p": params["p"], "q": params["q_excess"] + 1, "gamma": params["gamma"]}


def _log_rising_factorial(x: Column, n: Column) -> Column:
    return log_gamma(x + n) - log_gamma(x)
