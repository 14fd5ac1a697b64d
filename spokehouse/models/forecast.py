"""Forecast daily revenue per store with a multiplicative model of level, seasonality and day of week.

A single store's daily revenue is too noisy to estimate seasonality, so level, seasonality and day-of-week effects are
pooled across stores, and only the share of the level is estimated per store. Outliers are not removed: daily means use
the Huber loss and order values are averaged on a log scale, so a one-off bulk order has little effect while recurring
ones count in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    exp,
    lit,
    log,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

from spokehouse.functions.money import finite_or_null, sum_or_zero
from spokehouse.storage.scratch import stage

YEAR = timedelta(days=365)
MIN_SEASON_DAYS = 28
# The loss switches from quadratic to linear at this many median absolute deviations, about three standard deviations.
HUBER_THRESHOLD = 4.5


def forecast_store_revenue(
    sales: DataFrame, start: date, horizon_days: int
) -> DataFrame:
    """Return forecast and actual daily revenue for ``horizon_days`` from ``start``, for each store with earlier sales.

    Only sales before ``start`` affect the forecast. A store's share is estimated from its orders in the trailing year.
    """
    order_date = col("order_date")
    log_amount = log(finite_or_null("net_amount"))
    daily_sales = stage(
        sales.dropna(subset=["store_id", "order_date"])
        .groupBy("store_id", "order_date")
        .agg(
            F.sum("net_amount").alias("actual"),
            sum_or_zero(finite_or_null("net_amount")).alias("revenue"),
            count(log_amount).alias("paid_orders"),
            F.sum(log_amount).alias("log_amounts"),
        )
    )
    history = daily_sales.where(order_date < start)
    # Safe to collect: one row per calendar day, regardless of the number of stores and sales.
    daily_totals = dict(history.groupBy(order_date).agg(F.sum("revenue")).collect())

    order_count, log_sum = (
        F.sum(when(order_date >= start - YEAR, col(name)))
        for name in ("paid_orders", "log_amounts")
    )
    stores = history.groupBy("store_id").agg(
        (order_count * exp(try_divide(log_sum, order_count))).alias("size")
    )
    share = zeroifnull(col("size") / stores.agg(F.sum("size")).scalar())
    forecasts = (
        stores.withColumn("share", share)
        .select(
            "*",
            posexplode(
                lit(_forecast_daily_totals(daily_totals, start, horizon_days))
            ).alias("offset", "total"),
        )
        .withColumn("order_date", date_add(lit(start), "offset"))
    )
    return forecasts.join(
        daily_sales.where(order_date >= start), ["store_id", "order_date"], "left"
    ).select(
        "store_id",
        "order_date",
        zeroifnull("actual").alias("actual_revenue"),
        (col("share") * col("total")).alias("forecast_revenue"),
    )


def huber_mean(values: Iterable[float]) -> float:
    """Return the location estimate that minimizes the Huber loss. Without outliers, it equals the arithmetic mean."""
    samples = np.fromiter(values, float)
    center = np.median(samples)
    deviations = np.abs(samples - center)
    delta = (
        HUBER_THRESHOLD * np.median(deviations[deviations > 0])
        if deviations.any()
        else 0.0
    )
    low, high = samples.min(), samples.max()
    while low < (center := (low + high) / 2) < high:
        low, high = (
            (center, high)
            if np.clip(samples - center, -delta, delta).sum() > 0
            else (low, center)
        )
    return float(center)


def _forecast_daily_totals(
    revenue: Mapping[date, float], start: date, horizon_days: int
) -> list[float]:
    """Forecast total revenue across all stores for each day of the horizon.

    The seasonal factor compares the same window in each prior year of history with its trailing year, so it also
    captures steady growth. Short horizons give a noisy estimate, so the window is padded on both sides to
    ``MIN_SEASON_DAYS``.
    """

    def robust_mean(dates: Iterable[date]) -> float:
        return max(huber_mean(revenue.get(day, 0.0) for day in dates), 0.0)

    season_days = max(horizon_days, MIN_SEASON_DAYS)
    padding = timedelta(days=(season_days - horizon_days) // 2)
    prior_starts = (
        start - years * YEAR
        for years in range(1, (start - min(revenue, default=start)) // YEAR)
    )
    # Require sales in every month of a baseline year: mistyped dates can add years from before the business opened.
    active_months = {(day.year, day.month) for day in revenue}
    valid_starts = [
        prior_start
        for prior_start in prior_starts
        if all(
            (day.year, day.month) in active_months
            for day in _trailing_year_dates(prior_start)
        )
    ]
    baseline = sum(
        robust_mean(_trailing_year_dates(prior_start)) for prior_start in valid_starts
    )
    seasonal_factor = (
        sum(
            robust_mean(_date_range(prior_start - padding, season_days))
            for prior_start in valid_starts
        )
        / baseline
        if baseline
        else 1.0
    )
    weekday_means = [
        robust_mean(
            day for day in _trailing_year_dates(start) if day.weekday() == weekday
        )
        for weekday in range(7)
    ]
    return [
        seasonal_factor * weekday_means[day.weekday()]
        for day in _date_range(start, horizon_days)
    ]


def _date_range(start: date, num_days: int) -> Iterator[date]:
    return (start + timedelta(days=offset) for offset in range(num_days))


def _trailing_year_dates(end: date) -> Iterator[date]:
    return _date_range(end - YEAR, YEAR.days)
