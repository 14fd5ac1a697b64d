"""The models are accurate on sales that they have not seen, and never see those sales."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from spokehouse.functions.special import hypergeometric, log_gamma
from spokehouse.models import outlook, queries
from spokehouse.models.forecast import forecast_store_revenue
from spokehouse.models.lifetime import LifetimeModel, summarize_purchase_histories
from spokehouse.models.segments import segment_customers
from spokehouse.sources.dataset import Dataset
from spokehouse.storage.scratch import stage
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql_to_pandas

CUTOFF = date(2024, 7, 1)
SALES_SCHEMA = (
    "order_id long, customer_id long, store_id long, order_date date, net_amount double"
)

EARLIER_BUYERS_SQL = """
    SELECT customer_id,
        count(DISTINCT order_id) FILTER (past) AS past_orders,
        (DATE '2024-07-01' - max(order_date) FILTER (past))::INTEGER AS recency_days,
        bool_or(NOT past) AS bought_again,
        coalesce(sum(net_amount) FILTER (past), 0) AS past_revenue,
        coalesce(sum(net_amount) FILTER (NOT past), 0) AS actual_revenue
    FROM (SELECT *, order_date < DATE '2024-07-01' AS past FROM ${sales_lines})
    WHERE customer_id IS NOT NULL AND order_date <= DATE '2024-12-31'
    GROUP BY 1
    HAVING bool_or(past)
"""

# Each model as a function of the sales, and the columns of its key and its prediction.
PREDICTORS = {
    "revenue": (
        lambda sales: outlook.predict_revenue(sales, CUTOFF),
        ["customer_id", "predicted_revenue"],
    ),
    "repeat": (
        lambda sales: outlook.predict_repeat_probability(sales, CUTOFF),
        ["customer_id", "probability"],
    ),
    "forecast": (
        lambda sales: forecast_store_revenue(sales, CUTOFF, 7),
        ["store_id", "order_date", "forecast_revenue"],
    ),
}


def lifetime_values(sales):
    histories = summarize_purchase_histories(sales)
    return LifetimeModel.fit(histories).score(histories)


MODELS = {name: model for name, (model, _) in PREDICTORS.items()}
MODELS |= {"segments": segment_customers, "lifetime": lifetime_values}


@pytest.fixture(scope="module")
def sales(spark, sample_dir):
    return stage(Dataset(spark, sample_dir).sales().per_order())


@pytest.mark.parametrize("data_dir", ["sample_dir", "large_dir"], indirect=True)
def test_revenue_prediction_beats_the_mean(spark, data_dir):
    result = queries.ltv_revenue_prediction(spark, data_dir)
    facts = (
        f"SELECT customer_id, past_revenue, actual_revenue FROM ({EARLIER_BUYERS_SQL})"
    )
    assert_matches_sql(result.drop("predicted_revenue"), facts, data_dir)
    rows = result.toPandas()
    predicted = rows.predicted_revenue
    actual = rows.actual_revenue
    assert predicted.rank().corr(actual.rank()) >= 0.5
    assert (predicted - actual).abs().mean() < 0.8 * (
        actual.mean() - actual
    ).abs().mean()


@pytest.mark.parametrize("data_dir", ["sample_dir", "large_dir"], indirect=True)
def test_repeat_probability_separates_and_is_calibrated(spark, data_dir):
    result = queries.repeat_purchase_probability(spark, data_dir)
    facts = f"SELECT customer_id, past_orders, recency_days, bought_again FROM ({EARLIER_BUYERS_SQL})"
    assert_matches_sql(result.drop("probability"), facts, data_dir)
    rows = result.toPandas()
    buyers = rows.bought_again.sum()
    others = (~rows.bought_again).sum()
    area_under_roc = (
        rows.probability.rank()[rows.bought_again].sum() - buyers * (buyers + 1) / 2
    ) / (buyers * others)
    assert area_under_roc >= 0.8
    assert abs(rows.probability.mean() - rows.bought_again.mean()) < 0.05


@pytest.mark.parametrize(
    "data_dir, allowed",
    [("sample_dir", 1.5), ("large_dir", 0.95)],
    indirect=["data_dir"],
)
def test_forecast_beats_the_yearly_mean(spark, data_dir, allowed):
    result = queries.store_revenue_forecast(spark, data_dir)
    statement = """
        WITH daily AS (SELECT store_id, order_date, sum(net_amount) AS revenue FROM ${sales_lines} GROUP BY 1, 2),
        days AS (
            SELECT store_id, DATE '2024-12-01' + unnest(range(31))::INTEGER AS order_date,
                coalesce(sum(revenue) FILTER (daily.order_date >= DATE '2024-12-01' - 365), 0) / 365 AS baseline
            FROM daily
            WHERE store_id IS NOT NULL AND daily.order_date < DATE '2024-12-01'
            GROUP BY 1
        )
        SELECT store_id, order_date, coalesce(revenue, 0) AS actual_revenue, baseline
        FROM days LEFT JOIN daily USING (store_id, order_date)
    """
    assert_matches_sql(
        result.drop("forecast_revenue"),
        f"SELECT * EXCLUDE (baseline) FROM ({statement})",
        data_dir,
    )
    rows = result.toPandas()
    naive = run_sql_to_pandas(statement, data_dir)
    error = ((rows.forecast_revenue - rows.actual_revenue) ** 2).sum()
    assert error <= allowed * ((naive.baseline - naive.actual_revenue) ** 2).sum()


@pytest.mark.parametrize("data_dir", ["sample_dir", "large_dir"], indirect=True)
def test_segments_are_compact(spark, data_dir):
    result = queries.customer_segments(spark, data_dir)
    facts = """
        SELECT customer_id, (max(last_purchase_date) OVER () - last_purchase_date)::INTEGER AS recency_days,
            purchase_count, total_revenue
        FROM ${customer_value}
        QUALIFY customer_id IS NOT NULL AND recency_days IS NOT NULL AND total_revenue > 0.00005
    """
    assert_matches_sql(result.drop("segment"), facts, data_dir)
    rows = result.toPandas()
    points = np.log1p(rows[["recency_days", "purchase_count", "total_revenue"]])
    points = (points - points.mean()) / points.std(ddof=0)
    centres = points.groupby(rows.segment).mean()
    distances = ((points.values[:, None] - centres.values) ** 2).sum(axis=2)
    assert (
        list(centres.index) == [0, 1, 2, 3, 4]
        and centres.total_revenue.is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) == rows.segment).mean() >= 0.95
    assert (
        distances[np.arange(len(rows)), rows.segment].sum()
        <= 0.4 * (points.values**2).sum()
    )


@pytest.mark.parametrize("model, columns", PREDICTORS.values(), ids=PREDICTORS)
def test_later_sales_do_not_affect_predictions(sales, model, columns):
    assert_same_rows(
        model(sales).select(*columns),
        model(sales.where(col("order_date") < CUTOFF)).select(*columns),
    )


@pytest.mark.parametrize("model, columns", PREDICTORS.values(), ids=PREDICTORS)
def test_one_order_worth_a_third_of_all_revenue_hardly_moves_the_predictions(
    frame, sales, model, columns
):
    revenue = sales.agg(F.sum("net_amount")).first()[0]
    bulk = frame([(-1, 1, 1, date(2023, 7, 3), revenue / 2)], SALES_SCHEMA)
    plain = sales.select(*bulk.columns)
    before, after = (
        model(rows).agg(F.sum(columns[-1])).first()[0]
        for rows in (plain, plain.union(bulk))
    )
    assert after == pytest.approx(before, rel=0.1)


def test_a_regular_bulk_buyer_is_predicted_at_full_size(frame, sales):
    days = (CUTOFF - timedelta(days=7 * week) for week in range(1, 130))
    dealer = frame(
        [(-number, -1, 1, day, 1e6) for number, day in enumerate(days, start=1)],
        SALES_SCHEMA,
    )
    predictions = outlook.predict_revenue(
        sales.select(*dealer.columns).union(dealer), CUTOFF
    )
    assert 13e6 < predictions.where("customer_id = -1").first().predicted_revenue < 52e6


def test_the_oldest_years_count_towards_the_season(frame):
    def forecast(peak_in_2015: float) -> float:
        days = (date(2013, 1, 1) + timedelta(days=number) for number in range(4199))
        rows = [
            (
                0,
                1,
                1,
                day,
                peak_in_2015 if day.year == 2015 and day.month in (6, 7) else 1.0,
            )
            for day in days
        ]
        return (
            forecast_store_revenue(frame(rows, SALES_SCHEMA), CUTOFF, 1)
            .first()
            .forecast_revenue
        )

    assert forecast(3.0) > 1.05 * forecast(1.0) == pytest.approx(1.05)


def test_a_short_history_is_learned_from_and_none_is_reported(frame):
    regulars = [
        (0, buyer, 1, CUTOFF - timedelta(days=age), 5.0)
        for buyer in range(20)
        for age in range(1, 60, 9)
    ]
    passers_by = [
        (0, buyer, 1, CUTOFF - timedelta(days=buyer), 5.0) for buyer in range(20, 56)
    ]
    scored = outlook.predict_repeat_probability(
        frame(regulars + passers_by, SALES_SCHEMA), CUTOFF
    ).collect()
    assert all((row.probability > 0.5) == (row.customer_id < 20) for row in scored)
    with pytest.warns(outlook.NothingToLearn):
        outlook.predict_repeat_probability(frame(passers_by, SALES_SCHEMA), CUTOFF)


@pytest.mark.parametrize(
    ("module", "model"),
    [("likelihood", "lifetime"), ("segments",) * 2, ("outlook", "repeat")],
)
def test_a_fit_that_does_not_converge_fails(sales, monkeypatch, module, model):
    monkeypatch.setattr(f"spokehouse.models.{module}.MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="has not converged"):
        MODELS[model](sales)


@pytest.mark.filterwarnings("ignore::spokehouse.models.outlook.NothingToLearn")
@pytest.mark.parametrize("model", MODELS.values(), ids=MODELS)
def test_predictions_stay_finite_on_odd_tiny_and_empty_sales(
    spark, frame, nan_dir, model
):
    one_sale = frame([(1, 1, 1, CUTOFF - timedelta(days=1), 5.0)], SALES_SCHEMA)
    for odd_sales in (Dataset(spark, nan_dir).sales().per_order(), one_sale):
        predictions = [row[-1] for row in model(odd_sales).collect()]
        assert predictions and all(
            0 <= prediction < math.inf for prediction in predictions
        )
    assert model(one_sale.limit(0)).collect() == []


def test_lifetime_model_predicts_held_out_purchases(sales):
    histories = summarize_purchase_histories(sales.where(col("order_date") < CUTOFF))
    later = sales.where(col("order_date") >= CUTOFF).groupBy("customer_id")
    actual = later.agg(
        count_distinct("order_date").alias("purchases"),
        F.sum("net_amount").alias("revenue"),
    )
    scored = LifetimeModel.fit(histories).score(histories, horizon_days=184)
    rows = scored.join(actual, "customer_id", "left").fillna(0).toPandas()
    assert rows.expected_purchases.sum() == pytest.approx(rows.purchases.sum(), rel=0.2)
    assert rows.remaining_value.rank().corr(rows.revenue.rank()) >= 0.5
    assert rows.probability_alive.between(0, 1).all()


def test_lifetime_model_recovers_the_parameters_that_made_the_sales(frame):
    true = LifetimeModel(1.2, 60.0, 1.5, 6.0, 3.0, 4.0, 50.0)
    chance = np.random.default_rng(5)
    sales = []
    later = 0
    for customer in range(8000):
        rate = chance.gamma(true.r, 1 / true.alpha)
        leaving = chance.beta(true.a, true.b)
        spend_scale = 1 / chance.gamma(true.q, 1 / true.gamma)
        day = chance.uniform(0, 500)
        while day < 1500:
            if day < 1000:
                order_date = date(2020, 1, 1) + timedelta(days=int(day))
                sales.append(
                    (
                        len(sales),
                        customer,
                        1,
                        order_date,
                        float(chance.gamma(true.p, spend_scale)),
                    )
                )
            later += day >= 1000
            is_repeat = day >= 1000 or (len(sales) > 1 and sales[-2][1] == customer)
            day = (
                math.inf
                if is_repeat and chance.random() < leaving
                else day + chance.exponential(1 / rate)
            )

    histories = summarize_purchase_histories(frame(sales, SALES_SCHEMA))
    fitted = LifetimeModel.fit(histories)
    assert vars(fitted) == pytest.approx(vars(true), rel=0.25)
    expected = (
        fitted.score(histories, horizon_days=500)
        .agg(F.sum("expected_purchases"))
        .first()[0]
    )
    assert expected == pytest.approx(later, rel=0.1)


def test_special_functions(frame):
    values = frame([(1e-4,), (0.5,), (3.0,), (2e6,)], "x double")
    for value, found in values.select("x", log_gamma(col("x"))).collect():
        assert found == pytest.approx(math.lgamma(value), rel=1e-12, abs=1e-8)
    series = hypergeometric(1, 1, lit(2.0), lit(0.9), lit(300))
    assert values.select(series).first()[0] == pytest.approx(-math.log(0.1) / 0.9)
