"""Test that models beat a baseline on held-out rows, avoid data leakage and are deterministic."""

import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import make_clean_order, make_df, make_raw_order
from tests.support import assert_same_rows, collect_rows, run_sql
from tidytill import schema
from tidytill.plans.models import customers, forecast, orders, products, queries
from tidytill.rules import DEFAULT_VOCABULARY, GUEST_ACCOUNT
from tidytill.sources import tables
from tidytill.sql_definitions import get_sql_definition
from tidytill.streaming.queries import stream_standardize_orders

SPELLINGS = DEFAULT_VOCABULARY.spellings
MODELS = [
    queries.return_risk_model,
    queries.impute_rating_model,
    queries.order_value_regression,
    queries.customer_clusters,
    queries.customer_churn_model,
    queries.predict_product_category,
    queries.revenue_forecast,
]


@pytest.fixture(scope="module", params=["medium_tables", "large_tables"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def history(data_dir) -> pd.DataFrame:
    return pd.DataFrame(run_sql("FROM order_history", data_dir))


def result(query, spark, data_dir) -> pd.DataFrame:
    return pd.DataFrame(collect_rows(query(spark, data_dir)))


def log_loss(labels, probability) -> float:
    return -np.mean(np.where(labels == 1, np.log(probability), np.log(1 - probability)))


def area_under_roc(labels, score) -> float:
    positives = labels.sum()
    rank_sum = score.rank()[labels == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def test_return_risk_beats_base_rate_and_category_rate(spark, data_dir, history):
    scored = result(queries.return_risk_model, spark, data_dir).merge(history)
    train = history[history.order_month < sorted(set(history.order_month))[-6]]
    assert len(scored) == len(history) - len(train)

    rates = (
        train.groupby("product_category", dropna=False).returned.mean().rename("rate")
    )
    scored = scored.merge(rates.reset_index())
    labels = scored.returned
    probability = scored.return_probability
    assert log_loss(labels, probability) < log_loss(labels, train.returned.mean())
    assert area_under_roc(labels, probability) > area_under_roc(labels, scored.rate)


def test_predicted_ratings_beat_category_median(spark, data_dir):
    parsed = pd.DataFrame(
        run_sql(get_sql_definition(stream_standardize_orders), data_dir)
    )
    received = pd.DataFrame(
        run_sql("SELECT seq, received_at FROM raw_orders", data_dir)
    )
    scored = (
        result(queries.impute_rating_model, spark, data_dir)
        .merge(parsed)
        .merge(received)
    )
    assert len(scored) == parsed.order_id.nunique(dropna=False)
    assert scored.predicted_rating.between(1, 5).all()
    expected_split = np.where(scored.received_at.dt.day % 5 == 0, "test", "train")
    assert (scored.role == np.where(scored.rating.isna(), "fill", expected_split)).all()

    train, test = (scored[scored.role == role] for role in ("train", "test"))
    medians = test.product_category.map(
        train.groupby("product_category").rating.median()
    )
    model_rmse, baseline_rmse = (
        np.sqrt(((test.rating - prediction) ** 2).mean())
        for prediction in (test.predicted_rating, medians.fillna(train.rating.median()))
    )
    assert model_rmse <= 0.9 * baseline_rmse


def test_regression_matches_numpy(spark, data_dir, history):
    fits = {
        row[0]: row[1:]
        for row in queries.order_value_regression(spark, data_dir).collect()
    }
    for category, group in history.groupby("product_category"):
        design = np.column_stack(
            [np.ones(len(group)), group[list(schema.NUMBER_FIELDS)]]
        )
        coefficients, (residual,), *_ = np.linalg.lstsq(
            design, group.net_amount, rcond=None
        )
        r_squared = 1 - residual / (len(group) * group.net_amount.var(ddof=0))
        assert fits.pop(category) == pytest.approx(
            (len(group), *coefficients, r_squared), rel=1e-8
        )
    assert not fits


def test_clusters_converge_and_beat_single_feature_quantile_bins(
    spark, data_dir, history
):
    assert_converged_and_compact(
        result(queries.customer_clusters, spark, data_dir), history
    )


@pytest.mark.parametrize("seed", [None, 1, 2])
def test_clusters_stay_compact_with_duplicate_feature_vectors(spark, seed):
    profiles = [
        (1, 2000, 10, 30),
        (1, 500, 10, 0),
        (1, 2000, 20, 30),
        (2, 2000, 0, 0),
        (2, 2000, 0, 0),
    ]
    profiles += [
        (2, 2000, 0, 30),
        (2, 2000, 10, 30),
        (1, 2000, 0, 30),
        (1, 2000, 0, 30),
        (2, 500, 20, 30),
    ]
    if seed:
        rng = random.Random(seed)
        profiles = [tuple(map(rng.choice, zip(*profiles))) for _ in profiles]
    rows = [
        make_clean_order(
            2 * i + order_index,
            customer_id=f"C{i:04}",
            net_amount=float(amount),
            discount_pct=float(discount),
            order_date=datetime(2023, 6, 1) - timedelta(days),
        )
        for i, (count, amount, discount, days) in enumerate(
            np.repeat(profiles, 100, 0).tolist()
        )
        for order_index in range(count)
    ]
    clusters = customers.behaviour_clusters(make_df(spark, rows, schema.CLEAN_ORDERS))
    assert_converged_and_compact(
        pd.DataFrame(collect_rows(clusters)), pd.DataFrame(rows)
    )


def assert_converged_and_compact(actual: pd.DataFrame, history: pd.DataFrame) -> None:
    actual = actual.set_index("customer_id").sort_index()
    per_customer = history.groupby("customer_id")
    days = history.order_date.dt.normalize()
    features = [
        per_customer.size(),
        per_customer.net_amount.mean(),
        per_customer.discount_pct.mean(),
        (days.max() - days.groupby(history.customer_id).max()).dt.days,
    ]
    np.testing.assert_allclose(
        actual.drop(columns="cluster"), np.column_stack(features)
    )

    points = pd.concat(
        [np.log1p(features[0]), np.log1p(features[1]), *features[2:]], axis=1
    )
    points = ((points - points.mean()) / points.std(ddof=0)).loc[
        :, points.nunique() > 1
    ]
    centroids = points.groupby(actual.cluster).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    nearest = (
        ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert (nearest == actual.cluster).mean() >= 0.98

    def compute_inertia(groups) -> float:
        return (
            ((points - points.groupby(groups).transform("mean")) ** 2).to_numpy().sum()
        )

    quantile_bins = (
        pd.qcut(points[name].rank(method="first"), 5, labels=False) for name in points
    )
    assert compute_inertia(actual.cluster) <= min(map(compute_inertia, quantile_bins))


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_rare_customer_profiles_get_separate_clusters(spark, distinct):
    prices = [100.0] * 300 + [100.0 + step for step in range(distinct)]
    rows = [
        make_clean_order(n, customer_id=f"C{n}", unit_price=p)
        for n, p in enumerate(prices)
    ]
    clusters = customers.behaviour_clusters(make_df(spark, rows, schema.CLEAN_ORDERS))
    assert {row.cluster for row in clusters.collect()} == set(range(distinct))


def test_churn_model_beats_recency_baseline_without_leakage(spark, large_tables):
    history = tables.order_history(spark, large_tables)
    scored = pd.DataFrame(collect_rows(customers.churn_risk(history)))
    scored = scored.set_index("customer_id").sort_index()
    non_guest = pd.DataFrame(
        run_sql(
            f"FROM order_history WHERE customer_id != '{GUEST_ACCOUNT}'", large_tables
        )
    )
    cutoff = str(pd.Period(non_guest.order_month.max()) - 5)
    prior_dates = (
        non_guest[non_guest.order_month < cutoff].groupby("customer_id").order_date
    )
    assert scored.earlier_orders.to_dict() == prior_dates.size().to_dict()
    assert (
        scored.churned
        == ~scored.index.isin(non_guest[non_guest.order_month >= cutoff].customer_id)
    ).all()

    def log_loss(probability) -> float:
        return -np.log(np.where(scored.churned, probability, 1 - probability)).mean()

    def mean_churned_rank(score: pd.Series) -> float:
        return score.rank()[scored.churned == 1].mean()

    assert log_loss(scored.churn_probability) < 0.9 * log_loss(scored.churned.mean())
    recency_baseline = -prior_dates.max().astype("int64")
    assert mean_churned_rank(scored.churn_probability) > mean_churned_rank(
        recency_baseline
    )

    filtered = history.where(
        (F.col("order_month") < cutoff) | (F.col("city") == "Pune")
    )
    rescored = dict(
        customers.churn_risk(filtered)
        .select("customer_id", "churn_probability")
        .collect()
    )
    assert rescored == scored.churn_probability.to_dict()


def test_categories_are_predicted_from_product_names(spark, data_dir, history):
    scored = result(queries.predict_product_category, spark, data_dir)
    assert sorted(scored.product_name) == sorted(history.product_name.dropna().unique())
    assert set(scored.predicted_category) <= set(
        scored[scored.role == "train"].known_category
    )
    assert (
        scored.groupby(scored.product_name.str.lower())
        .predicted_category.nunique()
        .max()
        == 1
    )
    test = scored[scored.role == "test"]
    assert (test.product_name.str.len() % 5 == 0).all()
    assert (test.predicted_category == test.known_category).mean() >= 0.8


def test_forecast_beats_seasonal_naive_baseline(spark, large_tables):
    history = pd.DataFrame(run_sql("FROM order_history", large_tables))
    revenue = history.groupby(["product_category", "order_month"]).net_amount.sum()
    forecasts = queries.revenue_forecast(spark, large_tables).collect()
    assert len(forecasts) == 6 * history.product_category.nunique()

    model_error = baseline_error = 0
    for category, horizon, month, actual, predicted in forecasts:
        assert pd.Period(month) == pd.Period(history.order_month.max()) + horizon - 3
        assert predicted >= 0 and actual == pytest.approx(
            revenue.get((category, month))
        )
        if actual is not None:
            model_error += abs(actual - predicted)
            baseline_error += abs(
                actual - revenue[category, str(pd.Period(month) - 12)]
            )
    assert model_error < baseline_error


def test_seasonal_factors_separate_seasonality_from_trend():
    seasonality = np.array([1.0] * 10 + [2.0, 1.5])
    totals = {
        month: (1000 + 40 * month) * seasonality[month % 12] for month in range(3, 33)
    }
    factors = np.array(forecast.seasonal_factors(totals))
    assert factors / factors[0] == pytest.approx(seasonality, rel=1e-4)


@pytest.mark.parametrize(
    ("model", "prediction", "held_out", "changes"),
    [
        (
            orders.return_risk,
            "return_probability",
            "order_month > '2022-08'",
            {"returned": 1},
        ),
        (
            forecast.category_forecast,
            "forecast_revenue",
            "order_month > '2023'",
            {"net_amount": 1},
        ),
        (
            products.predicted_categories,
            "predicted_category",
            "length(product_name) % 5 = 0",
            {"product_category": "Unseen"},
        ),
    ],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, awkward_tables, model, prediction, held_out, changes
):
    history = tables.order_history(spark, awkward_tables)
    assert not history.where(held_out).isEmpty()
    altered = history.withColumns(
        {
            name: F.when(F.expr(held_out), v).otherwise(F.col(name))
            for name, v in changes.items()
        }
    )
    before, after = (model(df) for df in (history, altered.repartition(3)))
    key = before.columns[0]
    assert sorted(before[key, prediction].collect()) == sorted(
        after[key, prediction].collect()
    )


@pytest.mark.parametrize("query", MODELS)
def test_models_are_deterministic_and_handle_empty_input(
    spark, awkward_tables, empty_tables, query
):
    first_run = collect_rows(query(spark, awkward_tables))
    assert first_run and all(list(row.values())[-1] is not None for row in first_run)
    assert_same_rows(collect_rows(query(spark, awkward_tables)), first_run)
    assert query(spark, empty_tables).isEmpty()


def test_no_predictions_without_training_data(spark):
    history = make_df(
        spark, [make_clean_order(1, product_name="fives")], schema.CLEAN_ORDERS
    )
    assert orders.return_risk(history).collect() == [("O1", 0, None)]
    assert products.predicted_categories(history).first().predicted_category is None
    assert forecast.category_forecast(history).isEmpty()


@pytest.mark.parametrize("returned", [0, 1])
def test_constant_label_yields_constant_prediction(spark, returned):
    rows = [
        make_clean_order(1, returned=returned, order_month="2020-01"),
        make_clean_order(2),
    ]
    assert (
        orders.return_risk(make_df(spark, rows, schema.CLEAN_ORDERS)).first()[2]
        == returned
    )

    raw_df = make_df(
        spark,
        [make_raw_order(1), make_raw_order(2, rating=None, channel="?")],
        schema.RAW_ORDERS,
    )
    ratings = orders.predicted_ratings(raw_df, SPELLINGS)
    assert [row.predicted_rating for row in ratings.collect()] == [4, 4]


def test_return_risk_recovers_known_rates_and_handles_unseen_values(spark):
    train_rows = [
        make_clean_order(
            n, channel=channel, returned=int(n % 10 < tenths), order_month="2020-01"
        )
        for channel, tenths in (("App", 1), ("Store", 6))
        for n in range(100)
    ]
    unseen_values = {"channel": "Unseen", "product_category": None}
    test_rows = [
        make_clean_order(1, channel="App"),
        make_clean_order(2, channel="Store"),
        make_clean_order(3, **unseen_values),
    ]
    scored = orders.return_risk(
        make_df(spark, train_rows + test_rows, schema.CLEAN_ORDERS)
    )
    app, store, unseen = (row.return_probability for row in sorted(scored.collect()))
    assert (app, store) == pytest.approx((0.1, 0.6), abs=0.01)
    assert app < unseen < store


def test_rating_model_recovers_known_ratings_without_held_out_rows(spark):
    rows = [make_raw_order(n, returned="yes", rating="2") for n in range(20)]
    rows += [make_raw_order(n, rating="4.5/5") for n in range(20, 60)]
    rows += [
        make_raw_order(n, rating="1", received_at=datetime(2024, 4, 5))
        for n in range(60, 90)
    ]
    rows += [
        make_raw_order(90, returned="Y", rating="9"),
        make_raw_order(91, order_id="O1", rating="5"),
    ]
    raw_df = make_df(spark, rows, schema.RAW_ORDERS)
    predictions = {
        row.seq: row for row in orders.predicted_ratings(raw_df, SPELLINGS).collect()
    }
    assert sorted(predictions) == list(range(91))
    assert predictions[60][1:] == (1, "test", pytest.approx(4.5, abs=0.01))
    assert predictions[90][1:] == (None, "fill", pytest.approx(2, abs=0.01))


def test_token_predicts_category_regardless_of_case_or_position(spark):
    labels = {"Red Soße": "Grocery", "Red Shirt": "Fashion", "Tan Shirt": "Fashion"}
    expected = {
        "TAN SOSSE": "Grocery",
        "very " * 2000 + "soße": "Grocery",
        "": "Fashion",
    }
    rows = [
        make_clean_order(n, product_name=name, product_category=labels.get(name))
        for n, name in enumerate([*labels, *expected])
    ]
    rows.append(
        make_clean_order(9, product_name="Big Soße", product_category="Grocery")
    )
    actual = products.predicted_categories(
        make_df(spark, rows, schema.CLEAN_ORDERS)
    ).collect()
    assert {
        row[0]: row.predicted_category for row in actual if row.role == "unlabelled"
    } == expected


def test_forecast_extrapolates_linear_trend_and_clips_at_zero(spark):
    sales = {
        "Beauty": range(100, 1000, 100),
        "Grocery": range(700, 100, -100),
        None: [5],
    }
    rows = [
        make_clean_order(
            month,
            product_category=name,
            order_month=f"2023-0{month}",
            net_amount=amount,
        )
        for name, amounts in sales.items()
        for month, amount in enumerate(amounts, start=1)
    ]
    forecasts = sorted(
        forecast.category_forecast(make_df(spark, rows, schema.CLEAN_ORDERS)).collect()
    )
    assert [row.forecast_revenue for row in forecasts] == [
        *range(700, 1300, 100),
        100,
        0,
        0,
        0,
        0,
        0,
    ]
    assert [row.actual_revenue for row in forecasts[6:]] == [0, 0, 0, None, None, None]
