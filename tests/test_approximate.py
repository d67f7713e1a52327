"""Test that approximate results are within their stated error bounds of the exact results."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support import run_sql
from tidytill import schema
from tidytill.plans.approximate import queries, sketches
from tidytill.plans.dashboard.queries import scatter_sample
from tidytill.sql_definitions import get_sql_definition
from tidytill.streaming.queries import stream_standardize_orders


@pytest.fixture(
    scope="module", params=["large_tables", "awkward_tables", "empty_tables"]
)
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def history(data_dir) -> list[dict]:
    return run_sql("FROM order_history", data_dir)


@pytest.fixture(scope="module")
def parsed(data_dir) -> list[dict]:
    return run_sql(get_sql_definition(stream_standardize_orders), data_dir)


def group_values(rows: list[dict], value_col: str, *keys: str) -> dict[tuple, list]:
    groups = defaultdict(list)
    for row in rows:
        if row[value_col] is not None:
            groups[tuple(row[key] for key in keys)].append(row[value_col])
    return groups


def assert_near_quantile(estimate: float, values: list, probability: float) -> None:
    values, rank_tolerance = np.array(values), 0.001 * len(values) + 1
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= probability * len(values) + rank_tolerance
    assert (values <= estimate).sum() >= probability * len(values) - rank_tolerance


def test_quartiles(spark, data_dir, history):
    estimates = queries.approx_measure_quartiles(spark, data_dir).collect()
    assert len(estimates) == (3 * len(schema.MEASURES) if history else 0)
    for row in estimates:
        assert row.value_count == len(history)
        assert_near_quantile(
            row.estimate, group_values(history, row.measure)[()], row.quartile / 4
        )


def test_outlier_fences(spark, data_dir, history):
    groups = group_values(history, "net_amount", "city", "order_month")
    for row in queries.approx_outlier_fence(spark, data_dir).collect():
        amounts = groups.pop((row.city, row.order_month))
        assert_near_quantile(row.q1, amounts, 0.25)
        assert_near_quantile(row.q3, amounts, 0.75)
        assert row.order_count == len(amounts)
        assert row.upper_fence == row.q3 + 1.5 * (row.q3 - row.q1)
        assert row.outlier_orders == sum(amount > row.upper_fence for amount in amounts)
    assert not groups


def test_price_imputation(spark, data_dir, parsed):
    price_groups = group_values(parsed, "unit_price", "product_name")
    price_groups[None,] = group_values(parsed, "unit_price")[()]
    missing_price_keys = {
        row["seq"]: (row["product_name"],)
        for row in parsed
        if row["unit_price"] is None
    }

    imputations = defaultdict(set)
    for seq, *imputation in queries.approx_price_fill(spark, data_dir).collect():
        product = missing_price_keys.pop(seq)
        imputations[product if product in price_groups else (None,)].add(
            tuple(imputation)
        )
    assert not missing_price_keys
    for key, ((source, size, price),) in imputations.items():
        assert (source, size) == (
            "overall" if key == (None,) else "product",
            len(price_groups[key]),
        )
        assert_near_quantile(price, price_groups[key], 0.5)


def test_distinct_customers(spark, data_dir, history):
    monthly_customers = group_values(history, "customer_id", "city", "order_month")
    seen_customers = defaultdict(set)
    for row in sorted(queries.approx_distinct_customers(spark, data_dir).collect()):
        customers = monthly_customers.pop((row.city, row.order_month))
        seen_customers[row.city].update(customers)
        assert row.order_count == len(customers)
        assert row.month_customers == pytest.approx(
            len(set(customers)), rel=0.05, abs=2
        )
        assert row.customers_to_date == pytest.approx(
            len(seen_customers[row.city]), rel=0.05, abs=2
        )
    assert not monthly_customers


def assert_frequent_items(estimates: list, counts: Counter) -> None:
    total = counts.total()
    assert {row.value for row in estimates} >= {
        v for v, n in counts.items() if n >= 0.002 * total
    }
    for row in estimates:
        assert row.value_count == total and counts[row.value] >= 0.001 * total
        assert abs(row.estimated_count - counts[row.value]) <= 0.001 * total


def test_frequent_values(spark, data_dir, parsed):
    estimates = queries.approx_frequent_values(spark, data_dir).collect()
    for field in ("customer_id", "product_name"):
        counts = Counter(group_values(parsed, field)[()])
        assert_frequent_items(
            [row for row in estimates if row.field_name == field], counts
        )


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    values_df = spark.range(600_000).selectExpr(
        "string(if(id % 2 = 0, id, int(sqrt(id / 5)))) AS v"
    )
    counts = Counter(dict(values_df.groupBy("v").count().collect()))
    estimates = sketches.frequent_values(values_df, ["v"]).collect()
    assert estimates
    assert_frequent_items(estimates, counts)


def test_scatter_sample_approximates_population_distribution(spark, data_dir, history):
    orders = {order["order_id"]: order for order in history}
    points = scatter_sample(spark, data_dir).collect()
    sample = [orders.pop(point.order_id) for point in points]
    assert len(sample) == min(350, len(history))
    assert all(
        p.asDict().items() <= o.items() for p, o in zip(points, sample, strict=True)
    )
    for column in ("net_amount", "order_date", "order_id") if sample else ():
        all_values, sample_values = (
            np.sort(group_values(rows, column)[()]) for rows in (history, sample)
        )
        cdfs = [
            np.searchsorted(v, all_values, side="right") / len(v)
            for v in (all_values, sample_values)
        ]
        assert np.abs(cdfs[0] - cdfs[1]).max() <= 0.13
