"""Report tests on small synthetic order datasets, with hand-calculated expected results."""

from datetime import date, datetime
from itertools import count

import pytest

from tests.builders import make_clean_order, make_df, make_order_version
from tests.support import table
from tidytill import schema
from tidytill.operators.variance import analysis_of_variance
from tidytill.plans.analysis import breakdowns, bridge, outliers, trends
from tidytill.plans.customers import affinity, groups, movements, value
from tidytill.plans.dashboard import charts
from tidytill.plans.incremental.versions import summarize_column_changes
from tidytill.rules import GUEST_ACCOUNT


@pytest.fixture
def orders(spark):
    """Return a factory that builds an orders DataFrame from column names and rows (IDs from 1)."""

    def make_orders_df(columns: str, *rows: tuple):
        overrides = (dict(zip(columns.split(), row, strict=True)) for row in rows)
        records = [
            make_clean_order(number, **fields)
            for number, fields in zip(count(1), overrides)
        ]
        return make_df(spark, records, schema.CLEAN_ORDERS)

    return make_orders_df


def make_datetime(month: int, day: int = 1, year: int = 2023) -> datetime:
    return datetime(year, month, day)


def test_payment_shares_exclude_nulls_and_break_ties_by_name(orders):
    orders_df = orders(
        "payment_method", ("Wallet",), ("Card",), (None,), *[("UPI",)] * 14
    )
    assert table(breakdowns.order_shares(orders_df, "payment_method")) == [
        ("Card", 1, 6.25, 6.2, 2),
        ("UPI", 14, 87.5, 87.5, 1),
        ("Wallet", 1, 6.25, 6.2, 3),
    ]


def test_return_rates_range_from_0_to_100_percent(orders):
    flags = {
        "App": [1, 0, 0],
        "Store": [1, 1, 0, 0, 0, 0],
        "Web": [1],
        "Fax": [0],
        None: [1],
    }
    orders_df = orders(
        "channel returned", *((name, flag) for name in flags for flag in flags[name])
    )
    assert table(breakdowns.return_rates(orders_df, "channel")) == [
        ("App", 3, 1, 33.33, 2),
        ("Fax", 1, 0, 0.0, 4),
        ("Store", 6, 2, 33.33, 3),
        ("Web", 1, 1, 100.0, 1),
    ]


def test_means_are_rounded_before_ranking(orders):
    orders_df = orders(
        "customer_tier net_amount product_category rating",
        ("Gold", 100.0, "Beauty", 4.33),
        *(
            ("Silver", amount, "Toys", rating)
            for amount, rating in [(100.0, 4), (100.0, 4), (100.01, 5)]
        ),
        (None, 900.0, None, 5),
    )
    for source in (
        orders_df,
        breakdowns.LabelTotals(orders_df, ["customer_tier", "product_category"]),
    ):
        tiers_df = breakdowns.average_order_values(source, "customer_tier")
        assert table(tiers_df) == [("Gold", 1, 100.0, 1), ("Silver", 3, 100.0, 2)]
        categories_df = breakdowns.average_ratings(source, "product_category")
        assert table(categories_df) == [("Beauty", 1, 4.33, 1), ("Toys", 3, 4.33, 2)]


def test_top_product_shares_use_total_city_revenue(orders):
    orders_df = orders(
        "product_name net_amount",
        ("b", 100),
        ("b", 100),
        ("a", 200),
        ("c", 100),
        (None, 500),
    )
    assert table(breakdowns.top_products(orders_df, "city", count=2)) == [
        ("Pune", 1, "a", 1, 200.0, 20.0),
        ("Pune", 2, "b", 2, 200.0, 20.0),
    ]


def test_boundary_discount_falls_in_lower_band(orders):
    orders_df = orders(
        "discount_pct quantity returned",
        (0, 1, 0),
        (5, 1, 1),
        (10, 1, 0),
        (10.01, 1, 1),
    )
    assert [row[1:] for row in table(breakdowns.discount_bands(orders_df))] == [
        (0, 1, 1.0, 1000.0, 0.0, -1.0),
        (10, 2, 1.0, 925.0, 50.0, -1.0),
        (20, 1, 1.0, 899.9, 100.0, -1.0),
    ]


def test_cube_counts_distinct_customers_in_each_subtotal(orders):
    orders_df = orders("customer_id city", ("A", "Pune"), ("A", "Delhi"), ("B", "Pune"))
    cube_df = breakdowns.cube(orders_df).select(
        "city", "order_count", "customer_count", "revenue"
    )
    expected = [("Delhi", 1, 1, 1000.0), ("Pune", 2, 2, 2000.0), (None, 3, 2, 3000.0)]
    assert table(cube_df) == sorted(expected * 8, key=str)


def test_category_fences_detect_outliers_missed_by_global_fence(orders):
    grocery_rows = [("Grocery", amount) for amount in (100, 100, 100, 100, 200)]
    orders_df = orders(
        "product_category net_amount",
        *grocery_rows,
        *[("Toys", 5000)] * 3,
        (None, 5000),
    )
    assert table(outliers.fences_per_category(orders_df)) == [
        ("Grocery", 5, 100.0, 100.0, 100.0, 100.0, 1, 200.0, 1),
        ("Toys", 3, 5000.0, 5000.0, 5000.0, 5000.0, 0, 0.0, 0),
    ]


def test_trend_fills_missing_months_and_growth_from_zero_is_null(orders):
    orders_df = orders(
        "order_date net_amount", (make_datetime(1), 100), (make_datetime(3), 200)
    )
    assert [row[1:] for row in table(trends.category_trend(orders_df))] == [
        ("2023-01", 100.0, None, None, None, 1.0),
        ("2023-02", 0.0, -100.0, None, None, 0.0),
        ("2023-03", 200.0, None, None, 100.0, 2.0),
    ]


def test_monthly_top_labels_exclude_nulls_and_break_ties_by_name(orders):
    columns = "product_category city payment_method net_amount"
    orders_df = orders(
        columns,
        ("Toys", "Pune", "UPI", 100),
        ("Beauty", "Pune", "Card", 100),
        (None, "Delhi", "Wallet", 200),
    )
    assert table(trends.summary_per_month(orders_df)) == [
        ("2023-03", 3, 1, 100.0, 0, "Beauty", "Delhi", "Card")
    ]


def test_scatter_grid_puts_boundary_in_upper_bin_and_maximum_in_last_bin(orders):
    orders_df = orders(
        "net_amount discount_pct", (100, 0), (109.99, 10), (110, 20), (350, 30)
    )
    assert [row[2:] for row in table(charts.scatter_grid(orders_df))] == [
        (0, 2, 5.0),
        (1, 1, 20.0),
        (24, 1, 30.0),
    ]


def test_bridge_components_sum_to_revenue_change(orders):
    orders_df = orders(
        "order_date product_name quantity unit_price discount_pct",
        (make_datetime(1, year=2022), "kept", 2, 100, 10),
        (make_datetime(1), "kept", 3, 120, 0),
        (make_datetime(1, year=2022), None, 1, 100, 0),
        (make_datetime(1), None, 2, 100, 0),
        (make_datetime(1, year=2022), "lost", 1, 500, 0),
        (make_datetime(1), "gained", 1, 300, 0),
        (make_datetime(2), "kept", 1, 100, 0),
    )
    assert table(bridge.year_on_year(orders_df)) == [
        ("2023-01", 780.0, 200.0, 60.0, 20.0, 300.0, 500.0, 860.0)
    ]


def test_anova_splits_variance_between_and_within_groups(orders):
    rows = [
        ("A", 1, 0),
        ("A", 2, 0),
        ("A", 3, 0),
        ("B", 5, 1),
        ("B", 6, 1),
        ("B", 7, 1),
        (None, 4, 0),
    ]
    orders_df = orders(
        "city net_amount returned product_category", *((*row, None) for row in rows)
    )
    labels = ["city", "channel", "product_category"]
    measures = ["net_amount", "returned", "rating"]
    assert table(analysis_of_variance(orders_df, labels, measures)) == [
        ("channel", "net_amount", 7, 1, 0.0, None),
        ("channel", "rating", 7, 1, None, None),
        ("channel", "returned", 7, 1, 0.0, None),
        ("city", "net_amount", 6, 2, round(24 / 28, 4), 24.0),
        ("city", "rating", 6, 2, None, None),
        ("city", "returned", 6, 2, 1.0, None),
        *(
            ("product_category", measure, 0, 0, None, None)
            for measure in sorted(measures)
        ),
    ]


def test_lifetime_value_averages_days_between_distinct_purchase_dates(orders):
    orders_df = orders(
        "order_date product_category net_amount returned",
        (make_datetime(1, 1), "Toys", 100, 1),
        (make_datetime(1, 1), "Beauty", 100, 0),
        (make_datetime(1, 3), None, 300, 0),
        (make_datetime(1, 10), None, 300, 0),
    )
    assert table(value.lifetime_value(value.daily_purchases(orders_df))) == [
        (
            "C1",
            4,
            800.0,
            200.0,
            25.0,
            date(2023, 1, 1),
            date(2023, 1, 10),
            "Beauty",
            4.5,
        )
    ]


def test_rfm_ties_share_lower_score_and_guest_account_is_unscored(orders):
    spend = {"A": 100, "B": 200, "C": 200, "D": 300, "E": 400, GUEST_ACCOUNT: 800}
    rows = (
        (name, amount, make_datetime(1, day))
        for day, (name, amount) in enumerate(spend.items(), start=1)
    )
    orders_df = orders("customer_id net_amount order_date", *rows)
    score_cols = [
        "customer_id",
        "recency_score",
        "frequency_score",
        "monetary_score",
        "segment",
    ]
    assert table(groups.segment_customers(value.purchases(orders_df))[score_cols]) == [
        ("A", 1, 1, 1, "Lapsed"),
        ("B", 2, 1, 2, "Cooling"),
        ("C", 3, 1, 2, "Recent"),
        (GUEST_ACCOUNT, None, None, None, "Shared accounts"),
        ("D", 4, 1, 4, "Big spenders"),
        ("E", 5, 1, 5, "Big spenders"),
    ]
    ranked_df = value.concentration(orders_df).filter("revenue = 200")
    assert table(ranked_df) == [
        ("B", 200.0, 4, 1700.0, 85.0),
        ("C", 200.0, 5, 1900.0, 95.0),
    ]


def test_customer_is_counted_in_every_group_they_have_orders_in(orders):
    orders_df = orders(
        "customer_id gender net_amount rating returned",
        ("A", "Female", 100, 4, 1),
        ("A", "Female", 201, 5, 0),
        ("A", "Male", 300, 1, 0),
    )
    assert table(groups.spending_by(orders_df, ["gender"])) == [
        ("Female", 2, 1, 301.0, 150.5, 4.5, 50.0),
        ("Male", 1, 1, 300.0, 300.0, 1.0, 0.0),
    ]


def test_cohort_retention_and_monthly_flow_span_year_boundary(orders):
    december = make_datetime(12, 31, 2022)
    orders_df = orders(
        "customer_id signup_date order_date",
        ("A", december, december),
        ("A", make_datetime(2), make_datetime(1)),
        ("A", make_datetime(2), make_datetime(3)),
        ("B", december, make_datetime(1)),
    )
    assert table(groups.cohort_retention(value.purchases(orders_df))) == [
        ("2022-12", 0, 2, 1, 50.0, 1000.0),
        ("2022-12", 1, 2, 2, 100.0, 2000.0),
        ("2022-12", 3, 2, 1, 50.0, 1000.0),
    ]
    assert table(movements.monthly_flow(value.purchases(orders_df))) == [
        ("2022-12", "new", 1, 1000.0, 100.0),
        ("2023-01", "new", 1, 1000.0, 50.0),
        ("2023-01", "retained", 1, 1000.0, 50.0),
        ("2023-03", "won_back", 1, 1000.0, 100.0),
    ]


def test_order_id_breaks_timestamp_ties(orders):
    orders_df = orders(
        "customer_id customer_tier order_date",
        ("A", "Silver", make_datetime(1)),
        ("A", "Gold", make_datetime(1)),
        ("B", "Silver", make_datetime(1)),
        ("B", "Gold", make_datetime(2)),
        ("B", "Gold", make_datetime(5)),
        ("B", "Silver", make_datetime(6)),
    )
    assert table(movements.first_to_last_transitions(orders_df, "customer_tier")) == [
        ("Silver", "Gold", 1, 50.0),
        ("Silver", "Silver", 1, 50.0),
    ]
    assert table(movements.profile_history(orders_df, ["customer_tier"])) == [
        ("A", 1, "Gold", date(2023, 1, 1), None, 2, 2000.0),
        ("B", 1, "Silver", date(2023, 1, 1), date(2023, 2, 1), 1, 1000.0),
        ("B", 2, "Gold", date(2023, 2, 1), date(2023, 6, 1), 2, 2000.0),
        ("B", 3, "Silver", date(2023, 6, 1), None, 1, 1000.0),
    ]


def test_purchase_transitions_use_category_of_largest_order_per_day(orders):
    orders_df = orders(
        "order_date product_category net_amount",
        (make_datetime(1), "Toys", 100),
        (make_datetime(1), "Beauty", 100),
        (make_datetime(2), None, 900),
        (make_datetime(3), "Beauty", 100),
        (make_datetime(3), "Toys", 101),
        (make_datetime(4), "Toys", 100),
    )
    assert table(
        movements.next_purchase_transitions(orders_df, "product_category")
    ) == [
        ("Beauty", "Toys", 1, 100.0),
        ("Toys", "Toys", 1, 100.0),
    ]


@pytest.mark.parametrize("block_size", [1, 256])
def test_partners_are_ranked_by_lift_regardless_of_block_size(orders, block_size):
    baskets = {
        "A": "xyzzw",
        "B": "xyzw",
        "C": "xw",
        "D": "wv",
        GUEST_ACCOUNT: "xv",
        "E": [None],
    }
    orders_df = orders(
        "customer_id product_name",
        *((customer, item) for customer in baskets for item in baskets[customer]),
    )
    partners_df = affinity.top_partners_by_lift(
        orders_df, count=3, min_shared_buyers=2, block_size=block_size
    )
    assert table(partners_df.filter("product_name IN ('x', 'v')")) == [
        ("x", 1, "y", 3, 2, 2, 66.6667, 1.3333),
        ("x", 2, "z", 3, 2, 2, 66.6667, 1.3333),
        ("x", 3, "w", 3, 4, 3, 100.0, 1.0),
    ]


def test_change_summary_uses_only_latest_version_of_existing_orders(spark, orders):
    updates = [
        make_order_version(1, 5, 1, channel="Store"),
        make_order_version(2, 5, 1, product_name=None, net_amount=900.0),
        make_order_version(3, 1, 2, product_name="Pan"),
        make_order_version(4, 1, 3, city="Delhi"),
    ]
    history_df = orders("product_name", ("Kettle",), (None,))
    assert table(
        summarize_column_changes(
            make_df(spark, updates, schema.ORDER_UPDATES), history_df
        )
    ) == [
        ("net_amount", 1, -100.0),
        ("product_name", 2, -100.0),
    ]
