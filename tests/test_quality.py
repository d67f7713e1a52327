"""Tests for the data quality audits, using synthetic orders and hand-calculated results."""

from datetime import datetime

from tests.builders import make_clean_order, make_df, make_raw_order
from tidytill import schema
from tidytill.plans.quality import duplicates, plausibility
from tidytill.rules import DEFAULT_VOCABULARY


def raw(spark, *rows: dict):
    return make_df(spark, list(rows), schema.RAW_ORDERS)


def test_duplicate_conflicts_ignore_formatting_differences(spark):
    duplicates_df = raw(
        spark,
        make_raw_order(1, order_id="O", city=None, quantity="2", discount_pct="0"),
        make_raw_order(
            2, order_id="O", city="Bangalore", quantity="2 pcs", discount_pct="-0"
        ),
        make_raw_order(
            3, order_id="O", city="BENGALURU", quantity="2.0", discount_pct=None
        ),
        make_raw_order(
            4, order_id="O", order_date="04/03/2024", quantity="x", discount_pct="0%"
        ),
    )
    conflicts = duplicates.find_conflicting_fields(
        duplicates_df, DEFAULT_VOCABULARY.spellings
    )
    assert conflicts.collect() == [("O", "city", 2, 2, 4)]


def test_order_is_recovered_from_single_valid_duplicate(spark):
    duplicates_df = raw(
        spark,
        make_raw_order(1, order_id="O", customer_id=None),
        make_raw_order(2, order_id="O", order_date="soon"),
        make_raw_order(3, order_id="O", customer_id="C3"),
        make_raw_order(4, order_id="P"),
        make_raw_order(5, order_id="P"),
    )
    (recovered,) = duplicates.find_recoverable_orders(duplicates_df).collect()
    assert recovered[:4] == ("O", 1, 3, "C3")


def test_price_anomalies_flag_tenfold_errors_but_not_discounts(spark):
    prices = ["1000"] * 5 + ["800", "10000", "100"]
    orders = raw(
        spark,
        *(make_raw_order(seq, unit_price=price) for seq, price in enumerate(prices))
    )
    assert {
        row.unit_price for row in plausibility.find_price_anomalies(orders).collect()
    } == {10000, 100}


def test_detects_swapped_day_and_month_from_arrival_time(spark):
    date_strings = [
        "04/01/2024",
        "03/05/2024",
        "01/04/2024",
        "05/06/2024",
        "2024-01-04",
        "03/25/2024",
    ]
    orders = raw(
        spark,
        *(make_raw_order(seq, order_date=text) for seq, text in enumerate(date_strings))
    )
    swapped_df = plausibility.find_swapped_dates(orders)
    assert dict(swapped_df.select("order_date_text", "suggested_date").collect()) == {
        "04/01/2024": datetime(2024, 4, 1),
        "03/05/2024": datetime(2024, 3, 5),
    }


def test_each_inconsistent_order_violates_only_the_expected_rule(spark):
    overrides_by_rule = {
        "wrong_gross_amount": {"gross_amount": 1.0},
        "wrong_discount_amount": {"discount_amount": 1.0},
        "wrong_net_amount": {"net_amount": 999.99},
        "wrong_age_group": {"age_group": "18-24"},
        "wrong_order_month": {"order_month": "2023-04"},
        "ordered_before_signup": {"signup_date": datetime(2023, 3, 5)},
        "state_contradicts_city": {"state": "Gujarat"},
    }
    rows = [
        make_clean_order(0, order_id=rule, **overrides)
        for rule, overrides in overrides_by_rule.items()
    ]
    orders = make_df(spark, [make_clean_order(1), *rows], schema.CLEAN_ORDERS)
    violations = plausibility.count_rule_violations(
        orders, DEFAULT_VOCABULARY.city_states
    )
    assert violations.collect() == [(rule, 1, rule) for rule in overrides_by_rule]
