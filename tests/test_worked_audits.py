"""Tests for the audits, using small sets of synthetic raw orders and hand-calculated results."""

import hashlib
from itertools import count, islice

import pytest

from tests.builders import make_clean_order, make_df, make_raw_order, write_tables
from tests.support import table
from tidytill import schema
from tidytill.operators.impute import output_source_columns
from tidytill.plans.cleaning import fill_audit
from tidytill.plans.cleaning.filling import IMPUTED_FIELDS, impute_city_and_state
from tidytill.plans.cleaning.parsing import nullify_missing_tokens
from tidytill.plans.cleaning.recleaning import run_recleaning
from tidytill.plans.master_data import records
from tidytill.plans.quality import fields, plausibility, resubmissions
from tidytill.rules import DEFAULT_VOCABULARY

SPELLINGS = DEFAULT_VOCABULARY.spellings


@pytest.fixture
def raw(spark):
    """Return a factory that builds raw orders from column names and rows, numbered from 1."""

    def build(columns: str, *rows: tuple):
        row_overrides = (dict(zip(columns.split(), row, strict=True)) for row in rows)
        raw_orders = [
            make_raw_order(seq) | overrides
            for seq, overrides in zip(count(1), row_overrides)
        ]
        return make_df(spark, raw_orders, schema.RAW_ORDERS)

    return build


def test_city_and_state_are_imputed_from_most_specific_source(raw):
    orders = raw(
        "customer_id city state",
        ("A", "Pune", None),
        ("A", None, None),
        ("B", "Mumbai", "Maharashtra"),
        (None, None, "Maharashtra"),
        (None, None, None),
    )
    imputed_df = impute_city_and_state(orders, DEFAULT_VOCABULARY.city_states, "seq")
    assert table(
        imputed_df.select("seq", "city", *output_source_columns(["city", "state"]))
    ) == [
        (1, "Pune", "given", "lookup"),
        (2, "Pune", "customer", "customer"),
        (3, "Mumbai", "given", "given"),
        (4, "Pune", "state", "given"),
        (5, "Pune", "overall", "lookup"),
    ]


def test_imputation_audit_reports_counts_by_method_and_affected_revenue(raw):
    orders = raw(
        "product_name unit_price order_date",
        ("Kettle", "1000", "2024-03-04"),
        ("Pan", "3000", "2024-03-04"),
        ("Kettle", "99", "2024-03-04"),
        ("Kettle", None, "never"),
        (None, None, "2024-03-04"),
    )
    assert table(
        fill_audit.count_imputations_by_method(orders, DEFAULT_VOCABULARY)
    ) == [
        ("unit_price", "group_median", 2, 1),
        ("unit_price", "overall_median", 1, 1),
    ]
    imputed_revenue = fill_audit.imputed_revenue_by_month(orders, DEFAULT_VOCABULARY)
    assert table(imputed_revenue) == [("2024-03", 4, 2, 5400.0, 1800.0, 33.3333)]


def test_imputation_is_evaluated_against_masked_values(raw):
    def generate_seqs(*masked_fields: str):
        """Yield the `seq` values for which exactly the given fields are masked."""
        for seq in count():
            digest = hashlib.md5(str(seq).encode()).hexdigest()
            if masked_fields == tuple(
                name for name, digit in zip(IMPUTED_FIELDS, digest) if digit == "0"
            ):
                yield seq

    unmasked_rows = zip(islice(generate_seqs(), 2), "AB", ["30", "50"])
    masked_rows = zip(
        generate_seqs("age"), ["A", "A", None, "A"], ["30", "34", "45", None]
    )
    orders = raw("seq customer_id age", *unmasked_rows, *masked_rows)
    # The overall median includes customer A's three imputed values, so it is also 30.
    assert table(fill_audit.evaluate_imputation(orders, DEFAULT_VOCABULARY)) == [
        ("age", "group_median", 2, 50.0, 2.0),
        ("age", "overall_median", 1, 0.0, 15.0),
    ]


def test_range_validation_bounds_are_inclusive(raw):
    ages = raw("age", *zip(["18", "70", "17.9", "70.1", "71", "old", "NA", None]))
    counts = fields.validation_counts(ages, SPELLINGS).filter("field_name = 'age'")
    assert table(counts) == [("age", 2, 1, 1, 2, 2)]


def test_date_is_ambiguous_only_if_day_month_swap_gives_another_valid_date(raw):
    dates = raw(
        "order_date",
        *zip(["4/3/2024", "12/12/2024", "13/3/2024", "3/13/2024", "30/2/2024", ""]),
    )
    counts = fields.date_format_counts(dates).filter("field_name = 'order_date'")
    assert table(counts.drop("field_name")) == [
        ("M/d/yyyy", 1, 0),
        ("d/M/yyyy", 3, 1),
        ("missing", 1, 0),
        ("unreadable", 1, 0),
    ]


def test_city_state_conflicts_and_label_drift_ignore_nulls(spark, raw):
    rows = [
        ("A", "Pune", "Delhi"),
        (None, "pune", "delhi"),
        ("A", "Pune", None),
        ("A", None, "Delhi"),
    ]
    orders = raw("customer_id city state", *rows, ("B", "Delhi", "Delhi"))
    conflicts = fields.find_city_state_conflicts(orders, DEFAULT_VOCABULARY)
    assert table(conflicts) == [("Pune", "Delhi", "Maharashtra", 2, 1, 1)]
    drift = fields.compute_label_drift(
        orders, make_df(spark, [make_clean_order(1)], schema.CLEAN_ORDERS), SPELLINGS
    )
    assert table(drift.filter("field_name = 'city'")) == [
        ("city", "Delhi", 1, 0, 25.0, 0.0, 25.0),
        ("city", "Pune", 3, 1, 75.0, 100.0, -25.0),
    ]


def test_arrival_lag_uses_calendar_days_and_can_be_negative(raw):
    dates = ["2024-03-31 23:59:59", "2024-03-31", "2024-03-21", "2024-04-03", None]
    assert table(
        plausibility.arrival_lag_quantiles(raw("order_date", *zip(dates)))
    ) == [
        ("2024-03", 3, 1.0, 9.0, 10.8, 11.0),
        ("2024-04", 1, -2.0, -2.0, -2.0, -2.0),
    ]


def test_master_records_break_ties_by_smallest_value(raw):
    orders = raw(
        "customer_id city age product_name product_category unit_price",
        ("A", "Pune", "30", "Pan", "Grocery", "100"),
        ("A", "Delhi", "33", " Pan", "Beauty", "300"),
        ("A", None, "99", "Pan", None, "99"),
        (None, "Delhi", "60", None, "Beauty", "900"),
    )
    customers = records.build_customer_master(orders, SPELLINGS)
    assert table(customers.select("customer_id", "order_count", "city", "age")) == [
        ("A", 3, "Delhi", 31.5)
    ]
    assert table(records.build_product_master(orders, SPELLINGS)) == [
        ("Pan", 3, "Beauty", 1, 1, 100.0, 200.0, 300.0)
    ]


def test_duplicate_purchases_are_linked_transitively_through_row_with_nulls(raw):
    orders = raw(
        "order_id product_name age quantity",
        ("X", "Pan", "30", "1"),
        ("Y", "PAN", "31", "1"),
        (None, "pan", None, "1"),
        ("Z", "Pan", "30", "2"),
        ("Z", "Pan", "31", "2"),
        ("W", "Pot", "30", "1"),
        ("W", "Pot", "30", "1"),
        ("V", " ", "30", "1"),
        ("V", " ", "30", "1"),
    )
    assert table(resubmissions.find_duplicate_purchases(orders, SPELLINGS)) == [
        (1, "X", 1, 3, 2),
        (2, "Y", 1, 3, 2),
        (3, None, 1, 3, 2),
        (6, "W", 6, 2, 1),
        (7, "W", 6, 2, 1),
    ]


def test_new_alias_updates_matching_order_and_orders_imputed_from_it(spark, tmp_path):
    rows = [
        make_raw_order(1, channel="Stor"),
        make_raw_order(2, channel=None),
        make_raw_order(3, customer_id="C2"),
    ]
    data_dir = write_tables(tmp_path / "in", raw_orders=rows)
    output_dir = tmp_path / "out"
    assert table(
        run_recleaning(
            spark, f"{data_dir}/raw_orders.parquet", data_dir, str(output_dir)
        )
    ) == [
        ("O1", "channel", "App", "Store", None, None, True),
        ("O2", "channel", "App", "Store", None, None, False),
    ]
    aliases = spark.read.parquet(str(output_dir / "label_aliases.parquet"))
    assert ("channel", "stor", "Store") in aliases.collect()
    assert (
        spark.read.parquet(str(output_dir / "orders.parquet"))
        .filter("channel = 'Store'")
        .count()
        == 2
    )
