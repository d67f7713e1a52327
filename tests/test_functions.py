"""Test column expressions against hand-computed cases and plain Python. All data is synthetic."""

import random
from datetime import datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import make_df
from tidytill.functions import aggregates, dates, money, numbers, text
from tidytill.functions.literals import create_literal_df
from tidytill.rules import AGE_BANDS


def apply(spark, function, values, data_type="string") -> list:
    df = make_df(spark, list(enumerate(values)), f"place int, value {data_type}")
    return [
        row[1] for row in sorted(df.select("place", function(F.col("value"))).collect())
    ]


def assert_cases(spark, function, cases: dict, data_type="string") -> None:
    assert (
        dict(zip(cases, apply(spark, function, cases, data_type), strict=True)) == cases
    )


def test_missing_tokens_must_match_exactly(spark):
    cases = dict.fromkeys(text.MISSING_TOKENS) | {
        t: t for t in (" NA", "na", " ", "none", None)
    }
    assert_cases(spark, text.null_if_missing, cases)
    assert_cases(
        spark, lambda _: text.null_if_missing_columns(["value"])["value"], cases
    )


def test_squash_whitespace_matches_python_split(spark):
    characters = [chr(code) for code in range(0x3100)] + ["\ufeff"]
    texts = [f"{c}a{c}b {c}é{c} z{c}" for c in characters]
    assert apply(spark, text.squash_whitespace, texts) == [
        " ".join(t.split()) for t in texts
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text(" \t\n\x1f\xa0\u200baZİIΣßé~", max_size=9), min_size=40))
def test_lookup_key_normalizes_whitespace_and_lowercases_unicode(spark, texts):
    assert apply(spark, text.lookup_key, texts) == [
        " ".join(t.split()).lower() for t in texts
    ]


def test_row_digest_distinguishes_null_positions_and_field_boundaries(spark):
    rows = [("a", None), (None, "a"), ("a", ""), ("", "a"), ('a","', ""), ("a", "null")]
    digests = make_df(spark, rows * 2, "x string, y string").select(
        text.row_digest(["x", "y"])
    )
    assert digests.distinct().count() == len(rows)


def test_first_number(spark):
    cases = {
        "Rs. 1,299.50": 1299.5,
        "15%": 15,
        "4.5/5": 4.5,
        "-2": -2,
        "10-20": 10,
        "7.": 7,
    }
    cases |= {
        ".5": 5,
        "1e3": 1,
        "1.299,50": 1.2995,
        "two": None,
        "٣": None,
        "": None,
        None: None,
    }
    assert_cases(spark, numbers.first_number, cases)


def test_as_flag_accepts_only_one_or_zero(spark):
    assert_cases(
        spark,
        numbers.as_flag,
        {"1": 1, "0": 0, "1.0": None, "2": None, "x": None, None: None},
    )


def test_range_bounds_are_inclusive(spark):
    cases = {17.0: None, 18.0: 18, 70.0: 70, 70.4: None, None: None}
    assert_cases(
        spark, lambda age: numbers.null_out_of_range(age, 18, 70), cases, "double"
    )


@pytest.mark.parametrize("decimals", [0, 1, 2])
def test_rounding_matches_numpy(spark, decimals):
    values = np.arange(-2000, 20000) / 1000
    rounded = apply(
        spark, lambda v: numbers.round_half_even(v, decimals), values, "double"
    )
    assert rounded == values.round(decimals).tolist()


def test_floor_divide_is_exact_and_rounds_down(spark):
    values = [-8, -7, -1, 0, 6, 7, 2**62 - 1]
    assert apply(spark, lambda v: numbers.floor_divide(v, 7), values, "long") == [
        value // 7 for value in values
    ]


def test_age_bands(spark):
    cases = {
        17: None,
        18: "18-24",
        24: "18-24",
        25: "25-34",
        70: "55-70",
        71: None,
        None: None,
    }
    assert_cases(spark, lambda age: numbers.band_label(age, AGE_BANDS), cases, "long")


def test_number_formatting(spark):
    amount_cases = {1234567.8: "1,234,567.80", 0.0: "0.00", None: None}
    assert_cases(spark, numbers.amount_text, amount_cases, "double")
    plain_cases = {
        154258198.89: "154258198.89",
        -1e7: "-10000000.0",
        1e-50: "1.0E-50",
        None: None,
    }
    assert_cases(spark, numbers.plain_text, plain_cases, "double")
    assert_cases(spark, numbers.percent_text, {6.4: "6.40%", None: None}, "double")


def test_all_date_formats_parse_to_same_date(spark):
    texts = [
        "2024-3-24",
        "2024/03/24",
        "24/3/2024",
        "24-03-2024",
        "24.3.2024",
        "3/24/2024",
    ]
    texts += [
        "03-24-2024",
        "24 MAR 2024",
        "24-mar-2024",
        "24 March 2024",
        "Mar 24, 2024",
    ]
    texts += ["march 24, 2024", "2024-03-24 0:00:00", "2024-3-24t00:00:00"]
    assert set(apply(spark, dates.parse_date, texts)) == {datetime(2024, 3, 24)}
    assert tuple(apply(spark, dates.date_layout, texts)) == dates.DATE_FORMATS


def test_parse_date_prefers_day_first_and_is_timezone_naive(spark):
    cases = {
        "04/03/2024": datetime(2024, 3, 4),
        "29/02/2024": datetime(2024, 2, 29),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "1678-01-01": datetime(1678, 1, 1),
        "2261-12-31 23:59:59": datetime(2261, 12, 31, 23, 59, 59),
    }
    assert_cases(spark, dates.parse_date, cases)


def test_parse_date_returns_null_for_invalid_input(spark):
    texts = [
        "29/02/2023",
        "31/04/2024",
        "13/13/2024",
        "0/1/2024",
        "04/03/24",
        "3.25.2024",
        "2024",
    ]
    texts += [
        "1677-12-31",
        "2262-01-01",
        "2024-01-01 24:00:00",
        "2024-01-01 1:2:3",
        "",
        None,
    ]
    texts += [
        "2024-01-01 10:00",
        "2024-01-01\n",
        "1 Sept 2024",
        "1-March-2024",
        "٢٠٢٤-01-01",
    ]
    assert_cases(spark, dates.parse_date, dict.fromkeys(texts))


def test_parse_date_with_custom_formats(spark):
    cases = {
        "04/03/2024": datetime(2024, 4, 3),
        "4 May 2024 at 9:05:00": datetime(2024, 5, 4, 9, 5),
    }
    formats = ["M/d/yyyy", "d MMM yyyy 'at' H:mm:ss"]
    assert_cases(
        spark,
        lambda value: dates.parse_date(value, formats),
        cases | {"2024-03-04": None},
    )


def test_partial_format_match_does_not_affect_later_formats(spark):
    cases = dict.fromkeys(["4 Mar 2024", "4 March 2024"], datetime(2024, 3, 4))
    formats = ["d MMMM yyyy", "d MMM yyyy"]
    assert_cases(
        spark,
        lambda value: dates.parse_date(value, formats),
        cases | {"4 Marchx 2024": None},
    )


def test_month_index_arithmetic(spark):
    def next_month(key):
        return dates.month_index_to_key(dates.month_key_to_index(key) + 1)

    assert_cases(spark, next_month, {"2023-11": "2023-12", "2023-12": "2024-01"})


def test_totals_do_not_depend_on_partitioning(spark):
    cents = [random.Random(seed).randrange(10**7) for seed in range(5000)]
    amounts = make_df(spark, [(value / 100,) for value in cents], "amount double")
    for num_partitions in (1, 7):
        total = (
            amounts.repartition(num_partitions)
            .agg(money.sum_amount("amount"))
            .first()[0]
        )
        assert total == sum(cents) / 100


def test_argmax_label_skips_nulls_and_breaks_ties_by_smallest_label(spark):
    df = make_df(
        spark, [("b", 2), ("a", 2), (None, 9), ("0", None), ("A", 1)], "k string, n int"
    )
    assert df.agg(aggregates.argmax_label("k", "n")).first()[0] == "a"


def test_create_literal_df_preserves_values_exactly(spark):
    rows = [{"t": 'quote " \\ \U0001f600', "x": 0.1 + 0.2}, {"t": None, "x": None}]
    assert [
        r.asDict()
        for r in create_literal_df(spark, rows, "t string, x double").collect()
    ] == rows
