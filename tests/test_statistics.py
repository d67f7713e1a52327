"""Tests for the statistical operators, using NumPy and pandas as reference implementations."""

from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.support import collect_rows
from tidytill.functions.aggregates import safe_corr
from tidytill.operators.distribution import Bins, Extent, histogram, kernel_density
from tidytill.operators.outliers import iqr_fences, trim_outliers_iteratively
from tidytill.operators.quantiles import exact_quantiles, order_statistics
from tidytill.operators.regression import least_squares
from tidytill.operators.sampling import sample_rows
from tidytill.operators.statistics import correlation_matrix, describe
from tidytill.operators.typical import counted_typical_values, typical_values

PROBABILITIES = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]


def make_sample_distributions() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(1)
    return {
        "single": np.array([3.5]),
        "pair": np.array([1.0, 1e9]),
        "constant": np.full(50, 0.1),
        "ties": rng.integers(1, 4, 1000).astype(float),
        "signed": np.append(rng.normal(0, 100, 998), [0.0, -0.0]),
        "crowded": 1000 + rng.random(3000) * 1e-9,
        "nested": 5 + 0.5 ** rng.integers(5, 50, 500),
        "extreme": 10.0 ** rng.uniform(-300, 300, 500),
    }


def make_grouped_df(spark, groups: dict):
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    return make_df(spark, rows, "k string, x double")


def make_single_group_df(spark, values):
    return make_grouped_df(spark, {"only": values})


def test_quantiles_match_numpy(spark, either_scale):
    actual = exact_quantiles(
        make_grouped_df(spark, make_sample_distributions()),
        ["x"],
        PROBABILITIES,
        by=["k"],
    ).collect()
    assert {row.k: row["values"] for row in actual} == {
        name: pytest.approx(np.quantile(values, PROBABILITIES), rel=1e-14, abs=0)
        for name, values in make_sample_distributions().items()
    }


def test_order_statistics_split_dense_buckets_until_exact(spark):
    def get_ranks(count):
        return [F.floor(count / 3), F.floor(count * 0.9)]

    groups = {
        name: values
        for name, values in make_sample_distributions().items()
        if name != "extreme"
    }
    actual = order_statistics(
        make_grouped_df(spark, groups), ["x"], get_ranks, by=["k"], max_cells=16
    )
    assert {row.k: row["values"] for row in actual.collect()} == {
        name: np.sort(values)[[len(values) // 3, int(len(values) * 0.9)]].tolist()
        for name, values in groups.items()
    }


def test_quantiles_apply_weights_and_ignore_null_and_non_finite_values(spark):
    rows = [
        ("a", 1.0, 3),
        ("a", 1.001, 1),
        ("a", 9.0, 4),
        ("a", None, 9),
        (None, 5.0, 9),
    ]
    rows += [("a", float("nan"), 9), ("a", float("inf"), 9), ("b", None, 1)]
    df = make_df(spark, rows, "k string, x double, n long")
    (row,) = exact_quantiles(df, ["x"], [0.25, 0.5], ["k"], weight="n").collect()
    assert (row.k, row.value_count, row["values"]) == ("a", 8, [1.0, (1.001 + 9) / 2])


@pytest.mark.parametrize("summarize", [typical_values, counted_typical_values])
def test_modes_and_medians_match_pandas(spark, either_scale, summarize):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(
        {
            "k": rng.choice([None, *["hot"] * 100, *map(str, range(200))], 900),
            "label": rng.choice([None, "", "a", "B", "\uff5e", "\U0001f600"], 900),
            "x": rng.choice([None, *(rng.random(40) * 100)], 900),
        }
    )
    df = make_df(spark, pdf.to_dict("records"), "k string, label string, x double")
    actual = {
        k: (label, x)
        for k, label, x in summarize(df, ["k"], ["label"], ["x"]).collect()
    }
    assert actual == {
        key: (
            min(group.label.mode(), default=None),
            group.x.dropna().astype(float).median() if group.x.count() else None,
        )
        for key, group in pdf.groupby("k")
    }


@pytest.fixture(scope="module")
def measures() -> pd.DataFrame:
    rng = np.random.default_rng(3)
    a = rng.normal(50, 9, 400)
    with_nans = np.where(a > 55, np.nan, rng.normal(0, 3, 400) - a)
    return pd.DataFrame({"a": a, "gaps": with_nans, "flat": 0.1, "void": np.nan})


def test_describe_and_correlation_matrix_match_pandas(spark, measures):
    rows = measures.astype(object).where(measures.notna(), None).to_dict("records")
    df = make_df(spark, rows, "a double, gaps double, flat double, void double")
    for actual, expected in [
        (describe(df, df.columns), measures.describe()),
        (correlation_matrix(df, df.columns), measures.corr()),
    ]:
        matrix = (
            pd.DataFrame(collect_rows(actual))
            .set_index(actual.columns[0])
            .astype(float)
        )
        pd.testing.assert_frame_equal(matrix, expected.round(2), check_names=False)


def test_iqr_fence_matches_hand_calculated_example(spark):
    assert iqr_fences(make_single_group_df(spark, [1, 2, 3, 10]), "x").first() == (
        1.75,
        2.5,
        4.75,
        3,
        9.25,
    )


def test_value_equal_to_upper_fence_is_not_trimmed(spark):
    q1, q3, max_value = 0.01, 0.57, 1.41
    assert q3 + 1.5 * (q3 - q1) < max_value, "in doubles, the fence falls just short"
    (row,) = trim_outliers_iteratively(
        make_single_group_df(spark, [q1, q1, q1, q3, max_value]), "x", "k"
    ).collect()
    assert (row.rounds, row.kept_rows, row.final_fence) == (0, 5, max_value)


def test_iterative_trimming_matches_numpy_loop(spark):
    rng = np.random.default_rng(4)
    groups = {str(n): np.rint(rng.lognormal(8, 1.2, n)) for n in (1, 2, 9, 700)}
    actual = trim_outliers_iteratively(
        make_grouped_df(spark, {k: cents / 100 for k, cents in groups.items()}),
        "x",
        "k",
    )
    for row in actual.collect():
        remaining, iterations = groups.pop(row.k), 0
        while True:
            q1, q3 = np.quantile(remaining, [0.25, 0.75])
            upper_fence = q3 + 1.5 * (q3 - q1)
            if remaining.max() <= upper_fence:
                break
            remaining = remaining[remaining <= upper_fence]
            iterations = iterations + 1
        assert (row.rounds, row.kept_rows, row.final_fence) == (
            iterations,
            len(remaining),
            upper_fence / 100,
        )
        assert row.kept_average == pytest.approx(remaining.mean() / 100)
    assert not groups


def test_histogram_assigns_edge_values_to_upper_bin(spark):
    df = make_single_group_df(spark, [(7 * step - 30) / 100 for step in range(26)])
    actual = histogram(df, "x", Bins.equal_width(Extent.of(df, "x"), 25))
    assert [row["count"] for row in sorted(actual.collect())] == [1] * 24 + [2]


def test_constant_column_has_histogram_but_no_kernel_density(spark):
    df = make_single_group_df(spark, [7.25] * 3)
    extent = Extent.of(df, "x")
    actual = sorted(histogram(df, "x", Bins.equal_width(extent, 25)).collect())
    assert (actual[0].bin_low, actual[12]["count"], actual[24].bin_high) == (
        6.75,
        3,
        7.75,
    )
    assert histogram(df, "x", Bins.round_width(extent, 25)).collect() == [
        (0, 7.0, 8.0, 3)
    ]
    assert kernel_density(df, "x", extent, 200).isEmpty()


@pytest.mark.parametrize(
    ("low", "high", "width", "count"),
    [
        ("0", "25", "1", 26),
        ("0", "25.01", "2", 13),
        ("70.85", "135000", "10000", 14),
        ("-3", "100", "5", 22),
        ("1", "1.01", "0.0005", 21),
    ],
)
def test_round_bin_widths(low, high, width, count):
    bins = Bins.round_width(Extent(2, Fraction(low), Fraction(high), 1.0), 25)
    assert (bins.width, bins.count) == (Fraction(width), count)


def test_kernel_density_matches_numpy_including_far_tails(spark):
    values = np.append(np.random.default_rng(5).normal(100, 5, 20000).round(2), 900)
    df = make_single_group_df(spark, values)
    actual = sorted(kernel_density(df, "x", Extent.of(df, "x"), 200).collect())

    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    z = (np.linspace(values.min(), 900, 200)[:, None] - values) / bandwidth
    expected = np.exp(-z * z / 2).mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
    expected[expected < 1e-100] = 0
    assert 0 in expected
    assert [row.density for row in actual] == pytest.approx(expected, rel=1e-9, abs=0)


def test_least_squares_matches_numpy_and_is_null_when_rank_deficient(spark):
    rng = np.random.default_rng(6)
    x = rng.normal([30, 1e6, 0], [5, 100, 0.01], (200, 3))
    y = x @ [2, -0.5, 40] + rng.normal(0, 10, 200)
    groups = {
        "plain": (x, y),
        "flat target": (x, np.full(200, 0.3)),
        "too few": (x[:3], y[:3]),
        "flat predictor": (x * [1, 1, 0] + 0.1, y),
        "redundant": (np.column_stack([x[:, :2], x[:, 0] * 0.3 - 2]), y),
    }
    rows = [
        (k, *map(float, r)) for k, pair in groups.items() for r in np.column_stack(pair)
    ]
    df = make_df(spark, rows, "k string, a double, b double, c double, y double")
    fits = {
        row.k: row[2:]
        for row in least_squares(df, "y", ["a", "b", "c"], ["k"]).collect()
    }

    slopes, (rss,), *_ = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=None)
    expected = [y.mean() - x.mean(axis=0) @ slopes, *slopes, 1 - rss / (200 * y.var())]
    assert fits.pop("plain") == pytest.approx(expected, rel=1e-8)
    assert fits.pop("flat target") == pytest.approx((0.3, 0, 0, 0, None))
    assert fits == dict.fromkeys(
        ["too few", "flat predictor", "redundant"], (None,) * 5
    )


def test_sample_is_uniform_and_deterministic(spark):
    def sample_ids(df, seed=42):
        return sorted(row.id for row in sample_rows(df, "id", 350, seed).collect())

    sample = sample_ids(spark.range(10_000))
    assert len(set(sample)) == 350
    assert np.abs(np.array(sample) / 10_000 - np.arange(350) / 350).max() < 0.1
    assert sample_ids(spark.range(10_000).repartition(3)) == sample
    assert sample_ids(spark.range(10_000), seed=1) != sample
    assert sample_ids(spark.range(10)) == list(range(10))


@pytest.mark.parametrize("rows", [97, 393, 1000])
def test_floating_point_error_is_not_treated_as_variance(spark, rows):
    """Merging partial means leaves a constant column with a variance just above zero."""
    df = spark.range(50 * rows, numPartitions=7).selectExpr(
        "id % 50 AS k", "1.1D + id % 50 / 10 AS flat", "sqrt(id) AS x", "sin(id) AS y"
    )
    assert df.groupBy("k").agg(safe_corr("flat", "x")).dropna().isEmpty()
    assert (
        least_squares(df, "y", ["x", "flat"], ["k"])
        .dropna(subset="intercept")
        .isEmpty()
    )
    assert (
        least_squares(df, "flat", ["x", "y"], ["k"])
        .dropna(subset="r_squared")
        .isEmpty()
    )
