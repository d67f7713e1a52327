"""One-way analysis of variance (ANOVA) for multiple measures and factors in a single pass."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidytill.functions.literals import create_literal_df


def analysis_of_variance(
    df: DataFrame, factors: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Run a one-way ANOVA for each factor and measure, using rows where both are non-null.

    Returns one row per ``field_name`` and ``measure``, with ``row_count`` and ``group_count``.
    ``explained_share`` (eta squared) is the between-group share of the variance, or null if the
    measure is constant. ``f_statistic`` is the ratio of between-group to within-group mean squares,
    or null if there are fewer than two groups or no within-group variance.
    """
    factor_name = F.coalesce(*(F.when(F.isnotnull(name), name) for name in factors))
    moment_exprs = (
        f"struct('{name}' AS measure, count({x}) AS n, avg({x}) AS mean, "
        f"regr_sxx({x}, {x}) AS squares, min({x}) AS low, max({x}) AS high)"
        for name in measures
        for x in [f"double(`{name}`)"]
    )
    keys = ["field_name", "measure"]
    # Window partitions stay small: factors have low cardinality and rows are pre-aggregated.
    test_window = Window.partitionBy(*keys)
    sums_of_squares = (
        df.groupingSets([[name] for name in factors], *factors)
        .agg(F.expr(f"array({', '.join(moment_exprs)}) AS moments"))
        .select(factor_name.alias("field_name"), F.inline("moments"))
        .filter("field_name IS NOT NULL AND n > 0")
        .withColumn(
            "centre",
            F.expr("sum(n * mean)").over(test_window) / F.sum("n").over(test_window),
        )
        .groupBy(*keys)
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("count(*) AS k"),
            F.expr(
                "if(min(mean) < max(mean), sum(n * pow(mean - centre, 2)), 0) AS among"
            ),
            F.expr("sum(if(low < high, squares, 0)) AS inside"),
            F.expr("min(low) < max(high) AS varies"),
        )
    )
    all_pairs = [
        dict(zip(keys, pair, strict=True)) for pair in product(factors, measures)
    ]
    return (
        create_literal_df(
            df.sparkSession, all_pairs, "field_name string, measure string"
        )
        .join(sums_of_squares, keys, "left")
        .selectExpr(
            *keys,
            "coalesce(n, 0) AS row_count",
            "coalesce(k, 0) AS group_count",
            "if(varies, try_divide(among, among + inside), NULL) AS explained_share",
            "try_divide(among * (n - k), inside * (k - 1)) AS f_statistic",
        )
    )
