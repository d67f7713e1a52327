"""Per-group ordinary least squares regression in a single aggregation.

The covariance matrix of all variables is aggregated per group. Gauss-Jordan elimination then runs
on that small matrix as column expressions, so it scales to any size and number of groups.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A predictor is collinear if the others explain all but this fraction of its variance.
_COLLINEARITY_TOLERANCE = 1e-10


def least_squares(
    df: DataFrame, target: str, predictors: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return ``row_count``, ``intercept``, ``coef_<predictor>`` and ``r_squared`` per group.

    Rows with nulls are dropped. The fit is null if it has no unique solution, and ``r_squared``
    is also null if the target is constant.
    """
    n = len(predictors)
    matrix_df = _moments(df, [*predictors, target], by)
    for k in range(n):
        matrix_df = _gauss_jordan_step(matrix_df, k, n)

    fitted_mean = " + ".join(f"m_{i}_{n} * mean_{i}" for i in range(n))
    return matrix_df.selectExpr(
        *(f"`{key}`" for key in by),
        "row_count",
        f"mean_{n} - ({fitted_mean}) AS intercept",
        *(f"m_{i}_{n} AS `coef_{name}`" for i, name in enumerate(predictors)),
        f"1 - try_divide(m_{n}_{n}, variance_{n}) AS r_squared",
    )


def _moments(df: DataFrame, variables: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Compute means, the covariance matrix ``m`` and variances (null for constant variables).

    Constants are detected from min and max, because their computed variance is rounding noise.
    """
    agg_exprs = ["count(*) AS row_count"]
    for i, x in enumerate(variables):
        is_non_constant = f"min(`{x}`) < max(`{x}`)"
        agg_exprs.append(f"avg(`{x}`) AS mean_{i}")
        agg_exprs.append(
            f"if({is_non_constant}, covar_pop(`{x}`, `{x}`), NULL) AS variance_{i}"
        )
        # Sorting the names lets Spark compute each pair of symmetric entries only once.
        agg_exprs += (
            f"covar_pop(`{min(x, y)}`, `{max(x, y)}`) AS m_{i}_{j}"
            for j, y in enumerate(variables)
        )
    return df.dropna(subset=[*by, *variables]).groupBy(*by).agg(*map(F.expr, agg_exprs))


def _gauss_jordan_step(matrix_df: DataFrame, k: int, num_predictors: int) -> DataFrame:
    """Eliminate column ``k``. A collinear predictor sets all columns to its right to null."""
    pivot = f"m_{k}_{k}"
    is_valid_pivot = f"row_count > {num_predictors} AND {pivot} > {_COLLINEARITY_TOLERANCE} * variance_{k}"
    col_indices = range(k + 1, num_predictors + 1)
    pivot_row = {
        f"m_{k}_{j}": F.expr(f"if({is_valid_pivot}, m_{k}_{j} / {pivot}, NULL)")
        for j in col_indices
    }
    other_rows = {
        f"m_{i}_{j}": F.expr(f"m_{i}_{j} - m_{i}_{k} * m_{k}_{j}")
        for i in range(num_predictors + 1)
        for j in col_indices
        if i != k
    }
    return matrix_df.withColumns(pivot_row).withColumns(other_rows)
