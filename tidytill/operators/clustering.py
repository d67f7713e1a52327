"""Deterministic k-means clustering.

MLlib's ``KMeans`` uses a random initialization that depends on partitioning, and it may return
fewer clusters than requested. This implementation tries two initializations: the best quantile
binning along a single feature, which Lloyd's algorithm can only improve, and farthest-first
traversal. It keeps the result with the lower within-cluster sum of squares. Each iteration is one
aggregation that returns ``k`` rows.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tidytill.operators.ranking import running_totals
from tidytill.runtime.parallelism import run_concurrently
from tidytill.runtime.workspace import stage

Centroid = tuple[float, ...]

# Round means so that floating-point summation order cannot shift a cluster boundary.
_CENTROID_DECIMALS = 9
_DISTANCE_EPSILON = 1e-14


def standardize(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Scale each feature to zero mean and unit variance. Constant columns become 0."""
    moments = (
        f"array(avg({name}), stddev_pop({name})) AS {name}" for name in feature_cols
    )
    stats = df.selectExpr(*moments).first()

    def scale_column(name: str) -> Column:
        mean, stddev = (
            round(value or 0.0, _CENTROID_DECIMALS) for value in stats[name]
        )
        return (F.col(name) - mean) / stddev if stddev else F.lit(0.0)

    return df.withColumns({name: scale_column(name) for name in feature_cols})


def k_means(
    df: DataFrame,
    feature_cols: Sequence[str],
    k: int,
    row_id: str,
    tolerance: float = 0.01,
) -> Column:
    """Return a column expression for each row's zero-based cluster id.

    All ``k`` clusters are used if there are at least ``k`` distinct points. Iteration stops once
    the fraction of rows that would change cluster is at most ``tolerance``. ``row_id`` must be
    unique and breaks ties between equal feature values.
    """
    df = stage(df.select(row_id, *feature_cols), "points")
    if not (row_count := df.count()):
        return F.lit(None).cast("int")
    results = run_concurrently(
        df.sparkSession,
        lambda: _run_lloyd_iterations(
            df,
            feature_cols,
            _init_from_quantile_bins(df, feature_cols, row_id, row_count, k),
            k,
            tolerance,
        ),
        lambda: _run_lloyd_iterations(
            df, feature_cols, _init_farthest_first(df, feature_cols, k), k, tolerance
        ),
    )
    return max(results, key=lambda result: result[0])[1]


def _run_lloyd_iterations(
    df: DataFrame,
    feature_cols: Sequence[str],
    centroids: list[Centroid],
    k: int,
    tolerance: float,
) -> tuple[float, Column]:
    """Run Lloyd's algorithm and return the explained sum of squares and the cluster assignment."""
    prev_assignment = explained_ss = None
    while True:
        assignment = _nearest_centroid(feature_cols, centroids)["number"]
        reassigned_count = F.count_if(
            F.lit(True) if prev_assignment is None else assignment != prev_assignment
        ).alias("moved")
        clusters = sorted(
            df.groupBy(assignment)
            .agg(*_cluster_aggregates(feature_cols), reassigned_count)
            .collect()
        )
        if sum(row.moved for row in clusters) <= tolerance * sum(
            row.size for row in clusters
        ):
            return explained_ss, prev_assignment

        centroids = [_get_centroid(row) for row in clusters]
        prev_assignment = assignment
        explained_ss = _explained_sum_of_squares(clusters)
        if len(centroids) < k and (
            farthest_point := _find_farthest_point(df, feature_cols, centroids)
        ):
            centroids = [*centroids, farthest_point]
            prev_assignment = None


def _explained_sum_of_squares(clusters: Sequence[Row]) -> float:
    """Return the points' total sum of squares minus the within-cluster sum of squares."""
    return sum(row.size * x * x for row in clusters for x in _get_centroid(row))


def _cluster_aggregates(feature_cols: Sequence[str]) -> list[Column]:
    means = ", ".join(f"avg({name})" for name in feature_cols)
    return [F.expr("count(*) AS size"), F.expr(f"array({means}) AS mean")]


def _get_centroid(cluster: Row) -> Centroid:
    return tuple(round(value, _CENTROID_DECIMALS) for value in cluster.mean)


def _nearest_centroid(
    feature_cols: Sequence[str], centroids: Sequence[Centroid]
) -> Column:
    """Return a struct of the nearest centroid's squared ``distance`` and index (``number``).

    Centroids are passed as JSON data rather than numeric literals, so Spark does not have to
    recompile the generated code on each iteration.
    """
    diffs = (f"({name} - centre[{axis}])" for axis, name in enumerate(feature_cols))
    candidate_sql = f"struct({' + '.join(f'{diff} * {diff}' for diff in diffs)} AS distance, i AS number)"
    centroids_sql = f"from_json('{json.dumps(centroids)}', 'array<array<double>>')"
    return F.expr(
        f"array_min(transform({centroids_sql}, (centre, i) -> {candidate_sql}))"
    )


def _find_farthest_point(
    df: DataFrame, feature_cols: Sequence[str], centroids: Sequence[Centroid]
) -> Centroid | None:
    """Return the point farthest from its nearest centroid, or None if every point is a centroid."""
    distance = _nearest_centroid(feature_cols, centroids)["distance"]
    max_distance, *point = df.agg(F.max(F.array(distance, *feature_cols))).first()[0]
    return tuple(point) if max_distance > _DISTANCE_EPSILON else None


def _init_farthest_first(
    df: DataFrame, feature_cols: Sequence[str], k: int
) -> list[Centroid]:
    """Initialize centroids by farthest-first traversal, starting from the global mean."""
    centroids = [_get_centroid(df.agg(*_cluster_aggregates(feature_cols)).first())]
    while len(centroids) < k and (
        farthest_point := _find_farthest_point(df, feature_cols, centroids)
    ):
        centroids.append(farthest_point)
    return centroids


def _init_from_quantile_bins(
    df: DataFrame, feature_cols: Sequence[str], row_id: str, row_count: int, k: int
) -> list[Centroid]:
    """Return the means of ``k`` quantile bins on the feature that minimizes within-bin variance.

    Features are unpivoted so that a single sort, by feature and then value, ranks all of them.
    """
    unpivoted_df = df.select(
        "*", F.posexplode(F.array(*feature_cols)).alias("_axis", "_value")
    )
    ranked_df = running_totals(
        unpivoted_df, ["_axis", "_value", row_id], {"_place": F.lit(1)}
    )
    boundaries = (row_count // k * n + min(row_count % k, n) for n in range(k))
    bin_sql = " + ".join(
        f"int(_place - _axis * {row_count}L > {boundary})" for boundary in boundaries
    )
    bin_stats = sorted(
        ranked_df.groupBy("_axis", F.expr(bin_sql))
        .agg(*_cluster_aggregates(feature_cols))
        .collect()
    )
    bins_by_axis = (
        [row for row in bin_stats if row["_axis"] == axis]
        for axis in range(len(feature_cols))
    )
    return [
        _get_centroid(row) for row in max(bins_by_axis, key=_explained_sum_of_squares)
    ]
