"""Exact quantiles without a global sort or collecting a group into one task.

Spark's ``percentile`` and ``median`` hold all distinct values of a group in one task's memory.
This module only counts values. The first pass counts them in coarse buckets and keeps the few
buckets that contain a target rank; each further pass splits those buckets until the values at
the ranks are known. Counts are partially aggregated before every shuffle, and each task sees a
bounded number of buckets per group, regardless of the group's row count or cardinality.

Columns of small integers or tenths take one pass, and monetary amounts take two.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidytill.functions.literals import constant
from tidytill.operators.joins import SideTable, estimate_size_in_bytes
from tidytill.runtime.workspace import checkpoint_with_aggregates

MAX_BUCKETS = 65536

# Bucket width grows with magnitude: 0.05 for values around 5, and 6 for values around 3,000.
_COARSE_BUCKET_EXPR = (
    f"signum(_value) * least(rint(sqrt(sqrt(abs(_value))) * 256), {MAX_BUCKETS})"
)

# A bucket records its minimum and maximum, so it only needs splitting if it may hold a third value.
_NEEDS_SPLIT = "_low < _high AND _rows > 2"


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute quantiles by linear interpolation at the zero-based rank ``p * (n - 1)``.

    Returns the same columns as ``order_statistics``, with one entry in ``values`` per probability.
    """

    def get_bounding_ranks(count: Column) -> list[Column]:
        ranks = [(count - 1) * probability for probability in probabilities]
        return [round_fn(rank) for rank in ranks for round_fn in (F.floor, F.ceil)]

    def interpolate(index: int, probability: float) -> Column:
        low = f"`values`[{2 * index}]"
        high = f"`values`[{2 * index + 1}]"
        fraction = f"((value_count - 1) * {probability!r}D % 1)"
        return F.expr(
            f"if({low} = {high}, {low}, (1 - {fraction}) * {low} + {fraction} * {high})"
        )

    return order_statistics(df, columns, get_bounding_ranks, by, weight).withColumn(
        "values", F.array(*(interpolate(*pair) for pair in enumerate(probabilities)))
    )


def order_statistics(
    df: DataFrame,
    columns: Sequence[str],
    get_ranks: Callable[[Column], Sequence[Column]],
    by: Sequence[str] = (),
    weight: str | None = None,
    max_cells: int = MAX_BUCKETS,
) -> DataFrame:
    """Find the values at the given ranks in each column's sort order, per group.

    ``get_ranks`` maps the value count to the zero-based target ranks. ``weight`` names a column
    of positive row counts for pre-aggregated input. Null group keys and null or non-finite values
    are skipped. Returns one row per group and column that has values: the ``by`` columns,
    ``column_name``, ``value_count`` and ``values``, which has one entry per rank.
    """
    keys = [*by, "_column"]
    ranks = F.array(*get_ranks(F.col("value_count")))
    buckets_df = _filter_buckets_by_rank(
        ranks,
        _build_coarse_buckets(
            _unpivot_columns(df, dict(enumerate(columns)), by, weight), keys
        ),
    )
    while True:
        buckets_df, metrics = checkpoint_with_aggregates(
            buckets_df,
            size=estimate_size_in_bytes(buckets_df),
            fullest=F.expr(f"max(_rows) FILTER (WHERE {_NEEDS_SPLIT})"),
            open_columns=F.expr(f"collect_set(_column) FILTER (WHERE {_NEEDS_SPLIT})"),
        )
        if not metrics.open_columns:
            break
        values_df = _unpivot_columns(
            df, {i: columns[i] for i in sorted(metrics.open_columns)}, by, weight
        )
        buckets_to_split = SideTable(
            buckets_df.filter(_NEEDS_SPLIT), keys, metrics.size
        )
        split_df = _filter_buckets_by_rank(
            ranks, _split_buckets(values_df, buckets_to_split, max_cells)
        )
        buckets_df = buckets_df.filter(f"NOT ({_NEEDS_SPLIT})").unionByName(split_df)
        if metrics.fullest <= max_cells:
            # Every unresolved bucket was split into single values, so no further pass is needed.
            break
    column_name = constant(columns, "array<string>")[F.col("_column")].alias(
        "column_name"
    )
    return _get_values_at_ranks(ranks, buckets_df, keys).select(
        *by, column_name, "value_count", "values"
    )


def _unpivot_columns(
    df: DataFrame, columns: Mapping[int, str], by: Sequence[str], weight: str | None
) -> DataFrame:
    """Unpivot columns to long format, keyed by column index, so each pass covers all of them."""
    return (
        df.selectExpr(
            *(f"`{key}`" for key in by),
            f"`{weight}` AS _weight" if weight else "1L AS _weight",
            *(f"double(`{name}`) AS `{index}`" for index, name in columns.items()),
        )
        .unpivot([*by, "_weight"], list(map(str, columns)), "_column", "_value")
        .withColumn("_column", F.col("_column").cast("int"))
        .dropna()
        .filter("abs(_value) < double('inf')")
    )


def _aggregate_buckets(
    values_df: DataFrame, parent_keys: Sequence[str], bucket_expr: str
) -> DataFrame:
    """Compute each bucket's row count, min, max and row offset (``_before``) within its parent."""
    window = Window.partitionBy(*parent_keys).orderBy("_low")
    return (
        values_df.groupBy(*parent_keys, F.expr(bucket_expr).alias("_cell"))
        .agg(
            F.sum("_weight").alias("_rows"),
            F.min("_value").alias("_low"),
            F.max("_value").alias("_high"),
        )
        .drop("_cell")
        .withColumn("_before", F.sum("_rows").over(window) - F.col("_rows"))
    )


def _build_coarse_buckets(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return _aggregate_buckets(values_df, keys, _COARSE_BUCKET_EXPR).withColumn(
        "value_count", F.sum("_rows").over(Window.partitionBy(*keys))
    )


def _split_buckets(
    values_df: DataFrame, buckets: SideTable, max_cells: int
) -> DataFrame:
    """Split each bucket into single values, or into ``max_cells`` ranges if it has more rows."""
    if not buckets.is_small:
        values_df = values_df.groupBy(*buckets.keys, "_value").agg(
            F.sum("_weight").alias("_weight")
        )
    in_range_df = (
        buckets.join_onto(values_df, spread_by="_value", how="inner")
        .filter("_value BETWEEN _low AND _high")
        .withColumnRenamed("_before", "_start")
    )
    bucket_expr = f"if(_rows <= {max_cells}, _value, rint((_value - _low) / (_high - _low) * {max_cells}))"
    return (
        _aggregate_buckets(
            in_range_df, [*buckets.keys, "value_count", "_start"], bucket_expr
        )
        .withColumn("_before", F.expr("_start + _before"))
        .drop("_start")
    )


def _filter_buckets_by_rank(ranks: Column, buckets_df: DataFrame) -> DataFrame:
    return (
        buckets_df.withColumn("_ranks", ranks)
        .filter("exists(_ranks, rank -> rank >= _before AND rank < _before + _rows)")
        .drop("_ranks")
    )


def _get_values_at_ranks(
    ranks: Column, buckets_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Collect each group's resolved buckets, at most one per rank, and extract their values."""
    bucket_expr = (
        "filter(_cells, c -> rank >= c._before AND rank < c._before + c._rows)"
    )
    value_lambda = "c -> if(rank = c._before, c._low, c._high)"
    return (
        buckets_df.groupBy(*keys, "value_count")
        .agg(F.expr("collect_list(struct(_before, _rows, _low, _high)) AS _cells"))
        .withColumn("_ranks", ranks)
        .withColumn(
            "values",
            F.expr(
                f"transform(_ranks, rank -> transform({bucket_expr}, {value_lambda})[0])"
            ),
        )
        .drop("_cells", "_ranks")
    )
