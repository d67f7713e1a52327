"""Null imputation from lookup tables, group statistics and constants.

A rule is first fitted to a DataFrame to compute its statistics, and then applied to the same
DataFrame or to another one. Non-null values are never changed.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import filterfalse
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidytill.functions.literals import quoted
from tidytill.operators.dictionary import Dictionary
from tidytill.operators.joins import SideTable
from tidytill.operators.skew import HotKeys, Keys
from tidytill.operators.typical import (
    counted_typical_values,
    typical_of_counts,
    typical_values,
)
from tidytill.runtime.parallelism import run_concurrently

SOURCE_GIVEN = "given"

_FillCandidates = tuple[DataFrame, dict[str, tuple[Column, str]]]


@dataclass(frozen=True)
class TrainingData:
    """The data that rules are fitted to: raw rows or, if ``counted``, pre-aggregated counts."""

    rows: DataFrame
    within: Sequence[str]
    counted: bool
    hot_keys: Mapping[Keys, HotKeys]


class _FittedRule(Protocol):
    def offer(
        self, df: DataFrame, row_id: str, hot_keys: Mapping[Keys, HotKeys]
    ) -> _FillCandidates:
        """Return a DataFrame to select from, and the fill value and source per target column."""


class ImputationRule(Protocol):
    """A strategy for imputing missing values."""

    def fit(self, training_data: TrainingData) -> _FittedRule:
        """Compute the statistics the rule needs."""


@dataclass(frozen=True)
class LookupRule:
    """Fill ``target`` with the dictionary's entry for the ``key`` column."""

    target: str
    key: str
    dictionary: Dictionary
    source: str = "lookup"

    def fit(self, training_data: TrainingData) -> _FittedRule:
        return self

    def offer(
        self, df: DataFrame, row_id: str, hot_keys: Mapping[Keys, HotKeys]
    ) -> _FillCandidates:
        df, value = self.dictionary.look_up(df, F.col(self.key))
        return df, {self.target: (value, self.source)}


@dataclass(frozen=True)
class ConstantRule:
    """Fill ``target`` with a fixed value."""

    target: str
    value: Any

    def fit(self, training_data: TrainingData) -> _FittedRule:
        return _FittedConstantRule({self.target: self.value}, {self.target: "constant"})


@dataclass(frozen=True)
class GroupStatisticRule:
    """Fill columns with their mode or median, grouped by the ``by`` column.

    Without ``by``, the statistics cover the whole DataFrame. Rows with a null key are not filled.
    ``many_groups`` is a performance hint that most groups are small; it never affects the result.
    """

    by: str | None = None
    modes: Sequence[str] = ()
    medians: Sequence[str] = ()
    source: str | None = None
    many_groups: bool = False

    def fit(self, training_data: TrainingData) -> _FittedRule:
        keys = (
            (*training_data.within, self.by) if self.by else tuple(training_data.within)
        )
        scope = "group" if self.by else "overall"
        sources = {
            **dict.fromkeys(self.modes, self.source or f"{scope}_mode"),
            **dict.fromkeys(self.medians, self.source or f"{scope}_median"),
        }
        if keys in training_data.hot_keys:
            compute_stats = partial(
                typical_values, hot_keys=training_data.hot_keys[keys]
            )
        else:
            compute_stats = (
                typical_of_counts if training_data.counted else counted_typical_values
            )
        stats_df = compute_stats(training_data.rows, keys, self.modes, self.medians)
        if not keys:
            return _FittedConstantRule(stats_df.first().asDict(), sources)
        fill_values_df = stats_df.withColumnsRenamed(
            {name: f"_fill_{name}" for name in sources}
        )
        return _FittedGroupRule(SideTable.of(fill_values_df, keys), sources)


@dataclass(frozen=True)
class _FittedConstantRule:
    values: Mapping[str, Any]
    sources: Mapping[str, str]

    def offer(
        self, df: DataFrame, row_id: str, hot_keys: Mapping[Keys, HotKeys]
    ) -> _FillCandidates:
        return df, {
            name: (F.lit(self.values[name]), source)
            for name, source in self.sources.items()
        }


@dataclass(frozen=True)
class _FittedGroupRule:
    table: SideTable
    sources: Mapping[str, str]

    def offer(
        self, df: DataFrame, row_id: str, hot_keys: Mapping[Keys, HotKeys]
    ) -> _FillCandidates:
        fills = {
            name: (F.col(f"_fill_{name}"), source)
            for name, source in self.sources.items()
        }
        return (
            self.table.join_onto(df, row_id, hot_keys=hot_keys.get(self.table.keys)),
            fills,
        )


class Imputer:
    """A sequence of imputation rules fitted to one DataFrame.

    All statistics are computed concurrently from the unmodified input. A rule whose statistic
    depends on an earlier rule's imputed values needs a second imputer. ``within`` names grouping
    columns; each group is imputed independently. With ``counted``, the input is pre-aggregated
    by ``count_combinations``, so each row represents several original rows.
    """

    def __init__(
        self,
        df: DataFrame,
        rules: Sequence[ImputationRule],
        within: Sequence[str] = (),
        counted: bool = False,
    ):
        high_cardinality_keys = [
            (*within, rule.by)
            for rule in rules
            if isinstance(rule, GroupStatisticRule)
            and rule.by
            and rule.many_groups
            and not counted
        ]
        self._evidence = TrainingData(
            df, within, counted, HotKeys.of_each(df, high_cardinality_keys)
        )
        self._fitted = run_concurrently(
            df.sparkSession, *(partial(rule.fit, self._evidence) for rule in rules)
        )

    def fill(self, df: DataFrame, row_id: str) -> DataFrame:
        """Apply the rules in order. ``row_id`` identifies rows and is used to salt hot keys.

        Statistics that are too large to broadcast are joined only to rows with a null they could
        fill. This costs a second pass over ``df``, but most rows are never shuffled.
        """
        shuffle_rules = [rule for rule in self._fitted if _needs_shuffle(rule)]
        if not shuffle_rules:
            return _apply_rules(self._fitted, df, row_id, {})
        cached_hot_keys = self._evidence.hot_keys if df is self._evidence.rows else {}
        uncached_keys = [
            rule.table.keys
            for rule in shuffle_rules
            if rule.table.keys not in cached_hot_keys
        ]
        has_null = F.expr(
            " OR ".join(
                f"`{name}` IS NULL" for rule in shuffle_rules for name in rule.sources
            )
        )
        null_df = df.filter(has_null)
        non_null_df = df.filter(~has_null)
        imputed_df = _apply_rules(
            self._fitted,
            null_df,
            row_id,
            {**cached_hot_keys, **HotKeys.of_each(null_df, uncached_keys)},
        )
        return imputed_df.union(
            _apply_rules(
                filterfalse(_needs_shuffle, self._fitted), non_null_df, row_id, {}
            )
        )


def _needs_shuffle(rule: _FittedRule) -> bool:
    return isinstance(rule, _FittedGroupRule) and not rule.table.is_small


def _apply_rules(
    rules: Iterable[_FittedRule],
    df: DataFrame,
    row_id: str,
    hot_keys: Mapping[Keys, HotKeys],
) -> DataFrame:
    input_cols = df.columns
    for rule in rules:
        df, fills = rule.offer(df, row_id, hot_keys)
        updates = {}
        for target, (value, source) in fills.items():
            updates[target] = F.coalesce(target, value)
            if (source_col := source_column(target)) in input_cols:
                updates[source_col] = F.coalesce(
                    source_col, F.when(value.isNotNull(), source)
                )
        df = df.withColumns(updates)
        df = df.drop(*set(df.columns).difference(input_cols))
    return df.select(*map(quoted, input_cols))


def impute_missing(
    df: DataFrame,
    rules: Sequence[ImputationRule],
    row_id: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Fit the rules to ``df`` and impute its missing values."""
    return Imputer(df, rules, within).fill(df, row_id)


def source_column(name: str) -> str:
    """Return the name of the reserved column that tracks the provenance of a column's values."""
    return f"_source_of_{name}"


def output_source_columns(columns: Collection[str]) -> list[Column]:
    """Return the source columns for ``columns``, aliased as ``<column>_source`` for output."""
    return [F.col(source_column(name)).alias(f"{name}_source") for name in columns]


def add_source_columns(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Add source columns: ``given`` for non-null values, otherwise null until a rule fills them."""
    return df.withColumns(
        {
            source_column(name): F.when(F.isnotnull(name), SOURCE_GIVEN)
            for name in columns
        }
    )
