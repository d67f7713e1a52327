"""Map text values using a lookup table."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidytill.functions.literals import constant, quoted
from tidytill.functions.text import lookup_key, lower_case
from tidytill.operators.joins import SideTable

# Spark scans map literals linearly, so a join is faster for larger lookup tables.
INLINE_LIMIT = 500


@dataclass(frozen=True)
class InlineDictionary:
    """A small lookup table, inlined in the query plan as a map literal to avoid a join."""

    entries: Mapping[str, str]

    def look_up(self, df: DataFrame, key: Column) -> tuple[DataFrame, Column]:
        """Return the DataFrame to select from and the value for ``key`` (null if not found)."""
        return df, F.try_element_at(constant(self.entries, "map<string,string>"), key)

    def look_up_spelling(self, df: DataFrame, text: Column) -> tuple[DataFrame, Column]:
        """Look up ``text`` by its normalized ``lookup_key``.

        The lowercased text is tried first, since most values match without full normalization.
        """
        normalized_entries = {
            key: value
            for key, value in self.entries.items()
            if key == " ".join(key.split())
        }
        lookup_map = constant(normalized_entries, "map<string,string>")
        candidate_keys = (lower_case(text), lookup_key(text))
        return df, F.coalesce(
            *(F.try_element_at(lookup_map, key) for key in candidate_keys)
        )


@dataclass(frozen=True)
class JoinedDictionary:
    """A key-value lookup table of any size. Keys are deduplicated to prevent join fan-out."""

    table: DataFrame

    @cached_property
    def _entries(self) -> SideTable:
        entries_df = (
            self.table.toDF("key", "value")
            .groupBy("key")
            .agg(F.min("value").alias("value"))
        )
        return SideTable.of(entries_df, ["key"])

    def look_up(self, df: DataFrame, key: Column) -> tuple[DataFrame, Column]:
        """Return the DataFrame to select from and the value for ``key`` (null if not found).

        Keys are typically skewed, so a table too large to broadcast uses a salted join.
        """
        key_col, value_col, salt_col = (
            f"_{name}_{uuid.uuid4().hex}" for name in ("key", "value", "row")
        )
        lookup_table = SideTable(
            self._entries.rows.toDF(key_col, value_col), [key_col], self._entries.size
        )
        keyed_df = df.withColumn(key_col, key)
        if df.isStreaming and not lookup_table.is_small:
            # Use an unsalted join: key frequencies cannot be computed in advance for a stream.
            return keyed_df.join(lookup_table.rows, key_col, "left"), F.col(value_col)
        scalar_cols = [
            quoted(name) for name, data_type in df.dtypes if "<" not in data_type
        ]
        return lookup_table.join_onto(
            keyed_df.withColumn(salt_col, F.xxhash64(*scalar_cols)), salt_col
        ), F.col(value_col)

    def look_up_spelling(self, df: DataFrame, text: Column) -> tuple[DataFrame, Column]:
        """Look up ``text`` by its normalized ``lookup_key``."""
        return self.look_up(df, lookup_key(text))


Dictionary = InlineDictionary | JoinedDictionary
