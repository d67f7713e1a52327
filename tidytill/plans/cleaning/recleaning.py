"""Recleaning job: report how accepting the suggested aliases would change published orders.

Outputs:

- ``label_aliases.parquet``: the alias table plus every unmapped spelling that has a suggestion
- ``orders.parquet``: all orders, cleaned with the extended aliases
- ``changes.parquet``: each value that differs from the result under the current aliases
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidytill import schema
from tidytill.functions.text import row_digest
from tidytill.operators.impute import SOURCE_GIVEN, source_column
from tidytill.operators.key_filter import KeyFilter
from tidytill.plans.cleaning.job import ORDERS_TABLE, lookup_paths
from tidytill.plans.cleaning.orders import (
    dedup_and_impute,
    finalize_orders,
    find_duplicate_ids,
)
from tidytill.plans.quality.fields import find_unmapped_spellings
from tidytill.rules import Vocabulary
from tidytill.runtime.parallelism import run_concurrently
from tidytill.sources import tables
from tidytill.sources.job_folder import JobFolder
from tidytill.sources.orders import read_raw_orders


def run_recleaning(
    spark: SparkSession, raw_path: str, lookups_dir: str, output_dir: str
) -> DataFrame:
    """Extend the aliases, reclean all orders and return the changed values."""
    output = JobFolder(
        spark, "recleaning", output_dir, [raw_path, *lookup_paths(lookups_dir)]
    )
    raw = read_raw_orders(spark, raw_path).select("seq", *schema.ORDER_FIELDS)
    old_aliases = tables.label_aliases(spark, lookups_dir)
    city_states = tables.city_states(spark, lookups_dir)
    duplicate_ids = find_duplicate_ids(raw)

    def clean(aliases: DataFrame) -> DataFrame:
        vocabulary = Vocabulary(tables.collect_label_aliases(aliases), city_states)
        imputed = dedup_and_impute(
            raw, vocabulary, traced=schema.LABEL_FIELDS, repeats=duplicate_ids
        )
        return finalize_orders(imputed)

    with output.writing():
        suggested = find_unmapped_spellings(raw, old_aliases).dropna(
            subset="suggested_label"
        )
        new_aliases = old_aliases.union(
            suggested.select("field_name", "spelling", "suggested_label")
        )
        new_aliases = tables.write_table(new_aliases, output / "label_aliases.parquet")
        old, new = run_concurrently(
            spark, lambda: clean(old_aliases), lambda: clean(new_aliases)
        )
        changes, _ = run_concurrently(
            spark,
            lambda: tables.write_table(
                restated_values(old, new), output / "changes.parquet"
            ),
            lambda: tables.write_table(
                new.select(*schema.CLEAN_COLUMNS), output / ORDERS_TABLE
            ),
        )
    return changes


def restated_values(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return a cell-level diff of two cleaned versions of the same orders.

    Both inputs need source columns for the label fields. A change is ``direct`` if the order's own
    raw value now maps to a label; other changes result from updated modes and medians. Orders are
    compared by digest first, so unchanged rows are rarely shuffled.
    """

    def build_stack_row(name: str) -> str:
        if schema.CLEAN_ORDERS[name].dataType == StringType():
            values = f"old.{name}, new.{name}, NULL, NULL"
        else:
            values = f"NULL, NULL, double(old.{name}), double(new.{name})"
        is_given = f"{source_column(name)} <=> '{SOURCE_GIVEN}'"
        is_direct = (
            f"new.{is_given} AND NOT old.{is_given}"
            if name in schema.LABEL_FIELDS
            else "false"
        )
        return f"'{name}', {values}, {is_direct}"

    fields = [
        name for name in schema.CLEAN_COLUMNS[1:] if name not in schema.DATE_FIELDS
    ]
    diff_columns = "column_name, old_text, new_text, old_number, new_number, direct"
    changed_filter = _changed_orders_filter(old, new, fields)
    (old, _), (new, _) = changed_filter.split(old), changed_filter.split(new)
    return (
        old.alias("old")
        .join(new.alias("new"), "order_id")
        .filter(
            " OR ".join(f"old.{name} IS DISTINCT FROM new.{name}" for name in fields)
        )
        .select(
            "order_id",
            F.expr(
                f"stack({len(fields)}, {', '.join(map(build_stack_row, fields))}) AS ({diff_columns})"
            ),
        )
        .filter(
            "old_text IS DISTINCT FROM new_text OR old_number IS DISTINCT FROM new_number"
        )
    )


def _changed_orders_filter(
    old: DataFrame, new: DataFrame, fields: list[str]
) -> KeyFilter:
    digest = row_digest(F.col(name).cast("string") for name in fields)
    before = old.select("order_id", digest.alias("before"))
    after = new.select("order_id", digest.alias("after"))
    return KeyFilter.of(
        before.join(after, "order_id").filter("before <> after"), ["order_id"]
    )
