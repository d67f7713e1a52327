"""Audit the extent and accuracy of imputation in cleaned orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidytill import schema
from tidytill.functions.money import sum_amount
from tidytill.functions.numbers import percent
from tidytill.operators.impute import SOURCE_GIVEN, source_column, add_source_columns
from tidytill.plans.cleaning.filling import IMPUTED_FIELDS, impute_orders
from tidytill.plans.cleaning.orders import (
    dedup_and_impute,
    finalize_orders,
    first_copies,
)
from tidytill.plans.cleaning.parsing import has_required_fields, parse_fields
from tidytill.rules import Vocabulary
from tidytill.runtime.workspace import stage

_REVENUE_FIELDS = ("quantity", "unit_price", "discount_pct")


def count_imputations_by_method(raw: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count imputed cells per field and method, in all deduplicated rows and in valid orders."""
    imputed = dedup_and_impute(raw, vocabulary, traced=IMPUTED_FIELDS)
    return (
        imputed.withColumn("kept", has_required_fields())
        .selectExpr(
            "kept", *(f"{source_column(name)} AS {name}" for name in IMPUTED_FIELDS)
        )
        .unpivot("kept", IMPUTED_FIELDS, "field_name", "method")
        .filter(F.col("method") != SOURCE_GIVEN)
        .groupBy("field_name", "method")
        .agg(
            F.count("*").alias("filled_cells"),
            F.count_if("kept").alias("filled_in_kept_orders"),
        )
    )


def imputed_revenue_by_month(raw: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Summarize monthly orders and revenue that rely on an imputed quantity, price or discount."""
    orders = finalize_orders(dedup_and_impute(raw, vocabulary, traced=_REVENUE_FIELDS))
    is_imputed = F.expr(
        " OR ".join(
            f"{source_column(name)} IS DISTINCT FROM '{SOURCE_GIVEN}'"
            for name in _REVENUE_FIELDS
        )
    )
    return (
        orders.groupBy("order_month")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(is_imputed).alias("imputed_orders"),
            sum_amount("net_amount").alias("revenue"),
            sum_amount("net_amount", where=is_imputed).alias("imputed_revenue"),
        )
        .withColumn("imputed_pct", percent("imputed_revenue", "revenue"))
    )


def evaluate_imputation(raw: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Measure each imputation method's accuracy on known values held out from all rules.

    ``mean_error`` is the mean absolute error, and is null for labels and names.
    """
    fields = ["customer_id", "product_name", *IMPUTED_FIELDS]
    parsed = parse_fields(first_copies(raw), fields, vocabulary.spellings).select(
        "seq", *fields
    )
    masked = add_source_columns(
        stage(_mask_holdout_cells(parsed), "parsed"), IMPUTED_FIELDS
    )

    def build_stack_row(name: str) -> str:
        truth = f"truth.{name}"
        error = f"abs({name} - {truth})" if name in schema.NUMBER_FIELDS else "NULL"
        return f"'{name}', {source_column(name)}, {truth} IS NOT NULL, {name} = {truth}, {error}"

    stack_expr = f"stack({len(IMPUTED_FIELDS)}, {', '.join(map(build_stack_row, IMPUTED_FIELDS))})"
    return (
        impute_orders(masked, vocabulary.city_states, "seq")
        .selectExpr(f"{stack_expr} AS (field_name, method, hidden, restored, error)")
        .filter("hidden")
        .fillna({"method": "unfilled"})
        .groupBy("field_name", "method")
        .agg(
            F.count("*").alias("hidden_cells"),
            percent(F.count_if("restored"), F.count("*")).alias("restored_pct"),
            F.avg("error").alias("mean_error"),
        )
    )


def _mask_holdout_cells(parsed: DataFrame) -> DataFrame:
    """Mask a hash-based 1/16 sample of each field, saving the original values in ``truth``."""
    holdout = {
        name: f"substr(lot, {i}, 1) = '0'"
        for i, name in enumerate(IMPUTED_FIELDS, start=1)
    }
    truth = F.struct(
        *(F.expr(f"if({holdout[name]}, {name}, NULL) AS {name}") for name in holdout)
    )
    masked_columns = {
        name: F.expr(f"if({holdout[name]}, NULL, {name})") for name in holdout
    }
    with_hash = parsed.withColumn("lot", F.expr("md5(string(seq))"))
    return with_hash.withColumns({"truth": truth, **masked_columns}).drop("lot")
