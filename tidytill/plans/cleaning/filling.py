"""Imputation rules for order fields and their precedence."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from tidytill.operators.dictionary import Dictionary
from tidytill.operators.impute import (
    ConstantRule,
    GroupStatisticRule,
    LookupRule,
    Imputer,
    impute_missing,
    add_source_columns,
)
from tidytill.operators.typical import ROW_COUNT_COLUMN, count_combinations
from tidytill.runtime.workspace import HIGH_COMPRESSION_CODEC, checkpoint, stage
from tidytill.schema import NUMBER_FIELDS

BY_CUSTOMER = GroupStatisticRule(
    "customer_id",
    modes=(
        "customer_name",
        "gender",
        "city",
        "state",
        "customer_tier",
        "payment_method",
        "channel",
        "returned",
    ),
    medians=("age",),
    many_groups=True,
)
BY_PRODUCT = GroupStatisticRule(
    "product_name",
    modes=("product_category",),
    medians=("unit_price",),
    many_groups=True,
)
BY_STATE = GroupStatisticRule("state", modes=("city",))
BY_CATEGORY = GroupStatisticRule("product_category", medians=("quantity", "rating"))
BY_CHANNEL = GroupStatisticRule("channel", medians=("discount_pct",))
OVERALL = GroupStatisticRule(
    modes=("gender", "city", "customer_tier", "payment_method", "channel"),
    medians=NUMBER_FIELDS,
)
NOT_RETURNED = ConstantRule("returned", 0)

IMPUTED_FIELDS = [*BY_CUSTOMER.modes, *BY_PRODUCT.modes, *NUMBER_FIELDS]

# Covers every column the per-label and overall rules need. Each column is in exactly one set.
_GROUPING_SETS = [
    ("state", "city"),
    ("product_category", "quantity", "rating"),
    ("channel", "discount_pct"),
    ("gender", "customer_tier", "payment_method", "age"),
    ("unit_price",),
]


def impute_orders(
    parsed: DataFrame, city_states: Dictionary, row_id: str, within: Sequence[str] = ()
) -> DataFrame:
    """Impute missing values where possible, applying rules from most to least specific.

    The rules run in three passes, because later statistics include earlier imputed values and
    group by imputed keys. Statistics within a pass are independent. Only the first pass joins on
    keys whose cardinality grows with the data, so only its output is staged. The other two are
    fitted on one frequency table, which is imputed the same way as the orders. ``parsed`` is
    scanned several times.
    """
    state_from_city = LookupRule("state", "city", city_states, source="city_lookup")

    orders = impute_missing(parsed, [state_from_city], row_id)
    orders = impute_missing(
        orders, [BY_CUSTOMER, BY_PRODUCT, state_from_city], row_id, within
    )
    orders = stage(orders, "filled", HIGH_COMPRESSION_CODEC)

    counts = checkpoint(count_combinations(orders, _GROUPING_SETS, within))
    label_imputer = Imputer(
        counts, [BY_STATE, BY_CATEGORY, BY_CHANNEL], within, counted=True
    )
    counts = checkpoint(label_imputer.fill(counts, ROW_COUNT_COLUMN))
    overall_imputer = Imputer(
        counts, [OVERALL, state_from_city, NOT_RETURNED], within, counted=True
    )
    return overall_imputer.fill(label_imputer.fill(orders, row_id), row_id)


def impute_city_and_state(
    parsed: DataFrame, city_states: Dictionary, row_id: str
) -> DataFrame:
    """Run only the city and state steps of ``impute_orders``, tracking each value's source."""
    state_from_city = LookupRule("state", "city", city_states)
    by_customer = replace(
        BY_CUSTOMER, modes=("city", "state"), medians=(), source="customer"
    )
    by_state = replace(BY_STATE, source="state")
    overall = GroupStatisticRule(modes=("city",), source="overall")

    imputed = impute_missing(
        add_source_columns(parsed, ["city", "state"]), [state_from_city], row_id
    )
    imputed = impute_missing(imputed, [by_customer, state_from_city], row_id)
    imputed = impute_missing(stage(imputed, "places"), [by_state], row_id)
    return impute_missing(imputed, [overall, state_from_city], row_id)
