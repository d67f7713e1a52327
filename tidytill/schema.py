"""Column names and schema definitions for the order tables."""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ORDER_COLUMNS = [
    StructField("order_id", StringType()),
    StructField("customer_id", StringType()),
    StructField("customer_name", StringType()),
    StructField("gender", StringType()),
    StructField("age", LongType()),
    StructField("city", StringType()),
    StructField("state", StringType()),
    StructField("customer_tier", StringType()),
    StructField("signup_date", TimestampNTZType()),
    StructField("order_date", TimestampNTZType()),
    StructField("product_name", StringType()),
    StructField("product_category", StringType()),
    StructField("quantity", LongType()),
    StructField("unit_price", DoubleType()),
    StructField("discount_pct", DoubleType()),
    StructField("payment_method", StringType()),
    StructField("channel", StringType()),
    StructField("rating", DoubleType()),
    StructField("returned", LongType()),
]
_DERIVED_COLUMNS = [
    StructField("gross_amount", DoubleType()),
    StructField("discount_amount", DoubleType()),
    StructField("net_amount", DoubleType()),
    StructField("age_group", StringType()),
    StructField("order_month", StringType()),
]

ORDER_FIELDS = tuple(field.name for field in _ORDER_COLUMNS)
CLEAN_COLUMNS = ORDER_FIELDS + tuple(field.name for field in _DERIVED_COLUMNS)

NAME_FIELDS = ("customer_name", "product_name")
DATE_FIELDS = ("signup_date", "order_date")
NUMBER_FIELDS = ("age", "quantity", "unit_price", "discount_pct", "rating")
TEXT_LABEL_FIELDS = (
    "gender",
    "city",
    "state",
    "customer_tier",
    "product_category",
    "payment_method",
    "channel",
)
LABEL_FIELDS = (*TEXT_LABEL_FIELDS, "returned")
AMOUNTS = ("gross_amount", "discount_amount", "net_amount")
MEASURES = NUMBER_FIELDS + AMOUNTS

RAW_ORDERS = StructType(
    [
        StructField("seq", LongType()),
        StructField("received_at", TimestampNTZType()),
        *(StructField(name, StringType()) for name in ORDER_FIELDS),
    ]
)
# Parsed but not yet rounded, so all five numeric fields are doubles.
PARSED_ORDERS = StructType(
    [
        RAW_ORDERS["seq"],
        *(
            (
                StructField(field.name, DoubleType())
                if field.name in NUMBER_FIELDS
                else field
            )
            for field in _ORDER_COLUMNS
        ),
    ]
)
CLEAN_ORDERS = StructType(_ORDER_COLUMNS + _DERIVED_COLUMNS)
ORDER_UPDATES = StructType(
    [
        StructField("update_id", LongType()),
        StructField("updated_at", TimestampNTZType()),
        *CLEAN_ORDERS,
    ]
)
EXPORT_LINES = StructType(
    [
        StructField("file_id", LongType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)


def select_schema_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields, in the given order."""
    return StructType([schema[name] for name in names])
