"""Test the cleaning rules against hand-computed results. All orders are synthetic."""

from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from tests.builders import make_df, make_raw_order, write_tables
from tests.support import assert_same_rows, collect_rows
from tidytill import schema
from tidytill.operators.dictionary import INLINE_LIMIT, JoinedDictionary
from tidytill.plans.cleaning.orders import clean
from tidytill.rules import DEFAULT_VOCABULARY
from tidytill.sources import tables


def cleaned(spark, *raw_orders: dict) -> dict[str, dict]:
    orders_df = clean(make_df(spark, list(raw_orders), schema.RAW_ORDERS))
    return {order["order_id"]: order for order in collect_rows(orders_df)}


def test_standardizes_each_field_of_dirty_record(spark):
    cases = {
        "customer_name": ("  Test \t Buyer ", "Test Buyer"),
        "gender": ("m", "Male"),
        "age": ("24.5 years", 24),
        "city": ("BANGALORE", "Bengaluru"),
        "state": ("N/A", "Karnataka"),
        "order_date": ("04/03/2024", datetime(2024, 3, 4)),
        "quantity": ("3 units", 3),
        "unit_price": ("Rs. 1,299.50", 1299.5),
        "discount_pct": ("15%", 15.0),
        "payment_method": ("cod", "Cash on Delivery"),
        "rating": ("4.25/5", 4.2),
        "returned": ("maybe", 0),
    }
    order = cleaned(
        spark, make_raw_order(1, **{name: pair[0] for name, pair in cases.items()})
    )["O1"]
    assert {name: order[name] for name in cases} == {
        name: pair[1] for name, pair in cases.items()
    }
    assert [order[name] for name in schema.CLEAN_COLUMNS[-5:]] == [
        3898.5,
        584.78,
        3313.72,
        "18-24",
        "2024-03",
    ]


def test_invalid_first_duplicate_drops_order_but_contributes_to_imputation(spark):
    orders = cleaned(
        spark,
        make_raw_order(1, order_date="31/02/2024", age="61"),
        make_raw_order(2, order_id="O1", age="20"),
        make_raw_order(3, age=None),
    )
    assert list(orders) == ["O3"]
    assert orders["O3"]["age"] == 61


def test_later_imputation_steps_use_previously_imputed_values(spark):
    orders = cleaned(
        spark,
        make_raw_order(1, customer_id="A", channel="Store", discount_pct="30"),
        *(
            make_raw_order(seq, customer_id="A", channel=None, discount_pct=None)
            for seq in (2, 3)
        ),
        *(
            make_raw_order(seq, customer_id="B", channel="App", discount_pct="5")
            for seq in (4, 5)
        ),
        make_raw_order(6, customer_id="C", channel=None, discount_pct=None),
    )
    assert (orders["O2"]["channel"], orders["O2"]["discount_pct"]) == ("Store", 30)
    assert (orders["O6"]["channel"], orders["O6"]["discount_pct"]) == ("Store", 30)


def test_preserves_city_state_mismatch_and_nulls_that_cannot_be_imputed(spark):
    orders = cleaned(
        spark,
        make_raw_order(
            1,
            product_name=None,
            product_category="Beauty",
            quantity="x",
            state="Gujarat",
        ),
        make_raw_order(2, product_name=None, product_category=None, quantity=None),
    )
    assert (orders["O1"]["city"], orders["O1"]["state"]) == ("Pune", "Gujarat")
    assert [
        orders["O2"][name] for name in ("product_category", "quantity", "net_amount")
    ] == [None] * 3


def test_default_vocabulary_matches_lookup_tables(spark, small_tables):
    assert tables.read_vocabulary(spark, small_tables) == DEFAULT_VOCABULARY


def test_large_lookup_tables_use_joins_and_match_inline_results(
    spark, awkward_tables, tmp_path
):
    unused_labels = [f"unused {number}" for number in range(INLINE_LIMIT)]
    lookup_dir = write_tables(
        tmp_path,
        label_aliases=[
            {"field_name": "city", "spelling": n, "label": n} for n in unused_labels
        ],
        city_states=[{"city": name, "state": name} for name in unused_labels],
    )
    vocabulary = tables.read_vocabulary(spark, lookup_dir)
    assert isinstance(vocabulary.city_states, JoinedDictionary)
    assert isinstance(vocabulary.spellings["city"], JoinedDictionary)

    raw_df = tables.raw_orders(spark, awkward_tables)
    assert_same_rows(
        collect_rows(clean(raw_df.repartition(5), vocabulary)),
        collect_rows(clean(raw_df)),
    )


def test_non_broadcast_lookup_distributes_hot_key_across_partitions(
    spark, cluster_scale
):
    skewed_df = spark.range(20_000).selectExpr(
        "id", "if(id % 2 = 0, 'hot', string(id)) AS text"
    )
    dictionary = JoinedDictionary(
        make_df(spark, [("hot", "found")], "key string, value string")
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    joined_df, value_col = dictionary.look_up(skewed_df, F.col("text"))
    rows = joined_df.select(
        F.spark_partition_id().alias("task"), value_col.alias("value")
    ).collect()
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    matches_per_partition = Counter(row.task for row in rows if row.value == "found")
    assert (
        matches_per_partition.total() == 10_000
        and max(matches_per_partition.values()) < 2500
    )
