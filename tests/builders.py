"""Builders for small test tables. All people, orders and malformed values are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidytill import schema
from tidytill.rules import AGE_BANDS, DEFAULT_VOCABULARY

_SCHEMAS = {
    "raw_orders": schema.RAW_ORDERS,
    "order_history": schema.CLEAN_ORDERS,
    "order_updates": schema.ORDER_UPDATES,
    "export_lines": schema.EXPORT_LINES,
}

EDGE_CASE_NAMES = [
    "Tea",
    "tea",
    "  Tea\t",
    "Tee",
    'Pan 10", "large"',
    "back\\slash\\",
    "two\nlines",
    "cr\rand\r\ncrlf",
    "Crème",
    "Cre\u0300me",
    "İPEK ΟΔΟΣ",
    "\uff5e",
    "\U0001f600",
    "zero\u200bwidth\u3000space",
    "#1",
    " NA ",
    "NA",
    " ",
    "",
    "long " * 900,
    None,
]

_EDGE_CASE_DATES = [
    *(
        "2024-03-04",
        "04/03/2024",
        "03/25/2024",
        "4-mar-2024",
        "March 4, 2024",
        "5.4.2024",
    ),
    *(
        "2024-03-10 2:30:00",
        "2024-11-03t01:30:00",
        " 1  May\t2024 ",
        "05-05-2024",
        "2261-12-31",
    ),
]
_INVALID_DATES = [
    "31/02/2024",
    "04/03/24",
    "1677-12-31",
    "2024-01-01 24:00:00",
    "soon",
    "N/A",
    None,
]

_EDGE_CASE_TEXT = {
    "customer_name": EDGE_CASE_NAMES,
    "product_name": EDGE_CASE_NAMES,
    "gender": ["M", "female", " F\u00a0", "x", "nan", None],
    "age": ["18", "70", "70.4", "24 years", "25", "24.5", "17", "old", "1.#IND", None],
    "city": [
        "Pune",
        "MUMBAI",
        "new \u2003delhi",
        "Bangalore",
        "Pnue",
        "DELHİ",
        "",
        None,
    ],
    "state": [
        "maharastra",
        "Delhi",
        "Gujarat",
        "tamil nadu",
        "Gujrat",
        " ",
        None,
        None,
    ],
    "customer_tier": ["gold", "Silver", "bronze", None],
    "signup_date": _EDGE_CASE_DATES * 5 + _INVALID_DATES,
    "order_date": _EDGE_CASE_DATES * 5 + _INVALID_DATES,
    "product_category": ["Beauty", "HOME & KITCHEN", "grocery", "toys", None, None],
    "quantity": ["1", "2 pcs", "2.5", "3.5", "-1", "two", "1e3", None],
    "unit_price": [
        *("Rs. 1,299.50", "100", "100.005", "100.015", "15000"),
        *("15000.01", "9" * 400, None),
    ],
    "discount_pct": ["0", "-0", "15%", "12.545", ".5", "40", "95%", None],
    "payment_method": ["COD", "upi", "Wallet", "cheque", None],
    "channel": ["APP", "store", "phone", None],
    "rating": ["4.5/5", "1", "2.25", "3.35", "0", None],
    "returned": ["Y", "kept", "1", "0", "1.0", "maybe", None],
}


def make_raw_order(seq: int, **overrides) -> dict:
    """Build a raw order from valid defaults and the given field overrides."""
    return {
        "seq": seq,
        "received_at": datetime(2024, 4, 1),
        "order_id": f"O{seq}",
        "customer_id": "C1",
        "customer_name": "Test Buyer",
        "gender": "F",
        "age": "30",
        "city": "Pune",
        "state": "Maharashtra",
        "customer_tier": "Gold",
        "signup_date": "2020-01-01",
        "order_date": "2024-03-04",
        "product_name": "Kettle",
        "product_category": "Home & Kitchen",
        "quantity": "1",
        "unit_price": "1000",
        "discount_pct": "10",
        "payment_method": "UPI",
        "channel": "App",
        "rating": "4",
        "returned": "no",
    } | overrides


def make_clean_order(order_number: int, **overrides) -> dict:
    """Build a cleaned order, computing its derived columns unless they are overridden."""
    order = {
        **make_raw_order(order_number),
        "gender": "Female",
        "age": 30,
        "signup_date": datetime(2020, 1, 1),
        "order_date": datetime(2023, 3, 4),
        "quantity": 1,
        "unit_price": 1000.0,
        "discount_pct": 0.0,
        "rating": 4.0,
        "returned": 0,
    } | overrides
    gross = round(order["quantity"] * order["unit_price"], 2)
    discount = round(gross * order["discount_pct"] / 100, 2)
    derived = {
        "gross_amount": gross,
        "discount_amount": discount,
        "net_amount": round(gross - discount, 2),
        "age_group": next(
            f"{low}-{high}" for low, high in AGE_BANDS if order["age"] <= high
        ),
        "order_month": f"{order['order_date']:%Y-%m}",
    }
    return order | derived | overrides


def make_order_version(
    update_id: int, day: int, order_number: int, **overrides
) -> dict:
    """Build an order version updated on the given day of January 2024."""
    return make_clean_order(
        order_number,
        update_id=update_id,
        updated_at=datetime(2024, 1, day),
        **overrides,
    )


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all order tables with missing values, ties, duplicates and hot keys."""
    rng = random.Random(seed)
    raw_orders = [_make_edge_case_raw_order(rng, seq) for seq in range(1, 900, 3)]
    raw_orders += [raw_orders[5] | {"seq": 1000 + i} for i in range(30)]
    raw_orders += [
        row | {"seq": 2000 + i} for i, row in enumerate(rng.sample(raw_orders, 10))
    ]
    rng.shuffle(raw_orders)

    updates = [
        make_order_version(
            update_id,
            rng.randint(1, 4),
            rng.randint(140, 190),
            **_make_edge_case_sale(rng),
        )
        for update_id in rng.sample(range(1000), 120)
    ]
    return {
        "raw_orders": raw_orders,
        "order_history": [
            make_clean_order(i, **_make_edge_case_sale(rng)) for i in range(163)
        ],
        "order_updates": rng.sample(updates + updates[:25], 145),
        "export_lines": _make_edge_case_export_lines(rng, raw_orders),
    }


def _make_edge_case_raw_order(rng: random.Random, seq: int) -> dict:
    return make_raw_order(
        seq,
        received_at=datetime(2024, 3, 1) + timedelta(hours=rng.randrange(2400)),
        order_id=rng.choice(
            [f"O{rng.randrange(500)}"] * 20 + [None, "NULL", " O1", "o1"]
        ),
        customer_id=rng.choice(
            [f"C{rng.randrange(120)}"] * 12 + ["GUEST"] * 6 + [None, ""]
        ),
        **{name: rng.choice(values) for name, values in _EDGE_CASE_TEXT.items()},
    )


def _make_edge_case_sale(rng: random.Random) -> dict:
    year, month = rng.choice([(2021, 11), (2021, 12), (2022, 2), (2022, 11), (2023, 2)])
    return {
        "customer_id": rng.choice([f"C{rng.randrange(60)}"] * 2 + ["GUEST"]),
        "customer_name": rng.choice(EDGE_CASE_NAMES),
        "product_name": rng.choice(EDGE_CASE_NAMES),
        "product_category": rng.choice(["Beauty", "Grocery", "Home & Kitchen", None]),
        "gender": rng.choice(["Male", "Female"]),
        "age": rng.choice([18, 24, 25, 70]),
        "city": rng.choice(["Pune", "Delhi", "Jaipur", "Mumbai", "Chennai", "Lucknow"]),
        "customer_tier": rng.choice(["Gold", "Silver"]),
        "payment_method": rng.choice(["UPI", "Wallet"]),
        "channel": rng.choice(["App", "Store"]),
        "signup_date": datetime(2022, rng.randint(1, 3), 28),
        "order_date": datetime(
            year, month, rng.randint(1, 9), 2, 30, 0, rng.choice([0, 120034])
        ),
        "quantity": rng.choice([1] * 9 + [2, 3, 10]),
        "unit_price": rng.choice([100.0, 100.04, 250.0, 250.0, 399.96, 700.0, 1500.0]),
        "discount_pct": rng.choice([0.0, 10.0, 10.01, 40.0]),
        "rating": rng.choice([1.0, 3.5, 5.0]),
        "returned": rng.choice([0, 0, 1]),
    }


def _make_edge_case_export_lines(
    rng: random.Random, raw_orders: list[dict]
) -> list[dict]:
    fields = list(schema.ORDER_FIELDS)
    headers = [
        fields,
        rng.sample(fields, len(fields)),
        ["coupon_code", *fields, "gift note", "coupon_code"],
        [name for name in fields if name != "rating"] + ["Rating"],
    ]

    def format_line(header: list[str], row: dict) -> str:
        values = (
            row.get(name, rng.choice(["SAVE10", " x ", "N/A"])) or "" for name in header
        )
        single_line_values = (
            value.replace("\n", " ").replace("\r", " ") for value in values
        )
        return ",".join(
            (
                _quote_csv_field(value)
                if {'"', ","} & set(value) or rng.random() < 0.1
                else value
            )
            for value in single_line_values
        )

    def maybe_corrupt(line: str) -> str:
        truncated = line[: rng.randrange(len(line))]
        malformed = [
            "",
            truncated,
            truncated,
            line + ",extra",
            _quote_csv_field(line),
            f' "{line}',
        ]
        return rng.choice([line] * 20 + malformed)

    files = [
        [
            "",
            "\ufeff" + ",".join(h),
            *(maybe_corrupt(format_line(h, row)) for row in rng.sample(raw_orders, 60)),
        ]
        for h in headers
    ]
    files += [
        ['order_id,"broken', "O1,C1"],
        [",".join(fields)],
        [""],
        ["\ufeff", "x", "x,y"],
    ]
    return [
        {"file_id": file_id, "line_no": 10 * line_index, "line": line}
        for file_id, lines in enumerate(files)
        for line_index, line in enumerate(lines)
    ]


def _quote_csv_field(text: str) -> str:
    return '"' + text.replace('"', '""') + '"'


def write_rows(path: Path, table: str, rows: list[dict]) -> str:
    """Write rows of one of the order tables as a Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(_SCHEMAS[table])), path)
    return str(path)


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Write the given rows and built-in lookups to ``data_dir``; other tables are written empty."""
    for table in _SCHEMAS:
        write_rows(data_dir / f"{table}.parquet", table, rows.get(table, []))
    aliases = [
        {"field_name": name, "spelling": spelling, "label": label}
        for name, dictionary in DEFAULT_VOCABULARY.spellings.items()
        for spelling, label in dictionary.entries.items()
    ]
    states = [
        {"city": c, "state": s}
        for c, s in DEFAULT_VOCABULARY.city_states.entries.items()
    ]
    for table, default_rows in (("label_aliases", aliases), ("city_states", states)):
        lookup = pa.Table.from_pylist(default_rows + rows.get(table, []))
        pq.write_table(lookup, data_dir / f"{table}.parquet")
    return str(data_dir)


def make_df(spark: SparkSession, rows: list, df_schema: StructType | str) -> DataFrame:
    """Create a multi-partition DataFrame from dictionaries or tuples."""
    df_schema = (
        StructType.fromDDL(df_schema) if isinstance(df_schema, str) else df_schema
    )
    records = [
        r if isinstance(r, dict) else dict(zip(df_schema.names, r, strict=True))
        for r in rows
    ]
    table = pa.Table.from_pylist(records, to_arrow_schema(df_schema))
    return spark.createDataFrame(table, df_schema)
