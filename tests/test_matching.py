"""Test record linkage and grouping against brute-force references. All names are synthetic."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from tests.builders import make_df, make_raw_order
from tests.support import run_sql
from tidytill import schema
from tidytill.functions.text import MISSING_TOKENS
from tidytill.operators.components import (
    connected_components,
    build_edges_by_shared_key,
)
from tidytill.plans.master_data import matching, queries
from tidytill.plans.quality.fields import find_unmapped_spellings


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer, strict=True)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def expected_spelling_groups(names: list[str | None]) -> set[tuple]:
    counts = Counter(
        " ".join(n.split()).lower() for n in names if n not in (None, *MISSING_TOKENS)
    )
    del counts[""]
    components = reference_connected_components(
        counts, (pair for pair in combinations(counts, 2) if is_one_edit_apart(*pair))
    )
    return {
        (
            name,
            count,
            min(components[name], key=lambda s: (-counts[s], s)),
            len(components[name]),
        )
        for name, count in counts.items()
    }


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [
        *pairwise(range(300)),
        *pairwise(rng.sample(range(1000, 1300), 300)),
        *((2500, leaf) for leaf in range(2000, 3000)),
        *((rng.randrange(5000, 5600), rng.randrange(5000, 5600)) for _ in range(400)),
    ]
    components = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(make_df(spark, edges * 2, "a long, b long")).collect()
    assert sorted(actual) == sorted(
        (n, min(c)) for n, c in components.items() if n != min(c)
    )


def test_shared_key_edge_count_is_linear_in_group_size(spark):
    members = spark.range(5000).selectExpr("id", "if(id < 4000, 'shared', NULL) AS k")
    assert build_edges_by_shared_key(members, "id", ["k"], row_id="id").count() == 3999


def test_spelling_groups_match_brute_force_for_any_length(spark, either_scale):
    rng = random.Random(2)

    def mutate(name: str) -> str:
        pos = rng.choice(
            [0, len(name), len(name) - 1, *rng.choices(range(len(name)), k=4)]
        )
        inserted = rng.choice(["", "a", "é", "\U0001f600"])
        return name[:pos] + inserted + name[pos + rng.randrange(2) :]

    names = ["", " ", None, "NA", "ab", "ba", "AB ", "q", "r"]
    for length in [*range(3, 40), 63, 64, 65, 3000]:
        name = "".join(rng.choices("abcdé\U0001f600", k=length))
        names += [name] * rng.randint(1, 2)
        names += [
            mutate(name),
            mutate(name),
            mutate(mutate(name)),
            mutate(mutate(name)),
        ]

    rows = [make_raw_order(seq, product_name=name) for seq, name in enumerate(names)]
    actual = matching.spelling_groups(make_df(spark, rows, schema.RAW_ORDERS)).collect()
    assert sorted(actual) == sorted(expected_spelling_groups(names))


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables", "empty_tables"])
def test_product_spellings_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    names = [row["product_name"] for row in run_sql("FROM raw_orders", data_dir)]
    actual = queries.group_product_spellings(spark, data_dir).collect()
    assert sorted(actual) == sorted(expected_spelling_groups(names))


def test_accounts_link_by_order_id_or_by_name_and_signup_date(spark):
    rows = [
        make_raw_order(1, customer_id="D", order_id="shared", customer_name="One"),
        make_raw_order(2, customer_id="C", order_id="shared", customer_name="Two"),
        make_raw_order(
            3, customer_id="B", customer_name=" TWO", signup_date="2020-01-01 9:00:00"
        ),
        make_raw_order(
            4, customer_id="A", customer_name="Two", signup_date="2020-01-02"
        ),
        make_raw_order(5, customer_id="E", customer_name=" ", order_id="NA"),
        make_raw_order(6, customer_id="F", customer_name=" ", order_id="NA"),
        make_raw_order(7, customer_id=None, order_id="O4", customer_name="One"),
    ]
    actual = matching.group_linked_accounts(
        make_df(spark, rows, schema.RAW_ORDERS)
    ).collect()
    singletons = [(account, account, 1) for account in "AEF"]
    assert sorted(actual) == sorted(
        singletons + [(account, "B", 3) for account in "BCD"]
    )


def test_long_chain_forms_single_component(spark):
    edges = spark.range(50_000).selectExpr("id", "id + 1")
    assert connected_components(edges).groupBy("root").count().collect() == [
        (0, 50_000)
    ]


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def test_suggested_labels_minimize_code_point_edit_distance(spark):
    rng = random.Random(3)
    words = [
        "".join(rng.choices("abéè\U0001f600", k=rng.randint(1, 7))) for _ in range(1500)
    ]
    known_words = set(words[:40])
    aliases = make_df(
        spark,
        [("city", word, word.upper()) for word in known_words],
        "field_name string, spelling string, label string",
    )
    raw_df = make_df(
        spark,
        [make_raw_order(n, city=w) for n, w in enumerate(words)],
        schema.RAW_ORDERS,
    )
    actual = (
        find_unmapped_spellings(raw_df, aliases).filter("field_name = 'city'").collect()
    )

    def suggest_label(word: str) -> tuple:
        edits, nearest = min(
            (edit_distance(word, known), known) for known in known_words
        )
        return (
            (nearest.upper(), edits)
            if edits <= 2 and edits < len(word) / 2
            else (None, None)
        )

    expected = {word: suggest_label(word) for word in set(words) - known_words}
    assert {row.spelling: row[3:] for row in actual} == expected
