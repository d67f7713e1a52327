"""End-to-end tests for the CLI commands that maintain persisted tables."""

import pytest

from tests.support import assert_matches_sql, run_sql
from tidytill.catalog import discover_queries
from tidytill.cli import main
from tidytill.sources.tables import table_path
from tidytill.sql_definitions import get_sql_definition


@pytest.mark.parametrize(
    ("command", "inputs", "query"),
    [
        ("load-months", ["raw_orders"], "clean_monthly_loads"),
        ("merge", ["order_history", "order_updates"], "merge_order_updates"),
        (
            "refresh-revenue",
            ["order_history", "order_updates"],
            "refresh_monthly_revenue",
        ),
    ],
)
def test_rerun_is_idempotent(spark, tmp_path, awkward_tables, command, inputs, query):
    args = [
        command,
        *(table_path(awkward_tables, n) for n in inputs),
        str(tmp_path / "out"),
    ]
    main(args)
    main([*args, "--export", str(tmp_path / "export")])

    sql = get_sql_definition(discover_queries()[query])
    columns = list(run_sql(sql, awkward_tables)[0])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "export"))[columns], sql, awkward_tables
    )


def test_published_table_has_one_row_per_order(spark, tmp_path, awkward_tables):
    inputs = [
        table_path(awkward_tables, name) for name in ("order_history", "order_updates")
    ]
    main(["merge", *inputs, str(tmp_path / "table")])
    main(["publish", str(tmp_path / "table"), str(tmp_path / "out")])
    published_df = spark.read.parquet(str(tmp_path / "out/orders.parquet"))
    sql = get_sql_definition(discover_queries()["merge_order_updates"])
    assert_matches_sql(
        published_df[list(run_sql(sql, awkward_tables)[0])], sql, awkward_tables
    )


def test_query_command_prints_rows(spark, small_tables, capsys):
    main(["query", "city_revenue", small_tables])
    assert "Mumbai" in capsys.readouterr().out


def test_stream_command_reports_missing_history_path(
    spark, small_tables, tmp_path, capsys
):
    with pytest.raises(SystemExit):
        main(
            [
                "stream",
                "alerts",
                table_path(small_tables, "order_updates"),
                str(tmp_path),
            ]
        )
    assert "needs the path of the order history" in capsys.readouterr().err
