"""End-to-end tests for batch job outputs, input validation and resume behaviour."""

import csv
import json
from pathlib import Path

import pytest

from tests.builders import make_raw_order, write_rows
from tests.support import read_csv_folder, collect_rows
from tidytill import schema
from tidytill.cli import main
from tidytill.plans.analysis import job as analysis
from tidytill.plans.workflow.job import run_all

# Synthetic orders, including an exact duplicate, a later version, a missing date and an outlier.
RAW_ORDERS = [
    *(
        make_raw_order(n, order_date=f"{10 - n}/3/2024", customer_id=f"C{n}")
        for n in range(1, 6)
    ),
    make_raw_order(6, order_id="O1", order_date="9/3/2024"),
    make_raw_order(7, order_id="O2"),
    make_raw_order(8, order_date="NA"),
    make_raw_order(
        9, order_date="2024-04-01 8:15:00", quantity="10", city="calcutta", state=None
    ),
]


def write_csv(path: Path, rows: list[dict], columns) -> str:
    path.parent.mkdir(exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, columns, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(rows)
    return str(path)


def get_status_mtimes(folder: Path) -> dict[str, int]:
    return {job.name: (job / "_STATUS").stat().st_mtime_ns for job in folder.iterdir()}


@pytest.fixture(scope="module")
def reports(spark, tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("workflow")
    rows = [row | {"gift.note": "hi, you", "net_amount": "stale"} for row in RAW_ORDERS]
    raw_path = write_csv(
        folder / "raw.csv", rows, ["gift.note", *schema.ORDER_FIELDS, "net_amount"]
    )
    main(["run", raw_path, str(folder / "out")])
    return folder / "out"


def test_cleaning_writes_sorted_orders_and_audit(reports):
    orders = read_csv_folder(reports / "cleaning/orders_csv")
    assert list(orders[0]) == [*schema.CLEAN_COLUMNS, "gift.note", "net_amount_"]
    assert [order["order_id"] for order in orders] == [
        "O5",
        "O4",
        "O3",
        "O2",
        "O1",
        "O9",
    ]
    assert [
        orders[-1][name] for name in ("order_date", "state", "net_amount", "gift.note")
    ] == [
        "2024-04-01 08:15:00",
        "West Bengal",
        "9000.0",
        "hi, you",
    ]

    quality = [
        list(row.values()) for row in read_csv_folder(reports / "cleaning/quality_csv")
    ]
    assert ["state", "1", "0"] in quality and ["age_group", "", "0"] in quality
    report = (reports / "cleaning/report.md").read_text()
    for line in (
        "Received: 9",
        "exact repeats: 1",
        "of an order: 1",
        "or a date: 1",
        "Kept: 6",
    ):
        assert line in report


def test_analysis_writes_tables_summary_and_report(reports):
    folder = reports / "analysis"
    summary = json.loads((folder / "summary.json").read_text())
    assert (summary["row_count"], summary["total_revenue"]) == (6, 13500)
    assert list(summary["top_cities"].items()) == [("Kolkata", 9000), ("Pune", 4500)]
    assert [row["order_id"] for row in read_csv_folder(folder / "outliers_csv")] == [
        "O9"
    ]
    assert [
        list(row.values()) for row in read_csv_folder(folder / "monthly_revenue_csv")
    ] == [
        ["2024-03", "4500.0", "1"],
        ["2024-04", "9000.0", "2"],
    ]
    assert list(read_csv_folder(folder / "statistics_csv")[0]) == [
        "statistic",
        *schema.MEASURES,
    ]
    assert list(read_csv_folder(folder / "correlations_csv")[0]) == [
        "measure",
        *schema.MEASURES,
    ]
    assert all(read_csv_folder(folder / f"{name}_csv") for name in analysis.BREAKDOWNS)
    report = (folder / "report.md").read_text()
    assert "Revenue: 13,500.00" in report and "16.67%" in report


def test_dashboard_writes_one_table_per_chart(reports):
    row_counts = {
        path.name: len(read_csv_folder(path))
        for path in reports.glob("dashboard/*_csv")
    }
    assert row_counts == {
        "panels_csv": 1 + 2 + 1 + 18,
        "scatter_csv": 6,
        "histogram_csv": 25,
        "density_csv": 200,
        "payment_shares_csv": 1,
    }


def test_analysis_summary_matches_for_csv_and_parquet_input(reports, tmp_path):
    main(["analyse", str(reports / "cleaning/orders_csv"), str(tmp_path)])
    expected_summary = (reports / "analysis/summary.json").read_text()
    assert (tmp_path / "summary.json").read_text() == expected_summary

    main(["dashboard", str(reports / "cleaning/orders_csv"), str(tmp_path), "--resume"])
    assert read_csv_folder(
        tmp_path / "panels_csv"
    ), "another job's finish is not its own"


def test_customer_analysis_writes_tables_and_report(spark, reports, tmp_path):
    main(["customers", str(reports / "cleaning/orders.parquet"), str(tmp_path)])
    assert spark.read.parquet(str(tmp_path / "customers.parquet")).count() == 5
    top = read_csv_folder(tmp_path / "top_customers_csv")[0]
    assert (top["customer_id"], top["revenue"], top["segment"]) == (
        "C1",
        "9900.0",
        "Champions",
    )
    for name in ("segments", "demographics", "cities", "cohorts", "monthly_flow"):
        assert read_csv_folder(tmp_path / f"{name}_csv")
    assert "Champions: 1 customers (20.0%)" in (tmp_path / "report.md").read_text()


def test_audit_quarantines_rows_with_raw_values(spark, tmp_path):
    main(
        [
            "audit",
            write_rows(tmp_path / "raw.parquet", "raw_orders", RAW_ORDERS),
            str(tmp_path / "out"),
        ]
    )
    quarantine = spark.read.parquet(str(tmp_path / "out/quarantine.parquet"))
    assert sorted(quarantine.select("seq", "reason", "order_date").collect()) == [
        (6, "duplicate_row", "9/3/2024"),
        (7, "duplicate_order_id", "2024-03-04"),
        (8, "bad_order_date", "NA"),
    ]
    assert len(read_csv_folder(tmp_path / "out/validation_csv")) == 15


def test_clean_exports_follows_file_order_and_preserves_extra_columns(spark, tmp_path):
    rows_a = [make_raw_order(1, quantity="2", coupon_code=" SAVE ")]
    write_csv(tmp_path / "in/a.csv", rows_a, [*schema.ORDER_FIELDS, "coupon_code"])
    rows_b = [make_raw_order(1), make_raw_order(2, till="7")]
    write_csv(tmp_path / "in/b.csv", rows_b, ["till", *reversed(schema.ORDER_FIELDS)])
    with (tmp_path / "in/b.csv").open("a") as file:
        file.write('cut "short\n')

    main(["clean-exports", str(tmp_path / "in"), str(tmp_path / "out")])
    orders = read_csv_folder(tmp_path / "out/orders_csv")
    assert [
        [o[n] for n in ("order_id", "quantity", "coupon_code", "till")] for o in orders
    ] == [
        ["O1", "2", " SAVE ", ""],
        ["O2", "1", "", "7"],
    ]
    (malformed,) = spark.read.parquet(
        str(tmp_path / "out/quarantine.parquet")
    ).collect()
    assert malformed[:3] == (2, 4, 'cut "short') and malformed.file_path.endswith(
        "b.csv"
    )


def test_same_size_edit_in_input_folder_reruns_all_jobs(spark, tmp_path):
    def compute_revenue(price: str) -> float:
        write_csv(
            tmp_path / "in/a.csv",
            [make_raw_order(1, unit_price=price)],
            schema.ORDER_FIELDS,
        )
        return (
            run_all(spark, str(tmp_path / "in"), str(tmp_path / "out"))
            .first()
            .total_revenue
        )

    assert (compute_revenue("1000"), compute_revenue("9000")) == (900, 8100)
    assert (
        read_csv_folder(tmp_path / "out/dashboard/scatter_csv")[0]["net_amount"]
        == "8100.0"
    )


def test_strict_check_reports_first_rejected_file(spark, tmp_path, capsys):
    write_csv(tmp_path / "in/a.csv", RAW_ORDERS, schema.ORDER_FIELDS)
    write_csv(tmp_path / "in/b.csv", RAW_ORDERS, schema.ORDER_FIELDS[:-1])
    (tmp_path / "in/c empty%.csv").touch()
    for expected_error in (
        "b.csv lacks the columns returned",
        "a.csv is broken at line 11",
    ):
        with pytest.raises(SystemExit):
            main(
                [
                    "check-exports",
                    str(tmp_path / "in"),
                    str(tmp_path / "out"),
                    "--strict",
                ]
            )
        assert expected_error in capsys.readouterr().err
        results = spark.read.parquet(str(tmp_path / "out/verdicts.parquet")).orderBy(
            "file_id"
        )
        assert [row.status for row in results.collect()][1:] == [
            "missing_columns",
            "bad_header",
        ]
        with (tmp_path / "in/a.csv").open("a") as file:
            file.write('cut "short\n')


def test_restart_reruns_only_incomplete_or_stale_jobs(spark, tmp_path, monkeypatch):
    raw_path = write_rows(tmp_path / "raw.parquet", "raw_orders", RAW_ORDERS)
    out_dir = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(analysis, "descriptive_statistics", lambda *_: 1 / 0)
        run_all(spark, raw_path, str(out_dir))
    failed_mtimes = get_status_mtimes(out_dir)

    (summary,) = collect_rows(run_all(spark, raw_path, str(out_dir)))
    resumed_mtimes = get_status_mtimes(out_dir)
    assert summary["row_count"] == 6
    assert resumed_mtimes["cleaning"] == failed_mtimes["cleaning"]
    assert resumed_mtimes["analysis"] > failed_mtimes["analysis"]

    assert collect_rows(run_all(spark, raw_path, str(out_dir))) == [summary]
    assert get_status_mtimes(out_dir) == resumed_mtimes

    run_all(spark, raw_path, str(out_dir), force=True)
    assert all(
        mtime > resumed_mtimes[job] for job, mtime in get_status_mtimes(out_dir).items()
    )

    write_rows(tmp_path / "raw.parquet", "raw_orders", RAW_ORDERS[:2])
    assert run_all(spark, raw_path, str(out_dir)).first().row_count == 2
    assert len(read_csv_folder(out_dir / "cleaning/orders_csv")) == 2
    assert len(read_csv_folder(out_dir / "dashboard/scatter_csv")) == 2
