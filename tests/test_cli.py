"""Tests for the CLI, run against the shared test SparkSession."""

import json
from datetime import date, datetime

import pytest

from orderloom import cli, tables
from orderloom.jobs import seller_extracts, sheet_refresh
from orderloom.jobs.dashboards import Dashboards
from orderloom.operators import sheets
from tests.comparison import assert_meets_specification


@pytest.fixture
def run(spark, awkward_lake, warehouse, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    monkeypatch.setenv("ORDERLOOM_LAKE", awkward_lake.root)
    return lambda *arguments: cli.main(["--warehouse", warehouse.root, *arguments])


@pytest.mark.parametrize(
    "arguments",
    [
        "load-everything",
        "load-orders 2025-13-01",
        "load-orders --rules nowhere.json",
        "backfill-orders 2025-10-02 2025-10-01",
        "backfill-logistics 01/10/2025",
        "refresh-sheets postcodes",
        "publish-orders",
    ],
)
def test_rejects_invalid_arguments_and_missing_settings_before_writing(
    run, tmp_path, arguments
):
    with pytest.raises(SystemExit, match="2"):
        run(*arguments.split())
    assert not any(tmp_path.iterdir())


def test_strict_backfill_returns_exit_code_one_for_failed_days(run, capsys):
    assert run("backfill-orders", "2025-10-01", "2025-10-02", "--strict") == 1
    assert json.loads(capsys.readouterr().out)["failed_days"] == "2025-10-02"


def test_extracts_fail_until_upstream_tables_exist(run, awkward_lake, warehouse):
    assert run("write-extracts", "--since", "2025-08-01") == 1
    assert (
        run("import-tables"),
        run("refresh-sheets"),
        run("write-extracts", "--since", "2025-08-01"),
    ) == (0, 1, 0)
    extracts = warehouse.read(seller_extracts.SELLER_EXTRACTS)
    assert_meets_specification(extracts, "seller_access_extract", awkward_lake.root)


def test_empty_or_malformed_download_fails_and_preserves_table(
    run, warehouse, tmp_path
):
    """The malformed files are synthetic test data."""
    sheet_dir = tmp_path / "downloads" / "pincode"
    sheet_dir.mkdir(parents=True)
    (sheet_dir / "2025-09-01.csv").write_text("Remark,Pincode\nany,007\n")
    refresh_args = (
        "refresh-sheets",
        "pincode",
        "--files",
        str(sheet_dir.parent),
        "--range",
        "pincode",
        "B:F",
    )
    assert run(*refresh_args) == 0
    malformed_files = {
        "02.csv": "",
        "03.json": "{}",
        "04.json": '{"values": [["Pincode"], ["1"]], ',
        "05.xlsx": "no zip",
    }
    for name, content in malformed_files.items():
        (sheet_dir / f"2025-09-{name}").write_text(content)
    assert run(*refresh_args) == 1
    assert warehouse.read(sheet_refresh.REFRESH_LOG).filter(
        "outcome = 'empty'"
    ).count() == len(malformed_files)
    assert warehouse.read(sheets.PINCODES.table).first().pincode == "007"


def test_stream_applies_custom_seller_rules(run, spark, tmp_path):
    rules_path = tmp_path / "rules.json"
    output_path = str(tmp_path / "copy")
    rules_path.write_text(
        json.dumps(
            {
                "before_agriculture": [
                    {"seller": "shop", "category": "Toys", "always": True}
                ]
            }
        )
    )
    assert (
        run("stream", "orders", "--rules", str(rules_path)),
        run("show", "order_level", "--output", output_path),
    ) == (0, 0)
    assert not spark.read.parquet(output_path).filter("category = 'Toys'").isEmpty()


def test_query_prints_results(run, capsys):
    assert run("query", "measure_source_usage") == 0
    assert "Seller NP" in capsys.readouterr().out


def test_all_reports_run_against_warehouse_tables(
    run, spark, awkward_lake, warehouse, tmp_path
):
    for command in (
        "import-tables",
        "refresh-sheets",
        "refresh-sketches 2025-07-01 2025-10-31",
    ):
        run(*command.split())
    dashboards = Dashboards(warehouse, date(2025, 8, 1), datetime(2025, 9, 30))
    assert [
        name for name in Dashboards.names() if getattr(dashboards, name)().isEmpty()
    ] == []

    output_path = str(tmp_path / "trend")
    assert (
        run(
            "report",
            "daily_trend",
            "--since",
            "2025-08-01",
            "--as-of",
            "2025-09-30",
            "--output",
            output_path,
        )
        == 0
    )
    assert_meets_specification(
        spark.read.parquet(output_path), "order_daily_trend", awkward_lake.root
    )


def test_trained_model_scores_unlabelled_rows(run, spark, tmp_path):
    assert (
        run("train", "item_category"),
        run("score", "item_category", "--output", str(tmp_path / "out")),
    ) == (0, 0)
    predictions = spark.read.parquet(str(tmp_path / "out")).collect()
    assert predictions and all(
        row.known_category is None and row.predicted_category for row in predictions
    )
