import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from orderloom.session import build_session
from orderloom.sources.lake import Lake
from orderloom.sources.table import Table
from orderloom.sources.warehouse import Warehouse
from tests.awkward_lake import write_edge_case_lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).resolve().parents[1]),
        "spark.log.level": "OFF",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # This zone has a DST transition within the feed's date range, which exposes time-zone-dependent results.
        "spark.sql.session.timeZone": "Australia/Sydney",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*,2]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_lake(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Lake:
    lake_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_lake(lake_dir)
    return Lake(spark, str(lake_dir))


@pytest.fixture(scope="session")
def sample_lake(spark: SparkSession, data_dir: Path) -> Lake:
    return Lake(spark, str(data_dir / "sf0.01"))


@pytest.fixture(scope="session")
def large_lake(spark: SparkSession, data_dir: Path) -> Lake:
    return Lake(spark, str(data_dir / "sf0.1"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def write_plans(monkeypatch: pytest.MonkeyPatch) -> dict[str, str]:
    """Capture the physical plan of each table's latest write, keyed by table name."""
    plans, original_write = {}, Table._write

    def capture_plan_and_write(table, df, folder):
        plans[table.spec.name] = df._jdf.queryExecution().executedPlan().toString()
        return original_write(table, df, folder)

    monkeypatch.setattr(Table, "_write", capture_plan_and_write)
    return plans
