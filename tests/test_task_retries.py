"""Tests that job results are unchanged when every write task fails its first attempt, simulating executor loss."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from orderloom.plans.index import discover_queries
from tests.comparison import assert_meets_specification


@pytest.fixture(autouse=True)
def first_attempts_fail(spark, monkeypatch):
    def fail_on_first_attempt() -> bool:
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a failure staged by the test")
        return True

    failure_udf = F.udf(fail_on_first_attempt, "boolean").asNondeterministic()
    monkeypatch.setattr(
        type(spark.range(0)),
        "write",
        property(lambda df: DataFrameWriter(df.filter(failure_udf()))),
    )


@pytest.mark.parametrize(
    "name", ["reference_refresh_all", "measure_build_order", "stream_overdue_orders"]
)
def test_result_is_unchanged_after_task_retries(spark, awkward_lake, name):
    assert_meets_specification(
        discover_queries()[name](spark, awkward_lake.root), name, awkward_lake.root
    )
