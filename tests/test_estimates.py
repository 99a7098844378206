"""Tests that compare approximate aggregates with exact results."""

import math
from bisect import bisect_left, bisect_right

import pytest

from orderloom.days import DayRange
from orderloom.jobs import reach_sketches
from orderloom.plans.reports import queries
from orderloom.reports import estimates
from tests.building import make_stored_orders
from tests.comparison import assert_same_rows, fetch_specification_rows


@pytest.fixture(params=["awkward_lake", "large_lake"])
def lake(request):
    return request.getfixturevalue(request.param)


def exact(lake, query_name: str) -> dict[tuple, tuple]:
    """Return the rows of a reference SQL query, keyed by their first two columns."""
    return {row[:2]: row[2:] for row in fetch_specification_rows(query_name, lake.root)}


def index_by_key(df) -> dict[tuple, tuple]:
    rows = df.collect()
    assert len({row[:2] for row in rows}) == len(rows)
    return {row[:2]: row[2:] for row in rows}


def test_approx_distinct_reach(spark, lake):
    expected = exact(lake, "exact_distinct_reach")
    actual = index_by_key(queries.approx_distinct_reach(spark, lake.root))
    assert actual.keys() == expected.keys()
    for key, (row_count, *distinct_counts) in expected.items():
        assert actual[key][0] == row_count
        assert actual[key][1:] == pytest.approx(distinct_counts, rel=0.05, abs=2)


def test_sketches_refresh_incrementally_and_merge_across_days(spark, warehouse):
    out_of_range_order = {"order_date": "2025-09-01", "buyer_np": ""}
    reach_sketches.refresh_sketches(
        warehouse, make_stored_orders(spark, out_of_range_order, {})
    )
    updated_orders = make_stored_orders(spark, {}, {"network_order_id": "O-2"})
    sketches = reach_sketches.refresh_sketches(
        warehouse, updated_orders, DayRange.parse("2025-09-30")
    )
    assert_same_rows(
        sketches.agg(*estimates.build_reach_aggregates()), [(3, 2, 1, 2, 0)]
    )


def test_approx_delivery_percentiles(spark, lake):
    expected = exact(lake, "sorted_delivery_minutes")
    actual = index_by_key(queries.approx_delivery_percentiles(spark, lake.root))
    assert actual.keys() == expected.keys()
    for key, (minutes,) in expected.items():
        count, *quantiles = actual[key]
        assert count == len(minutes) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in minutes
            assert bisect_left(minutes, value) <= math.ceil(
                (probability + 0.005) * count
            )
            assert bisect_right(minutes, value) >= math.floor(
                (probability - 0.005) * count
            )


def assert_frequent_lanes(
    actual: dict[tuple, tuple], exact_counts: dict[tuple, tuple]
) -> None:
    total = sum(count for (count,) in exact_counts.values())
    assert {
        lane for lane, (count,) in exact_counts.items() if count * 1000 >= total
    } <= actual.keys()
    for lane, (estimate, total_rows) in actual.items():
        (count,) = exact_counts[lane]
        assert (
            total_rows == total
            and count * 2000 >= total
            and abs(estimate - count) * 2000 <= total
        )


def test_approx_busy_lanes(spark, lake):
    exact_counts = exact(lake, "exact_lane_counts")
    assert_frequent_lanes(
        index_by_key(queries.approx_busy_lanes(spark, lake.root)), exact_counts
    )


def test_finds_lane_at_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    lanes = spark.range(300_000, numPartitions=6).selectExpr(
        "'000001' AS seller_pincode",
        "lpad(CASE WHEN id % 1000 = 0 THEN 0 WHEN id % 2500 = 1 THEN 1 ELSE id END, 6, '0') AS delivery_pincode",
    )
    assert_frequent_lanes(
        index_by_key(estimates.find_frequent_lanes(lanes)),
        index_by_key(lanes.groupBy(*lanes.columns).count()),
    )


def test_returns_no_rows_without_valid_lanes(spark):
    assert (
        estimates.find_frequent_lanes(
            make_stored_orders(spark, {"seller_pincode": "Undefined"})
        ).collect()
        == []
    )
