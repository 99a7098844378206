import pytest

from orderloom import tables
from orderloom.functions.keys import SHIPMENT_KEY
from orderloom.jobs import logistics_load, upkeep
from tests.building import fail_on_read
from tests.comparison import assert_meets_specification, assert_same_rows


@pytest.fixture
def feed(awkward_lake, warehouse):
    upkeep.import_tables(awkward_lake, warehouse, [tables.LOGISTICS_MASTER])
    return awkward_lake.read(tables.LOGISTICS_ITEMS)


def test_incremental_loads_match_single_backfill(awkward_lake, warehouse, feed):
    logistics_load.load_day(warehouse, feed, "2025-10-01")
    logistics_load.load_days(warehouse, feed, "2025-10-02", "2025-10-07")
    master = logistics_load.load_days(warehouse, feed, "2025-10-08", "2025-10-15")
    assert_meets_specification(master, "logistics_backfill", awkward_lake.root)


def test_daily_load_is_idempotent_for_complete_keys(warehouse, feed):
    first_load, second_load = (
        logistics_load.load_day(warehouse, feed, "2025-10-01") for _ in range(2)
    )
    assert_same_rows(
        second_load.filter(SHIPMENT_KEY.is_complete()),
        first_load.filter(SHIPMENT_KEY.is_complete()),
    )


def test_failed_load_leaves_no_staging_table_and_preserves_master(
    awkward_lake, warehouse, feed
):
    with pytest.raises(Exception, match="staged by the test"):
        logistics_load.load_day(warehouse, fail_on_read(feed), "2025-10-01")
    assert not warehouse.table(tables.LOGISTICS_STAGE).exists()
    assert_same_rows(
        warehouse.read(tables.LOGISTICS_MASTER),
        awkward_lake.read(tables.LOGISTICS_MASTER),
    )
