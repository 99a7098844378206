"""Tests for lookup table refreshes and their downstream jobs. All email addresses are synthetic."""

from datetime import date

import pytest

from orderloom.jobs import seller_extracts, sheet_refresh, upkeep
from orderloom.operators import sheets
from orderloom.sources.table import Table
from tests.building import sheet, make_stored_orders
from tests.comparison import assert_same_rows


@pytest.mark.parametrize(
    ("heading", "normalised"),
    [
        (" State Name\n", "statename"),
        ("TSP / Secondary", "tsp_secondary"),
        ("Triggers RTO?", "triggersrto_"),
    ],
)
def test_headings_are_normalised(heading, normalised):
    assert sheets.normalise_heading(heading) == normalised


def test_first_column_is_id_and_duplicate_headings_resolve_to_leftmost():
    positions = sheets.BUYERS.positions(
        ["Buyer NP", "Remarks", "Buyer NP", "buyer_np", "buyer_np_name"]
    )
    assert positions == {"buyer_np_name": 0, "buyer_np": 2}


def test_rejected_fetch_preserves_table_and_marks_sheet_stale(spark, warehouse, caplog):
    valid_df = sheet(
        spark, "pincode", "2025-09-01", ["Tier", "Pincode"], ["", "007"], []
    )
    sheet_refresh.refresh_sheets(warehouse, valid_df, ["pincode"])
    assert "lacks the columns districtname, statename, zones" in caplog.text

    malformed_df = sheet(spark, "pincode", "2025-09-02", ["Pincode"], ["1", "2"])
    results = sheet_refresh.refresh_sheets(
        warehouse, malformed_df, ["pincode", "buyer_np"]
    )
    assert results == [
        sheet_refresh.RefreshResult(
            "pincode", date(2025, 9, 2), 1, "malformed", 2, date(2025, 9, 1)
        )
    ]
    assert sheet_refresh.find_stale_sheets(results, ["pincode", "buyer_np"]) == [
        "pincode",
        "buyer_np",
    ]
    assert_same_rows(
        warehouse.read(sheets.PINCODES.table).select("pincode", "tier"),
        [("007", ""), (None, None)],
    )


def test_older_fetch_does_not_overwrite_newer_data(spark, warehouse):
    for day in ("2025-09-02", "2025-09-01"):
        sheet_refresh.refresh_sheets(
            warehouse, sheet(spark, "pincode", day, ["Pincode"], [day]), replay=True
        )
    assert warehouse.read(sheets.PINCODES.table).first().pincode == "2025-09-02"


def test_sheet_without_valid_fetch_returns_empty_table(spark):
    (pincodes,) = sheets.get_latest_valid_tables(
        sheet(spark, "pincode", "2025-09-01", ["Pincode"]), sheets.PINCODES
    )
    assert (pincodes.schema, pincodes.count()) == (sheets.PINCODES.table.schema, 0)


def test_unknown_sheet_is_rejected_before_any_write(spark, warehouse):
    with pytest.raises(ValueError, match="postcodes"):
        sheet_refresh.refresh_sheets(
            warehouse, sheet(spark, "pincode", "2025-09-01"), ["pincode", "postcodes"]
        )
    assert not warehouse.table(sheets.PINCODES.table).exists()


def test_error_in_one_sheet_does_not_stop_another(spark, warehouse, monkeypatch):
    original_overwrite = Table.overwrite

    def fail_for_pincodes(table, *args):
        if table.spec == sheets.PINCODES.table:
            raise OSError
        return original_overwrite(table, *args)

    monkeypatch.setattr(Table, "overwrite", fail_for_pincodes)
    pincodes, buyers = (
        sheet(spark, name, "2025-09-01", ["Pincode"], ["1"])
        for name in ("pincode", "buyer_np")
    )
    with pytest.raises(OSError):
        sheet_refresh.refresh_sheets(warehouse, pincodes.union(buyers))
    assert warehouse.read(sheets.BUYERS.table).count() == 1


def test_revoking_access_invalidates_extract(spark, warehouse):
    orders = make_stored_orders(spark, {}, {"seller_np": "other.example"})

    def write_extracts_for(*emails: str) -> None:
        grants = (["shop.example", email] for email in emails)
        access_df = sheet(
            spark, "seller_access", "2025-09-01", ["BPP ID", "Email Address"], *grants
        )
        lookups = sheets.get_latest_valid_tables(
            access_df, sheets.SELLER_ACCESS, sheets.BUYERS
        )
        seller_extracts.write_extracts(
            warehouse, orders, *lookups, since=date(2025, 9, 1)
        )

    write_extracts_for(" Zoë/x@one.example", "bo@two.example")
    extract = seller_extracts.read_extract(warehouse, "ZOË/x@one.example")
    assert_same_rows(
        extract.select("seller_np", "buyer_mask"), [("shop.example", "Unlisted")]
    )
    write_extracts_for("bo@two.example")
    assert seller_extracts.read_extract(warehouse, "zoë/x@one.example").isEmpty()
    assert seller_extracts.read_extract(warehouse, "bo@two.example").count() == 1
    (stale_folder,) = seller_extracts.find_stale_folders(warehouse)
    assert spark.read.parquet(stale_folder).first().email == "zoë/x@one.example"
    assert upkeep.superseded_folders(warehouse) == [stale_folder]
