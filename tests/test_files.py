"""Tests for CSV import/export and spreadsheet readers. The malformed records are synthetic test data."""

import csv
import json
import zipfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from orderloom import schemas
from orderloom.jobs import catalogue_build
from orderloom.operators import catalogue
from orderloom.sources import bulk_csv, spreadsheet_files
from tests.building import make_stored_orders
from tests.comparison import assert_same_rows

EDGE_CASE_STRINGS = [
    *[
        "\ufeffmarked",
        "#first",
        "\x00",
        "a,b",
        '"',
        '""',
        "\\",
        '\\"',
        "\n",
        "\r",
        "a\r\nb\r",
        " a ",
        "\t",
    ],
    *["NULL", "\\N", "भंडार 🍲", "long " * 20_000],
]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    boundary_values = {
        "created_at": "2025-10-05T02:30:00.000001",
        "order_date": "0001-01-01",
        "tat_dif": -123456789012.0,
    }
    rows = [
        {"buyer_np": text, "seller_name": text} | boundary_values
        for text in EDGE_CASE_STRINGS
    ]
    orders = make_stored_orders(spark, *rows, dict.fromkeys(schemas.ORDERS.names))
    bulk_csv.write_csv(orders, str(tmp_path / "export"))
    assert_same_rows(
        bulk_csv.read_csv(spark, str(tmp_path / "export"), schemas.ORDERS), orders
    )

    (csv_path,) = tmp_path.glob("export/*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        assert [record[0] for record in csv.reader(csv_file)] == [
            *EDGE_CASE_STRINGS,
            "",
        ]


@pytest.mark.parametrize("record", ["a", "a,1,extra", "a,one"])
def test_read_csv_raises_on_malformed_record(spark, tmp_path, record):
    (tmp_path / "part.csv").write_text(f"b,2\n{record}\n")
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        bulk_csv.read_csv(
            spark, str(tmp_path), schemas.schema(name=schemas.STRING, size=schemas.INT)
        ).collect()


def write_workbook(path) -> None:
    """Write a two-sheet XLSX file: one with numbers and dates, one with shared, inline and rich text and empty cells."""
    main_ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = (
        'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    )
    parts = {
        "workbook.xml": f'<workbook {main_ns} {rels_ns}><sheet name="Notes" r:id="a"/><sheet name="M" r:id="b"/></workbook>',
        "_rels/workbook.xml.rels": '<Relationships><Relationship Id="a" Target="worksheets/1.xml"/>'
        '<Relationship Id="b" Target="/xl/worksheets/2.xml"/></Relationships>',
        "sharedStrings.xml": f"<sst {main_ns}><si><t>Sales</t></si><si><r><t>To</t></r><r><t>tal</t></r></si></sst>",
        "worksheets/1.xml": f'<worksheet {main_ns}><row r="1"><c r="B1"><v>7</v></c><c r="C1" s="1"/></row>'
        '<row r="2"><c r="A2" s="1"><v>45931</v></c><c r="B2" s="2"><v>45931.75</v></c><c r="C2" s="3"><v>1.5</v></c>'
        '<c r="D2" s="1" t="inlineStr"><is><t> R&amp;D </t></is></c></row></worksheet>',
        "styles.xml": f'<styleSheet {main_ns}><numFmts><numFmt numFmtId="164" formatCode="d/m/yy h:mm"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0.0 &quot;days&quot;"/></numFmts><cellStyleXfs><xf numFmtId="14"/>'
        '</cellStyleXfs><cellXfs><xf numFmtId="0"/><xf numFmtId="14"><alignment/></xf><xf numFmtId="164"/>'
        '<xf numFmtId="165"/></cellXfs></styleSheet>',
        "worksheets/2.xml": f'<worksheet {main_ns}><row r="2"><c r="A2" t="s"><v>0</v></c><c r="B2" t="s"><v>1</v></c>'
        '<c r="C2" t="inlineStr"><is><t>SUM(</t></is></c></row>'
        '<row r="4"><c r="C4" t="str"><v> cred[x])</v></c></row></worksheet>',
    }
    with zipfile.ZipFile(path, "w") as workbook:
        for name, content in parts.items():
            workbook.writestr(f"xl/{name}", content)


def test_reads_sheet_rows_from_csv_json_and_xlsx(spark, tmp_path):
    sheet_dir = tmp_path / "pincode"
    sheet_dir.mkdir()
    (sheet_dir / "2025-09-01.csv").write_text(
        'Pincode,"State\nName",\n,,\n,007,\n', encoding="utf-8-sig"
    )
    (sheet_dir / "2025-09-02.json").write_text(
        json.dumps({"values": [["Pincode"], [110001, ""]]})
    )
    write_workbook(sheet_dir / "2025-09-03.xlsx")
    sheet_rows = spreadsheet_files.read_sheet_rows(
        spark, str(tmp_path), {"pincode": None}
    )
    expected = {
        1: [["Pincode", "State\nName"], [], ["", "007"]],
        2: [["Pincode"], ["110001"]],
    }
    expected[3] = [["", "7"], ["2025-10-01", "2025-10-01 18:00:00", "1.5", " R&D "]]
    assert sheet_rows.schema.toNullable() == schemas.SHEET_ROWS
    assert_same_rows(
        sheet_rows,
        [
            ("pincode", date(2025, 9, day), *row)
            for day in expected
            for row in enumerate(expected[day], start=1)
        ],
    )


def test_reads_csv_and_json_cells_verbatim_without_python_udfs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(F, "udf")
    cells = [*EDGE_CASE_STRINGS, "x" * 200_000]
    with (tmp_path / "a b.csv").open("w", newline="", encoding="utf-8") as csv_file:
        csv.writer(csv_file).writerows([["heading"], [], ["#", *cells]])
    (tmp_path / "c.json").write_text(
        json.dumps({"values": [["heading"], [None], ["#", *cells]]})
    )
    actual = spreadsheet_files.read_cells(spark, str(tmp_path), ["A:Z"]).drop(
        "request", "outcome"
    )
    expected = [
        (1, 1, "heading"),
        *((3, *cell) for cell in enumerate(["#", *cells], start=1)),
    ]
    assert_same_rows(
        actual, [(download, *cell) for download in ("a b", "c") for cell in expected]
    )


def test_reads_requested_tabs_and_ranges(spark, tmp_path):
    tabs = {
        "'Bo''s notes'!A1:B2": [["a", "b"], ["c", "d"]],
        "pincode": [["x", "Pincode", "Tier"], ["y", None, "1"]],
    }
    payload = {
        "valueRanges": [{"range": name, "values": rows} for name, rows in tabs.items()]
    }
    (tmp_path / "2025-09-01.json").write_text(json.dumps(payload))
    requested_ranges = ["'Bo''s notes'!B:B", "pincode!C1:Z2", "A2:B9", "absent"]
    actual = spreadsheet_files.read_cells(spark, str(tmp_path), requested_ranges)
    expected_cells = [
        ("read", 1, 1, "b"),
        ("read", 2, 1, "d"),
        ("read", 1, 1, "Tier"),
        ("read", 2, 1, "1"),
    ]
    assert_same_rows(
        actual.drop("download", "request"),
        [*expected_cells, *[("failed", None, None, None)] * 2],
    )

    sheet_rows = spreadsheet_files.read_sheet_rows(
        spark, str(tmp_path), {"pincode": "pincode!B:D", "buyer_np": None}
    )
    expected = [
        ("pincode", 1, ["Pincode", "Tier"]),
        ("pincode", 2, [None, "1"]),
        ("buyer_np", 1, []),
    ]
    assert_same_rows(sheet_rows.drop("fetched_on"), expected)


def test_rejects_workbook_with_missing_worksheet(spark, tmp_path):
    write_workbook(tmp_path / "measures.xlsx")
    with pytest.raises(ValueError, match="measures.xlsx"):
        spreadsheet_files.read_measure_lines(spark, str(tmp_path), worksheet="absent")


def test_exports_catalogue_from_workbook(spark, tmp_path):
    write_workbook(tmp_path / "measures.xlsx")
    measures = catalogue.consolidate(
        spreadsheet_files.read_measure_lines(spark, str(tmp_path), worksheet="M")
    )
    catalogue_build.export_csv(
        catalogue.tag_sources(measures), str(tmp_path / "export")
    )
    (csv_path,) = tmp_path.glob("export/*.csv")
    with csv_path.open(newline="") as csv_file:
        assert list(csv.reader(csv_file)) == [
            ["Table_name", "Measures Name", "Sources", "Measures"],
            ["Sales", "Total", "cred", "SUM(\n cred[x])"],
        ]
