"""Convert ragged spreadsheet rows into lookup tables with fixed schemas.

The sheets are maintained manually, so columns may be reordered or renamed between fetches. A single aggregation
summarises each fetch. Its header then determines a simple filter and projection, whose size Spark can estimate from
the files when deciding whether to broadcast.
"""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.schemas import string_schema
from orderloom.sources.table import TableSpec

HEADER_ROW = 1

LOADED = "loaded"
EMPTY = "empty"
MALFORMED = "malformed"


def normalise_heading(heading: str) -> str:
    """Lower-case, remove spaces and replace special characters with underscores: ' SPOC E-mail' -> 'spoce_mail'."""
    return re.sub(r"[^a-z0-9_]", "_", heading.strip().lower().replace(" ", ""))


@dataclass(frozen=True)
class SheetFetch:
    """Metadata for a single download of a sheet."""

    sheet: str
    fetched_on: date
    header: list[str] | None
    data_rows: int
    widest_row: int

    @property
    def outcome(self) -> str:
        if self.header is None or not self.data_rows:
            return EMPTY
        return MALFORMED if self.widest_row > len(self.header) else LOADED


@dataclass(frozen=True)
class SheetLayout:
    """Mapping from a sheet to its table. Columns are matched by name or by their entry in `aliases`.

    If `id_comes_first` is set, the sheet's first column maps to the table's first column regardless of its heading.
    """

    sheet: str
    table_name: str
    columns: tuple[str, ...]
    aliases: Mapping[str, str] = field(default_factory=dict)
    id_comes_first: bool = False

    @property
    def table(self) -> TableSpec:
        return TableSpec(self.table_name, string_schema(*self.columns))

    def positions(self, header: list[str]) -> dict[str, int]:
        """Map each column found in `header` to its index, using the first occurrence of duplicates."""
        column_by_heading = {name: name for name in self.columns} | {
            alias: name for name, alias in self.aliases.items()
        }
        column_positions = {}
        for position, heading in enumerate(header):
            is_id = self.id_comes_first and position == 0
            if column := (
                self.columns[0]
                if is_id
                else column_by_heading.get(normalise_heading(heading or ""))
            ):
                column_positions.setdefault(column, position)
        return column_positions


# Layouts of the six sheets: sheet name, table name, table columns and heading aliases.
PINCODES = SheetLayout(
    "pincode", "pincode_data", ("pincode", "districtname", "statename", "tier", "zones")
)
BUYER_ACCESS = SheetLayout(
    "buyer_access",
    "rls_buyer_np",
    ("bapid", "email_address", "tsp", "update_date"),
    {"email_address": "emailaddress", "update_date": "updatedate"},
)
SELLER_ACCESS = SheetLayout(
    "seller_access",
    "rls_seller_np",
    ("bppid", "email_address", "tsp", "update_date", "tsp_secondary"),
    {"email_address": "emailaddress", "update_date": "updatedate"},
)
CANCELLATION_CODES = SheetLayout(
    "cancellation_codes",
    "cancellation_code",
    (
        "code",
        "reason_for_cancellation",
        "is_triggers_rto",
        "by",
        "attributed_to",
        "whether_applicable_for_part_cancel",
        "sorting",
    ),
    {
        "reason_for_cancellation": "reasonforcancellation",
        "is_triggers_rto": "triggersrto",
        "attributed_to": "attributedto",
        "whether_applicable_for_part_cancel": "whetherapplicableforpartcancel",
    },
)
SELLERS = SheetLayout(
    "seller_np",
    "seller_np",
    (
        "seller_np_name",
        "seller_np",
        "updated_date",
        "snp_mask",
        "tsp_powered",
        "spoc_email",
    ),
    {
        "seller_np": "sellernp",
        "updated_date": "updateddate",
        "snp_mask": "snpmask",
        "tsp_powered": "tsppowered",
        "spoc_email": "spocemail",
    },
    id_comes_first=True,
)
BUYERS = SheetLayout(
    "buyer_np",
    "buyer_np",
    (
        "buyer_np_name",
        "buyer_np",
        "updated_date",
        "bnp_mask",
        "domain",
        "tsp_powered",
        "spoc_email",
    ),
    {
        "buyer_np": "buyernp",
        "updated_date": "updateddate",
        "bnp_mask": "bnpmask",
        "tsp_powered": "tsppowered",
        "spoc_email": "spocemail",
    },
    id_comes_first=True,
)

LAYOUTS = {
    layout.sheet: layout
    for layout in (
        PINCODES,
        BUYER_ACCESS,
        SELLER_ACCESS,
        CANCELLATION_CODES,
        SELLERS,
        BUYERS,
    )
}


def list_fetches(sheet_rows: DataFrame, sheets: Iterable[str]) -> list[SheetFetch]:
    """Return fetch metadata for `sheets`, oldest first. Collects at most one small record per sheet and day."""
    is_header = F.col("row_no") == HEADER_ROW
    fetches = (
        sheet_rows.filter(F.col("sheet").isin(*sheets))
        .groupBy("sheet", "fetched_on")
        .agg(
            F.get(F.collect_list(F.when(is_header, F.col("cells"))), 0).alias("header"),
            F.count_if(~is_header).alias("data_rows"),
            F.max(F.size("cells")).alias("widest_row"),
        )
    )
    return sorted(
        (SheetFetch(**fetch.asDict()) for fetch in fetches.collect()),
        key=lambda fetch: fetch.fetched_on,
    )


def conform_to_layout(
    sheet_rows: DataFrame, layout: SheetLayout, fetch: SheetFetch | None
) -> DataFrame:
    """Project a fetch's data rows onto the layout's columns. Cell values are unchanged, and missing values are null."""
    positions = layout.positions(fetch.header) if fetch else {}
    in_fetch = (
        (F.col("sheet") == fetch.sheet) & (F.col("fetched_on") == fetch.fetched_on)
        if fetch
        else F.lit(False)
    )
    select_exprs = (
        f"get(cells, {positions.get(name, 'NULL')}) AS `{name}`"
        for name in layout.columns
    )
    return sheet_rows.filter(in_fetch & (F.col("row_no") != HEADER_ROW)).selectExpr(
        *select_exprs
    )


def get_latest_valid_tables(
    sheet_rows: DataFrame, *layouts: SheetLayout
) -> list[DataFrame]:
    """Return the rows of each layout's latest valid fetch, as a refresh of an empty table would store them."""
    fetches = list_fetches(sheet_rows, [layout.sheet for layout in layouts])
    latest = {fetch.sheet: fetch for fetch in fetches if fetch.outcome == LOADED}
    return [
        conform_to_layout(sheet_rows, layout, latest.get(layout.sheet))
        for layout in layouts
    ]
