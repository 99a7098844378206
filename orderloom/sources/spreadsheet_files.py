"""Read downloaded spreadsheets and workbooks as numbered rows for the lookup and catalogue jobs.

A download is a CSV, JSON or XLSX file. The JSON format is what spreadsheet services return: an object with the `values`
of one tab, or with `valueRanges`, a list of such objects that each name their tab in `range`. None of these formats
is splittable, so each file is read by a single task; the spreadsheet's own size limit bounds that work.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom import schemas
from orderloom.schemas import INT, LONG, STRING, schema
from orderloom.sources import xlsx
from orderloom.sources.filesystem import FileSystem
from orderloom.sources.records import from_records
from orderloom.sources.scratch import materialize

_FORMATS = (".csv", ".json", ".xlsx")
_DATED_FILENAME_PATTERN = re.compile(r"([0-9]{4}-[0-9]{2}-[0-9]{2})\.[a-z]+")
_A1_RANGE_PATTERN = re.compile(
    r"(?:(.*)!)?([A-Z]{1,3})([1-9][0-9]*)?:([A-Z]{1,3})([1-9][0-9]*)?"
)
_CSV_FIELD_PATTERN = r'(?:"[^"]*+")*+[^,\r\n]*+'
_CSV_RECORD_PATTERN = (
    rf"(?!\z)({_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+)(?:\r\n?|\n|\z)"
)
_JSON_TAB_SCHEMA = "range string, values array<array<string>>"
_REQUEST_SCHEMA = schema(
    file=STRING,
    request=STRING,
    tab=STRING,
    first_column=INT,
    last_column=INT,
    first_row=LONG,
    last_row=LONG,
)


@dataclass(frozen=True)
class CellRange:
    """A rectangular cell range on `tab` (the first tab by default). It is open-ended if `last_row` is None."""

    tab: str | None = None
    first_column: int = 1
    last_column: int = 26
    first_row: int = 1
    last_row: int | None = None

    @classmethod
    def parse(cls, text: str) -> "CellRange":
        """Parse A1 notation ('B:D', 'B2:D9' or 'name!B:D') or a bare tab name, which selects columns A to Z."""
        if not (range_match := _A1_RANGE_PATTERN.fullmatch(text)):
            return cls(text)
        tab, left, top, right, bottom = range_match.groups()
        columns = (
            reduce(lambda acc, letter: 26 * acc + ord(letter) - 64, letters, 0)
            for letters in (left, right)
        )
        if tab and (quoted_match := re.fullmatch("'(.*)'", tab)):
            tab = quoted_match[1].replace("''", "'")
        return cls(
            tab, *sorted(columns), int(top or 1), int(bottom) if bottom else None
        )


def read_cells(spark: SparkSession, folder: str, requests: Sequence[str]) -> DataFrame:
    """Read the non-empty cells of each requested range from every download, numbered relative to the range.

    If the tab is missing or the range has no data below its first row, the request yields one row with `outcome`
    set to 'failed'.
    """
    ranges = {request: CellRange.parse(request) for request in requests}
    range_requests = [
        (file, *request)
        for file in _list_downloads(spark, folder)
        for request in ranges.items()
    ]
    cells = (
        _read(spark, folder, range_requests)
        .select("*", F.posexplode("cells").alias("place", "cell"))
        .filter("cell != ''")
    )
    keys_with_data = cells.filter("row_no > 1").select("file", "request").distinct()
    succeeded_df = cells.join(keys_with_data, ["file", "request"], "semi").withColumn(
        "outcome", F.lit("read")
    )
    failed_df = _build_range_requests(spark, range_requests).join(
        keys_with_data, ["file", "request"], "anti"
    )
    return succeeded_df.unionByName(
        failed_df.withColumn("outcome", F.lit("failed")), allowMissingColumns=True
    ).select(
        F.regexp_replace("file", r"\.[a-z]+$", "").alias("download"),
        "request",
        "outcome",
        "row_no",
        (F.col("place") + 1).alias("column_no"),
        "cell",
    )


def read_sheet_rows(
    spark: SparkSession, folder: str, sheet_ranges: Mapping[str, str | None]
) -> DataFrame:
    """Read sheet downloads into the `sheet_rows` schema. `sheet_ranges` maps each sheet to its range or None.

    A file `<sheet>/<yyyy-mm-dd>.<format>` is a fetch of that sheet, read from the first tab by default. A top-level
    file named only by its date is a fetch of all sheets, each read from the tab of the same name by default. Every file
    counts as a fetch: one that is empty, unreadable or missing the tab yields no data rows, so its load is rejected.
    """
    range_requests = []
    for file in _list_downloads(spark, folder):
        subfolder, _, filename = file.rpartition("/")
        for sheet, request in sheet_ranges.items():
            if _DATED_FILENAME_PATTERN.fullmatch(filename) and subfolder in ("", sheet):
                default_range = CellRange(tab=None if subfolder else sheet)
                range_requests.append(
                    (
                        file,
                        sheet,
                        CellRange.parse(request) if request else default_range,
                    )
                )
    join_keys = ["file", "request"]
    rows = _read(spark, folder, range_requests)
    last_rows = (
        rows.filter("size(cells) > 0")
        .groupBy(*join_keys)
        .agg(F.max("row_no").alias("last_row"))
    )
    trimmed_df = rows.join(last_rows, join_keys).filter("row_no <= last_row")
    placeholders = (
        _build_range_requests(spark, range_requests)
        .join(last_rows, join_keys, "anti")
        .withColumns({"row_no": F.lit(1), "cells": F.array()})
    )
    fetches = trimmed_df.unionByName(placeholders.select(*trimmed_df.columns))
    fetched_on = F.regexp_extract("file", _DATED_FILENAME_PATTERN.pattern, 1).cast(
        "date"
    )
    return fetches.withColumns(
        {"sheet": F.col("request"), "fetched_on": fetched_on}
    ).to(schemas.SHEET_ROWS)


def read_measure_lines(
    spark: SparkSession, folder: str, worksheet: str | None = None
) -> DataFrame:
    """Read workbooks whose first three columns are table, measure and formula into the `measure_lines` schema.

    Rows come from `worksheet`, or the first worksheet by default. The workbook id is a hash of its relative path.
    A workbook that yields no rows raises an error, since its measures would be silently dropped from the catalogue.
    """
    files = _list_downloads(spark, folder)
    tabs = (None if file.endswith(".csv") else worksheet for file in files)
    rows = _read(
        spark,
        folder,
        [(file, "", CellRange(tab, last_column=3)) for file, tab in zip(files, tabs)],
    )
    if failed_files := set(files) - {
        file for (file,) in rows.select("file").distinct().collect()
    }:
        raise ValueError(
            f"these workbooks are empty, unreadable or lack the worksheet: {sorted(failed_files)}"
        )
    cells = (
        F.get("cells", index).alias(name)
        for index, name in enumerate(("table_name", "measure_name", "formula"))
    )
    return rows.select(F.xxhash64("file").alias("workbook_id"), "row_no", *cells)


def _list_downloads(spark: SparkSession, folder: str) -> list[str]:
    """List supported files directly from the file system, because Spark's readers skip empty files."""
    return [
        file
        for file in FileSystem(spark, folder).files_below(folder)
        if file.endswith(_FORMATS)
    ]


def _build_range_requests(
    spark: SparkSession, range_requests: Sequence[tuple[str, str, CellRange]]
) -> DataFrame:
    records = (
        {"file": file, "request": request, **asdict(cell_range)}
        for file, request, cell_range in range_requests
    )
    return from_records(spark, records, _REQUEST_SCHEMA)


def _read(
    spark: SparkSession,
    folder: str,
    range_requests: Sequence[tuple[str, str, CellRange]],
) -> DataFrame:
    """Return `(file, request, row_no, cells)` for each requested range, trimming trailing empty cells from each row."""
    max_columns = max(
        (cell_range.last_column for *_, cell_range in range_requests), default=1
    )
    parsers = {
        ".csv": partial(_parse_csv_rows, columns=max_columns),
        ".json": _parse_json_rows,
        ".xlsx": xlsx.workbook_rows,
    }
    relative_path = F.substring(
        "path", len(FileSystem(spark, folder).qualified(folder)) + 2, 1 << 16
    ).alias("file")

    def read_format(suffix: str) -> DataFrame:
        files = spark.read.format("binaryFile").load(
            folder, recursiveFileLookup=True, pathGlobFilter=f"*{suffix}"
        )
        return parsers[suffix](files.select(relative_path, "content"))

    suffixes = [
        suffix
        for suffix in _FORMATS
        if any(file.endswith(suffix) for file, *_ in range_requests)
    ] or [".json"]
    parsed_df = reduce(DataFrame.union, map(read_format, suffixes))
    rows = parsed_df.withColumnRenamed("tab", "own_tab").join(
        _build_range_requests(spark, range_requests), "file"
    )
    tab_rows = rows.filter("if(tab IS NULL, tab_no = 1, tab = own_tab)")
    range_rows = tab_rows.filter("row_no BETWEEN first_row AND nvl(last_row, row_no)")
    sliced_df = range_rows.withColumn(
        "cells", F.expr("slice(cells, first_column, last_column - first_column + 1)")
    )
    trimmed_length = "nvl(array_max(transform(cells, (cell, place) -> if(cell != '', place + 1, 0))), 0)"
    columns = (
        "file",
        "request",
        "row_no - first_row + 1 AS row_no",
        f"slice(cells, 1, {trimmed_length}) AS cells",
    )
    return materialize(sliced_df.selectExpr(*columns))


def _decode_content() -> Column:
    """Decode `content` as UTF-8 and strip any byte order mark. Invalid UTF-8 yields null."""
    return F.regexp_replace(
        F.try_validate_utf8(F.col("content").cast("string")), "^\ufeff", ""
    )


def _parse_csv_rows(files: DataFrame, columns: int) -> DataFrame:
    """Split CSV files into records before parsing, to preserve the blank lines that Spark's CSV source would skip."""
    records = F.regexp_extract_all(_decode_content(), F.lit(_CSV_RECORD_PATTERN))
    field_names = [f"cell_{index}" for index in range(columns)]
    fields = F.from_csv(
        "record",
        ", ".join(f"{name} string" for name in field_names),
        {"escape": '"', "lineSep": "\n"},
    )
    parsed_df = files.select(
        "file", F.posexplode(records).alias("place", "record")
    ).withColumn("fields", fields)
    cells_sql = ", ".join(f"nvl(fields.{name}, '')" for name in field_names)
    return parsed_df.selectExpr(
        "file",
        "1 AS tab_no",
        "'' AS tab",
        "place + 1L AS row_no",
        f"array({cells_sql}) AS cells",
    )


def _parse_json_rows(files: DataFrame) -> DataFrame:
    json_schema = f"{_JSON_TAB_SCHEMA}, valueRanges array<struct<{_JSON_TAB_SCHEMA}>>, _corrupt_record string"
    parsed_df = files.select(
        "file", F.inline(F.array(F.from_json(_decode_content(), json_schema)))
    )
    tabs = parsed_df.filter("_corrupt_record IS NULL").selectExpr(
        "file",
        "posexplode(nvl(valueRanges, array(struct(range, values)))) AS (tab_place, held)",
    )
    raw_tab = F.regexp_replace("held.range", "![A-Z0-9:]+$", "")
    tab = F.when(
        raw_tab.rlike("^'.*'$"), F.regexp_replace(raw_tab, "^'|'$|'(')", "$1")
    ).otherwise(raw_tab)
    return tabs.select(
        "file", "tab_place", tab.alias("tab"), F.posexplode("held.values")
    ).selectExpr(
        "file",
        "tab_place + 1 AS tab_no",
        "tab",
        "pos + 1L AS row_no",
        "nvl(col, array()) AS cells",
    )
