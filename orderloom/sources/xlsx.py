"""Read XLSX workbooks. A workbook is a zip archive of XML parts: Python only unzips it, and Spark parses the XML."""

import io
import zipfile
import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.sources.scratch import materialize

# Ids of the built-in date and time number formats.
_DATETIME_FORMAT_IDS = [*range(14, 23), 45, 46, 47]


def workbook_rows(files: DataFrame) -> DataFrame:
    """Parse `(file, content)` into `(file, tab_no, tab, row_no, cells)`. Invalid workbooks yield no rows.

    Text and numbers are returned as stored. Dates are formatted as `yyyy-MM-dd`, followed by the time unless it is
    midnight.
    """
    parts = materialize(
        files.select("file", F.explode(_unzip_content()).alias("part", "xml"))
    )
    cells = parts.select(
        "file", "part", F.explode(_extract_elements("xml", "c")).alias("element")
    ).select(
        "file",
        "part",
        F.regexp_extract(_extract_attribute("r"), "[0-9]+", 0)
        .try_cast("long")
        .alias("row_no"),
        _column_number(F.regexp_extract(_extract_attribute("r"), "[A-Z]+", 0)).alias(
            "column_no"
        ),
        _extract_attribute("t").alias("kind"),
        _extract_attribute("s").try_cast("int").alias("style"),
        _extract_text("/*/*[local-name() = 'v' or local-name() = 'is']").alias("value"),
    )
    indexed_cells = cells.withColumn(
        "text_no", F.expr("if(kind = 's', try_cast(value AS int), NULL)")
    )
    resolved_cells = indexed_cells.join(
        _parse_shared_strings(parts), ["file", "text_no"], "left"
    )
    resolved_cells = resolved_cells.join(
        _parse_datetime_styles(parts), ["file", "style"], "left"
    )
    seconds_sql = "try_cast(round(86400 * try_cast(if(kind IN ('', 'n'), value, NULL) AS double)) AS decimal(11))"
    datetime_text = F.regexp_replace(
        F.expr(f"string(timestampadd(SECOND, bigint({seconds_sql}), day_zero))"),
        " 00:00:00$",
        "",
    )
    cell_entries = F.collect_list(
        F.struct("column_no", F.coalesce("text", datetime_text, "value"))
    )
    rows = resolved_cells.groupBy("file", "part", "row_no").agg(
        F.map_from_entries(cell_entries), F.max("column_no")
    )
    ordered_cells = F.expr(
        "transform(sequence(1, width), column_no -> coalesce(try_element_at(held, column_no), ''))"
    )
    tab_rows = rows.toDF("file", "part", "row_no", "held", "width").join(
        _parse_tabs(parts), ["file", "part"]
    )
    return tab_rows.select(
        "file", "tab_no", "tab", "row_no", ordered_cells.alias("cells")
    )


def _unzip_content() -> Column:
    def unzip(content: bytes) -> dict[str, str]:
        try:
            with zipfile.ZipFile(io.BytesIO(content)) as workbook:
                names = (
                    name
                    for name in workbook.namelist()
                    if name.endswith((".xml", ".rels"))
                )
                return {name: workbook.read(name).decode("utf-8-sig") for name in names}
        except (zipfile.BadZipFile, zlib.error, UnicodeDecodeError):
            return {}

    return F.udf(unzip, "map<string, string>", useArrow=False)("content")


def _parse_tabs(parts: DataFrame) -> DataFrame:
    """Return the number, name and XML part path of each tab."""
    sheets = _explode_elements(parts, "xl/workbook.xml", "sheet")
    sheets = sheets.select(
        "file",
        "place",
        _extract_attribute("name").alias("tab"),
        _extract_attribute("id").alias("link"),
    )
    target = F.concat(
        F.lit("xl/"), F.regexp_replace(_extract_attribute("Target"), "^/xl/", "")
    ).alias("part")
    relationships = _explode_elements(
        parts, "xl/_rels/workbook.xml.rels", "Relationship"
    )
    sheet_parts = sheets.join(
        relationships.select("file", _extract_attribute("Id").alias("link"), target),
        ["file", "link"],
    )
    return sheet_parts.selectExpr("file", "place + 1 AS tab_no", "tab", "part")


def _parse_shared_strings(parts: DataFrame) -> DataFrame:
    shared_strings = _explode_elements(parts, "xl/sharedStrings.xml", "si")
    return shared_strings.select(
        "file", F.col("place").alias("text_no"), _extract_text("/*").alias("text")
    )


def _parse_datetime_styles(parts: DataFrame) -> DataFrame:
    """Return the cell styles that format a number as a date or time, along with the workbook's epoch."""
    format_id = _extract_attribute("numFmtId").try_cast("int").alias("format_id")
    cell_formats = parts.withColumn(
        "xml", F.get(_extract_elements("xml", "cellXfs"), 0)
    )
    styles = _explode_elements(cell_formats, "xl/styles.xml", "xf").select(
        "file", F.col("place").alias("style"), format_id
    )
    stripped_code = F.regexp_replace(
        _extract_attribute("formatCode"), r'"[^"]*"|\[[^\]]*\]|\\.', ""
    )
    custom_formats = _explode_elements(parts, "xl/styles.xml", "numFmt").select(
        "file", format_id, stripped_code.alias("code")
    )
    is_datetime = F.col("format_id").isin(_DATETIME_FORMAT_IDS) | F.col("code").rlike(
        "(?i)[dhy]"
    )
    epoch = F.when(F.col("xml").rlike('date1904="(1|true)"'), "1904-01-01").otherwise(
        "1899-12-30"
    )
    epochs = parts.filter("part = 'xl/workbook.xml'").select(
        "file", epoch.cast("timestamp_ntz").alias("day_zero")
    )
    datetime_styles = styles.join(custom_formats, ["file", "format_id"], "left").filter(
        is_datetime
    )
    return datetime_styles.join(epochs, "file").select("file", "style", "day_zero")


def _explode_elements(parts: DataFrame, part: str, tag: str) -> DataFrame:
    """Return one row per `tag` element in the given part of each file, with its zero-based index in `place`."""
    elements = F.posexplode(_extract_elements("xml", tag)).alias("place", "element")
    return parts.filter(F.col("part") == part).select("file", elements)


def _extract_elements(xml_column: str, tag: str) -> Column:
    return F.regexp_extract_all(
        xml_column, F.lit(rf"(?s)<((?:\w+:)?{tag})\b[^>]*?(?:/>|>.*?</\1>)"), 0
    )


def _extract_attribute(name: str) -> Column:
    return _extract_text(f"/*/@*[local-name() = '{name}']")


def _extract_text(xpath: str) -> Column:
    return F.xpath_string("element", F.lit(xpath))


def _column_number(letters: Column) -> Column:
    """Convert column letters to a one-based index, e.g. 'A' to 1 and 'AB' to 28."""
    return F.aggregate(
        F.split(letters, ""),
        F.lit(0),
        lambda acc, letter: 26 * acc + F.ascii(letter) - 64,
    )
