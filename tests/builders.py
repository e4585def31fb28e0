"""Builders for small test inputs. All markets, figures and files are synthetic."""

import io
import zipfile
from datetime import datetime, timedelta
from xml.sax.saxutils import escape

from tillscope import schemas

BASE_TIMESTAMP = datetime(2024, 6, 10, 12)

RULES = [
    (1, "445", "Food", None),
    (2, "452", "General", None),
    (3, "441", "Motor", None),
    (4, "448", "Clothing", None),
    (5, "443", "Electronics", None),
    (6, "447", None, "has no group"),
    (7, "", "General", "has no prefix"),
    (8, "44-45", "Other", None),
]

STATES = [
    ("CA", "California", "West", None, "06"),
    ("TX", "Texas", "South", None, "48"),
]

REPORT_SHEET = [
    ["Monthly sales estimates"],
    [None, None, "Jan. 2022", "Feb. 2022", "Mar. 2022(p)", "TOTAL"],
    ["445", "Line right under the header", 999, 999, 999, 999],
    [None, "All stores", 500, 510, 520, 1530],
    ["445", "Food", 100, 110, 120, 330],
    ["4451", "Grocery", 80, "(S)", 90, 170],
    ["448", None, 30, "(S)", 35, 65],
    ["722", "Dining", 70, 75, 80, 225],
    ["452", "Only a total", "(S)", "1,234", None, 5],
    ["(S) suppressed"],
]

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def table(spark, table_name, rows):
    return spark.createDataFrame(rows, schemas.TABLE_SCHEMAS[table_name])


def crosswalk(spark):
    return table(spark, "industry_crosswalk", RULES[::-1])


def states(spark, markets=(1,)):
    return table(
        spark,
        "state_region_map",
        [(market, *state) for market in markets for state in STATES],
    )


def make_file_rows(files, first_id=1):
    """Build landed-file rows from ``(market, name, content)`` tuples, where content is str or bytes."""
    return [
        (
            file_id,
            market,
            name,
            BASE_TIMESTAMP,
            content.encode() if isinstance(content, str) else content,
        )
        for file_id, (market, name, content) in enumerate(files, first_id)
    ]


def make_level_files_df(spark, *files):
    return table(spark, "level_files", make_file_rows(files))


def make_cell_rows(grid, market=1, file_name="report.xls", sheet="2022"):
    return [
        (market, file_name, sheet, row_no, col_no, str(value))
        for row_no, row in enumerate(grid)
        for col_no, value in enumerate(row)
        if value is not None
    ]


def make_sheet_xml(grid):
    def make_cell_xml(address, value):
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    return "".join(
        f'<row r="{row_no}">{"".join(make_cell_xml(f"{chr(65 + col_no)}{row_no}", value) for col_no, value in enumerate(row))}</row>'
        for row_no, row in enumerate(grid, 1)
    )


def make_workbook(sheets, shared_strings=""):
    """Build an XLSX workbook as bytes. ``sheets`` maps each sheet name to a grid of values or raw row XML."""
    sheet_elements = [
        f'<sheet name="{name}" r:id="s{index}"/>' for index, name in enumerate(sheets)
    ]
    relationships = [
        f'<Relationship Id="s{n}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="{n}.xml"/>'
        for n in range(len(sheets))
    ]
    relationships.append(
        f'<Relationship Id="t" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
    )
    parts = {
        "workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{"".join(sheet_elements)}</sheets></workbook>',
        "_rels/workbook.xml.rels": f"<Relationships>{''.join(relationships)}</Relationships>",
        "sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>',
    }
    for index, content in enumerate(sheets.values()):
        rows_xml = content if isinstance(content, str) else make_sheet_xml(content)
        parts[f"{index}.xml"] = (
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        workbook_rel = f'<Relationship Id="b" Type="{_RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/>'
        archive.writestr(
            "_rels/.rels", f"<Relationships>{workbook_rel}</Relationships>"
        )
        for name, xml in parts.items():
            archive.writestr(f"xl/{name}", xml)
    return buffer.getvalue()


def make_revision(revision_id, *fields, released=0, received=None, withdrawn=False):
    """Build a revision feed row. ``released`` and ``received`` are offsets in minutes from ``BASE_TIMESTAMP``."""
    timestamps = [
        BASE_TIMESTAMP + timedelta(minutes=minutes)
        for minutes in (released, received or released)
    ]
    return revision_id, *fields, withdrawn, *timestamps
