"""Parse an Office Open XML (XLSX) workbook into cells.

This module is pickled by value and runs in Python workers, so it must not import from the package.
"""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Collection, Iterator
from xml.etree import ElementTree

import pyarrow as pa

CELL_SCHEMA = pa.schema(
    [
        ("sheet", pa.string()),
        ("row_no", pa.int32()),
        ("col_no", pa.int32()),
        ("cell_text", pa.string()),
        ("error", pa.string()),
    ]
)

# Exceptions raised for a corrupt archive, a missing part or malformed XML.
_WORKBOOK_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# XLSX escapes characters that XML cannot represent as UTF-16 code units, such as _x000D_.
_ESCAPE_PATTERN = re.compile(r"(?:_x[0-9A-Fa-f]{4}_)+")

# Maximum dimensions of an XLSX worksheet.
_MAX_ROWS, _MAX_COLUMNS = 1_048_576, 16_384

_CELLS_PER_BATCH = 50_000

Cell = tuple[str, int | None, int | None, str | None]


def decode_batches(
    files: Iterator[pa.RecordBatch], sheets: Collection[str]
) -> Iterator[pa.RecordBatch]:
    """Decode each file's ``content`` into ``CELL_SCHEMA`` rows, passing the other columns through."""
    for batch in files:
        file_metadata = batch.drop_columns(["content"])
        for file_index, content in enumerate(batch.column("content")):
            try:
                rows = [(*cell, None) for cell in read_cells(content.as_py(), sheets)]
            except _WORKBOOK_READ_ERRORS as error:
                rows = [(None, None, None, None, f"{type(error).__name__}: {error}")]
            for start in range(0, len(rows), _CELLS_PER_BATCH):
                chunk = rows[start : start + _CELLS_PER_BATCH]
                result = file_metadata.take(pa.repeat(file_index, len(chunk)))
                for field, values in zip(CELL_SCHEMA, zip(*chunk)):
                    result = result.append_column(field, pa.array(values, field.type))
                yield result


def read_cells(content: bytes, sheets: Collection[str]) -> Iterator[Cell]:
    """Yield the non-empty cells of ``sheets``, deduplicated by address. An empty sheet yields a null placeholder."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        [workbook_part] = _read_relationships(archive, "", "officeDocument").values()
        shared_strings = [
            _extract_plain_text(item)
            for part in _read_relationships(
                archive, workbook_part, "sharedStrings"
            ).values()
            for item in _iter_elements(archive, part, "si")
        ]
        sheet_entries = [
            {key.rpartition("}")[2]: value for key, value in sheet.attrib.items()}
            for sheet in _iter_elements(archive, workbook_part, "sheet")
        ]
        relationships = _read_relationships(archive, workbook_part, "sheet")
        sheet_parts = {
            entry["name"]: relationships[entry["id"]]
            for entry in sheet_entries
            if entry["name"] in sheets
        }
        for name, part in sheet_parts.items():
            cells = dict(
                _iter_sheet_cells(_iter_elements(archive, part, "row"), shared_strings)
            ) or {(None, None): None}
            yield from ((name, *address, text) for address, text in cells.items())


def _iter_sheet_cells(
    rows: Iterator[ElementTree.Element], shared_strings: list[str]
) -> Iterator[tuple[tuple[int, int], str]]:
    row_no = -1
    for row in rows:
        namespace = row.tag.removesuffix("row")
        row_no = int(row.get("r", row_no + 2)) - 1
        col_no = -1
        for cell in row.findall(namespace + "c"):
            row_no, col_no = (
                _parse_cell_address(cell.attrib["r"])
                if "r" in cell.attrib
                else (row_no, col_no + 1)
            )
            text = cell.findtext(namespace + "v")
            if cell.get("t") == "inlineStr":
                text = "".join(
                    _extract_plain_text(item) for item in cell.findall(namespace + "is")
                )
            elif cell.get("t") == "s" and text:
                text = shared_strings[int(text)]
            if not (0 <= row_no < _MAX_ROWS and 0 <= col_no < _MAX_COLUMNS):
                raise ValueError(
                    f"cell outside the sheet: row {row_no}, column {col_no}"
                )
            if text:
                yield (row_no, col_no), text


def _iter_elements(
    archive: zipfile.ZipFile, part: str, name: str
) -> Iterator[ElementTree.Element]:
    """Stream the elements with tag ``name`` in any namespace, without loading the full XML tree into memory."""
    suffix = "}" + name
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(suffix) or element.tag == name:
                yield element
                element.clear()


def _read_relationships(
    archive: zipfile.ZipFile, part: str, kind: str
) -> dict[str, str]:
    """Map the IDs of a part's ``kind`` relationships to their target paths. An empty ``part`` is the archive root."""
    folder, name = posixpath.split(part)
    relationships = ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return {
        rel.attrib["Id"]: posixpath.normpath(
            posixpath.join("/", folder, rel.attrib["Target"])
        ).lstrip("/")
        for rel in relationships
        if rel.attrib["Type"].endswith(kind)
    }


def _parse_cell_address(text: str) -> tuple[int, int]:
    """Convert a cell address such as ``AB4`` to 0-based row and column indexes."""
    letters = text.rstrip("0123456789")
    column = 0
    for letter in letters.upper():
        column = column * 26 + ord(letter) - ord("A") + 1
    return int(text[len(letters) :]) - 1, column - 1


def _extract_plain_text(item: ElementTree.Element) -> str:
    """Concatenate a string item's rich text runs into plain text, excluding phonetic hints."""
    namespace = item.tag[: item.tag.rfind("}") + 1]
    text = "".join(
        run.findtext(namespace + "t", "")
        for run in (item, *item.findall(namespace + "r"))
    )
    return _ESCAPE_PATTERN.sub(_unescape, text)


def _unescape(match: re.Match[str]) -> str:
    return bytes.fromhex(match[0].replace("_x", "").replace("_", "")).decode(
        "utf-16-be", "replace"
    )
