"""Read employee records from ``.xlsx`` workbooks.

Spark has no reader for the format, so each task unzips the workbooks in its partition.
"""

import io
import posixpath
import re
import sys
import zlib
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from cratehouse.sources.deliveries import decode_files, stage_input
from cratehouse.sources.inputs import Inputs
from cratehouse.sources.store import TableStore

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EMPLOYEE_SHEET = "Employees"
EMPLOYEE_COLUMNS = ("employee_id", "employee_name", "gender", "birth_date", "hire_date")

# Exceptions the zip and XML libraries raise for truncated, encrypted or incomplete archives.
_CORRUPT_WORKBOOK_ERRORS = (
    BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)
_ESCAPED_CHARACTERS = re.compile(r"(?:_x[0-9A-Fa-f]{4}_)+")


def decode_workbooks(
    files: DataFrame, sheet_name: str, columns: Sequence[str]
) -> DataFrame:
    """Parse each non-empty sheet row into ``row_no`` and string ``columns``, using row 1 as the header.

    Numbers keep their stored digits. A workbook that is corrupt or lacks the sheet produces no records.
    """

    def parse_workbook(content: bytes) -> list[tuple]:
        with ZipFile(io.BytesIO(content)) as archive:
            return list(_records(_iter_sheet_rows(archive, sheet_name), columns))

    return decode_files(
        files, parse_workbook, "row_no", columns, _CORRUPT_WORKBOOK_ERRORS
    )


def decode_employees(files: DataFrame) -> DataFrame:
    """Parse employee workbooks into records with string fields."""
    return decode_workbooks(files, EMPLOYEE_SHEET, EMPLOYEE_COLUMNS)


def run_scan_excel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the delivered employee workbooks, quarantine the unreadable ones and return the records."""
    inputs = Inputs(spark, data_dir)
    store = TableStore.at(spark, output_dir)
    staged_df, _ = stage_input(inputs, store, "employee_files", decode_employees)
    return staged_df


def _records(
    rows: Iterator[tuple[int, dict[int, str]]], columns: Sequence[str]
) -> Iterator[tuple]:
    column_by_header = {}
    for row_no, cells in rows:
        if row_no == 1:
            column_by_header = {header: column for column, header in cells.items()}
        elif any(values := [cells.get(column_by_header.get(name)) for name in columns]):
            yield row_no, *values


def _iter_sheet_rows(
    archive: ZipFile, sheet_name: str
) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield each row's number and its non-blank cells, keyed by column number."""
    workbook = _read_relationships(archive, "")["officeDocument"]
    parts = _read_relationships(archive, workbook)
    sheets = _iter_elements(archive, workbook, "sheet")
    rel_ids = {
        sheet.get("name"): rel_id
        for sheet in sheets
        for attr, rel_id in sheet.items()
        if attr.endswith("}id")
    }
    if sheet_name not in rel_ids:
        raise LookupError(f"no sheet is named {sheet_name}")
    shared_strings = []
    if "sharedStrings" in parts:
        shared_strings = [
            _parse_string_item(item)
            for item in _iter_elements(archive, parts["sharedStrings"], "si")
        ]

    row_no = 0
    for row in _iter_elements(archive, parts[rel_ids[sheet_name]], "row"):
        row_no = int(row.get("r", row_no + 1))
        column = 0
        cells = {}
        for cell in row.findall("c"):
            column = _column_number(cell.get("r", "")) or column + 1
            if (text := _cell_text(cell, shared_strings)).strip(" "):
                cells[column] = text
        yield row_no, cells


def _read_relationships(archive: ZipFile, part: str) -> dict[str, str]:
    """Return a part's relationship targets, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        targets[rel.attrib["Id"]] = targets[posixpath.basename(rel.attrib["Type"])] = (
            target
        )
    return targets


def _iter_elements(
    archive: ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Parse a part incrementally and yield its ``tag`` elements with namespaces stripped."""
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            element.tag = element.tag.rpartition("}")[2]
            if element.tag == tag:
                yield element
                element.clear()


def _cell_text(cell: ElementTree.Element, shared_strings: Sequence[str]) -> str:
    if (inline_string := cell.find("is")) is not None:
        return _parse_string_item(inline_string)
    value = cell.findtext("v", "")
    return shared_strings[int(value)] if value and cell.get("t") == "s" else value


def _parse_string_item(item: ElementTree.Element) -> str:
    text = "".join(run.findtext("t", "") for run in [item, *item.findall("r")])
    return _ESCAPED_CHARACTERS.sub(_decode_escapes, text)


def _decode_escapes(codes: re.Match[str]) -> str:
    """Decode consecutive ``_xHHHH_`` escapes, each of which is one UTF-16 code unit."""
    return bytes.fromhex(codes[0].replace("_x", "").replace("_", "")).decode(
        "utf-16-be", "replace"
    )


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
