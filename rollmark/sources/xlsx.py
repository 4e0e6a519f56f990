"""Extract the cells of a sheet from XLSX bytes, since Spark has no built-in XLSX reader.

This module runs in Python workers and imports nothing else from the package, so it can be serialized with the task.
Styles, dates and formulas are not interpreted: each cell value is the raw text stored in the file.
"""

import io
import posixpath
import string
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from xml.etree import ElementTree

import pyarrow as pa

NUMBER, TEXT, OTHER = "number", "text", "other"
# Maps XLSX cell types to cell kinds. Booleans, errors and dates are OTHER.
CELL_KINDS = {"n": NUMBER, "s": TEXT, "inlineStr": TEXT, "str": TEXT}

# Exceptions that a corrupt archive, a missing part or malformed XML can raise.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

SHEET_ROWS_SCHEMA = pa.schema(
    [
        ("file_name", pa.string()),
        ("is_readable", pa.bool_()),
        ("header", pa.list_(pa.string())),
        ("sheet_row", pa.int32()),
        ("cells", pa.list_(pa.struct([("kind", pa.string()), ("text", pa.string())]))),
    ]
)
ROWS_PER_BATCH = 10_000
MAX_SHEET_ROWS = 1_048_576

Cell = tuple[str, str]


def decode_batches(
    batches: Iterable[pa.RecordBatch], sheet: str, strict: bool
) -> Iterator[pa.RecordBatch]:
    """Decode batches of (file_name, content) into batches with `SHEET_ROWS_SCHEMA`.

    Each file yields one file-level record without cells, whose header is null if the sheet is missing, and then one
    record per non-empty data row, with its cells aligned to the header. With `strict`, a missing sheet is an error.
    """
    buffer = []
    for batch in batches:
        for name, content in zip(batch["file_name"], batch["content"], strict=True):
            buffer += _decode_file(name.as_py(), content.as_py(), sheet, strict)
            if len(buffer) >= ROWS_PER_BATCH:
                yield from pa.Table.from_pylist(buffer, SHEET_ROWS_SCHEMA).to_batches(
                    ROWS_PER_BATCH
                )
                buffer = []
    yield pa.RecordBatch.from_pylist(buffer, SHEET_ROWS_SCHEMA)


def read_sheet(content: bytes, sheet: str) -> dict[int, dict[int, Cell]] | None:
    """Return the sheet's non-empty cells by row and column number, or None if the sheet does not exist."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook_part = _read_relationships(archive, "").get(
            "officeDocument", "xl/workbook.xml"
        )
        parts = _read_relationships(archive, workbook_part)
        for entry in _iter_elements(archive, workbook_part, "sheet"):
            if entry.get("name") == sheet:
                rel_id = {_local_name(name): value for name, value in entry.items()}[
                    "id"
                ]
                shared = (
                    _iter_elements(archive, parts["sharedStrings"], "si")
                    if "sharedStrings" in parts
                    else ()
                )
                return _parse_non_empty_rows(
                    _iter_elements(archive, parts[rel_id], "row"),
                    [_extract_text(item) for item in shared],
                )
    return None


def _decode_file(name: str, content: bytes, sheet: str, strict: bool) -> list[dict]:
    try:
        rows = read_sheet(content, sheet)
    except CORRUPT_FILE_ERRORS:
        return [{"file_name": name, "is_readable": False}]
    if rows is None and strict:
        raise LookupError(f"Workbook {name} has no sheet {sheet!r}")
    if rows is None:
        return [{"file_name": name, "is_readable": True}]
    header = rows.pop(1, {})
    file_record = {
        "file_name": name,
        "is_readable": True,
        "header": [text for _, text in header.values()],
    }
    row_records = [
        {**file_record, "sheet_row": row_number, "cells": list(map(cells.get, header))}
        for row_number, cells in rows.items()
    ]
    return [file_record, *row_records]


def _parse_non_empty_rows(
    rows: Iterable[ElementTree.Element], shared: list[str]
) -> dict[int, dict[int, Cell]]:
    """Parse non-empty cells by row and column. A row or cell without an explicit position follows the previous one."""
    cells_by_row, row_number = {}, 0
    for row in rows:
        row_number = int(row.get("r", row_number + 1))
        column_number = 0
        if not 1 <= row_number <= MAX_SHEET_ROWS:
            raise ValueError(f"No sheet has a row {row_number}")
        namespace = row.tag.removesuffix("row")
        for cell in row.findall(f"{namespace}c"):
            column_number = _parse_column_number(cell.get("r", "")) or column_number + 1
            cell_type = cell.get("t", "n")
            if cell_type == "inlineStr":
                text = "".join(map(_extract_text, cell.findall(f"{namespace}is")))
            else:
                text = cell.findtext(f"{namespace}v")
            if text and cell_type == "s":
                text = shared[int(text)]
            if text:
                cells_by_row.setdefault(row_number, {})[column_number] = (
                    CELL_KINDS.get(cell_type, OTHER),
                    text,
                )
    return cells_by_row


def _extract_text(item: ElementTree.Element) -> str:
    """Extract plain or rich text, excluding phonetic hints."""
    namespace = item.tag.removesuffix(_local_name(item.tag))
    return "".join(
        [
            run.findtext(f"{namespace}t", "")
            for run in (item, *item.findall(f"{namespace}r"))
        ]
    )


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip(string.digits):
        number = number * 26 + string.ascii_uppercase.index(letter.upper()) + 1
    return number


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return a part's relationship targets that exist in the archive, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    rels_path = posixpath.join(folder, "_rels", f"{name}.rels")
    members = archive.namelist()
    targets = {}
    for rel in (
        _iter_elements(archive, rels_path, "Relationship")
        if rels_path in members
        else ()
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        if target in members:
            targets[rel.attrib["Id"]] = targets[
                rel.get("Type", "").rpartition("/")[2]
            ] = target
    return targets


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(tag) and _local_name(element.tag) == tag:
                yield element
                element.clear()


def _local_name(name: str) -> str:
    return name.rpartition("}")[2]
