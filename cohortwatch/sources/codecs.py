"""Streaming readers for a single XLSX or CSV file. They run inside Spark tasks; see ``sources.files``."""

import csv
import io
import posixpath
import re
import zipfile
import zlib
from codecs import BOM_UTF8
from collections.abc import Iterator
from itertools import islice
from typing import IO, NamedTuple
from xml.etree import ElementTree

import numpy as np
import pyarrow as pa
import pyarrow.csv as arrow_csv

# Placeholder strings in source files that are read as null.
NULL_VALUES = frozenset(["", "NA", "N/A", "#N/A", "NaN", "NULL", "null"])

# Exceptions raised when reading a truncated, corrupt or incorrectly encoded file.
DECODING_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    csv.Error,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

CELLS = pa.list_(pa.string())
ROWS_PER_BATCH = 4096
CSV_BLOCK_BYTES = 2**20

_MAX_COLUMNS = 16_384
_MAX_ROWS = 2**31 - 1
_MAX_FIELD_CHARACTERS = 2**31 - 1
_ESCAPED_CHARACTER = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")

Cells = list[str | None]
Records = tuple[np.ndarray, pa.ListArray]


class Sheet(NamedTuple):
    """A worksheet's name and its rows as (1-based row number, cells by position)."""

    name: str | None
    rows: Iterator[tuple[int, Cells]]


def read_csv(content: bytes, separator: str) -> Iterator[Records]:
    """Yield batches of (1-based row numbers, cells) from a UTF-8 CSV file. Blank lines are not counted.

    Arrow parses the file in bulk; only records whose field count differs from the first are parsed in Python.
    Files with a stray or unclosed quote or a NUL byte fall back to Python's strict reader, as Arrow misreads them.
    """
    records = csv_records(
        io.TextIOWrapper(io.BytesIO(content), encoding="utf-8-sig", newline=""),
        separator,
    )
    rows_read = 0
    while chunk := list(islice(records, ROWS_PER_BATCH if rows_read else 1)):
        yield np.arange(len(chunk)) + rows_read + 1, pa.array(chunk, CELLS)
        rows_read += len(chunk)
        if rows_read == 1 and (blocks := _split_csv_blocks(content, separator)):
            yield from _read_csv_in_bulk(blocks, separator, len(chunk[0]))
            return


def csv_records(text: IO[str], separator: str) -> Iterator[Cells]:
    """Lazily parse each CSV record into a list of cells."""
    csv.field_size_limit(_MAX_FIELD_CHARACTERS)
    records = filter(None, csv.reader(text, delimiter=separator, strict=True))
    return (
        [None if field in NULL_VALUES else field for field in record]
        for record in records
    )


def _split_csv_blocks(content: bytes, separator: str) -> list[np.ndarray] | None:
    """Split the file into blocks at record boundaries. Return None if it has malformed quoting or a NUL byte."""
    data = np.frombuffer(content, np.uint8)
    data_start = len(BOM_UTF8) if content.startswith(BOM_UTF8) else 0
    boundary_bytes = np.frombuffer(f'"\r\n{separator}'.encode(), np.uint8)
    in_quotes = 0
    split_offsets = []
    for start in range(0, len(data), CSV_BLOCK_BYTES):
        block = data[start : start + CSV_BLOCK_BYTES]
        quotes = np.flatnonzero(block == ord('"')) + start
        outer_neighbours = np.concatenate(
            [quotes[in_quotes::2] - 1, quotes[1 - in_quotes :: 2] + 1]
        )
        if not (
            block.all()
            and np.isin(
                data[outer_neighbours.clip(data_start, len(data) - 1)], boundary_bytes
            ).all()
        ):
            return None
        line_breaks = (
            np.flatnonzero((block == ord("\n")) | (block == ord("\r"))) + start
        )
        if start:
            split_offsets.extend(
                line_breaks[(quotes.searchsorted(line_breaks) + in_quotes) % 2 == 0][:1]
            )
        in_quotes = (in_quotes + len(quotes)) % 2
    return None if in_quotes else np.split(data, split_offsets)


def _read_csv_in_bulk(
    blocks: list[np.ndarray], separator: str, num_columns: int
) -> Iterator[Records]:
    """Yield the records after the header. Records without ``num_columns`` fields are batched separately."""
    ragged_rows = []
    column_names = [str(column) for column in range(num_columns)]
    rows_read = 0

    def collect_ragged_row(row: arrow_csv.InvalidRow) -> str:
        ragged_rows.append(row)
        return "skip"

    parse_options = arrow_csv.ParseOptions(
        delimiter=separator,
        newlines_in_values=True,
        invalid_row_handler=collect_ragged_row,
    )
    convert_options = arrow_csv.ConvertOptions(
        column_types=dict.fromkeys(column_names, pa.string()),
        null_values=list(NULL_VALUES),
        strings_can_be_null=True,
    )
    for block in blocks:
        # Validate UTF-8 here, because Arrow does not check the encoding of skipped rows.
        str(block, "utf-8")
        read_options = arrow_csv.ReadOptions(
            use_threads=False, block_size=len(block) + 1, column_names=column_names
        )
        table = arrow_csv.read_csv(
            pa.BufferReader(block), read_options, parse_options, convert_options
        )
        ragged_indices = np.array([row.number - 1 for row in ragged_rows], np.int64)
        ragged_cells = [
            next(csv_records(io.StringIO(row.text, newline=""), separator))
            for row in ragged_rows
        ]
        yield ragged_indices + rows_read + 1, pa.array(ragged_cells, CELLS)

        row_numbers = (
            np.delete(np.arange(len(table) + len(ragged_rows)), ragged_indices)
            + rows_read
            + 1
        )
        column_major = pa.concat_arrays(
            [column.combine_chunks() for column in table.columns]
        )
        row_major = column_major.take(
            np.arange(len(column_major)).reshape(num_columns, -1).T.ravel()
        )
        yield row_numbers[row_numbers > 1], pa.FixedSizeListArray.from_arrays(
            row_major, num_columns
        ).cast(CELLS).filter(row_numbers > 1)
        rows_read += len(table) + len(ragged_rows)
        ragged_rows.clear()


def read_xlsx(content: bytes) -> list[Sheet]:
    """Return a workbook's sheets in tab order. Each sheet's XML is parsed lazily as its rows are consumed."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    members, shared_strings = {}, []
    for relationship in ElementTree.fromstring(
        archive.read("xl/_rels/workbook.xml.rels")
    ):
        member = posixpath.normpath(
            posixpath.join("/xl", relationship.attrib["Target"])
        ).lstrip("/")
        members[relationship.attrib["Id"]] = member
        if relationship.attrib["Type"].endswith("/sharedStrings"):
            shared_strings = [
                _parse_rich_text(item)
                for item in _iter_elements(archive.open(member), "si")
            ]

    def open_sheet(element: ElementTree.Element) -> Sheet:
        attributes = {_strip_namespace(name): value for name, value in element.items()}
        return Sheet(
            attributes["name"],
            _iter_sheet_rows(archive.open(members[attributes["id"]]), shared_strings),
        )

    return [
        open_sheet(element)
        for element in _iter_elements(archive.open("xl/workbook.xml"), "sheet")
    ]


def _iter_sheet_rows(
    xml: IO[bytes], shared_strings: list[str]
) -> Iterator[tuple[int, Cells]]:
    row_number = 0
    for row in _iter_elements(xml, "row"):
        row_number = int(row.get("r", row_number + 1))
        if not 1 <= row_number <= _MAX_ROWS:
            raise ValueError(f"no such row: {row_number}")
        values, column = {}, 0
        for cell in row:
            address = cell.get("r")
            column = (
                _parse_column_number(address.rstrip("0123456789"))
                if address
                else column + 1
            )
            value = _parse_cell_text(cell, shared_strings)
            if value not in NULL_VALUES:
                values[column] = value
        yield row_number, [
            values.get(column) for column in range(1, max(values, default=0) + 1)
        ]


def _parse_cell_text(cell: ElementTree.Element, shared_strings: list[str]) -> str:
    cell_type = cell.get("t")
    for child in cell:
        tag = _strip_namespace(child.tag)
        if tag == "is":
            return _parse_rich_text(child)
        if tag == "v" and child.text and cell_type != "e":
            if cell_type == "s":
                return shared_strings[int(child.text)]
            return str(child.text in ("1", "true")) if cell_type == "b" else child.text
    return ""


def _parse_rich_text(item: ElementTree.Element) -> str:
    """Concatenate rich text runs into a plain string, skipping phonetic guides."""
    nodes = (
        node
        for child in item
        if _strip_namespace(child.tag) != "rPh"
        for node in child.iter()
    )
    text = "".join(
        node.text or "" for node in nodes if _strip_namespace(node.tag) == "t"
    )
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _iter_elements(xml: IO[bytes], tag: str) -> Iterator[ElementTree.Element]:
    """Yield each fully parsed ``tag`` element, then clear it to limit memory usage."""
    for _, element in ElementTree.iterparse(xml):
        if _strip_namespace(element.tag) == tag:
            yield element
            element.clear()


def _strip_namespace(name: str) -> str:
    return name.rpartition("}")[2]


def _parse_column_number(letters: str) -> int:
    number = 0
    for letter in letters.upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 1 <= number <= _MAX_COLUMNS:
        raise ValueError(f"no such column: {letters}")
    return number
