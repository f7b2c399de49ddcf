"""Writers for the XLSX and CSV files that the tests send to the inbox."""

import csv
import io
import zipfile
from collections.abc import Mapping, Sequence
from xml.sax.saxutils import escape, quoteattr

Grid = Sequence[Sequence[object]]

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_csv(
    rows: Grid,
    delimiter: str = ",",
    line_end: str = "\n",
    byte_order_mark: bool = False,
) -> bytes:
    """Serialize the rows as UTF-8 CSV."""
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=delimiter, lineterminator=line_end).writerows(rows)
    return buffer.getvalue().encode("utf-8-sig" if byte_order_mark else "utf-8")


def make_xlsx(sheets: Mapping[str, Grid], shared_strings: bool = True) -> bytes:
    """Build an XLSX workbook of text cells, omitting cells whose value is None."""
    strings = []

    def build_cell_xml(value: object, column_index: int, row_number: int) -> str:
        text_xml = (
            f'<t xml:space="preserve">{escape(str(value), {chr(13): "&#13;"})}</t>'
        )
        address = f"{_to_column_letters(column_index)}{row_number}"
        if not shared_strings:
            return f'<c r="{address}" t="inlineStr"><is>{text_xml}</is></c>'
        strings.append(text_xml)
        return f'<c r="{address}" t="s"><v>{len(strings) - 1}</v></c>'

    def build_row_xml(values: Sequence[object], row_number: int) -> str:
        cells = [
            build_cell_xml(value, index, row_number)
            for index, value in enumerate(values)
            if value is not None
        ]
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    sheet_xml = {
        name: "".join(build_row_xml(row, n) for n, row in enumerate(rows, 1))
        for name, rows in sheets.items()
    }
    return make_xlsx_from_xml(sheet_xml, strings)


def make_xlsx_from_xml(sheets: Mapping[str, str], strings: Sequence[str] = ()) -> bytes:
    """Build an XLSX workbook from each sheet's row XML. Worksheet files are numbered in reverse tab order."""
    tabs = ""
    rels = f'<Relationship Id="s" Type="{_RELATIONSHIPS_NAMESPACE}/sharedStrings" Target="/xl/strings.xml"/>'
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for index, (name, rows_xml) in enumerate(sheets.items()):
            sheet_path = f"worksheets/sheet{len(sheets) - index}.xml"
            tabs += (
                f'<sheet name={quoteattr(name)} sheetId="{index + 7}" r:id="r{index}"/>'
            )
            rels += f'<Relationship Id="r{index}" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="{sheet_path}"/>'
            archive.writestr(
                f"xl/{sheet_path}",
                f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
            )
        archive.writestr(
            "xl/strings.xml",
            f"<sst {_SPREADSHEET_XMLNS}>{''.join(f'<si>{s}</si>' for s in strings)}</sst>",
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels}</Relationships>"
        )
        workbook_xml = f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>{tabs}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", workbook_xml)
    return buffer.getvalue()


def _to_column_letters(index: int) -> str:
    return (_to_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )
