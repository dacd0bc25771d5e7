"""Build ``.xlsx`` files."""

import io
import zipfile
from xml.sax.saxutils import escape

SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_URI = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
PACKAGE_XMLNS = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'


class RawCell(str):
    """Raw cell XML starting at the attributes, such as ``t="e"><v>#DIV/0!</v>``."""


def build_workbook(*sheets: list[list], shared: tuple[str, ...] = ()) -> bytes:
    """Build a workbook from the given worksheets, in order, and the ``shared`` strings.

    Worksheet files are numbered in reverse, so the first sheet has the highest file number.
    """
    sheet_ids = range(len(sheets), 0, -1)
    sheets_xml = "".join(
        f'<sheet name="t{n}" sheetId="{n}" r:id="tab{n}"/>' for n in sheet_ids
    )
    relationships = [
        _build_relationship_xml(f"tab{n}", "worksheet", f"worksheets/sheet{n}.xml")
        for n in sheet_ids
    ]
    relationships.append(
        _build_relationship_xml("strings", "sharedStrings", "/xl/sharedStrings.xml")
    )
    workbook_xml = f'<workbook {SPREADSHEET_XMLNS} xmlns:r="{RELATIONSHIPS_URI}"><sheets>{sheets_xml}</sheets></workbook>'
    parts = {
        "_rels/.rels": _build_relationships_xml(
            [_build_relationship_xml("book", "officeDocument", "xl/workbook.xml")]
        ),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(relationships),
        "xl/workbook.xml": workbook_xml,
        "xl/sharedStrings.xml": f"<sst {SPREADSHEET_XMLNS}>{''.join(f'<si>{s}</si>' for s in shared)}</sst>",
        **{
            f"xl/worksheets/sheet{n}.xml": _sheet(rows)
            for n, rows in zip(sheet_ids, sheets)
        },
    }
    return build_zip_archive(parts)


def build_zip_archive(parts: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(zipfile.ZipInfo(name), text)
    return buffer.getvalue()


def _build_relationship_xml(rel_id: str, rel_type: str, target: str) -> str:
    return f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_URI}/{rel_type}" Target="{target}"/>'


def _build_relationships_xml(relationships: list[str]) -> str:
    return f"<Relationships {PACKAGE_XMLNS}>{''.join(relationships)}</Relationships>"


def _sheet(rows: list[list]) -> str:
    rows_xml = ""
    for row_number, row in enumerate(rows, 1):
        cells = (
            f'<c r="{"A" * (column_index // 26)}{chr(65 + column_index % 26)}{row_number}" {_build_cell_xml(value)}</c>'
            for column_index, value in enumerate(row)
            if value is not None
        )
        rows_xml += f'<row r="{row_number}">{"".join(cells)}</row>'
    return (
        f"<worksheet {SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
    )


def _build_cell_xml(value) -> str:
    if isinstance(value, RawCell):
        return value
    if isinstance(value, bool):
        return f't="b"><v>{int(value)}</v>'
    if isinstance(value, str):
        text = escape(value, {"\r": "&#13;"})
        return f't="inlineStr"><is><t xml:space="preserve">{text}</t></is>'
    return f"><v>{value}</v>"
