"""Helpers for building small XLSX files in tests."""

import io
import zipfile
from datetime import date
from xml.sax.saxutils import escape, quoteattr

from starforge.schemas import SOURCE_FILE_SCHEMAS
from starforge.session import small_frame

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

# Styles: 0 general, 1 built-in date, 2 custom date, 3 a number followed by the word "days".
STYLES_XML = f"""<styleSheet xmlns="{MAIN_NS}">
<numFmts><numFmt numFmtId="164" formatCode="dd\\.mm\\.yyyy"/>
<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts>
<cellXfs><xf/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>"""


class RawSheetXml(str):
    """Raw XML inserted verbatim into a worksheet's sheetData element."""


def build_xlsx(
    sheets: dict[str, list | RawSheetXml],
    shared_strings: tuple[str, ...] = (),
    properties_xml: str = "",
) -> bytes:
    """Build XLSX bytes from a mapping of sheet names to rows (header first) or raw XML."""
    sheet_elements = [
        f'<sheet name={quoteattr(name)} r:id="s{i}"/>' for i, name in enumerate(sheets)
    ]
    parts = {"styles": ("styles", STYLES_XML)}
    if shared_strings:
        strings_xml = "".join(f"<si>{item}</si>" for item in shared_strings)
        parts["strings"] = (
            "sharedStrings",
            f'<sst xmlns="{MAIN_NS}">{strings_xml}</sst>',
        )
    for i, rows in enumerate(sheets.values()):
        rows_xml = (
            rows
            if isinstance(rows, RawSheetXml)
            else "".join(_build_row_xml(*row) for row in enumerate(rows, 1))
        )
        sheet_xml = f'<worksheet xmlns="{MAIN_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        parts[f"s{i}"] = ("worksheet", sheet_xml)
    relationships_xml = "".join(
        f'<Relationship Id="{name}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="parts/{name}.xml"/>'
        for name, (rel_type, _) in parts.items()
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        workbook_body = f"{properties_xml}<sheets>{''.join(sheet_elements)}</sheets>"
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{MAIN_NS}" xmlns:r="{RELATIONSHIPS_NS}">{workbook_body}</workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships_xml}</Relationships>",
        )
        for name, (_, part_xml) in parts.items():
            archive.writestr(f"xl/parts/{name}.xml", part_xml)
    return buffer.getvalue()


def make_delivery(spark, *workbooks: tuple[int, str, bytes | None]):
    """Create a DataFrame of source workbooks from (workbook_id, folder, content) tuples."""
    rows = [
        (workbook_id, folder, "records.xlsx", content)
        for workbook_id, folder, content in workbooks
    ]
    return small_frame(spark, rows, SOURCE_FILE_SCHEMAS["workbooks"])


def _build_row_xml(row_number: int, values) -> str:
    cells = (
        f'<c r="{chr(ord("A") + column_index)}{row_number}" {_build_cell_content(value)}</c>'
        for column_index, value in enumerate(values)
        if value is not None
    )
    return f'<row r="{row_number}">{"".join(cells)}</row>'


def _build_cell_content(value) -> str:
    if isinstance(value, str):
        return f't="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is>'
    if isinstance(value, date):
        return f's="1"><v>{(value - date(1899, 12, 30)).days}</v>'
    return f"><v>{value}</v>"
