"""Parse the cells of an XLSX file as strings. Spark has no built-in reader for the format.

This module runs on the executors and depends only on the standard library.
"""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import date, timedelta
from decimal import Decimal
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Exceptions raised when parsing a truncated, encrypted or otherwise corrupt file.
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

MAX_COLUMNS = 16_384
MAX_ROWS = 1_048_576

# IDs of the built-in date formats, including the East Asian ones.
_DATE_FORMAT_IDS = {*range(14, 18), 22, *range(27, 32), 36, *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")

Row = tuple[int, dict[int, str]]


class Workbook:
    """An XLSX reader. Each row is a row number and a dict of cell text by 0-based column index."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        self._book = self._parse("xl/workbook.xml")
        self._ns = self._book.tag.removesuffix("workbook")
        relationships = [
            rel.attrib for rel in self._parse("xl/_rels/workbook.xml.rels")
        ]
        self._parts = {
            rel["Id"]: _resolve_part_name(rel["Target"]) for rel in relationships
        }
        parts_by_type = {
            posixpath.basename(rel["Type"]): self._parts[rel["Id"]]
            for rel in relationships
        }
        shared_strings = (
            self._stream(parts_by_type["sharedStrings"], "si")
            if "sharedStrings" in parts_by_type
            else ()
        )
        self._strings = [self._text(item) for item in shared_strings]
        self._date_styles = (
            self._find_date_styles(parts_by_type["styles"])
            if "styles" in parts_by_type
            else ()
        )
        self._counts_from_1904 = any(
            properties.get("date1904") in ("1", "true")
            for properties in self._book.iter(self._ns + "workbookPr")
        )

    def sheets(self) -> Iterator[tuple[str, Iterator[Row]]]:
        """Yield the name and stored rows of each sheet, in tab order."""
        for sheet in self._book.iter(self._ns + "sheet"):
            attributes = {key.rpartition("}")[2]: value for key, value in sheet.items()}
            yield attributes["name"], self._rows(self._parts[attributes["id"]])

    def _rows(self, part: str) -> Iterator[Row]:
        row_no = 0
        for row in self._stream(part, "row"):
            row_no = int(row.get("r", row_no + 1))
            cells, column = {}, -1
            for cell in row.findall(self._ns + "c"):
                address = cell.get("r")
                column = _parse_column_index(address) if address else column + 1
                if (value := self._value(cell)) is not None:
                    cells[column] = value
            if not 0 < row_no <= MAX_ROWS or max(cells, default=0) >= MAX_COLUMNS:
                raise ValueError(f"Row {row_no} lies outside the sheet.")
            yield row_no, cells

    def _value(self, cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            inline_string = cell.find(self._ns + "is")
            return None if inline_string is None else self._text(inline_string)
        raw_value = cell.findtext(self._ns + "v")
        if not raw_value or cell_type == "e":
            return None
        if cell_type == "s":
            return self._strings[int(raw_value)]
        if cell_type == "b":
            return str(raw_value == "1")
        if cell_type == "d":
            return raw_value.partition("T")[0]
        if cell_type != "n":
            return raw_value
        if cell.get("s", "0") in self._date_styles:
            return _format_serial_date(
                float(raw_value), self._counts_from_1904
            ) or _format_number(raw_value)
        return _format_number(raw_value)

    def _text(self, item: Element) -> str:
        # Rich text is stored as runs. Phonetic hints also contain text but are not part of the value.
        runs = (item, *item.findall(self._ns + "r"))
        text = "".join(run.findtext(self._ns + "t", "") for run in runs)
        return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)

    def _find_date_styles(self, part: str) -> set[str]:
        styles = self._parse(part)
        is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
        for custom_format in styles.findall(f"{self._ns}numFmts/{self._ns}numFmt"):
            format_code = _FORMAT_LITERALS.sub(
                "", custom_format.get("formatCode", "")
            ).lower()
            is_date_format[int(custom_format.attrib["numFmtId"])] = bool(
                re.search("[dy]|mmm", format_code)
            )
        cell_formats = styles.findall(f"{self._ns}cellXfs/{self._ns}xf")
        return {
            str(i)
            for i, xf in enumerate(cell_formats)
            if is_date_format.get(int(xf.get("numFmtId", 0)))
        }

    def _parse(self, part: str) -> Element:
        return ElementTree.fromstring(self._archive.read(part))

    def _stream(self, part: str, local_name: str) -> Iterator[Element]:
        tag = self._ns + local_name
        with self._archive.open(part) as source:
            for _, element in ElementTree.iterparse(source):
                if element.tag == tag:
                    yield element
                    element.clear()


def _resolve_part_name(target: str) -> str:
    return posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")


def _parse_column_index(address: str) -> int:
    index = 0
    for letter in address.rstrip("0123456789"):
        index = index * 26 + ord(letter) - ord("A") + 1
    return index - 1


def _format_number(raw_value: str) -> str:
    if raw_value.isdecimal():
        return str(int(raw_value))
    # Adding 0.0 normalizes -0.0 to 0.0.
    return format(Decimal(repr(float(raw_value) + 0.0)).normalize(), "f")


def _format_serial_date(serial: float, is_date1904: bool) -> str | None:
    # Excel's 1900 date system wrongly includes 29 February 1900, so earlier dates are off by one.
    epoch = (
        date(1904, 1, 1)
        if is_date1904
        else date(1899, 12, 31 if 0 < serial < 60 else 30)
    )
    try:
        return (epoch + timedelta(days=serial)).isoformat()
    except (OverflowError, ValueError):
        return None
