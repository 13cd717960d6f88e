"""Read and write cell values in an ``.xlsx`` file (ECMA-376) using only the standard library."""

import io
import re
import shutil
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from itertools import chain
from math import isfinite
from tempfile import SpooledTemporaryFile
from typing import BinaryIO
from xml.etree import ElementTree
from xml.sax.saxutils import escape, quoteattr

_OOXML_BASE_URI = "http://schemas.openxmlformats.org"
_SPREADSHEET_NS = f"{_OOXML_BASE_URI}/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = f"{_OOXML_BASE_URI}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats"
_EPOCH = datetime(1899, 12, 30)
_EPOCH_1904 = datetime(1904, 1, 1)
_BUILT_IN_DATE_FORMATS = {"14", "15", "16", "17", "22"}
_SPOOL_MAX_BYTES = 2**20
# The writer and every reader hold shared strings in memory, so cap them and inline the rest.
_MAX_SHARED_STRINGS = 20_000
_MAX_SHARED_STRING_LENGTH = 256
# Characters that XML cannot preserve, and literal text that looks like an escape sequence.
_NEEDS_ESCAPE = re.compile(
    r"[\x00-\x08\x0b-\x1f\U0000fffe\U0000ffff]|_(?=x[0-9A-Fa-f]{4})"
)
# Three cell styles: general, date, and datetime.
_STYLES = (
    "<fonts><font/></fonts><fills><fill/></fills><borders><border/></borders>"
    '<cellStyleXfs><xf/></cellStyleXfs><cellXfs><xf/><xf numFmtId="14" applyNumberFormat="1"/>'
    '<xf numFmtId="22" applyNumberFormat="1"/></cellXfs>'
)


class Workbook:
    """Reads a workbook's cells as strings, loading only the required parts of a seekable file."""

    def __init__(self, file: BinaryIO | bytes, date_format: str = "%Y-%m-%d"):
        self._archive = zipfile.ZipFile(
            io.BytesIO(file) if isinstance(file, bytes) else file
        )
        self._date_format = date_format
        workbook = self._part("xl/workbook.xml")
        relationships = self._part("xl/_rels/workbook.xml.rels")
        targets = {
            rel.get("Id"): rel.get("Target").removeprefix("/xl/")
            for rel in relationships
        }
        self._sheets = {
            sheet.get("name"): "xl/" + targets[sheet.get(f"{{{_RELATIONSHIPS_NS}}}id")]
            for sheet in workbook.iterfind("{*}sheets/{*}sheet")
        }
        uses_1904_epoch = any(
            p.get("date1904") in ("1", "true")
            for p in workbook.iterfind("{*}workbookPr")
        )
        self._epoch = _EPOCH_1904 if uses_1904_epoch else _EPOCH
        self._last_serial = (datetime.max - self._epoch).days
        self._shared = [
            _parse_rich_text(element)
            for element in self._items("xl/sharedStrings.xml", "si")
        ]
        self._date_styles = _date_styles(self._part("xl/styles.xml"))

    def records(
        self,
        sheet: str | int,
        resolve_columns: Callable[[dict[str, str]], Sequence[str]],
    ) -> Iterator[list[str | None]]:
        """Yield the data rows below the header (row 1).

        ``resolve_columns`` receives the header and returns the column letters to read.
        """
        rows = self._rows(sheet)
        column_letters = resolve_columns(
            {column: self._text(cell) or "" for column, cell in next(rows, {}).items()}
        )
        for cells in rows:
            yield [
                self._text(cells[column]) if column in cells else None
                for column in column_letters
            ]

    def _part(self, name: str) -> ElementTree.Element:
        exists = name in self._archive.namelist()
        return ElementTree.fromstring(
            self._archive.read(name) if exists else "<absent/>"
        )

    def _items(self, name: str, tag: str) -> Iterator[ElementTree.Element]:
        """Stream matching elements from a large XML part, clearing each as the iterator advances."""
        if name in self._archive.namelist():
            tag_suffix = "}" + tag
            for _, element in ElementTree.iterparse(self._archive.open(name)):
                if element.tag.endswith(tag_suffix):
                    yield element
                    element.clear()

    def _rows(self, sheet: str | int) -> Iterator[dict[str, ElementTree.Element]]:
        sheet_paths = (
            self._sheets
            if isinstance(sheet, str)
            else dict(enumerate(self._sheets.values()))
        )
        if sheet_paths.get(sheet) not in self._archive.namelist():
            raise ValueError(f"No sheet {sheet!r} among {list(self._sheets)}")
        for row_index, row in enumerate(self._items(sheet_paths[sheet], "row")):
            cells, column = {}, ""
            for cell in row:
                column = cell.get("r", "").rstrip("0123456789") or next_column_letters(
                    column
                )
                if len(cell):
                    cells[column] = cell
            is_header = row_index == 0 and row.get("r", "1") == "1"
            if row_index == 0 and not is_header:
                yield {}
            if cells or is_header:
                yield cells

    def _text(self, cell: ElementTree.Element) -> str | None:
        cell_type = cell.get("t", "n")
        value = cell.findtext(f"{{{_SPREADSHEET_NS}}}v")
        if cell_type == "inlineStr":
            return _parse_rich_text(cell.find(f"{{{_SPREADSHEET_NS}}}is")) or None
        if not value or cell_type == "e":
            return None
        if cell_type == "s":
            return self._shared[int(value)] or None
        if cell_type == "d":
            return self._moment(datetime.fromisoformat(value))
        if cell_type != "n":
            return _unescape(value)
        if (
            cell.get("s", "0") in self._date_styles
            and 0 <= float(value) <= self._last_serial
        ):
            return self._moment(
                self._epoch + timedelta(seconds=round(float(value) * 86400))
            )
        return format(Decimal(value).normalize(), "f")

    def _moment(self, timestamp: datetime) -> str:
        time_format = "" if timestamp.time() == time() else " %H:%M:%S"
        return timestamp.strftime(self._date_format + time_format)


def build_workbook(sheets: Mapping[str, Iterable[Sequence[object]]]) -> bytes:
    """Build a small workbook in memory and return its bytes. See ``write_workbook``."""
    buffer = io.BytesIO()
    write_workbook(buffer, sheets)
    return buffer.getvalue()


def write_workbook(
    file: BinaryIO, sheets: Mapping[str, Iterable[Sequence[object]]]
) -> None:
    """Write the named sheets row by row, omitting cells with null, empty or non-finite values."""
    shared_strings: dict[str, int] = {}
    parts = {
        f"worksheets/sheet{sheet_id}.xml": (
            "worksheet",
            "worksheet",
            _iter_sheet_data_xml(rows, shared_strings),
        )
        for sheet_id, rows in enumerate(sheets.values(), 1)
    }
    parts["sharedStrings.xml"] = (
        "sharedStrings",
        "sst",
        _iter_shared_strings_xml(shared_strings),
    )
    parts["styles.xml"] = ("styles", "styleSheet", _STYLES)
    relationships_xml = _build_relationships_xml(
        (part_type, name) for name, (part_type, _, _) in parts.items()
    )
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{sheet_id}" r:id="rId{sheet_id}"/>'
        for sheet_id, name in enumerate(sheets, 1)
    )
    parts["workbook.xml"] = (
        "sheet.main",
        "workbook",
        [f"<sheets>{sheets_xml}</sheets>"],
    )
    overrides_xml = "".join(
        f'<Override PartName="/xl/{name}" '
        f'ContentType="{_CONTENT_TYPE_PREFIX}-officedocument.spreadsheetml.{part_type}+xml"/>'
        for name, (part_type, _, _) in parts.items()
    )
    with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(
            "[Content_Types].xml",
            f'<Types xmlns="{_OOXML_BASE_URI}/package/2006/content-types"><Default Extension="rels" '
            f'ContentType="{_CONTENT_TYPE_PREFIX}-package.relationships+xml"/>{overrides_xml}</Types>',
        )
        archive.writestr(
            "_rels/.rels",
            _build_relationships_xml([("officeDocument", "xl/workbook.xml")]),
        )
        archive.writestr("xl/_rels/workbook.xml.rels", relationships_xml)
        for name, (_, root_tag, body) in parts.items():
            start_tag = (
                f'<{root_tag} xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
            )
            _write_part(
                archive, f"xl/{name}", chain([start_tag], body, [f"</{root_tag}>"])
            )


def next_column_letters(letters: str) -> str:
    """Return the next column's letters, e.g. ``A`` for ``''`` and ``BA`` for ``AZ``."""
    prefix = letters.rstrip("Z")
    incremented = prefix[:-1] + chr(ord(prefix[-1]) + 1) if prefix else "A"
    return incremented + "A" * (len(letters) - len(prefix))


def _parse_rich_text(element: ElementTree.Element) -> str:
    runs = element.findall(f"{{{_SPREADSHEET_NS}}}t") or element.findall("{*}r/{*}t")
    return _unescape("".join(run.text or "" for run in runs))


def _unescape(text: str) -> str:
    return re.sub("_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text)


def _date_styles(styles: ElementTree.Element) -> set[str]:
    date_format_ids = _BUILT_IN_DATE_FORMATS | {
        num_fmt.get("numFmtId")
        for num_fmt in styles.iterfind("{*}numFmts/{*}numFmt")
        if re.search(
            "[dy]",
            re.sub(r'"[^"]*"|\[[^]]*]|\\.', "", num_fmt.get("formatCode").lower()),
        )
    }
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, style in cell_styles
        if style.get("numFmtId") in date_format_ids
    }


def _write_part(archive: zipfile.ZipFile, name: str, chunks: Iterable[str]) -> None:
    """Write an XML part to the archive, spooling it first to determine its size.

    Knowing the size means ZIP64 is used only when needed, as not every program supports it.
    """
    with SpooledTemporaryFile(_SPOOL_MAX_BYTES) as spool:
        for chunk in chunks:
            spool.write(chunk.encode())
        entry = zipfile.ZipInfo(name)
        entry.compress_type, entry.file_size = archive.compression, spool.tell()
        spool.seek(0)
        with archive.open(entry, "w") as part:
            shutil.copyfileobj(spool, part)


def _iter_sheet_data_xml(
    rows: Iterable[Sequence[object]], shared_strings: dict[str, int]
) -> Iterator[str]:
    column_letters = ["A"]
    yield "<sheetData>"
    for row_number, values in enumerate(rows, 1):
        while len(column_letters) < len(values):
            column_letters.append(next_column_letters(column_letters[-1]))
        cells = [
            f'<c r="{column}{row_number}"{body}</c>'
            for column, value in zip(column_letters, values)
            if (body := _serialize_cell(value, shared_strings))
        ]
        yield f'<row r="{row_number}">{"".join(cells)}</row>'
    yield "</sheetData>"


def _iter_shared_strings_xml(shared_strings: Iterable[str]) -> Iterator[str]:
    """Yield shared string XML lazily, so it includes strings added while writing the sheets."""
    for text in shared_strings:
        yield f"<si>{text}</si>"


def _serialize_cell(value: object, shared_strings: dict[str, int]) -> str | None:
    """Return a cell's XML attributes and content, or None if the cell should be omitted."""
    if value is None or value == "":
        return None
    if isinstance(value, bool):
        return f' t="b"><v>{value:d}</v>'
    if isinstance(value, int | float | Decimal):
        return f"><v>{value}</v>" if isfinite(value) else None
    if isinstance(value, datetime) and value.year > 1900:
        return (
            f' s="2"><v>{(value.replace(tzinfo=None) - _EPOCH) / timedelta(days=1)}</v>'
        )
    if isinstance(value, date) and value.year > 1900:
        return f' s="1"><v>{(value - _EPOCH.date()).days}</v>'
    escaped = _NEEDS_ESCAPE.sub(lambda match: f"_x{ord(match[0]):04X}_", str(value))
    text = f'<t xml:space="preserve">{escape(escaped)}</t>'
    # Words repeat and are worth deduplicating; strings with digits (codes, addresses) rarely do.
    within_limits = (
        len(shared_strings) < _MAX_SHARED_STRINGS
        and len(escaped) <= _MAX_SHARED_STRING_LENGTH
    )
    if text not in shared_strings and (
        not within_limits or re.search("[0-9]", escaped)
    ):
        return f' t="inlineStr"><is>{text}</is>'
    return f' t="s"><v>{shared_strings.setdefault(text, len(shared_strings))}</v>'


def _build_relationships_xml(targets: Iterable[tuple[str, str]]) -> str:
    relationships = "".join(
        f'<Relationship Id="rId{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in enumerate(targets, 1)
    )
    return f'<Relationships xmlns="{_OOXML_BASE_URI}/package/2006/relationships">{relationships}</Relationships>'
