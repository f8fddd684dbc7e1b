"""Excel workbooks (.xlsx) read and written on the executors.

A workbook is a zip of XML parts. Reading runs per file inside
``mapInPandas`` over Spark's ``binaryFile`` source, so a folder of many
workbooks is parsed in parallel, each by one task, and the rows come back as
an ordinary DataFrame. Writing builds each workbook inside
``applyInPandas``, one group per workbook. Only what exports and reports
need is handled: sheets in order, shared and inline strings, sparse cells,
numbers, booleans and date serials.
"""

from __future__ import annotations

import datetime as dt
import io
import math
import re
import tempfile
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, islice
from xml.etree import ElementTree as ET
from xml.sax.saxutils import escape, unescape

import pandas as pd

_NS_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_NS_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_NS_PKG_REL = "http://schemas.openxmlformats.org/package/2006/relationships"
_M = "{" + _NS_MAIN + "}"

# Largest number of rows a sheet can hold, the header row included.
MAX_SHEET_ROWS = 1_048_576
# Takes half the time of zlib's usual level, for files a tenth larger.
_COMPRESSION = 3
# Built-in number formats that display a date or time.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_ESCAPED = re.compile(r"_x([0-9A-Fa-f]{4})_")
_ILLEGAL_XML = re.compile("[\x00-\x08\x0b-\x1f￾￿]")
# What may need escaping in a cell; most text has none of it.
_NOT_PLAIN = re.compile("[&<>\x00-\x08\x0b-\x1f\ufffe\uffff]|_x")
_EXCEL_EPOCH = dt.datetime(1899, 12, 30)


# --- cell text ----------------------------------------------------------------

def _encode_text(text: str) -> str:
    """Escape text for a cell: literal '_xHHHH_' and XML-illegal characters use Excel's _xHHHH_ form."""
    text = _ESCAPED.sub(lambda m: "_x005F" + m.group(0), text)
    text = _ILLEGAL_XML.sub(lambda m: f"_x{ord(m.group(0)):04X}_", text)
    return escape(text)


def _decode_text(text: str) -> str:
    return _ESCAPED.sub(lambda m: chr(int(m.group(1), 16)), text)


def render_number(value: float) -> str:
    """Shortest decimal text of a number; whole numbers without '.0'."""
    if math.isfinite(value) and value == int(value) and abs(value) < 1e16:
        return str(int(value))
    return repr(float(value))


def _column_letters(index: int) -> str:
    letters = ""
    index += 1
    while index:
        index, rem = divmod(index - 1, 26)
        letters = chr(65 + rem) + letters
    return letters


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if "A" <= ch <= "Z":
            n = n * 26 + (ord(ch) - 64)
        elif "a" <= ch <= "z":
            n = n * 26 + (ord(ch) - 96)
        else:
            break
    return n - 1


def _row_number(ref: str) -> int | None:
    digits = "".join(ch for ch in ref if ch.isdigit())
    return int(digits) if digits else None


# --- writing --------------------------------------------------------------------

def _sheet_xml(headers: Sequence[str], rows: Iterable[Sequence], strings: dict | None) -> Iterator[str]:
    """A sheet's XML, row by row."""
    starts = [f'<c r="{_column_letters(i)}' for i in range(len(headers))]

    def cell(start: str, number: int, value) -> str:
        if isinstance(value, bool):
            return f'{start}{number}" t="b"><v>{int(value)}</v></c>'
        if isinstance(value, float):
            if math.isnan(value):
                return ""
            if math.isfinite(value):
                return f'{start}{number}"><v>{render_number(value)}</v></c>'
        elif isinstance(value, int):
            return f'{start}{number}"><v>{value}</v></c>'
        return text_cell(start, number, str(value))

    def text_cell(start: str, number: int, text: str) -> str:
        if strings is not None:
            return f'{start}{number}" t="s"><v>{strings.setdefault(text, len(strings))}</v></c>'
        if _NOT_PLAIN.search(text):
            text = _encode_text(text)
        return f'{start}{number}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'

    def row_xml(number: int, values: Sequence) -> str:
        starts.extend(f'<c r="{_column_letters(i)}' for i in range(len(starts), len(values)))
        cells = [text_cell(start, number, v) if type(v) is str else cell(start, number, v)
                 for start, v in zip(starts, values) if v is not None]
        return f'<row r="{number}">{"".join(cells)}</row>'

    yield f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><worksheet xmlns="{_NS_MAIN}"><sheetData>'
    yield row_xml(1, list(headers))
    for offset, values in enumerate(rows):
        yield row_xml(offset + 2, values)
    yield "</sheetData></worksheet>"


def _write_part(zf: zipfile.ZipFile, name: str, pieces: Iterable[str]) -> None:
    """Pack a part of the workbook through a temporary file, so that its text is never in memory as a whole."""
    with tempfile.NamedTemporaryFile("w", encoding="utf-8", newline="") as part:
        part.writelines(pieces)
        part.flush()
        zf.write(part.name, name)


def workbook_bytes(sheets: Sequence[tuple[str, Sequence[str], Iterable[Sequence]]],
                   shared_strings: bool = True) -> bytes:
    """Encode sheets of (name, headers, rows) as an .xlsx workbook; rows are taken one at a time."""
    strings: dict | None = {} if shared_strings else None
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=_COMPRESSION) as zf:
        sheet_parts = []
        for i, (name, headers, rows) in enumerate(sheets, start=1):
            _write_part(zf, f"xl/worksheets/sheet{i}.xml", _sheet_xml(headers, rows, strings))
            sheet_parts.append((i, name))
        overrides = "".join(
            f'<Override PartName="/xl/worksheets/sheet{i}.xml" ContentType="application/'
            f'vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>' for i, _ in sheet_parts)
        if strings is not None:
            head = (f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><sst xmlns="{_NS_MAIN}" '
                    f'count="{len(strings)}" uniqueCount="{len(strings)}">')
            texts = (f'<si><t xml:space="preserve">{_encode_text(t)}</t></si>' for t in strings)  # in the order of their numbers
            _write_part(zf, "xl/sharedStrings.xml", chain([head], texts, ["</sst>"]))
            overrides += ('<Override PartName="/xl/sharedStrings.xml" ContentType="application/'
                          'vnd.openxmlformats-officedocument.spreadsheetml.sharedStrings+xml"/>')
        zf.writestr("[Content_Types].xml",
                    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
                    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
                    '<Default Extension="xml" ContentType="application/xml"/>'
                    '<Override PartName="/xl/workbook.xml" ContentType="application/'
                    'vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
                    f"{overrides}</Types>")
        zf.writestr("_rels/.rels",
                    f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><Relationships xmlns="{_NS_PKG_REL}">'
                    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
                    'relationships/officeDocument" Target="xl/workbook.xml"/></Relationships>')
        sheets_xml = "".join(f'<sheet name="{escape(name, {chr(34): "&quot;"})}" sheetId="{i}" r:id="rId{i}"/>'
                             for i, name in sheet_parts)
        zf.writestr("xl/workbook.xml",
                    f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><workbook xmlns="{_NS_MAIN}" '
                    f'xmlns:r="{_NS_REL}"><sheets>{sheets_xml}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i}" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
                       f'relationships/worksheet" Target="worksheets/sheet{i}.xml"/>' for i, _ in sheet_parts)
        if strings is not None:
            rels += ('<Relationship Id="rIdS" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
                     'relationships/sharedStrings" Target="sharedStrings.xml"/>')
        zf.writestr("xl/_rels/workbook.xml.rels",
                    f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                    f'<Relationships xmlns="{_NS_PKG_REL}">{rels}</Relationships>')
    return buffer.getvalue()


# --- reading --------------------------------------------------------------------

def _text_of(element) -> str:
    """Concatenated text of an <si> or <is> element, phonetic runs excluded."""
    parts = []
    for child in element:
        if child.tag == _M + "t":
            parts.append(child.text or "")
        elif child.tag == _M + "r":
            for t in child.iter(_M + "t"):
                parts.append(t.text or "")
    return _decode_text("".join(parts))


def _resolve(base: str, target: str) -> str:
    if target.startswith("/"):
        return target.lstrip("/")
    parts = (base.rsplit("/", 1)[0] + "/" + target).split("/") if "/" in base else target.split("/")
    out: list[str] = []
    for p in parts:
        if p == "..":
            if out:
                out.pop()
        elif p and p != ".":
            out.append(p)
    return "/".join(out)


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date or time."""
    try:
        root = ET.fromstring(zf.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = {}
    fmts = root.find(_M + "numFmts")
    if fmts is not None:
        for f in fmts:
            code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", f.get("formatCode", "")).lower()
            custom[int(f.get("numFmtId", "0"))] = any(ch in code for ch in "dmyhs")
    xfs = root.find(_M + "cellXfs")
    dates = set()
    if xfs is not None:
        for i, xf in enumerate(xfs):
            fid = int(xf.get("numFmtId", "0"))
            if fid in _DATE_FORMAT_IDS or custom.get(fid, False):
                dates.add(i)
    return dates


def sheet_names(content: bytes) -> list[tuple[str, str]]:
    """(sheet name, part path) of every sheet, in workbook order."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        return _sheets(zf)


def _sheets(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    workbook = ET.fromstring(zf.read("xl/workbook.xml"))
    rels_root = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): _resolve("xl/workbook.xml", r.get("Target", "")) for r in rels_root}
    out = []
    sheets = workbook.find(_M + "sheets")
    for sheet in sheets if sheets is not None else []:
        rid = sheet.get("{" + _NS_REL + "}id")
        out.append((sheet.get("name", ""), targets.get(rid, "")))
    return out


def iter_sheet_rows(content: bytes, sheets: str = "first") -> Iterator[tuple[str, int, list]]:
    """Yield (sheet name, row number, cell texts) for each row, header row included.

    Rows are dense: missing cells are None and rows skipped in the file come
    back empty. Numbers render as their shortest decimal text, booleans as
    TRUE / FALSE, date serials as 'YYYY-MM-DD HH:MM:SS'.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in zf.namelist():
            for _, el in ET.iterparse(zf.open("xl/sharedStrings.xml"), events=("end",)):
                if el.tag == _M + "si":
                    shared.append(_text_of(el))
                    el.clear()
        dates = _date_styles(zf)
        chosen = _sheets(zf)
        if sheets == "first":
            chosen = chosen[:1]
        for name, part in chosen:
            for number, values in _sheet_rows(zf, part, shared, dates):
                yield name, number, values


def _sheet_rows(zf: zipfile.ZipFile, part: str, shared: list[str], dates: set[int]) -> Iterator[tuple[int, list]]:
    """Row numbers and cell texts of a sheet, the quick way as far as its XML is plain."""
    given, whole = yield from _plain_rows(zf, part, shared, dates)
    if not whole:
        yield from islice(_parsed_rows(zf, part, shared, dates), given, None)


# The start of a sheet, a row and a cell as exports write them: no formulas, rich text or comments.
_PLAIN_SHEET = re.compile(rb'(?:<\?xml version="1.0" encoding="(?:UTF|utf)-8"[^<>]*\?>\s*)?<worksheet xmlns="' + _NS_MAIN.encode() + rb'"')
_PLAIN_ROW = re.compile(r'<row r="(\d+)"[^<>]*>')
_PLAIN_CELL = re.compile(
    r'<c r="([A-Z]+)\d+"(?: s="(\d+)")?(?:/>'
    r'| t="(inlineStr)"><is><t(?: xml:space="preserve")?>([^<]*)</t></is></c>'
    r'|(?: t="([a-z]+)")?><v>([^<]*)</v></c>)')
_OTHER_ENTITY = re.compile("&(?!(?:amp|lt|gt|quot|apos);)")
_QUOTES = {"&quot;": '"', "&apos;": "'"}
# Bytes of a sheet that are read at a time.
_PIECE = 256 * 1024


def _plain_cells(text: str, rows: list[str]) -> list[list[tuple]] | None:
    """The cells of each of ``rows``, or None if their ``text`` holds anything but plain rows and cells."""
    if any(mark in text for mark in ("<!", "<?", "xmlns", "\r")) or _OTHER_ENTITY.search(text):
        return None
    cells = [_PLAIN_CELL.findall(row) for row in rows]
    opened = text.count("<c ")
    tags = 2 * len(rows) + opened + text.count("</c>") + 2 * text.count("<v>") + 4 * text.count("<is>")
    return cells if sum(map(len, cells)) == opened and text.count("<") == tags else None


def _plain_rows(zf: zipfile.ZipFile, part: str, shared: list[str], dates: set[int]) -> Iterator[tuple[int, list]]:
    """Rows of a sheet without parsing its XML, up to the first piece that isn't plain.

    Returns how many rows that were, and whether it was the whole sheet.
    """
    given = last = 0
    columns: dict[str, int] = {}
    with zf.open(part) as source:
        rest = source.read(_PIECE)
        start = rest.find(b"<sheetData>")
        if start < 0 or b"<!" in rest[:start] or not _PLAIN_SHEET.match(rest):
            return given, False
        rest = rest[start + len(b"<sheetData>"):]
        while not rest.startswith(b"</sheetData>"):
            end = rest.rfind(b"</row>") + len(b"</row>")
            if end < len(b"</row>"):
                more = source.read(_PIECE)
                if not more:
                    return given, False
                rest += more
                continue
            text, rest = rest[:end].decode("utf-8"), rest[end:]
            rows = text.split("</row>")[:-1]
            numbers = [_PLAIN_ROW.match(row) for row in rows]
            cells = _plain_cells(text, rows)
            if cells is None or None in numbers:
                return given, False
            for found, row in zip(numbers, cells):
                number = int(found[1])
                while last + 1 < number:
                    last += 1
                    given += 1
                    yield last, []
                values: list = []
                for letters, style, inline, content, kind, raw in row:
                    col = columns.get(letters)
                    if col is None:
                        col = columns[letters] = _column_index(letters)
                    while len(values) < col:
                        values.append(None)
                    if inline:
                        if "&" in content:
                            content = unescape(content, _QUOTES)
                        values.append(_decode_text(content) if "_x" in content else content)
                    elif kind == "s" and raw:
                        values.append(shared[int(raw)])
                    else:
                        values.append(_value_text(kind or "n", unescape(raw, _QUOTES), style, shared, dates) if raw else None)
                last = number
                given += 1
                yield number, values
    return given, True


def _parsed_rows(zf: zipfile.ZipFile, part: str, shared: list[str], dates: set[int]) -> Iterator[tuple[int, list]]:
    """Rows of a sheet with any XML that a workbook may hold."""
    last = 0
    for _, el in ET.iterparse(zf.open(part), events=("end",)):
        if el.tag != _M + "row":
            continue
        number = int(el.get("r")) if el.get("r") else last + 1
        while last + 1 < number:
            last += 1
            yield last, []
        values: list = []
        for c in el.findall(_M + "c"):
            ref = c.get("r")
            col = _column_index(ref) if ref else len(values)
            while len(values) < col:
                values.append(None)
            values.append(_cell_text(c, shared, dates))
        last = number
        yield number, values
        el.clear()


def _cell_text(c, shared: list[str], dates: set[int]):
    kind = c.get("t", "n")
    if kind == "inlineStr":
        node = c.find(_M + "is")
        return _text_of(node) if node is not None else None
    v = c.find(_M + "v")
    if v is None or v.text is None:
        return None
    return _value_text(kind, v.text, c.get("s"), shared, dates)


def _value_text(kind: str, raw: str, style: str | None, shared: list[str], dates: set[int]) -> str:
    """The text of a cell's stored value."""
    if kind == "s":
        return shared[int(raw)]
    if kind == "str":
        return _decode_text(raw)
    if kind == "b":
        return "TRUE" if raw.strip() in ("1", "true") else "FALSE"
    if kind == "e":
        return raw
    number = float(raw)
    if style and int(style) in dates:
        stamp = _EXCEL_EPOCH + dt.timedelta(days=number)
        return stamp.replace(microsecond=round(stamp.microsecond / 1000) * 1000 % 1_000_000).strftime(
            "%Y-%m-%d %H:%M:%S")
    return render_number(number)


def read_rows(content: bytes, path: str, columns: Sequence[str], aliases: dict[str, str] | None = None,
              sheets: str = "first", batch: int = 20000) -> Iterator[pd.DataFrame]:
    """Rows of a workbook's sheets as text DataFrames with ``_file``, ``_sheet`` and ``columns``.

    Headers are matched ignoring case and surrounding spaces, directly or
    through ``aliases`` (display header to column name). A sheet lacking one of
    ``columns`` raises ``ValueError`` naming it.
    """
    aliases = {k.strip().lower(): v for k, v in (aliases or {}).items()}
    wanted = list(columns)
    positions: dict[str, int] = {}
    current = None
    buffer: list[list] = []

    def flush():
        frame = pd.DataFrame(buffer, columns=["_file", "_sheet", *wanted], dtype=object)
        buffer.clear()
        return frame

    for sheet, number, values in iter_sheet_rows(content, sheets):
        if sheet != current:
            if buffer:
                yield flush()
            current, positions = sheet, {}
        if number == 1:
            for i, header in enumerate(values):
                key = (header or "").strip().lower()
                name = aliases.get(key, key)
                if name in wanted and name not in positions:
                    positions[name] = i
            for name in wanted:
                if name not in positions:
                    raise ValueError(f"{path} [{sheet}]: missing column '{name}'")
            continue
        buffer.append([path, sheet, *[values[positions[c]] if positions[c] < len(values) else None
                                      for c in wanted]])
        if len(buffer) >= batch:
            yield flush()
    if buffer:
        yield flush()


def sheet_row_counts(content: bytes, path: str) -> list[tuple[str, str, int]]:
    """(file, sheet, data rows) for every sheet of a workbook, empty sheets included."""
    counts: dict[str, int] = {name: 0 for name, _ in sheet_names(content)}
    for sheet, number, _ in iter_sheet_rows(content, "all"):
        counts[sheet] = max(counts[sheet], number - 1)
    return [(path, sheet, n) for sheet, n in counts.items()]
