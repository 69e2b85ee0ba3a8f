"""Read the first worksheet of an XLSX workbook with the standard library.

This is the per-file helper behind the ``sheet_rows`` job; Spark distributes the files and this code
turns one workbook's bytes into numbered rows of typed cells. It understands shared, inline and rich
strings, booleans, formula cached values, date styles (built-in and custom formats) and both date
epochs. Rows are numbered from 0 including blank rows, cut after the last row with data, and padded
to the widest row. Sheets of any size can be read: small ones as a whole, which is faster, large ones row by row.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from itertools import islice
from xml.etree import ElementTree as ET

NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that display dates or times (ECMA-376 18.8.30).
BUILTIN_DATE_FORMATS = set(range(14, 23)) | {45, 46, 47}

#: Rows of one sheet that are passed on together, and cells that are kept while its width is worked out.
CHUNK_ROWS = 1000
KEPT_CELLS = 500_000
#: Sheets of up to so many bytes of XML are parsed as a whole.
WHOLE_BYTES = 4 << 20
READ_BYTES = 16 << 10


class WorkbookError(Exception):
    """The bytes are not a readable XLSX workbook."""


def _is_date_format(code: str) -> bool:
    stripped = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.|_.|\*.', "", code)
    return bool(re.search(r"[dmyhs]", stripped, re.IGNORECASE))


def _col_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if "A" <= ch <= "Z":
            n = n * 26 + (ord(ch) - 64)
        elif "a" <= ch <= "z":
            n = n * 26 + (ord(ch) - 96)
        else:
            break
    return n - 1


def _text_of(si) -> str:
    """Concatenated text of a string item: plain text or rich runs; phonetic hints are skipped."""
    parts = []
    for child in si:
        if child.tag == NS + "t":
            parts.append(child.text or "")
        elif child.tag == NS + "r":
            t = child.find(NS + "t")
            parts.append((t.text or "") if t is not None else "")
    return "".join(parts)


def format_number(raw: str) -> str:
    """Shortest decimal text of a numeric cell; whole numbers carry no ``.0``."""
    f = float(raw)
    if f.is_integer() and abs(f) < 1e16:
        return str(int(f))
    return repr(f)


def excel_datetime(serial: float, date1904: bool) -> datetime:
    if date1904:
        base = datetime(1904, 1, 1)
    else:
        base = datetime(1899, 12, 30)
        if serial < 60:
            serial += 1
    day, frac = divmod(serial, 1)
    ms = round(frac * 86400 * 1000)
    return base + timedelta(days=int(day), milliseconds=ms)


def format_datetime(dt: datetime) -> str:
    if dt.hour == dt.minute == dt.second == dt.microsecond == 0:
        return dt.strftime("%Y-%m-%d")
    return str(dt)


def _resolve(base_dir: str, target: str) -> str:
    if target.startswith("/"):
        return target.lstrip("/")
    return posixpath.normpath(posixpath.join(base_dir, target))


def read_first_sheet(data: bytes) -> Iterator[tuple[int, list]]:
    """Width and cells of each row of the first worksheet; cells are ``(kind, value)`` or ``None``.

    Rows are padded to the widest one and end with the last that has a value; the width is the row's own.
    The whole sheet is read before its first row is passed on, so damage anywhere in it gives no rows.
    """
    if not data:
        raise WorkbookError("empty file")
    try:
        archive = zipfile.ZipFile(io.BytesIO(data))
    except Exception as exc:
        raise WorkbookError("not a zip archive (legacy .xls or corrupt)") from exc
    try:
        return _read(archive)
    except WorkbookError:
        raise
    except Exception as exc:  # damaged bytes can fail in the archive, the XML or any cell
        raise WorkbookError(f"unreadable workbook: {type(exc).__name__}: {exc}") from exc


def _read(zf: zipfile.ZipFile) -> Iterator[tuple[int, list]]:
    names = set(zf.namelist())
    wb_path = "xl/workbook.xml"
    if "_rels/.rels" in names:
        for rel in ET.fromstring(zf.read("_rels/.rels")).iter(PKG_REL_NS + "Relationship"):
            if rel.get("Type", "").endswith("/officeDocument"):
                wb_path = _resolve("", rel.get("Target"))
    wb_dir = posixpath.dirname(wb_path)
    wb = ET.fromstring(zf.read(wb_path))
    date1904 = False
    pr = wb.find(NS + "workbookPr")
    if pr is not None and pr.get("date1904") in ("1", "true"):
        date1904 = True
    first = wb.find(f"{NS}sheets/{NS}sheet")
    if first is None:
        raise WorkbookError("workbook has no sheets")
    rid = first.get(REL_NS + "id")

    rels_path = posixpath.join(wb_dir, "_rels", posixpath.basename(wb_path) + ".rels")
    targets, sst_path, styles_path = {}, None, None
    if rels_path in names:
        for rel in ET.fromstring(zf.read(rels_path)).iter(PKG_REL_NS + "Relationship"):
            tgt = _resolve(wb_dir, rel.get("Target"))
            targets[rel.get("Id")] = tgt
            typ = rel.get("Type", "")
            if typ.endswith("/sharedStrings"):
                sst_path = tgt
            elif typ.endswith("/styles"):
                styles_path = tgt
    sheet_path = targets.get(rid) or posixpath.join(wb_dir, "worksheets/sheet1.xml")
    sst_path = sst_path or (posixpath.join(wb_dir, "sharedStrings.xml")
                            if posixpath.join(wb_dir, "sharedStrings.xml") in names else None)
    styles_path = styles_path or (posixpath.join(wb_dir, "styles.xml")
                                  if posixpath.join(wb_dir, "styles.xml") in names else None)

    shared = []
    if sst_path and sst_path in names:
        for si in ET.fromstring(zf.read(sst_path)).iter(NS + "si"):
            shared.append(_text_of(si))

    date_styles = set()
    if styles_path and styles_path in names:
        st = ET.fromstring(zf.read(styles_path))
        custom = {}
        nf = st.find(NS + "numFmts")
        if nf is not None:
            for f in nf.findall(NS + "numFmt"):
                custom[int(f.get("numFmtId"))] = f.get("formatCode", "")
        xfs = st.find(NS + "cellXfs")
        if xfs is not None:
            for i, xf in enumerate(xfs.findall(NS + "xf")):
                fid = int(xf.get("numFmtId", "0"))
                if fid in BUILTIN_DATE_FORMATS or (fid in custom and _is_date_format(custom[fid])):
                    date_styles.add(i)

    def rows() -> Iterator[tuple[int, int, dict]]:
        number = -1
        for element in _row_elements(zf, sheet_path):
            at = int(element.get("r")) - 1 if element.get("r") else number + 1
            if at <= number:
                raise WorkbookError("rows out of order")
            number, cells, next_col = at, {}, 0
            for c in element.findall(NS + "c"):
                next_col = _col_index(c.get("r")) if c.get("r") else next_col
                cells[next_col] = _cell(c, shared, date_styles, date1904)
                next_col += 1
            yield number, max(cells, default=-1) + 1, cells

    width, last, kept, n_cells = 0, -1, [], 0
    for row in rows():
        width, n_cells = max(width, row[1]), n_cells + row[1]
        if any(v is not None for v in row[2].values()):
            last = row[0]
        if n_cells <= KEPT_CELLS:
            kept.append(row)
    return _padded(kept if n_cells <= KEPT_CELLS else rows(), width, last)


def _row_elements(zf: zipfile.ZipFile, sheet_path: str) -> Iterator[ET.Element]:
    """The row elements of a sheet; those of a large one are dropped once the next is asked for."""
    with zf.open(sheet_path) as stream:
        if zf.getinfo(sheet_path).file_size <= WHOLE_BYTES:
            parser = ET.XMLParser()
            while data := stream.read(READ_BYTES):
                parser.feed(data)
            yield from parser.close().iter(NS + "row")
            return
        above = []
        for event, element in ET.iterparse(stream, ("start", "end")):
            if event == "start":
                above.append(element)
                continue
            above.pop()
            if element.tag == NS + "row":
                yield element
                above[-1].clear()  # rows read so far are not needed again


def _padded(rows: Iterable[tuple[int, int, dict]], width: int, last: int) -> Iterator[tuple[int, list]]:
    number = 0
    for at, own, cells in rows:
        if at > last:
            break
        yield from ((0, [None] * width) for _ in range(number, at))
        yield own, [cells.get(i) for i in range(width)]
        number = at + 1


def _cell(c, shared, date_styles, date1904):
    t = c.get("t", "n")
    v = c.find(NS + "v")
    raw = v.text if v is not None else None
    if t == "inlineStr":
        is_ = c.find(NS + "is")
        return ("string", _text_of(is_)) if is_ is not None else None
    if raw is None:
        return None
    if t == "s":
        return ("string", shared[int(raw)])
    if t in ("str", "e"):
        return ("string", raw)
    if t == "b":
        return ("bool", "True" if raw.strip() in ("1", "true") else "False")
    if t == "d":
        return ("date", format_datetime(datetime.fromisoformat(raw.strip().rstrip("Z"))))
    style = int(c.get("s", "0"))
    if style in date_styles:
        return ("date", format_datetime(excel_datetime(float(raw), date1904)))
    return ("number", format_number(raw))


def sheet_batches(batches):
    """``mapInArrow`` body: rows of files in, rows of their first sheets out.

    Input batches carry ``content`` (bytes) plus any string key columns, which are copied to every
    output row next to ``row_no``, ``cells``, ``width`` and ``error``. A workbook that cannot be read yields
    one row with ``error`` set and no cells.
    """
    import pyarrow as pa

    cell_type = pa.struct([("kind", pa.string()), ("value", pa.string())])
    for batch in batches:
        keys = [n for n in batch.schema.names if n != "content"]

        def out(i, numbers, cells, widths, error=None):
            arrays = [pa.array([batch.column(k)[i].as_py()] * len(numbers), pa.string()) for k in keys]
            arrays += [pa.array(numbers, pa.int32()), pa.array(cells, pa.list_(cell_type)), pa.array(widths, pa.int32()),
                       pa.array([error] * len(numbers), pa.string())]
            return pa.RecordBatch.from_arrays(arrays, names=keys + ["row_no", "cells", "width", "error"])

        for i in range(batch.num_rows):
            try:
                rows = enumerate(read_first_sheet(batch.column("content")[i].as_py()))
            except WorkbookError as exc:
                yield out(i, [None], [None], [None], str(exc))
                continue
            while chunk := list(islice(rows, CHUNK_ROWS)):
                yield out(i, [n for n, _ in chunk],
                          [[c and {"kind": c[0], "value": c[1]} for c in cells] for _, (_, cells) in chunk],
                          [width for _, (width, _) in chunk])
