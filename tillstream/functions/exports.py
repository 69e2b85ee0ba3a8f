"""Readers that cut CSV and JSON exports of any size into records, for ``mapInArrow`` tasks.

Both read one file at a time and pass records on in chunks; small files share them. Input batches carry
``text`` and string key columns, which are copied to every record.
"""

from __future__ import annotations

import csv
import io
import json
import re
import sys

import pyarrow as pa
import pyarrow.compute

#: An output batch ends after so many records, or with the text that brings its texts to so many characters.
CHUNK = 2000
CHUNK_TEXT = 4 << 20


def _records(batches, read, columns):
    for batch in batches:
        keys = [n for n in batch.schema.names if n != "text"]
        kinds = dict.fromkeys(keys, pa.string()) | columns
        chunk, length = [], 0
        for i in range(batch.num_rows):
            fixed = [batch.column(k)[i].as_py() for k in keys]
            text = batch.column("text")[i].as_py()
            length += len(text or "")
            for record in read(text) if text is not None else ():
                chunk.append((*fixed, *record))
                if len(chunk) == CHUNK:
                    yield _batch(chunk, kinds)
                    chunk = []
            if chunk and length >= CHUNK_TEXT:
                yield _batch(chunk, kinds)
                chunk, length = [], 0
        if chunk:
            yield _batch(chunk, kinds)


def _batch(chunk, kinds):
    return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*chunk), kinds.values())], names=list(kinds))


def _csv_records(text):
    """``(number, fields, whether it is the last with any field)``; quoted fields may hold line breaks."""
    csv.field_size_limit(sys.maxsize)
    last, blanks = None, []
    for number, fields in enumerate(csv.reader(io.StringIO(text, newline=""))):
        if not fields:
            blanks.append((number, fields, False))
            continue
        if last:
            yield (*last, False)
            yield from blanks
        last, blanks = (number, fields), []
    if last:
        yield (*last, True)
    yield from blanks


def csv_records(batches):
    """Records of CSV texts as ``rec_no, f, is_last``."""
    return _records(batches, _csv_records, {"rec_no": pa.int32(), "f": pa.list_(pa.string()), "is_last": pa.bool_()})


_GAP = re.compile(r"[ \t\n\r]*")


def _elements(text):
    """Bounds of the elements of a JSON array; raises ``ValueError`` if it is damaged or holds no objects only."""
    decode, at = json.JSONDecoder().raw_decode, _GAP.match(text).end()
    if text[at:at + 1] != "[":
        raise ValueError("not an array")
    at = _GAP.match(text, at + 1).end()
    more = text[at:at + 1] != "]"
    while more:
        value, end = decode(text, at)
        if not isinstance(value, dict):
            raise ValueError("not an object")
        yield at, end
        at = _GAP.match(text, end).end()
        more = text[at:at + 1] == ","
        if more:
            at = _GAP.match(text, at + 1).end()
    if text[at:at + 1] != "]" or _GAP.match(text, at + 1).end() != len(text):
        raise ValueError("no end")


def _json_objects(text):
    try:
        bounds = list(_elements(text))
    except (ValueError, RecursionError):
        return
    for start, end in bounds:
        yield (text[start:end],)


def json_objects(batches):
    """Objects of JSON array texts as ``element``; a text that is not a whole array of objects has none."""
    return _records(batches, _json_objects, {"element": pa.string()})


def _parts(payload):
    """``(path, node without its children)`` of a MIME tree in pre-order, at any depth."""
    try:
        todo = [([], json.loads(payload))]
    except (TypeError, ValueError, RecursionError):
        yield [], payload
        return
    while todo:
        path, node = todo.pop()
        children = node.pop("parts", None) if isinstance(node, dict) else None
        yield path, json.dumps(node, ensure_ascii=False)
        if isinstance(children, list):
            todo += [([*path, i], child) for i, child in reversed(list(enumerate(children)))]


def mime_nodes(batches):
    """Nodes of MIME trees as ``part_path, json``."""
    return _records(batches, _parts, {"part_path": pa.list_(pa.int32()), "json": pa.string()})


def below_header(batches, title):
    """Add ``below_header`` to sheet rows: whether an earlier row of the sheet has ``title`` in its first cell.

    The rows of a sheet arrive in order and in one task, so one flag per sheet is all there is to remember.
    """
    found = False
    for batch in batches:
        flags = []
        for number, cells in zip(batch["row_no"].to_pylist(), pa.compute.list_slice(batch["cells"], 0, 1).to_pylist()):
            if not number:
                found = False
            flags.append(found)
            found = found or bool(cells and cells[0] and (cells[0]["value"] or "").strip() == title)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(flags, pa.bool_())], names=[*batch.schema.names, "below_header"])
