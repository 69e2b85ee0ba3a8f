"""Column functions that clean raw document text: decoding, stripping, regex fields, amounts, dates.

Every function returns a Spark ``Column`` built from JVM-side expressions, so the work stays inside
whole-stage code generation and scales with the number of files rather than going through Python.

Regex flags: printed documents are matched with ``(?dU)`` — ``d`` (UNIX_LINES) makes ``\\n`` the only
line terminator, as in the line-oriented source formats, and ``U`` makes ``\\s`` and ``\\d`` Unicode
aware so a no-break space counts as whitespace.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Flags for single-line, case-sensitive document patterns and their multi-line variant.
FLAGS = "(?dU)"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(content) -> Column:
    """Bytes to text as UTF-8, replacing invalid sequences with U+FFFD; CRLF becomes LF."""
    c = col_(content)
    valid = F.make_valid_utf8(c.cast("string"))
    return F.regexp_replace(valid, "\r\n", "\n")


def decode_latin1(content) -> Column:
    """Bytes to text as ISO-8859-1 (every byte is a character)."""
    return F.decode(col_(content), "ISO-8859-1")


#: What counts as whitespace in patterns with the flag ``U``.
WHITESPACE = "".join(map(chr, [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def ustrip(c) -> Column:
    """Strip leading and trailing Unicode whitespace (Spark's ``trim`` only removes spaces by default)."""
    return F.btrim(col_(c), F.lit(WHITESPACE))


_VE_NUMBER = r"^-?(\d+\.?\d*|\.\d+)$"
_US_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def ve_amount(raw) -> Column:
    """Read an amount printed as ``1.234,56`` (optionally followed by `` Bs``).

    Removes `` Bs`` and every dot, turns the comma into a decimal point, strips, and casts. Empty or
    unparseable values give null, so ``1,2,3`` and ``-`` are null and ``12.5`` reads as 125.
    """
    s = ustrip(F.replace(F.replace(F.replace(col_(raw), F.lit(" Bs"), F.lit("")), F.lit("."), F.lit("")),
                         F.lit(","), F.lit(".")))
    return F.when(F.regexp_like(s, F.lit(_VE_NUMBER)), s.cast("double"))


def us_amount(raw) -> Column:
    """Read an amount printed as ``1,234.50``: drop commas, strip, cast; unparseable gives null."""
    s = ustrip(F.replace(col_(raw), F.lit(","), F.lit("")))
    return F.when(F.regexp_like(s, F.lit(_US_NUMBER)), s.cast("double"))


def dmy_dash_date(c) -> Column:
    """``dd-mm-yyyy`` text (two-digit day and month, four-digit year) to a date; invalid is null."""
    s = ustrip(col_(c))
    return F.when(F.regexp_like(s, F.lit(r"^\d{1,2}-\d{1,2}-\d{4}$")), F.try_to_date(s, "d-M-yyyy"))


def dmy_slash_date(c) -> Column:
    """``dd/mm/yyyy`` or ``d/m/yyyy`` text to a date; invalid is null."""
    s = ustrip(col_(c))
    return F.when(F.regexp_like(s, F.lit(r"^\d{1,2}/\d{1,2}/\d{4}$")), F.try_to_date(s, "d/M/yyyy"))


def mdy_slash_date(c) -> Column:
    """``mm/dd/yyyy`` text to a date; invalid is null."""
    s = ustrip(col_(c))
    return F.when(F.regexp_like(s, F.lit(r"^\d{1,2}/\d{1,2}/\d{4}$")), F.try_to_date(s, "M/d/yyyy"))


def java_quote(literal: str) -> str:
    """Escape a literal for a Java regex (every non-alphanumeric character is escaped)."""
    return re.sub(r"([^A-Za-z0-9_])", r"\\\1", literal)


def path_segment(path, idx: int) -> Column:
    """1-based segment of a ``/``-separated path; null when absent."""
    return F.try_element_at(F.split(col_(path), "/"), F.lit(idx))


def basename(path) -> Column:
    return F.substring_index(col_(path), "/", -1)


def label_of_path(path) -> Column:
    """Upper-cased first path segment (the site label)."""
    return F.upper(path_segment(path, 1))


def date_of_path(path) -> Column:
    """Date from segments 2-4 (``YYYY/MM/DD``) of a lake path; null when they are not a date."""
    y, m, d = path_segment(path, 2), path_segment(path, 3), path_segment(path, 4)
    s = F.concat_ws("-", y, m, d)
    return F.when(F.regexp_like(s, F.lit(r"^\d{4}-\d{1,2}-\d{1,2}$")), F.try_to_date(s, "yyyy-M-d"))
