"""Labelled values in printed documents and messages.

One pass over a text lists every place at which a known label is followed by a value of the right shape, wherever
on a line it stands. A label with something else behind it (``FECHA: PENDIENTE``) is no such place, so the first
entry of a label is its first valid value. Jobs take their fields from this list and don't search the text again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions import text as tx

MONEY = r"\s+Bs\s*[-\d.,]+"
NUMBER = r"\s+\d+"
#: The rest of the line; when that is empty, the next line with text.
LINE = r"\s*[^\n]*"


def computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that the optimiser doesn't copy into the expressions and filters that use it.

    A generator of one element keeps it apart; as a plain projection it would run once for every use.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def labelled(text: str, shapes: dict[str, str], line_start: tuple[str, ...] = (), ignore_case: bool = False) -> Column:
    """``array<string>``: each place in column ``text`` where a label has a value, as label and value, in order.

    ``shapes`` maps a label to the pattern of what follows it; labels in ``line_start`` count at the start of a
    line only. Places may overlap: a value can hold the next label.
    """
    places = "|".join(("^" if label in line_start else "") + tx.java_quote(label) + shape for label, shape in shapes.items())
    initials = "".join(sorted({tx.java_quote(label[0]) for label in shapes}))
    return F.regexp_extract_all(F.col(text), F.lit(f"(?dmU{'i' if ignore_case else ''})(?=[{initials}])(?=({places}))"), F.lit(1))


def value(found: Column, *labels: str) -> Column:
    """The stripped value of the first place of a label (or of several of one length); null without a value."""
    names = [label.upper() for label in labels]
    entry = F.get(F.filter(found, lambda e: F.upper(F.substring(e, 1, len(names[0]))).isin(names)), F.lit(0))
    return F.nullif(tx.ustrip(F.substring(entry, len(names[0]) + 1, 1 << 30)), F.lit(""))


def money(value_: Column) -> Column:
    """The amount behind the last currency sign of a value such as ``Bs 1.234,56``."""
    return tx.ve_amount(F.substring_index(value_, "Bs", -1))


def around(text: str, phrase: str) -> Column:
    """The text of the line before the first occurrence of ``phrase`` that has any, and all that follows it.

    A struct of ``before`` and ``after``, null if there is none. ``phrase`` is a pattern, its case is ignored.
    """
    parts = F.split(F.col(text), f"(?iU){phrase}")
    pairs = F.zip_with(F.slice(parts, F.lit(1), F.size(parts) - 1), F.slice(parts, F.lit(2), F.size(parts)),
                       lambda before, after: F.struct(tx.ustrip(F.substring_index(before, "\n", -1)).alias("before"), after.alias("after")))
    return F.get(F.filter(pairs, lambda p: (p["before"] != "") & p["after"].isNotNull()), F.lit(0))


def lines(text: str) -> Column:
    """``array<string>``: the stripped lines of column ``text`` that are not blank.

    Columns are padded with long runs of spaces; the pattern looks at each run once, from its start.
    """
    return F.array_remove(F.split(F.col(text), r"(?U)^\s++|(?<![^\S\n])[^\S\n]*+\n\s*+|(?<!\s)\s++\z"), "")
