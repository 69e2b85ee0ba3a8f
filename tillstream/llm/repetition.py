"""Quality rules on repetition within a text.

Rolling hashes of word n-grams of several lengths show which words lie inside an n-gram that the text
repeats. A text is rejected if too many of its characters lie in repeated n-grams or repeated lines,
if it is very short, or if most of its words lie in repeated three-word windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillstream.llm import arrays
from tillstream.llm.tables import text_column
from tillstream.sources.lake import read_table

MIN_WORDS = 50
MAX_REPEATED_WORDS_PERCENT = 50
#: Largest share of a text's characters in n-grams that repeat an earlier one, by length in words.
MAX_COVERAGE = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of a text's characters in lines that repeat an earlier one.
MAX_DUPLICATE_LINE_CHARS = 0.20

SYMBOLS = arrays.table_of(b"#*$%&|<>")
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "dup_line_chars"]
_COVERED = [f"dup_{n}gram_chars" for n in MAX_COVERAGE]
SCHEMA = ("doc_id long, " + ", ".join(f"{c} long" for c in _COUNTS + _COVERED) + ", base_failed boolean, kept boolean")


def _measure(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The counts of each text in a slice."""
    words = arrays.Pieces(data, offsets)
    texts = len(offsets) - 1
    letters = ~arrays.WHITE_SPACE[data] & (data & 0xC0 != 0x80)
    before = np.concatenate([[0], np.cumsum(letters)])
    chars = before[words.end] - before[words.start]
    of_text = lambda mask, weight=None: np.bincount(words.row[mask], None if weight is None else weight[mask], texts).astype(np.int64)
    out = {"n_words": np.diff(words.first), "word_chars": arrays.per_text(letters, offsets),
           "n_symbols": arrays.per_text(SYMBOLS[data], offsets)}

    lines = arrays.Pieces(data, offsets, arrays.LINE_BREAK)
    has_word = before[lines.end] > before[lines.start]
    _, again = arrays.repeated(arrays.mix(lines.hash ^ arrays.mix(lines.row.astype(np.uint64))))
    again &= has_word
    out["n_lines"] = np.bincount(lines.row[has_word], minlength=texts)
    out["n_dup_lines"] = np.bincount(lines.row[again], minlength=texts)
    out["dup_line_chars"] = np.bincount(lines.row[again], (before[lines.end] - before[lines.start])[again], texts).astype(np.int64)

    # an n-gram can only repeat where the shorter one at the same word does, so the search narrows
    at = words.windows(3)
    for n in (3, *MAX_COVERAGE):
        at = at[at + n <= len(words)]
        at = at[words.row[at] == words.row[at + n - 1]]
        keys = arrays.joined(words.hash, n)[at] if len(at) else np.zeros(0, np.uint64)
        twice, again = arrays.repeated(arrays.mix(keys ^ arrays.mix(words.row[at].astype(np.uint64))))
        if n == 3:
            out["n_repeat_words"] = of_text(arrays.covered(at[twice], n, len(words)))
        else:
            out[f"dup_{n}gram_chars"] = of_text(arrays.covered(at[again], n, len(words)), chars)
        at = at[twice]
    return out


def _rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in arrays.slices(batch["text"]):
            m = _measure(data, offsets)
            failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_WORDS_PERCENT * m["n_words"])
            kept = ~failed & (m["dup_line_chars"] <= MAX_DUPLICATE_LINE_CHARS * m["word_chars"])
            for n, most in MAX_COVERAGE.items():
                kept &= m[f"dup_{n}gram_chars"] <= most * m["word_chars"]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(first, last - first), *[pa.array(m[c].astype(np.int64)) for c in _COUNTS + _COVERED],
                 pa.array(failed), pa.array(kept)],
                names=["doc_id", *_COUNTS, *_COVERED, "base_failed", "kept"])


def repetition_report(docs: DataFrame) -> DataFrame:
    """Repetition counts of each text and whether it is kept; one row per row of ``docs``.

    Words are split at ASCII white space. ``n_repeat_words`` counts words in three-word windows found
    twice or more in the text; ``dup_<n>gram_chars`` the characters in n-grams that repeat an earlier one;
    ``n_dup_lines`` lines equal to an earlier one. ``base_failed`` marks texts under ``MIN_WORDS``
    words or with over half their words repeated; ``kept`` is false for these and for texts over one
    of the coverage limits. A null or blank text has no words and is not kept. Repeated rows are
    judged alike; columns other than ``doc_id`` and ``text`` are ignored.
    """
    return text_column(docs).mapInArrow(_rate, SCHEMA)


def document_repetition(spark: SparkSession, root: str) -> DataFrame:
    """Repetition report on all ``documents``."""
    return repetition_report(read_table(spark, root, "documents"))
