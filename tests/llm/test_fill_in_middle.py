"""Fill-in-the-middle texts against cuts made with plain regular expressions."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from tillstream.llm import fill_in_middle
from tillstream.llm.fill_in_middle import PositionSet

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
#: Made-up texts, some with the markers in them.
TEXTS = ["one two  three\n", "  é ñandú 漢字 \t", " ", "word", "", None, "has <P> in it", "<S>", "a<P b <", "<" * 9, "x" * 70000,
         "long text here " * 9000, "a b " * 40000, " " * 70000 + "end"]


def plain_row(doc_id, text, unit):
    text = text or ""
    tokens = list(text) if unit == "character" else TOKEN.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    one, two = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(t) for t in (tokens[:one], tokens[one:two], tokens[two:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit", ["word", "character"])
def test_cuts_and_restored_texts(spark, unit):
    rows = [(i, t, "a", "b") for i, t in enumerate(TEXTS * 8)] + [(None, TEXTS[0], "a", "b")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, first_draw string")
    made = fill_in_middle.rearrange_documents(docs, unit)
    got = made.withColumn("back", fill_in_middle.restored(made.output, made.form)).collect()
    assert len(got) == len(rows)
    texts = {i: t for i, t, *_ in rows}
    for r in got:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_row(r.doc_id, texts[r.doc_id], unit)
        assert r.back == (texts[r.doc_id] or "")
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle.rearrange_documents(docs.limit(0)).count() == 0


def test_position_set_selects_from_every_kind_of_container():
    rng = np.random.default_rng(1)
    sparse = np.sort(rng.choice(65536, 900, replace=False))
    dense = np.sort(rng.choice(65536, 30000, replace=False)) + 65536
    runs = np.concatenate([np.arange(5, 20000), np.arange(30000, 65536)]) + 5 * 65536
    positions = np.concatenate([sparse, dense, runs])
    borders = PositionSet(positions)
    assert [form for form, *_ in borders.containers] == ["array", "bitmap", "runs"]
    assert (borders.select(np.arange(len(positions))) == positions).all()
    assert len(PositionSet(positions[:0]).select(np.zeros(0, int))) == 0
