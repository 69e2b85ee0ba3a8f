"""License scans against a plain search of every block and every place."""

from __future__ import annotations

import random
import re

import pytest

from tillstream.llm import licenses
from tillstream.llm.licenses import NOTICES, PHRASES, Template

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, label string, row string, words string, block string, token string"


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_report(text):
    """Labels, places and best containment by comparing each template with each block and place."""
    words, places, labels, score = words_of(text), [], {"base": set(), "all": set()}, 0.0
    for t in [*PHRASES, *NOTICES]:
        wanted = words_of(t.text)
        if t.phrase:
            at = [i for i in range(len(words)) if words[i:i + len(wanted)] == wanted]
            places += at
            if at:
                labels["base"].add(t.label), labels["all"].add(t.label)
                score = 1.0
            continue
        reach = 1 << (len(wanted) - 1).bit_length()
        for first in range(0, len(words), reach):
            common = len(set(wanted) & set(words[first:first + 2 * reach]))
            if 100 * common >= licenses.CONTAINMENT * len(set(wanted)):
                labels["all"].add(t.label)
                score = max(score, common / len(set(wanted)))
    listed = lambda names: ",".join(sorted(names))
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            listed(labels["base"]), listed(labels["all"]), pytest.approx(score))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: license words at random, notices with some words left out, and odd rows."""
    rng = random.Random(5)
    vocabulary = sorted({w for t in [*PHRASES, *NOTICES] for w in words_of(t.text)}) + ["é", "zz", "9"]
    texts = [" ".join(rng.choice(vocabulary[:n]) for _ in range(rng.randint(1, 300))) for n in (20, 60, 200) for _ in range(15)]
    for t in [*PHRASES, *NOTICES]:
        kept = [w for w in t.text.split() if rng.random() < 0.95]
        texts.append("plain words before it " * rng.randint(0, 20) + " ".join(kept) + " and after")
        texts.append(t.text.upper())
    texts += ["cc by " * 500, "This work is licensed under CC BY-NC 4.0.", "MIT\nLicense", "ÀCC by", None, "", " .,- ", "x" * 70000]
    return texts + texts[-9:]


def test_report_equals_plain_search(spark, texts):
    docs = spark.createDataFrame([(i, t, "a", "b", "c", "d", "e") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: tuple(r)[1:] for r in licenses.license_report(docs).collect()}
    assert got == {i: plain_report(t) for i, t in enumerate(texts)}


def test_rows_without_id_and_repeated_rows_are_searched_apart(spark):
    docs = spark.createDataFrame([(None, "mit license"), (None, "cc by"), (1, "mit license"), (1, "mit license")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_base, r.labels) for r in licenses.license_report(docs).collect())
    assert got == [(0, 1, "cc-by"), (0, 1, "mit"), (1, 1, "mit"), (1, 1, "mit")]
    assert licenses.license_report(docs.limit(0)).count() == 0


def test_own_templates(spark):
    docs = spark.createDataFrame([(1, "one two three four five"), (2, "five two one four"), (3, "one two")], "doc_id long, text string")
    scanned, matches = licenses.template_matches(docs, [Template("numbers", "one two three four five")], containment=80)
    assert sorted((r.doc_id, r.containment) for r in matches.join(scanned, "row").collect()) == [(1, 1.0), (2, 0.8)]
