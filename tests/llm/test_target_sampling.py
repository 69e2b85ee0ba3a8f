"""Resampling towards a target against the same rule in plain Python."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillstream.llm import target_sampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [zlib.crc32(f.encode()) % 10000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain_sample(rows, target):
    s, t = (collections.Counter(b for text in texts for b in features(text)[1]) for texts in ([r[1] for r in rows], target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
    out, long_enough = {}, []
    for i, text, *_ in rows:
        words, buckets = features(text)
        weight = sum(map(gain, buckets)) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
        long_enough += [i] if len(words) >= 20 else []
    for rank, i in enumerate(sorted(long_enough, key=lambda i: (-out[i][2], i))[:25 * len(long_enough) // 100], 1):
        out[i][3] = rank
    return out


def test_sample_equals_plain_rule(spark):
    rng = random.Random(9)
    # made-up words, among them very long ones, digits and letters beyond ASCII
    vocabulary = ["".join(rng.choice("abcdé9") for _ in range(rng.randint(1, 9))) for _ in range(300)] + ["w" * 64, "v" * 65, "u" * 3000]
    prose = lambda n, k: ", ".join(rng.choice(vocabulary[-k:]) for _ in range(n))
    texts = [prose(rng.randint(1, 80), rng.choice([50, 300])) for _ in range(300)] + [None, "", "  .", "A", "One two", prose(30000, 300)]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts + texts[:20])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string, weight string")
    target = [prose(40, 50) for _ in range(10)] + [None]
    got = target_sampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"))
    assert {r.doc_id: list(r)[1:] for r in got.collect()} == plain_sample(rows, target)


def test_rows_without_id_repeated_rows_and_empty_tables(spark):
    text = " ".join("abcdefghijklmnopqrstuvwxyz")
    docs = spark.createDataFrame([(None, text)] * 6 + [(4, text)] * 6, "doc_id long, text string")
    target = docs.select("text").limit(0)
    ranks = sorted(r.rank for r in target_sampling.resample(docs, target).collect() if r.rank)
    assert ranks == [1, 2, 3]
    assert target_sampling.resample(docs.limit(0), target).count() == 0


@pytest.mark.parametrize("n", [1, 37, 500, 999, 1000])
def test_highest_with_many_ties(spark, n):
    scores = np.repeat([5, 7, 7, 7, -3, 100, 6, 7, 7, 5], 100).tolist()
    rows = [(score, i * 7 % 1000, i) for i, score in enumerate(scores)]
    drawn, left = target_sampling.highest(spark.createDataFrame(rows, "score long, doc_id long, row long"), n)
    want = sorted(rows, key=lambda r: (-r[0], r[1]))[:n]
    assert [tuple(r)[:3] for r in drawn.orderBy("rank").select("score", "doc_id", "row", "rank").collect()] == want
    assert left.count() == 1000 - n and drawn.agg(F.max("rank")).first()[0] == n
