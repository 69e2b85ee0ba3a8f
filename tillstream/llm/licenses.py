"""License notices in texts, found by an exact set-similarity join.

A text is cut into overlapping blocks of words and each block is compared, as a set of words, with license
templates. Words are ordered by how often the whole corpus uses them, the rarest first. A block can only hold
the needed share of a template if it holds one of the template's first few words in that order, so blocks
without such a word are never compared; the lengths of both sets and the places of the first common word rule
out most of the others. What is left is compared in full, so that no match is missed and none is guessed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import arrays
from tillstream.llm.tables import stored, text_column
from tillstream.sources.lake import read_table


class Template(NamedTuple):
    """A text to look for. With ``phrase`` its words must stand in order and without gaps."""
    label: str
    text: str
    phrase: bool = False


#: Names by which texts refer to a license.
PHRASES = [
    Template("gpl", "gnu general public license", phrase=True),
    Template("apache", "apache license", phrase=True),
    Template("cc-by", "cc by", phrase=True),
    Template("mit", "mit license", phrase=True),
]
#: Statements that fix a version or variant, and the usual notices in source files.
NOTICES = [
    Template("apache-2.0", "licensed under the apache license version 2.0"),
    Template("gpl-2.0", "licensed under the gnu general public license version 2"),
    Template("gpl-3.0", "licensed under the gnu general public license version 3"),
    Template("cc-by-nc", "licensed under cc by nc"),
    Template("cc-by-nd", "licensed under cc by nd"),
    Template("cc-by-sa", "licensed under cc by sa"),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
             "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
             "(at your option) any later version."),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
             "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
             "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
             "copies of the Software"),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
             "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
             "that the following conditions are met"),
    Template("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
             "MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    Template("unlicense", "This is free and unencumbered software released into the public domain."),
]
#: Share of a template's different words that a block must hold, in percent. Phrases need all of them.
CONTAINMENT = 90

#: Words are runs of letters a-z, digits and characters beyond ASCII.
BETWEEN_WORDS = arrays.table_of(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))
_SCAN = "doc_id long, n_words long, blocks array<struct<reach int, first long, words array<int>>>"


def _words(data: np.ndarray, offsets: np.ndarray) -> arrays.Pieces:
    return arrays.Pieces(arrays.LOWER[data], offsets, BETWEEN_WORDS)


class _Vocabulary:
    """The different words of all templates, by hash; ``find`` gives each word's number, or -1."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, -1)


def _frequency_order(texts: DataFrame, vocabulary: _Vocabulary) -> np.ndarray:
    """The place of each vocabulary word in the order of use in all ``texts``, the rarest word first."""
    size = len(vocabulary.hashes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for _, _, data, offsets in arrays.slices(batch["text"]):
                found = vocabulary.find(_words(data, offsets).hash)
                total += np.bincount(found[found >= 0], minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], names=["word", "uses"])

    uses = np.zeros(size, np.int64)
    for row in texts.mapInArrow(count, "word long, uses long").groupBy("word").agg(F.sum("uses").alias("uses")).collect():
        uses[row["word"]] = row["uses"]
    order = np.empty(size, np.int32)
    order[np.argsort(uses, kind="stable")] = np.arange(size)
    return order


def _blocks(words: arrays.Pieces, order: np.ndarray, rare: dict[int, np.ndarray]) -> tuple[np.ndarray, pa.StructArray]:
    """The blocks of a slice of texts that hold a rare template word, and how many of them each text has.

    A block spans twice its ``reach`` in words and starts at a multiple of it, so that any ``reach`` words in a
    row lie whole in the block that starts last before them.
    """
    texts = len(words.first) - 1
    rows, reaches, firsts = [], [], []
    for reach, is_rare in rare.items():
        hit = np.flatnonzero((order >= 0) & is_rare[order])
        row, number = words.row[hit], (hit - words.first[words.row[hit]]) // reach
        both = np.unique(np.concatenate([np.stack([row, number], 1), np.stack([row, number - 1], 1)[number > 0]]), axis=0)
        rows.append(both[:, 0])
        firsts.append(both[:, 1] * reach)
        reaches.append(np.full(len(both), reach))
    row, reach, first = map(np.concatenate, (rows, reaches, firsts))
    sort = np.argsort(row, kind="stable")
    row, reach, first = row[sort], reach[sort], first[sort]
    begin = words.first[row] + first
    length = np.minimum(begin + 2 * reach, words.first[row + 1]) - begin
    offsets = np.concatenate([[0], np.cumsum(length)])
    places = np.arange(offsets[-1]) + np.repeat(begin - offsets[:-1], length)
    inside = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(order[places].astype(np.int32)))
    return np.bincount(row, minlength=texts), pa.StructArray.from_arrays(
        [pa.array(reach.astype(np.int32)), pa.array(first.astype(np.int64)), inside], names=["reach", "first", "words"])


def template_matches(docs: DataFrame, templates: list[Template], containment: int = CONTAINMENT) -> tuple[DataFrame, DataFrame]:
    """All text blocks of ``docs`` that hold a template.

    Returns two tables. The first has a row per row of ``docs``: ``row`` (a number given here), ``doc_id`` and
    ``n_words``. The second has a row per match: ``row``, ``label``, ``phrase``, ``containment`` (share of the
    template's different words that the block holds) and ``places`` (word numbers where a phrase starts, each
    given once; for other templates the first word of the block).

    Words are compared without regard to the case of A-Z. A text that is null or has no words has no matches.
    Rows that repeat, or share an id or have none, are searched each on its own. Columns other than ``doc_id``
    and ``text`` are ignored. The templates travel with the code of the tasks; a template needs a word.
    """
    texts = text_column(docs)
    data, offsets = arrays.utf8(pa.array([t.text for t in templates]))
    words = _words(data, offsets)
    vocabulary = _Vocabulary(words.hash)
    order = _frequency_order(texts, vocabulary)

    rows, rare = [], {}
    for template, first, last in zip(templates, words.first, words.first[1:]):
        sequence = order[vocabulary.find(words.hash[first:last])]
        tokens = np.unique(sequence)
        needed = len(tokens) if template.phrase else -(-len(tokens) * containment // 100)
        reach = 1 << int(last - first - 1).bit_length()
        prefix = tokens[:len(tokens) - needed + 1]
        rare.setdefault(reach, np.zeros(len(order), bool))[prefix] = True
        rows += [(template.label, template.phrase, sequence.tolist(), tokens.tolist(), needed, reach, int(token), place)
                 for place, token in enumerate(prefix)]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.append(order, -1)
        for batch in batches:
            for first, last, data, offsets in arrays.slices(batch["text"]):
                words = _words(data, offsets)
                counts, blocks = _blocks(words, known[vocabulary.find(words.hash)], rare)
                ends = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, last - first), pa.array(np.diff(words.first).astype(np.int64)),
                     pa.ListArray.from_arrays(ends, blocks)], names=["doc_id", "n_words", "blocks"])

    # written, so that the row numbers stay as they are
    scanned = stored(texts.mapInArrow(scan, _SCAN).withColumn("row", F.monotonically_increasing_id()), "licenses")
    wanted = docs.sparkSession.createDataFrame(
        rows, "label string, phrase boolean, sequence array<int>, template array<int>, needed int, reach int, token int, place int")
    blocks = (scanned.select("row", F.explode("blocks").alias("block")).select("row", "block.*")
              .withColumn("held", F.array_sort(F.array_distinct(F.filter("words", lambda w: w >= 0)))))
    candidates = (blocks.select("*", F.posexplode("held").alias("at", "token")).join(wanted, ["reach", "token"])
                  .filter(F.size("held") >= F.col("needed"))
                  .filter(F.least(F.size("held") - F.col("at"), F.size("template") - F.col("place")) >= F.col("needed")))
    common = F.array_intersect("held", "template")
    # a pair that shares several rare words counts at the first of them
    confirmed = (candidates.withColumn("common", common)
                 .filter((F.size("common") >= F.col("needed")) & (F.get("common", F.lit(0)) == F.col("token"))))
    starts = F.filter(F.sequence(F.lit(1), F.least("reach", F.size("words"))),
                      lambda at: F.slice("words", at, F.size("sequence")) == F.col("sequence"))
    places = F.when(F.col("phrase"), F.transform(starts, lambda at: F.col("first") + at - 1)).otherwise(F.array("first"))
    matches = confirmed.select("row", "label", "phrase", (F.size("common") / F.size("template")).alias("containment"),
                               places.alias("places")).filter(F.size("places") > 0)
    return scanned.select("row", "doc_id", "n_words"), matches


def _listed(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.coalesce(labels, F.array().cast("array<string>"))), ",")


def license_report(docs: DataFrame) -> DataFrame:
    """Licenses that each text names or grants; one row per row of ``docs``.

    ``n_base`` counts the places where a license is named by one of ``PHRASES``, ``first_word`` and
    ``last_word`` are the smallest and largest of them in words from 0 (null without any), and ``base_labels``
    lists their labels. ``labels`` adds those of the ``NOTICES`` found. ``score`` is the largest share of a
    template that the text holds in one block, 0 without a match. See :func:`template_matches` for odd rows.
    """
    scanned, matches = template_matches(docs, [*PHRASES, *NOTICES])
    named = F.when(F.col("phrase"), F.col("places"))
    found = matches.groupBy("row").agg(
        F.sum(F.when(F.col("phrase"), F.size("places")).otherwise(0)).alias("n_base"), F.min(F.array_min(named)).alias("first_word"),
        F.max(F.array_max(named)).alias("last_word"), F.collect_set(F.when(F.col("phrase"), F.col("label"))).alias("base"),
        F.collect_set("label").alias("all"), F.max("containment").alias("score"))
    return scanned.join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        _listed(F.col("base")).alias("base_labels"), _listed(F.col("all")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License report on all ``documents``."""
    return license_report(read_table(spark, root, "documents"))
