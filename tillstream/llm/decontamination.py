"""Benchmark passages in training texts, found with spaced seeds.

Fixed masks pick some of a few consecutive words and ignore the others, so that a hash of the
picked words still agrees when ignored words were replaced. Hashes of benchmark and training texts
are joined, and around each hit the two word sequences are laid side by side: a document leaks an
item if a stretch of ``STRETCH`` aligned words agrees in at least ``AGREEMENT`` of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import arrays
from tillstream.llm.tables import KeyFilter, stored, text_column
from tillstream.sources.lake import read_table

#: 1: the word counts, 0: any word will do. Wherever two of ``SHORTEST`` words are replaced, one of the masks
#: still fits somewhere between; ``AGREEMENT`` allows no more than two in any stretch.
MASKS = ("1111011", "1111101", "11001111", "101010111", "110110011")
#: Words of the shortest item that is still found with replaced words. Shorter ones must stand there word for word.
SHORTEST = 10
#: Items of fewer words are everyday phrases and no evidence of a leak.
FEWEST = 5
STRETCH = 13
AGREEMENT = 0.8

#: Case, punctuation and spacing do not matter: words are runs of letters, digits and non-ASCII characters.
BETWEEN = ~arrays.table_of(b"abcdefghijklmnopqrstuvwxyz0123456789" + bytes(range(128, 256)))


def _seeds(words: arrays.Pieces, masks: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Word index and hash of every mask at every place where it fits into a text."""
    places, hashes = [], []
    for number, mask in enumerate(masks):
        at = words.windows(len(mask))
        total = np.full(len(at), number, np.uint64)
        for place, counts in enumerate(mask):
            if counts == "1":
                total = total * np.uint64(0xD6E8FEB86659FD93) + words.hash[at + place]
        places.append(at)
        hashes.append(arrays.mix(total))
    return np.concatenate(places), np.concatenate(hashes)


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values))


def _benchmark(masks: tuple[str, ...]):
    """Map task: the words of each item and its seeds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in arrays.slices(batch["text"]):
                words = arrays.Pieces(arrays.LOWER[data], offsets, BETWEEN)
                at, seed = _seeds(words, masks)
                order = np.argsort(at, kind="stable")
                at, seed = at[order], seed[order]
                ends = np.searchsorted(at, words.first)
                yield pa.RecordBatch.from_arrays(
                    [batch["item_id"].slice(first, last - first), _lists(words.hash.view(np.int64), words.first),
                     _lists((at - words.first[words.row[at]]).astype(np.int32), ends), _lists(seed.view(np.int64), ends)],
                    names=["item_id", "item", "item_at", "seed"])
    return run


def _regions(wanted: KeyFilter, masks: tuple[str, ...]):
    """Map task: stretches of a document around seeds that the benchmark may hold."""
    margin = STRETCH - min(map(len, masks))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in arrays.slices(batch["text"]):
                words = arrays.Pieces(arrays.LOWER[data], offsets, BETWEEN)
                at, seed = _seeds(words, masks)
                hit = wanted.may_hold(seed)
                at, seed = at[hit], seed[hit]
                order = np.argsort(at, kind="stable")
                at, seed = at[order], seed[order]
                # a seed may lie anywhere in a stretch; what seeds reach within one text is one region
                text = words.row[at]
                begin = np.maximum(at - margin, words.first[text])
                near = arrays.covered(begin, np.minimum(at + STRETCH, words.first[text + 1]) - begin, len(words))
                apart = np.diff(words.row) > 0
                opens, closes = near.copy(), near.copy()
                opens[1:] &= ~near[:-1] | apart
                closes[:-1] &= ~near[1:] | apart
                begin, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
                ends = np.searchsorted(at, np.append(begin, len(words)))
                row = words.row[begin]
                for i in range(0, len(begin), 4096):
                    b, e, cut = begin[i:i + 4096], end[i:i + 4096], ends[i:i + 4097]
                    sizes = np.diff(cut)
                    here = slice(cut[0], cut[-1])
                    lengths = e - b
                    inside = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_id"].slice(first, last - first).take(pa.array(row[i:i + 4096])),
                         _lists(words.hash[np.repeat(b, lengths) + inside].view(np.int64), np.append(0, np.cumsum(lengths))),
                         _lists((at[here] - np.repeat(b, sizes)).astype(np.int32), cut - cut[0]),
                         _lists(seed[here].view(np.int64), cut - cut[0])],
                        names=["doc_id", "words", "at", "seed"])
    return run


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map task: keep alignments in which some stretch agrees well enough."""
    for batch in batches:
        kept, agreed = [], []
        for i in range(batch.num_rows):
            words, item = (batch[c][i].values.to_numpy() for c in ("words", "item"))
            shift = batch["shift"][i].as_py()  # place in the region minus place in the item
            begin, end = max(0, shift), min(len(words), len(item) + shift)
            equal = np.concatenate([[0], np.cumsum(words[begin:end] == item[begin - shift:end - shift])])
            size = min(STRETCH, len(item))
            needed = AGREEMENT * size if size >= SHORTEST else size
            if end - begin >= size and (equal[size:] - equal[:-size]).max() >= needed:
                kept.append(i)
                agreed.append(int(equal[-1]))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"].take(pa.array(kept, pa.int32())), batch["item_id"].take(pa.array(kept, pa.int32())), pa.array(agreed, pa.int64())],
            names=["doc_id", "item_id", "n_words"])


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold passages of ``benchmark`` (``item_id``, ``text``), with the items they leak.

    Returns one row per leaking ``doc_id``: ``n_items``, ``item_ids`` (sorted) and ``n_words``, the most
    words that agree in one place. Clean documents do not appear. Items of fewer than ``SHORTEST`` words
    count where they stand word for word, those of fewer than ``FEWEST`` never; null texts have no words.
    Items with equal texts are all reported, repeated rows once. Other columns are ignored.
    """
    benchmark = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    # one mask for each length of short items that there is
    n_words = F.regexp_count(F.col("text"), F.lit("[A-Za-z0-9\\x80-\\x{10FFFF}]+"))
    short = benchmark.select(n_words.alias("n")).filter(F.col("n").between(FEWEST, SHORTEST - 1)).distinct().collect()
    masks = (*MASKS, *("1" * n for n in sorted(row["n"] for row in short)))
    items = stored(benchmark.mapInArrow(_benchmark(masks), "item_id long, item array<long>, item_at array<int>, seed array<long>")
                   .filter(F.size("item") >= FEWEST), "decontamination")
    seeds = items.select("item_id", F.explode(F.arrays_zip("item_at", "seed")).alias("s")).select("item_id", "s.item_at", "s.seed").distinct()
    regions = text_column(docs).mapInArrow(_regions(KeyFilter(seeds, "seed", 1 << 25), masks), "doc_id long, words array<long>, at array<int>, seed array<long>")
    regions = stored(regions.withColumn("region", F.monotonically_increasing_id()), "decontamination")
    hits = regions.select("region", F.explode(F.arrays_zip("at", "seed")).alias("s")).select("region", "s.at", "s.seed")
    aligned = hits.join(seeds, "seed").select("region", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    pairs = (aligned.join(regions.select("region", "doc_id", "words"), "region")
             .join(items.select("item_id", "item").distinct(), "item_id").select("doc_id", "item_id", "shift", "words", "item"))
    return (pairs.mapInArrow(_verify, "doc_id long, item_id long, n_words long").groupBy("doc_id")
            .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"), F.max("n_words").alias("n_words"))
            .select("doc_id", F.size("item_ids").cast("long").alias("n_items"), "item_ids", "n_words"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """All ``documents`` that hold passages of ``benchmark``."""
    return leaked_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
