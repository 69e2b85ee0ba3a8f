"""Removal of long passages that occur more than once in a collection, by de Bruijn compaction.

The words of a text are read as a path through a sparse de Bruijn graph. Its nodes are those
``NODE_WORDS``-word k-mers that have the smallest hash among the k-mers of some window, and its edges
are the exact words from one node of a text to the next. Every window thus has a node of its own,
found the same way wherever the window occurs.

A node that occurs twice marks text that may be repeated. Where all occurrences of two adjacent nodes
are joined by one and the same edge, the path does not branch, and everything on it is repeated
without a further look. Only windows around the ends and branches of such paths are compared one by
one, by their source coordinates.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import arrays
from tillstream.llm.tables import KeyFilter, stored
from tillstream.sources.lake import read_table

WINDOW_WORDS = 35
NODE_WORDS = 8


def _sliding(values: np.ndarray, n: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``n`` consecutive values."""
    run, length = values, 1
    while 2 * length <= n:
        run = pick(run[:-length], run[length:])
        length *= 2
    return pick(run[:len(values) - n + 1], run[n - length:]) if n > length else run


class Path:
    """Windows and nodes of the texts of one slice, as indices of words."""

    def __init__(self, words: arrays.Pieces, window: int):
        span = window - NODE_WORDS + 1
        self.windows = words.windows(window)
        kmers = arrays.joined(words.hash, NODE_WORDS)
        if not len(self.windows):
            self.node_at, self.node, self.of_window = np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
            return
        least = _sliding(kmers, span, np.minimum)
        self.of_window = least[self.windows]
        # a k-mer is a node if it is the least of some window that lies in one text
        valid = np.zeros(len(least) + 2 * (span - 1), np.uint64)
        valid[self.windows + span - 1] = self.of_window
        self.node_at = np.flatnonzero(_sliding(valid, span, np.maximum) == kmers)
        self.node = kmers[self.node_at]

    def edges(self, words: arrays.Pieces) -> tuple[np.ndarray, np.ndarray]:
        """For each node a hash of the words up to the end of the next one of its text, and whether there is one."""
        follows = np.zeros(len(self.node), bool)
        follows[:-1] = words.row[self.node_at[1:]] == words.row[self.node_at[:-1]]
        edge = np.zeros(len(self.node), np.uint64)
        at = np.flatnonzero(follows)
        if len(at):
            first, last = self.node_at[at], self.node_at[at + 1] + NODE_WORDS
            places = np.arange(len(words), dtype=np.uint64)
            order = np.repeat(first, last - first)
            inside = np.arange(len(order)) - np.repeat(np.cumsum(last - first) - (last - first), last - first)
            value = words.hash[order + inside] * (arrays.mix(places[:int(inside.max()) + 1] + np.uint64(1)) | np.uint64(1))[inside]
            edge[at] = arrays.mix(np.add.reduceat(value, np.cumsum(last - first) - (last - first)))
        return edge, follows


def _signed(values: np.ndarray, present: np.ndarray | None = None) -> pa.Array:
    return pa.array(values.view(np.int64), mask=None if present is None else ~present)


def _nodes(window: int, wanted: KeyFilter | None):
    """Map task that lists nodes with the edges on both sides; with ``wanted``, also where they are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in arrays.slices(batch["text"]):
                words = arrays.Pieces(data, offsets)
                path = Path(words, window)
                if wanted is None:
                    right, follows = path.edges(words)
                    left, led = np.roll(right, 1), np.roll(follows, 1)
                    yield pa.RecordBatch.from_arrays(
                        [_signed(path.node), _signed(left, led), _signed(right, follows)], names=["node", "left", "right"])
                else:
                    found = wanted.may_hold(path.node)
                    row, at = words.row[path.node_at[found]], path.node_at[found]
                    keys = batch["row_key"].slice(first, last - first).to_numpy(zero_copy_only=False)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys[row]), pa.array((at - words.first[row]).astype(np.int32)), _signed(path.node[found])],
                        names=["row_key", "at", "node"])
    return run


def _spans(window: int):
    """Map task: non-branching paths as spans, and the other windows with a repeated node with their hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in arrays.slices(batch["text"]):
                words = arrays.Pieces(data, offsets)
                path = Path(words, window)
                info = batch["nodes"].slice(first, last - first)
                of_row = np.repeat(np.arange(last - first), info.value_lengths().to_numpy())
                flat = info.flatten()
                place = flat.field("at").to_numpy() + words.first[of_row]
                known = np.zeros((3, len(words) + 1), bool)
                known[0, place] = True
                known[1, place] = flat.field("one_left").to_numpy(zero_copy_only=False)
                known[2, place] = flat.field("one_right").to_numpy(zero_copy_only=False)
                at = path.node_at
                joins = np.zeros(len(at), bool)  # the edge from this node to the next does not branch
                if len(at):
                    joins[:-1] = known[2, at[:-1]] & known[1, at[1:]] & (words.row[at[1:]] == words.row[at[:-1]])
                starts = np.flatnonzero(joins & ~np.append(False, joins[:-1]))
                ends = np.flatnonzero(~joins & np.append(False, joins[:-1]))
                begin, size = at[starts], at[ends] + NODE_WORDS - at[starts]
                whole = size >= window
                begin, size = begin[whole], size[whole]
                sure = arrays.covered(begin, size - window + 1, len(words))
                repeated_nodes = np.unique(path.node[known[0, at]])
                open_windows = path.windows[np.isin(path.of_window, repeated_nodes) & ~sure[path.windows]]
                hashes = arrays.joined(words.hash, window)[open_windows] if len(open_windows) else np.zeros(0, np.uint64)
                keys = batch["row_key"].slice(first, last - first).to_numpy(zero_copy_only=False)
                place = np.concatenate([begin, open_windows])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[words.row[place]]), pa.array((place - words.first[words.row[place]]).astype(np.int32)),
                     pa.array(np.concatenate([size, np.full(len(open_windows), window)]).astype(np.int32)),
                     _signed(np.concatenate([np.zeros(len(begin), np.uint64), hashes]), np.arange(len(place)) >= len(begin))],
                    names=["row_key", "at", "words", "window"])
    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map task: take the words inside ``spans`` out of each text; the rest is joined by single spaces."""
    for batch in batches:
        for first, last, data, offsets in arrays.slices(batch["text"]):
            words = arrays.Pieces(data, offsets)
            removed = np.zeros(len(words), bool)
            if "spans" in batch.schema.names:
                info = batch["spans"].slice(first, last - first)
                of_row = np.repeat(np.arange(last - first), info.fill_null([]).value_lengths().to_numpy())
                flat = info.flatten()
                removed = arrays.covered(words.first[of_row] + flat.field("at").to_numpy(), flat.field("words").to_numpy(), len(words))
            left = np.flatnonzero(~removed)
            # bytes of the words left, each with one space after it unless it is the last of its text
            more = np.append(words.row[left[1:]] == words.row[left[:-1]], False) if len(left) else np.zeros(0, bool)
            change = np.zeros(len(data) + 2, np.int8)
            change[words.start[left]] += 1
            np.add.at(change, words.end[left] + more, -1)
            taken = np.cumsum(change[:-2], dtype=np.int8) > 0
            spaced = np.where(arrays.WHITE_SPACE[data], np.uint8(32), data)[taken]
            cuts = np.concatenate([[0], np.cumsum(taken)])[offsets]
            texts = pa.LargeStringArray.from_buffers(
                last - first, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(spaced.tobytes())).cast(pa.string())
            digests = [hashlib.sha256(spaced[a:b]).hexdigest() for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(first, last - first), pa.array(np.diff(words.first)),
                 pa.array(np.bincount(words.row[removed], minlength=last - first)), pa.array(digests), texts],
                names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])


def cut_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Each text without the words of any ``window``-word run that also starts anywhere else.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (the words
    left, joined by single spaces) and its ``kept_sha256``. Runs are judged on the input, so every copy
    of a repeated passage goes, the first included; repeated rows count as copies. Words are split at
    ASCII white space and compared as they are. A null text has no words; texts shorter than a window
    stay whole. Columns other than ``doc_id`` and ``text`` are ignored. ``window`` must be at least
    ``NODE_WORDS``.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    one = lambda side: (F.count(side) == F.count("*")) & (F.min(side) == F.max(side))
    nodes = stored(docs.select("text").mapInArrow(_nodes(window, None), "node long, left long, right long")
                   .groupBy("node").agg(F.count("*").alias("n"), one("left").alias("one_left"), one("right").alias("one_right"))
                   .filter("n > 1").drop("n"), "passages")
    places = (docs.select("row_key", "text").mapInArrow(_nodes(window, KeyFilter(nodes, "node", 1 << 25)), "row_key long, at int, node long")
              .join(nodes, "node").groupBy("row_key")
              .agg(F.collect_set(F.struct("at", "one_left", "one_right")).alias("nodes")))
    places = stored(places, "passages")
    spans = stored(_touched(docs, places).join(places, "row_key").select("row_key", "text", "nodes")
                   .mapInArrow(_spans(window), "row_key long, at int, words int, window long"), "passages")
    twice = spans.filter("window is not null").groupBy("window").count().filter("count > 1").select("window")
    found = spans.filter("window is null").union(spans.join(twice, "window", "left_semi").select(spans.columns))
    found = stored(found.groupBy("row_key").agg(F.collect_set(F.struct("at", "words")).alias("spans")), "passages")

    out = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"
    whole = _touched(docs, found, False).select("doc_id", "text").mapInArrow(_cut, out)
    cut = _touched(docs, found).join(found, "row_key", "left").select("doc_id", "text", "spans").mapInArrow(_cut, out)
    return whole.union(cut)


def _touched(docs: DataFrame, rows: DataFrame, touched: bool = True) -> DataFrame:
    """Documents whose key may be in ``rows`` (or surely is not), so that other texts are not shuffled."""
    keys = KeyFilter(rows, "row_key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(keys.may_hold(batch["row_key"].to_numpy(zero_copy_only=False)) == touched))

    return docs.mapInArrow(run, docs.schema)


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words left of all ``documents`` after repeated passages are cut, as counts and digests."""
    return cut_repeated_passages(read_table(spark, root, "documents")).drop("kept_text")
