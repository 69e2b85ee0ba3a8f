"""Token counts that follow edits without encoding whole texts again.

A tokenizer first cuts a text into pre-tokens and encodes each by itself, so the count of a text is a
sum over its pre-tokens. A document keeps these in a segment tree: leaves hold the lengths and counts of
some pre-tokens, inner nodes the sums of their subtrees. An edit touches the pre-tokens it overlaps and
their neighbours; only these are cut and encoded anew, up to where old and new boundaries meet again,
and only the sums above them change.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from tillstream.llm.personal_data import KINDS, seed_spans
from tillstream.llm.tables import text_column
from tillstream.sources.lake import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"
#: The split pattern that belongs to the vocabulary.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 64
SEGMENT = 1 << 20
CACHED = 1 << 18

#: An edit: first character, character after the last, and what takes their place.
Edit = tuple[int, int, str]


class Counter(dict):
    """Number of tokens by pre-token, worked out on first use and kept for a bounded number of them."""

    def __init__(self, vocabulary: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self.encoding = tiktoken.Encoding("counts", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})
        self.pre_token = regex.compile(PRE_TOKEN)
        self.seam = regex.compile(r"(?<=\p{L}) (?=\p{L})")

    def __missing__(self, piece: str) -> int:
        if len(self) >= CACHED:
            self.clear()
        count = self[piece] = len(self.encoding.encode_ordinary(piece))
        return count

    def segments(self, text: str) -> Iterator[str]:
        """A long text in parts, cut before a space between letters, where a pre-token starts in any case."""
        at = 0
        while len(text) - at > SEGMENT and (seam := self.seam.search(text, at + SEGMENT)):
            yield text[at:seam.start()]
            at = seam.start()
        yield text[at:] if at else text


class TokenTree:
    """Lengths and token counts of a text's pre-tokens, with their sums over ever larger subtrees."""

    def __init__(self, counter: Counter, text: str):
        self.counter = counter
        sizes, counts = [], []
        for part in counter.segments(text):
            pieces = counter.pre_token.findall(part)
            sizes.append(np.fromiter(map(len, pieces), np.int64, len(pieces)))
            counts.append(np.fromiter(map(counter.__getitem__, pieces), np.int64, len(pieces)))
        self._grow(np.stack([np.concatenate(sizes), np.concatenate(counts)]))

    def _grow(self, pieces: np.ndarray) -> None:
        cuts = np.arange(0, max(1, pieces.shape[1]), LEAF)
        self.leaves = [pieces[:, cut:cut + LEAF] for cut in cuts]
        level = np.add.reduceat(pieces, cuts, axis=1) if pieces.shape[1] else np.zeros((2, 1), np.int64)
        self.levels = [level]
        while level.shape[1] > 1:
            level = np.add.reduceat(level, np.arange(0, level.shape[1], 2), axis=1)
            self.levels.append(level)

    @property
    def tokens(self) -> int:
        return int(self.levels[-1][1, 0])

    def _leaf_at(self, char: int) -> tuple[int, int]:
        """The leaf that holds a character, and the first character of that leaf."""
        node, start = 0, 0
        for level in self.levels[-2::-1]:
            node *= 2
            if node + 1 < level.shape[1] and char >= start + level[0, node]:
                start += int(level[0, node])
                node += 1
        return node, start

    def _set_leaf(self, leaf: int, pieces: np.ndarray) -> None:
        self.leaves[leaf] = pieces
        self.levels[0][:, leaf] = pieces.sum(axis=1)
        node = leaf
        for below, level in zip(self.levels, self.levels[1:]):
            node //= 2
            level[:, node] = below[:, 2 * node:2 * node + 2].sum(axis=1)

    def edit(self, text: str, start: int, end: int, new: str) -> tuple[str, int]:
        """Apply one edit to ``text``, whose tree this is; returns the new text and the characters encoded."""
        # where a pre-token ends depends on the next two characters at most
        first, leaf_start = self._leaf_at(max(0, start - 2))
        ends = leaf_start + np.cumsum(self.leaves[first][0])
        keep = int(np.searchsorted(ends, start - 2, "right"))
        at = begin = int(ends[keep - 1]) if keep else leaf_start
        edited = text[:start] + new + text[end:]
        grown = len(new) - (end - start)
        leaf, old, place = first, keep, at  # the old pre-token that starts at character ``place``
        sizes, counts = [], []
        while True:
            while place < min(at - grown, len(text)) or place < min(end, len(text)):
                while old >= self.leaves[leaf].shape[1]:
                    leaf, old = leaf + 1, 0
                place += int(self.leaves[leaf][0, old])
                old += 1
            if at - grown == place and place >= end or at >= len(edited):
                break
            piece = self.counter.pre_token.match(edited, at)[0]
            sizes.append(len(piece))
            counts.append(self.counter[piece])
            at += len(piece)
        fresh = np.array([sizes, counts], np.int64).reshape(2, -1)
        head, tail = self.leaves[first][:, :keep], self.leaves[leaf][:, old:]
        if at >= len(edited) and at - grown != place:
            tail = tail[:, :0]
        for emptied in range(first + 1, leaf + 1):
            self._set_leaf(emptied, fresh[:, :0])
        self._set_leaf(first, np.concatenate([head, fresh, tail], axis=1))
        if self.leaves[first].shape[1] > 16 * LEAF:
            self._grow(np.concatenate(self.leaves, axis=1))
        return edited, at - begin


def masks(text: str) -> list[Edit]:
    """Edits that put the name of its kind in place of each piece of personal data, last one first."""
    edits, free = [], 0
    for start, kind, end in seed_spans(text):
        if start >= free:
            edits.append((start, end, f"<{KINDS[kind]}>"))
            free = end
    return edits[::-1]


def count_edited(docs: DataFrame, vocabulary: str, edits: Callable[[str], list[Edit]] = masks) -> DataFrame:
    """Tokens of each text before and after its edits.

    Returns one row per row of ``docs``: ``doc_id``, ``n_tokens``, ``n_edits``, ``n_tokens_edited`` and
    ``n_chars_encoded``, the characters that the edits made it encode again. ``vocabulary`` is a tiktoken
    rank file on the driver; it is sent to the executors. ``edits`` gives a text's edits, each in terms of
    the text that the ones before it left. Null and empty texts have no tokens. Repeated rows give equal
    rows; columns other than ``doc_id`` and ``text`` are ignored.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with open(SparkFiles.get(name), "rb") as file:
            counter = Counter(file.read())
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, rows = batch.slice(at, 256), []
                for text in part["text"]:
                    text = text.as_py() or ""
                    tree = TokenTree(counter, text)
                    before, todo, encoded = tree.tokens, edits(text), 0
                    for edit in todo:
                        text, again = tree.edit(text, *edit)
                        encoded += again
                    rows.append((before, len(todo), tree.tokens, encoded))
                yield pa.RecordBatch.from_arrays([part["doc_id"], *[pa.array(c, pa.int64()) for c in zip(*rows)]],
                                                 names=["doc_id", "n_tokens", "n_edits", "n_tokens_edited", "n_chars_encoded"])

    return text_column(docs).mapInArrow(run, "doc_id long, n_tokens long, n_edits long, n_tokens_edited long, n_chars_encoded long")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of all ``documents`` as they are and with personal data masked."""
    return count_edited(read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
