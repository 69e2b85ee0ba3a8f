"""Texts rearranged for fill-in-the-middle training.

A text is cut at two of its token borders into prefix, middle and suffix, and the middle moves to the end
behind markers. The borders of a text are a set of byte positions; the cuts are its elements with two given
numbers. The set is kept in containers of 65,536 positions, each in the form that is smallest for it: an array
of positions, a bitmap, or runs of neighbouring positions. Cumulative sizes lead to the container of an
element and a search inside the container to its position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import arrays
from tillstream.llm.tables import text_column
from tillstream.sources.lake import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKERS = "<[PSM]>"
SEED = 42
#: How many of 100 texts are rearranged, and how many of 100 of these start with the suffix.
PERCENT_REARRANGED = 50
PERCENT_SUFFIX_FIRST = 80

CONTAINER = 1 << 16
_OUTPUT = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class PositionSet:
    """A sorted set of distinct positions that gives its element of any rank."""

    def __init__(self, positions: np.ndarray):
        chunk = positions // CONTAINER
        self.chunks, first = np.unique(chunk, return_index=True)
        self.before = np.append(first, len(positions))
        self.containers = [self._container((positions[a:b] % CONTAINER).astype(np.uint16))
                           for a, b in zip(self.before, self.before[1:])]

    @staticmethod
    def _container(low: np.ndarray) -> tuple[str, np.ndarray, np.ndarray | None]:
        """The smallest form of a container, with the number of elements before each bitmap word or run."""
        starts = np.flatnonzero(np.diff(low.astype(np.int32), prepend=-2) != 1)
        if 4 * len(starts) < min(2 * len(low), CONTAINER // 8):
            return "runs", low[starts], starts
        if 2 * len(low) <= CONTAINER // 8:
            return "array", low, None
        bits = np.zeros(CONTAINER, bool)
        bits[low] = True
        words = np.packbits(bits, bitorder="little").view(np.uint64)
        return "bitmap", words, np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """The positions of the elements with the given numbers, counted from 0."""
        found = np.empty(len(ranks), np.int64)
        owner = np.searchsorted(self.before, ranks, "right") - 1
        for c in np.unique(owner):
            asked = owner == c
            form, content, before = self.containers[c]
            rank = ranks[asked] - self.before[c]
            if form == "array":
                low = content[rank].astype(np.int64)
            elif form == "runs":
                run = np.searchsorted(before, rank, "right") - 1
                low = content[run].astype(np.int64) + rank - before[run]
            else:
                word = np.searchsorted(before, rank, "right") - 1
                bits = np.unpackbits(content[word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                low = word * 64 + np.argmax(np.cumsum(bits, axis=1) > (rank - before[word])[:, None], axis=1)
            found[asked] = self.chunks[c] * CONTAINER + low
        return found


def token_borders(data: np.ndarray, offsets: np.ndarray, unit: str = "word") -> tuple[np.ndarray, np.ndarray]:
    """Byte positions after each token of a slice of texts, and the number of tokens before each text.

    With ``unit="word"`` a token is a word with the white space before it; white space at the end of a text is one
    more. With ``unit="character"`` every code point is a token.
    """
    if unit == "character":
        ends = np.flatnonzero(np.append(data[1:] & 0xC0 != 0x80, True)[:len(data)]) + 1
    else:
        last = offsets[1:][np.diff(offsets) > 0]
        ends = np.union1d(arrays.Pieces(data, offsets).end, last[arrays.WHITE_SPACE[data[last - 1]]])
    return ends, np.searchsorted(ends, offsets, "right")


def _rearrange(batches: Iterator[pa.RecordBatch], unit: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in arrays.slices(batch["text"]):
            part = batch.slice(first, last - first)
            ends, before = token_borders(data, offsets, unit)
            n = np.diff(before)
            draws = np.stack([part["first_draw"].to_numpy(), part["second_draw"].to_numpy()]) % (n + 1)
            # cut 0 is the start of the text, every other cut the end of a token
            borders = PositionSet(ends)
            cuts = np.tile(offsets[:-1], (2, 1))
            cuts[draws > 0] = borders.select((before[:-1] + draws - 1)[draws > 0])
            cuts.sort(axis=0)
            chars = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
            form, output, whole = part["form"].to_pylist(), [], data.tobytes()
            for kind, start, one, two, end in zip(form, offsets, *cuts, offsets[1:]):
                prefix, middle, suffix = (whole[a:b].decode() for a, b in ((start, one), (one, two), (two, end)))
                output.append({"plain": prefix + middle + suffix, "psm": PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle,
                               "spm": SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle}[kind])
            plain = np.array(form) == "plain"
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(n), pa.array(form, pa.string()), pa.array(chars[cuts[0]] - chars[offsets[:-1]], mask=plain),
                 pa.array(chars[cuts[1]] - chars[cuts[0]], mask=plain), pa.array(output, pa.string())],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def rearrange_documents(docs: DataFrame, unit: str = "word", seed: int = SEED) -> DataFrame:
    """Texts in prefix, suffix, middle order; one row per row of ``docs``.

    ``n`` counts the tokens of a text (see :func:`token_borders`) and ``output`` is the rearranged text. ``form``
    is ``spm`` (suffix first), ``psm`` (prefix first) or ``plain``: the text as it is, when the draw says so, when
    it is empty or null, or when it holds one of the markers itself. Draws depend on ``seed`` and ``doc_id``
    alone, so a rerun gives the same and rows that share an id, or have none, share their draws.
    ``prefix_chars`` and ``middle_chars`` are lengths in code points, null for plain texts. Columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
    text = F.coalesce("text", F.lit(""))
    form = (F.when((text == "") | F.regexp_like(text, F.lit(MARKERS)) | (draw(2) % 100 >= PERCENT_REARRANGED), "plain")
            .when(draw(3) % 100 < PERCENT_SUFFIX_FIRST, "spm").otherwise("psm"))
    drawn = text_column(docs).select("doc_id", text.alias("text"), draw(0).alias("first_draw"), draw(1).alias("second_draw"), form.alias("form"))
    return drawn.mapInArrow(lambda batches: _rearrange(batches, unit), _OUTPUT)


def restored(output: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    parts = F.split(output, MARKERS, 4)
    order = F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
    return F.when(form == "plain", output).otherwise(order)


def document_rearrangements(spark: SparkSession, root: str) -> DataFrame:
    """Cuts of all ``documents`` with digests of the rearranged and of the restored texts."""
    made = rearrange_documents(read_table(spark, root, "documents"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
