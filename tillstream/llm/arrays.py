"""Words and lines of Arrow text batches as numpy arrays.

Tasks receive documents as Arrow batches. The helpers here find the words of many texts at once on
the UTF-8 bytes, give each word a 64-bit hash and combine the hashes of consecutive words, so that
no Python object is made per word. Batches are handled in slices of bounded size; one text longer
than a slice is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20


def table_of(characters: bytes) -> np.ndarray:
    """A lookup table over byte values that is true for ``characters``."""
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


#: Characters between words: the space and the controls from tab to carriage return.
WHITE_SPACE = table_of(b" \t\n\v\f\r")
LINE_BREAK = table_of(b"\n")
#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_STEP = np.uint64(0x9E3779B97F4A7C15)
_ROLL = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_weights = mix(np.arange(1, 4097, dtype=np.uint64) * _STEP)


def _position_weights(n: int) -> np.ndarray:
    global _weights
    if n > len(_weights):
        _weights = mix(np.arange(1, 2 * n + 1, dtype=np.uint64) * _STEP)
    return _weights


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offset of each text in them (one more than there are texts)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text array into runs of rows: ``(first row, row after the last, bytes, offsets)``."""
    if not len(texts):
        return
    data, offsets = utf8(texts)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + slice_bytes, "right")) - 1)
        end = min(end, row + 4096, len(texts))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


class Pieces:
    """The words (or lines) of a run of texts, in order of appearance.

    ``start`` and ``end`` are byte offsets, ``row`` says which text a piece belongs to, ``hash`` is a
    64-bit hash of its bytes and ``first`` holds, per text, the index of its first piece (and one more).
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, between: np.ndarray = WHITE_SPACE):
        solid = ~between[data]
        bounds = offsets[:-1][np.diff(offsets) > 0]
        begins, ends = solid.copy(), solid.copy()
        begins[1:] &= ~solid[:-1]
        ends[:-1] &= ~solid[1:]
        begins[bounds] = solid[bounds]
        lasts = np.append(bounds[1:], len(data))[:len(bounds)] - 1
        ends[lasts] = solid[lasts]
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, offsets)
        self.row = np.repeat(np.arange(len(offsets) - 1), np.diff(self.first))
        self.hash = self._hashes(data, solid)

    def __len__(self) -> int:
        return len(self.start)

    def _hashes(self, data: np.ndarray, solid: np.ndarray) -> np.ndarray:
        if not len(self.start):
            return np.zeros(0, np.uint64)
        longest = int((self.end - self.start).max())
        weights = _position_weights(longest)
        begin = self.start[0]
        place = np.arange(begin, len(data)) - np.repeat(self.start, np.diff(np.append(self.start, len(data))))
        np.minimum(place, longest - 1, out=place)
        value = (data[begin:].astype(np.uint64) + np.uint64(1)) * weights[place]
        value[~solid[begin:]] = 0
        return mix(np.add.reduceat(value, self.start - begin))

    def windows(self, n: int) -> np.ndarray:
        """Indices of the pieces at which ``n`` consecutive pieces of one text start."""
        if len(self) < n:
            return np.zeros(0, np.int64)
        return np.flatnonzero(self.row[:len(self) - n + 1] == self.row[n - 1:])


def joined(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` consecutive values; entry ``i`` covers ``i`` to ``i + n - 1``.

    Runs of doubling length are combined, so that the cost grows with the logarithm of ``n``.
    """
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    out, covered, run, length = None, 0, hashes, 1
    while True:
        if n & length:
            if out is None:
                out = run
            else:
                size = len(hashes) - covered - length + 1
                out = out[:size] * np.uint64(pow(_ROLL, length, 1 << 64)) + run[covered:covered + size]
            covered += length
        if covered == n:
            return mix(out[:len(hashes) - n + 1])
        run = run[:-length] * np.uint64(pow(_ROLL, length, 1 << 64)) + run[length:]
        length *= 2


def per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``mask`` over each text, given the offsets of the texts in it."""
    total = np.zeros(len(mask) + 1, np.int64)
    np.cumsum(mask, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which of these are not the first of their kind."""
    anywhere, again = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    again[order[1:][same]] = True
    anywhere[order[:-1][same]] = True
    return anywhere | again, again


def covered(starts: np.ndarray, length: int | np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a run that begins at one of ``starts``."""
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + length, -1)
    return np.cumsum(change[:-1]) > 0
