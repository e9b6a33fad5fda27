"""Words, lines and hashes of a batch of texts as numpy arrays.

The text operators work on Arrow batches. A :class:`TextArrays` views a few
whole texts as one byte array and finds every word and its 64-bit hash with
array operations, so that no Python code runs per word. Words are maximal runs
of characters other than the space and the characters U+0009 to U+000D.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Work on a slice takes some hundred times its size for a moment.
SLICE_BYTES = 1 << 18

IS_WORD = np.ones(256, bool)
IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

_rng = np.random.default_rng(20240229)
_BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base modulo 2**64, and their inverses."""
    if "up" not in _powers or len(_powers["up"]) < n:
        size = max(SLICE_BYTES + 1, n)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"][:n], _powers["down"][:n]


def running_hash(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which :func:`span_hash` reads the hash of any span."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values))[0], out=out[1:])
    return out


def byte_hashes(data: np.ndarray) -> np.ndarray:
    """Prefix sums of the hashes of bytes, for :func:`span_hash`."""
    return running_hash(_BYTE_VALUES[data])


def span_hash(running: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the spans [start, end); equal spans have equal hashes wherever they stand."""
    return mix((running[end] - running[start]) * powers(len(running))[1][start] + (end - start).astype(np.uint64))


def shared_length(running: np.ndarray, a: np.ndarray, b: np.ndarray, room: np.ndarray, longest: int, back: bool = False) -> np.ndarray:
    """How many values from the positions a and b on (or before them, with ``back``) are equal in pairs.

    ``room`` is how far each pair may reach. Lengths are found from the largest power of two up to
    ``longest`` down, so they are right below twice that power.
    """
    length, step = np.zeros(len(a), np.int64), 1 << (longest.bit_length() - 1)
    while step:
        at = np.flatnonzero(length + step <= room)
        x, y = (p[at] - length[at] - step if back else p[at] + length[at] for p in (a, b))
        at = at[span_hash(running, x, x + step) == span_hash(running, y, y + step)]
        length[at] += step
        step >>= 1
    return length


def byte_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bytes, offsets) of runs of whole texts of about ``limit`` bytes; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


class TextArrays:
    """Whole texts with the positions and hashes of their words.

    ``starts`` and ``ends`` are byte positions; the words of text t have the
    numbers ``first[t]`` to ``first[t + 1]``. ``word_bytes`` says which bytes belong to words.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False, word_bytes: np.ndarray = IS_WORD):
        if lower:
            data = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
        self.data, self.offsets, self.n = data, offsets, len(offsets) - 1
        self.inside = word_bytes[data]
        edges = offsets[:-1][offsets[:-1] < offsets[1:]]
        before = np.empty(len(data), bool)
        before[1:] = self.inside[:-1]
        before[edges] = False
        self.starts = np.flatnonzero(self.inside & ~before)
        after = np.empty(len(data), bool)
        after[:-1] = self.inside[1:]
        after[offsets[1:][offsets[1:] > offsets[:-1]] - 1] = False
        self.ends = np.flatnonzero(self.inside & ~after) + 1
        self.first = np.searchsorted(self.starts, offsets)

    @cached_property
    def running(self) -> np.ndarray:
        return byte_hashes(self.data)

    @cached_property
    def words(self) -> np.ndarray:
        """Hash of every word."""
        return span_hash(self.running, self.starts, self.ends)

    def per_text(self, positions: np.ndarray) -> np.ndarray:
        """How many of the ascending byte positions each text holds."""
        return np.diff(np.searchsorted(positions, self.offsets))

    @cached_property
    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.n), np.diff(self.first))

    def windows(self, width: int) -> np.ndarray:
        """Numbers of the words at which a window of ``width`` words of one text starts."""
        owner = self.text_of_word
        at = np.arange(len(owner))
        return at[at + width <= self.first[owner + 1]]


def window_hashes(words: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """Hashes of the windows of ``width`` word hashes that start at ``at``."""
    return span_hash(running_hash(words), at, at + width)
