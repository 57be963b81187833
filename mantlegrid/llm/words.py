"""Words of whole texts as 64-bit hashes, computed on Arrow buffers with numpy.

A word is a run of bytes that are not separators, ASCII letters lowered. The
hash is polynomial over the word's bytes modulo 2^64, taken from one running
sum over all texts of a block, so a corpus is hashed in a few array passes
rather than word by word. Different words share a hash with a probability of
about 2^-64 for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
"""Texts are hashed in blocks of about this size; a longer text is a block of its own."""

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**64 - 1, 256, dtype=np.uint64) | np.uint64(1)


def separators(*ranges: tuple[int, int]) -> np.ndarray:
    """256 byte classes: 0 for bytes within the inclusive ranges, else the byte with A-Z lowered."""
    classes = np.arange(256, dtype=np.uint8)
    classes[0] = 255  # a byte that UTF-8 never uses stands for NUL, as 0 marks separators
    classes[65:91] += 32
    for low, high in ranges:
        classes[low : high + 1] = np.where((np.arange(low, high + 1) >= 65) & (np.arange(low, high + 1) <= 90), classes[low : high + 1], 0)
    return classes


SPACED = separators((0x09, 0x0D), (0x20, 0x20))
"""Words between ASCII white space, punctuation included."""

ALPHANUMERIC = separators((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
"""Words of letters, digits and all non-ASCII characters."""


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; wraps modulo 2^64."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, BLOCK_BYTES + 1)
            self.up, self.down = np.full(size, _BASE), np.full(size, _INVERSE)
            self.up[0] = self.down[0] = 1
            np.multiply.accumulate(self.up, out=self.up)
            np.multiply.accumulate(self.down, out=self.down)
        return self.up, self.down


_powers = _Powers()


@dataclass
class Words:
    """Words of the texts ``first`` to ``first + len(offsets) - 1`` of a column.

    Text i has the words ``offsets[i]`` to ``offsets[i + 1]``; ``starts`` and
    ``ends`` are byte positions within ``data``, the block's bytes.
    """

    first: int
    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    text_offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and n + 1 offsets of a string column; NULL counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    large = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if large else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    values = column.buffers()[2]
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.empty(0, np.uint8)
    return data, offsets


def blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that together hold about ``size`` bytes, one text at least."""
    at, n = 0, len(offsets) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield at, min(to, n)
        at = min(to, n)


def hashed_words(column: pa.Array, classes: np.ndarray = SPACED, size: int = BLOCK_BYTES) -> Iterator[Words]:
    """The column's words, a block of texts at a time."""
    data, offsets = text_bytes(column)
    for at, to in blocks(offsets, size):
        bounds = offsets[at : to + 1] - offsets[at]
        part = data[offsets[at] : offsets[to]]
        n = len(part)
        lowered = classes[part]
        inside = np.zeros(n + 1, bool)
        np.not_equal(lowered, 0, out=inside[:n])
        begins = inside[:n].copy()
        begins[1:] &= ~inside[: n - 1]
        cut = bounds[1:-1]
        cut = cut[cut < n]
        begins[cut] = inside[cut]
        starts = np.flatnonzero(begins)
        stops = inside[:n] & ~inside[1:]
        stops[cut[cut > 0] - 1] = inside[cut[cut > 0] - 1]
        ends = np.flatnonzero(stops) + 1
        up, down = _powers.upto(n + 1)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[lowered] * up[:n], out=total[1:])
        hashes = mix((total[ends] - total[starts]) * down[starts])
        yield Words(at, hashes, np.searchsorted(starts, bounds), starts, ends, part, bounds)


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``size`` consecutive words for each text, and their n + 1 offsets.

    A text of fewer words, but not none, has one shingle: all its words.
    """
    counts = words.counts
    n = len(words.hashes)
    rolled = np.zeros(n, np.uint64)
    for i in range(size):
        rolled[: n - i] = mix(rolled[: n - i] * np.uint64(3) + words.hashes[i:]) if i else words.hashes
    owner = np.repeat(np.arange(len(counts)), counts)
    left = words.offsets[owner + 1] - np.arange(n)
    keep = left >= size
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        start, value = words.offsets[i], counts[i : i + 1].astype(np.uint64)
        for at in range(start, words.offsets[i + 1]):
            value = mix(value * np.uint64(3) + words.hashes[at : at + 1])
        rolled[start], keep[start] = value[0], True
    rolled, owner = rolled[keep], owner[keep]
    order = np.argsort(rolled)
    order = order[np.argsort(owner[order], kind="stable")]
    rolled, owner = rolled[order], owner[order]
    new = np.ones(len(rolled), bool)
    new[1:] = (rolled[1:] != rolled[:-1]) | (owner[1:] != owner[:-1])
    return rolled[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))


def word_texts(words: Words, chosen: np.ndarray, classes: np.ndarray = SPACED) -> pa.Array:
    """The chosen words as strings, A-Z lowered."""
    size = words.ends[chosen] - words.starts[chosen]
    offsets = np.concatenate([[0], np.cumsum(size)])
    at = np.arange(offsets[-1]) - np.repeat(offsets[:-1], size) + np.repeat(words.starts[chosen], size)
    letters = classes[words.data[at]]
    letters[letters == 255] = 0
    return pa.StringArray.from_buffers(len(chosen), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters))
