"""Texts rearranged so that a model learns to fill in a missing middle.

A text is cut at two of its token borders into prefix, middle and suffix, and
written as ``<P>prefix<S>suffix<M>middle`` or ``<S>suffix<P>prefix<M>middle``.

Cuts are counted in tokens or code points, lengths in code points, and the
work is done on UTF-8 bytes. Rather than keep the place of every character, a
block of texts keeps an exception index: the byte positions of its characters
of several bytes, and how many bytes they have taken beyond one each up to
there. Between two exceptions bytes and code points advance together, so a
binary search in the index and a subtraction turn one count into the other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mantlegrid.llm.words import blocks, text_bytes

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"

OUTPUT = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"

_BYTES = np.arange(256)
_LETTER = (_BYTES | 32 >= 97) & (_BYTES | 32 <= 122) & (_BYTES < 128)
_CONTINUES = _BYTES & 0xC0 == 0x80
_EXCESS = np.select([_BYTES >= 0xF0, _BYTES >= 0xE0, _BYTES >= 0xC0], [3, 2, 1])
"""Bytes that a character takes beyond its first, by that first byte."""


class Exceptions:
    """Characters of several bytes: where they begin and the excess bytes up to and with each."""

    def __init__(self, data: np.ndarray) -> None:
        self.at = np.flatnonzero(data >= 0xC0)
        self.excess = np.concatenate([[0], np.cumsum(_EXCESS[data[self.at]])])
        self.starts = self.at - self.excess[:-1]

    def characters(self, places: np.ndarray) -> np.ndarray:
        """Code points before byte positions that begin a character."""
        return places - self.excess[np.searchsorted(self.at, places)]

    def bytes(self, characters: np.ndarray) -> np.ndarray:
        """Byte positions at which the given code points begin."""
        return characters + self.excess[np.searchsorted(self.starts, characters)]


def token_starts(data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Bytes at which tokens begin: runs of ASCII letters, and every other character.

    ``cuts`` are the bytes at which texts begin, which end a run.
    """
    letter = _LETTER[data]
    begins = ~_CONTINUES[data]
    begins[1:] &= ~(letter[1:] & letter[:-1])
    begins[cuts[cuts < len(data)]] = True
    return np.flatnonzero(begins)


def draws(seed: int, doc_id: int | None) -> list[int]:
    """Four even 32-bit numbers that depend on the document alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4]) for i in range(0, 16, 4)]


def _rearrange(seed: int, rate: int, spm_rate: int, by_token: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(ids: pa.Array, column: pa.Array) -> Iterator[tuple]:
        data, offsets = text_bytes(column)
        for first, last in blocks(offsets):
            part = data[offsets[first] : offsets[last]]
            bounds = offsets[first : last + 1] - offsets[first]
            exceptions = Exceptions(part)
            starts = np.append(token_starts(part, bounds[:-1]), len(part)) if by_token else None
            unit = np.searchsorted(starts, bounds) if by_token else exceptions.characters(bounds)
            size = np.diff(unit)
            numbers = [draws(seed, i.as_py()) for i in ids.slice(first, last - first)]
            picked = np.array([[h[0] % (n + 1), h[1] % (n + 1)] for h, n in zip(numbers, size.tolist(), strict=True)])
            picked = unit[:-1, None] + np.sort(picked, axis=1)
            ends = np.column_stack([bounds[:-1], starts[picked] if by_token else exceptions.bytes(picked)])
            chars = np.diff(exceptions.characters(ends), axis=1)
            whole = part.tobytes()
            for i, (begin, low, high, end) in enumerate(zip(*ends.T.tolist(), bounds[1:].tolist(), strict=True)):
                text = whole[begin:end]
                if not text or numbers[i][2] % 100 >= rate or PREFIX in text or SUFFIX in text or MIDDLE in text:
                    yield int(size[i]), "plain", None, None, text
                    continue
                before, middle, after = whole[begin:low], whole[low:high], whole[high:end]
                spm = numbers[i][3] % 100 < spm_rate
                output = (SUFFIX, after, PREFIX, before, MIDDLE, middle) if spm else (PREFIX, before, SUFFIX, after, MIDDLE, middle)
                yield int(size[i]), "spm" if spm else "psm", int(chars[i, 0]), int(chars[i, 1]), b"".join(output)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
        for batch in batches:
            if batch.num_rows:
                found = [pa.array(values, kind) for values, kind in zip(zip(*rows(batch.column(0), batch.column(1)), strict=True), types, strict=True)]
                found[-1] = found[-1].cast(pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0), *found], names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return run


def fill_in_middle(
    docs: DataFrame,
    rate: int = 90,
    spm_rate: int = 20,
    seed: int = 1,
    by_token: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Rearrange ``rate`` percent of the documents, ``spm_rate`` percent of these with the suffix first.

    Cuts fall between tokens, or anywhere between two code points. Returns
    doc_id, n (tokens or code points), form (psm, spm or plain), prefix_chars and
    middle_chars (code points; NULL if plain) and output, one row per input
    row. A text stays plain if it is empty, NULL (read as empty) or already
    contains a marker. What is drawn depends on the id alone, so repeated ids
    are cut alike, as are all rows without one.
    """
    slim = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return slim.mapInArrow(_rearrange(seed, rate, spm_rate, by_token), OUTPUT)


def restored(output: Column, form: Column) -> Column:
    """The original text, from a rearranged one and its form."""
    parts = F.split(output, "<[PSM]>", -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )
