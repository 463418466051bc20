"""Hashes of words and shingles for whole Arrow columns of texts at once.

The operators that compare documents by their words need one 64-bit hash a
word. These helpers work on the UTF-8 buffer of an Arrow column, so that no
Python object is made for a word or a shingle; a null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are hashed in one step; a longer text is a step of its own.
STEP_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 3)
_JOIN = np.uint64(0xD6E8FEB86659FD93)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection), so that their order is as good as random."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def byte_values(word_bytes: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """A random value for each byte of a word, 0 for bytes that separate words."""
    values = mixed(np.arange(1, 257, dtype=np.uint64) * _JOIN) | np.uint64(1)
    if fold_case:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return np.where(word_bytes, values, np.uint64(0))


def bytes_except(separators: bytes) -> np.ndarray:
    """Mark every byte as part of a word but the given ones."""
    marks = np.ones(256, dtype=bool)
    marks[list(separators)] = False
    return marks


#: Bytes 0x09 to 0x0D and the space separate words.
BETWEEN_SPACES = byte_values(bytes_except(b"\t\n\v\f\r "))


def utf8(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offset at which each begins, with the end last."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, starts, data = texts.buffers()
    offsets = np.frombuffer(starts, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def steps(offsets: np.ndarray, size: int = STEP_BYTES) -> Iterator[tuple[int, int]]:
    """Cut the texts into runs of about ``size`` bytes, each of whole texts."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last
        first = last


class _Powers:
    """Powers of the polynomial's base and their inverses modulo 2**64, as far as needed so far."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, STEP_BYTES)
            inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
            cls.up, cls.down = (
                np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, x)])) for x in (_BASE, inverse)
            )
        return cls.up, cls.down


def word_hashes(data: np.ndarray, offsets: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of the texts.

    Returns the hashes in text order and, for each text, the index of its
    first word, with the number of words last. Words never span two texts.
    """
    weights = values[data]
    word = weights != 0
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = word[edges]
    starts = np.flatnonzero(begins)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    up, down = _Powers.of(len(data))
    weights *= up[:len(data)]
    return mixed(np.add.reduceat(weights, starts) * down[starts]), bounds


def joined(words: np.ndarray, length: int) -> np.ndarray:
    """Hash every run of ``length`` consecutive words, whatever text they are from."""
    total = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for j in range(length):
        total *= _JOIN
        total += words[j:j + len(total)]
    return mixed(total + np.uint64(length))


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash the shingles of each text; a text of fewer words is one shingle, an empty one has none.

    Returns the hashes in text order and the index of each text's first shingle, with their number last.
    """
    counts = np.diff(bounds)
    n_shingles = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(n_shingles)])
    out = np.empty(out_bounds[-1], np.uint64)
    runs = joined(words, length)
    inside = np.arange(len(runs)) + length <= np.repeat(bounds[1:], counts)[:len(runs)]
    out[np.repeat(counts >= length, n_shingles)] = runs[inside]
    for text in np.flatnonzero((counts > 0) & (counts < length)):
        own = words[bounds[text]:bounds[text + 1]]
        out[out_bounds[text]] = joined(own, len(own))[0]
    return out, out_bounds
