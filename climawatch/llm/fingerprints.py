"""Document fingerprints: the smallest shingle hashes of a text.

The SIZE smallest distinct hashes of a text's five-word shingles (a bottom-k
sketch) are an even sample of them. Two sketches estimate how alike two texts
are, how much of one is in the other, and how many distinct shingles there are.
The sketch of several texts together comes from their sketches alone, so parts
of a corpus can be sketched apart and merged.

A fingerprint is the base64 text of the hashes in ascending order. With fewer
than SIZE hashes it holds all of them and every estimate is exact. A null or
empty text has an empty fingerprint.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ArrowUDFType

from climawatch.llm import text_hashing

SHINGLE_WORDS = 5
SIZE = 256
#: Fingerprints merged in one call.
MERGED_AT_ONCE = 4096


def _smallest(hashes: np.ndarray, size: int = SIZE) -> np.ndarray:
    """The smallest distinct hashes in ascending order."""
    taken = 2 * size
    while taken < len(hashes):
        found = np.unique(np.partition(hashes, taken)[:taken])
        if len(found) >= size:
            return found[:size]
        taken *= 4
    return np.unique(hashes)[:size]


def _written(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.astype("<u8").tobytes()).decode()


def _read(fingerprint: str | None) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint or ""), "<u8")


def text_fingerprints(texts: pa.Array) -> list[str]:
    data, offsets = text_hashing.utf8(texts)
    found = []
    for first, last in text_hashing.steps(offsets):
        own = offsets[first:last + 1] - offsets[first]
        words = text_hashing.word_hashes(data[offsets[first]:offsets[last]], own, text_hashing.BETWEEN_SPACES)
        hashes, bounds = text_hashing.shingle_hashes(*words, SHINGLE_WORDS)
        found.extend(_written(_smallest(hashes[a:b])) for a, b in zip(bounds[:-1], bounds[1:], strict=True))
    return found


def fingerprint(text: Column) -> Column:
    @F.arrow_udf("string")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(text_fingerprints(texts), pa.string())

    return of(text)


def union(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The sketch of two texts together. Past the end of a full sketch nothing is known of its text."""
    both = np.union1d(one, other)
    full = [s[-1] for s in (one, other) if len(s) >= SIZE]
    return both[both <= min(full)][:SIZE] if full else both[:SIZE]


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Estimated share of all distinct shingles of two texts that both have; 1 for two empty texts."""
    sample = union(one, other)
    if not len(sample):
        return 1.0
    return len(np.intersect1d(np.intersect1d(one, other, True), sample, True)) / len(sample)


def held_share(part: np.ndarray, whole: np.ndarray) -> float:
    """Estimated share of one text's distinct shingles that another has too; 1 for an empty text."""
    sample = union(part, whole)
    own = np.intersect1d(part, sample, True)
    return len(np.intersect1d(own, whole, True)) / len(own) if len(own) else float(not len(part))


def n_distinct(sketch: np.ndarray) -> float:
    """Estimated number of distinct shingles."""
    return float(len(sketch)) if len(sketch) < SIZE else (SIZE - 1) / ((int(sketch[-1]) + 1) / 2.0**64)


def compared_texts(text: Column, *others: Column) -> Column:
    """Fingerprint a text and others, and estimate how alike the text is to each of them.

    Gives a struct of fingerprint, other_fingerprints and likeness. One call instead of
    several keeps it to one Python process a task.
    """

    @F.arrow_udf("struct<fingerprint:string,other_fingerprints:array<string>,likeness:array<double>>")
    def of(own: pa.Array, *more: pa.Array) -> pa.Array:
        first, rest = text_fingerprints(own), [text_fingerprints(texts) for texts in more]
        near = [[likeness(_read(a), _read(b)) for a, b in zip(first, sketches, strict=True)] for sketches in rest]
        return pa.StructArray.from_arrays(
            [pa.array(first, pa.string()), pa.array(list(map(list, zip(*rest, strict=True))), pa.list_(pa.string())),
             pa.array(list(map(list, zip(*near, strict=True))), pa.list_(pa.float64()))],
            ["fingerprint", "other_fingerprints", "likeness"])

    return of(text, *others)


def _compared(measure, one: Column, other: Column) -> Column:
    @F.arrow_udf("double")
    def of(ones: pa.Array, others: pa.Array) -> pa.Array:
        return pa.array([None if a is None or b is None else measure(_read(a), _read(b))
                         for a, b in zip(ones.to_pylist(), others.to_pylist(), strict=True)], pa.float64())

    return of(one, other)


def resemblance(one: Column, other: Column) -> Column:
    """Estimated likeness of two fingerprints, 0 to 1; null if either is null."""
    return _compared(likeness, one, other)


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of the first fingerprint's shingles that the second has; null if either is null."""
    return _compared(held_share, part, whole)


def shingle_count(sketch: Column) -> Column:
    """Estimated number of distinct shingles behind a fingerprint."""

    @F.arrow_udf("double")
    def of(sketches: pa.Array) -> pa.Array:
        return pa.array([n_distinct(_read(s)) for s in sketches.to_pylist()], pa.float64())

    return of(sketch)


def merged_fingerprints(sketches: DataFrame, key: str, column: str = "fingerprint", levels: int = 2) -> DataFrame:
    """One fingerprint for all texts of each key.

    Rows are first merged in runs of at most MERGED_AT_ONCE within their partition, ``levels``
    times, so that a key with many rows is spread over many tasks.
    """

    @F.arrow_udf("string", ArrowUDFType.GROUPED_AGG)
    def merge(parts: pa.Array) -> str:
        return _written(_smallest(np.concatenate([_read(p) for p in parts.to_pylist()])))

    merged = sketches.select(key, column)
    for _ in range(levels):
        run = F.floor(F.monotonically_increasing_id() / MERGED_AT_ONCE).alias("run")
        merged = merged.select(key, column, run).groupBy(key, "run").agg(merge(column).alias(column))
    return merged.groupBy(key).agg(merge(column).alias(column))
