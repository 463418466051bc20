"""Benchmark passages in documents, found by a prefix-filtered join.

An item's windows are its runs of 13 consecutive words; a shorter item is one
window. A document is searched for every window:

1. The shingles of the items are counted over all documents. Ordered by
   rarity, a window's first shingle is its prefix: a document that contains
   the window must contain that shingle.
2. The prefixes are joined with the shingles of the documents, and the window's
   place around its prefix must lie inside the document.
3. What remains is compared word for word over the whole window.

The items are a query set: they go to all tasks in blocks of bounded size, and
each block runs against all documents, so neither documents nor hits are
shuffled. Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climawatch.llm import text_hashing
from climawatch.llm.batches import in_small_batches
from climawatch.sources import tables

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
#: Items go to the tasks in blocks of about so many characters.
BLOCK_CHARS = 8_000_000
#: A document is contaminated if at least one in so many of its words is part of a window.
LEAST_SHARE = 20
FILTER_BITS = 20

_LETTERS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
WORD_BYTES = text_hashing.byte_values(_LETTERS)


@dataclass(frozen=True)
class Windows:
    """The windows of a block of items, by word hashes."""

    words: np.ndarray  # windows x WINDOW_WORDS, shorter ones filled up with 0
    lengths: np.ndarray
    owners: np.ndarray  # index of the item
    items: list[str | None]

    @classmethod
    def of(cls, items: list[str | None], texts: list[str | None]) -> Windows:
        words, bounds = text_hashing.word_hashes(*text_hashing.utf8(pa.array(texts, pa.string())), WORD_BYTES)
        rows, lengths, owners = [], [], []
        for item, (first, last) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
            length = min(WINDOW_WORDS, last - first)
            for start in range(first, last - length + 1) if length else ():
                rows.append(np.pad(words[start:start + length], (0, WINDOW_WORDS - length)))
                lengths.append(length)
                owners.append(item)
        table = np.array(rows, np.uint64).reshape(-1, WINDOW_WORDS)
        return cls(table, np.array(lengths, np.int64), np.array(owners, np.int64), items)

    def shingles(self) -> tuple[np.ndarray, np.ndarray]:
        """The hash of the shingle at each place of each window, and whether the window has that place."""
        hashes = np.zeros((len(self.words), WINDOW_WORDS), np.uint64)
        for length in range(1, SHINGLE_WORDS + 1):
            own = np.flatnonzero(np.minimum(self.lengths, SHINGLE_WORDS) == length)
            for place in range(WINDOW_WORDS - length + 1):
                hashes[own, place] = _rows_joined(self.words[own, place:place + length])
        places = np.arange(WINDOW_WORDS) <= (self.lengths - np.minimum(self.lengths, SHINGLE_WORDS))[:, None]
        return hashes, places


def _rows_joined(words: np.ndarray) -> np.ndarray:
    """What ``text_hashing.joined`` gives for each row of words."""
    length = words.shape[1]
    return text_hashing.joined(words.ravel(), length)[::length] if len(words) else np.zeros(0, np.uint64)


class Lookup:
    """Finds which of many hashes are among a sorted few, most of them by one look at a bit table."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        self.table = np.zeros(1 << FILTER_BITS, bool)
        self.table[self._slots(self.keys)] = True

    @staticmethod
    def _slots(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of known hashes and the index of each among the keys."""
        at = np.flatnonzero(self.table[self._slots(hashes)])
        slots = np.minimum(np.searchsorted(self.keys, hashes[at]), max(0, len(self.keys) - 1))
        same = self.keys[slots] == hashes[at] if len(self.keys) else np.zeros(0, bool)
        return at[same], slots[same]


def _document_words(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    data, offsets = text_hashing.utf8(texts)
    for first, last in text_hashing.steps(offsets):
        part = data[offsets[first]:offsets[last]]
        yield first, last, *text_hashing.word_hashes(part, offsets[first:last + 1] - offsets[first], WORD_BYTES)


def shingle_counts(documents: DataFrame, shingles: np.ndarray, lengths: list[int]) -> dict[int, int]:
    """How often each of the given shingle hashes occurs in all documents.

    Every task sums up its own part first. A run of words over the border of two documents
    may be counted too; the counts only set an order.
    """
    lookup = Lookup(shingles)

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(lookup.keys), np.int64)
        for batch in batches:
            for _, _, words, _ in _document_words(batch["text"]):
                for length in lengths:
                    totals += np.bincount(lookup.find(text_hashing.joined(words, length))[1], minlength=len(totals))
        some = np.flatnonzero(totals)
        yield pa.record_batch({"shingle": pa.array(lookup.keys[some].view(np.int64)), "n": pa.array(totals[some])})

    counts = documents.select("text").mapInArrow(counted, "shingle long, n long").groupBy("shingle").agg(F.sum("n"))
    return {shingle % (1 << 64): n for shingle, n in counts.collect()}  # at most as many rows as the block has shingles


class Finder:
    """Searches texts for the windows of one block of items."""

    def __init__(self, windows: Windows, counts: dict[int, int]):
        self.windows = windows
        hashes, places = windows.shingles()
        known, index = np.unique(hashes, return_inverse=True)
        rarity = np.array([counts.get(int(h), 0) for h in known], np.int64)[index.reshape(hashes.shape)]
        self.places = np.where(places, rarity, np.iinfo(np.int64).max).argmin(1) if len(hashes) else np.zeros(0, int)
        prefixes = hashes[np.arange(len(hashes)), self.places]
        self.lengths = sorted(set(np.minimum(windows.lengths, SHINGLE_WORDS).tolist()))
        self.lookup = Lookup(prefixes)
        slots = np.searchsorted(self.lookup.keys, prefixes)
        self.order = np.argsort(slots, kind="stable")
        self.starts = np.searchsorted(slots[self.order], np.arange(len(self.lookup.keys) + 1))

    def occurrences(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, first word and window of every occurrence."""
        found = []
        for length in self.lengths:
            at, slots = self.lookup.find(text_hashing.joined(words, length))
            sizes = self.starts[slots + 1] - self.starts[slots]
            steps = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            window = self.order[np.repeat(self.starts[slots], sizes) + steps]
            prefix = np.repeat(at, sizes)
            text = np.searchsorted(bounds, prefix, "right") - 1
            start = prefix - self.places[window]
            size = self.windows.lengths[window]
            fits = ((start >= bounds[text]) & (start + size <= bounds[text + 1])
                    & (np.minimum(size, SHINGLE_WORDS) == length))
            text, start, window, size = text[fits], start[fits], window[fits], size[fits]
            same = np.ones(len(start), bool)
            for word in range(WINDOW_WORDS):
                place = np.minimum(start + word, len(words) - 1)
                same &= (word >= size) | (words[place] == self.windows.words[window, word])
            found.append((text[same], start[same], window[same]))
        if not found:
            return (np.zeros(0, np.int64),) * 3
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def hits(self, texts: pa.Array) -> list[dict]:
        """For each text its number of words, the runs of words inside windows, and the items found."""
        rows = []
        for _, _, words, bounds in _document_words(texts):
            part = [{"n_words": n, "runs": [], "items": []} for n in np.diff(bounds).tolist()]
            text, start, window = self.occurrences(words, bounds)
            changes = np.zeros(len(words) + len(bounds), np.int64)  # one place more for each text, where windows end
            np.add.at(changes, start + text, 1)
            np.add.at(changes, start + text + self.windows.lengths[window], -1)
            inside = np.concatenate([[False], np.cumsum(changes) > 0])
            turns = np.flatnonzero(inside[1:] != inside[:-1])
            texts_of = np.searchsorted(bounds + np.arange(len(bounds)), turns, "right") - 1
            begins = bounds[texts_of] + texts_of
            for i in range(0, len(turns), 2):
                a, b = int(turns[i] - begins[i]), int(turns[i + 1] - begins[i])
                part[texts_of[i]]["runs"].append({"start": a, "stop": b})
            for document, owner in set(zip(text.tolist(), self.windows.owners[window].tolist(), strict=True)):
                if self.windows.items[owner] is not None:
                    part[document]["items"].append(self.windows.items[owner])
            rows.extend(part)
        return rows


def item_blocks(benchmark: DataFrame) -> Iterator[Windows]:
    """The windows of all items, in blocks of about BLOCK_CHARS characters of text."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").filter("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_CHARS
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        yield Windows.of([r["item"] for r in rows], [r["text"] for r in rows])


def _hits(text: Column, finder: Finder) -> Column:
    kind = pa.struct([("n_words", pa.int64()), ("items", pa.list_(pa.string())),
                      ("runs", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))])

    @F.arrow_udf("struct<n_words:long,items:array<string>,runs:array<struct<start:int,stop:int>>>")
    def search(texts: pa.Array) -> pa.Array:
        return pa.array(finder.hits(texts), kind)

    return search(text)


def benchmark_hits(documents: DataFrame, benchmark: DataFrame) -> Column:
    """A column for ``documents`` with what each text has of the benchmark.

    The struct has n_words, n_hit (words inside any window) and items (distinct ids as text,
    sorted; an item without an id marks words only). A null or empty text has no words.
    """
    in_small_batches(documents)
    found = []
    for windows in item_blocks(benchmark):
        hashes, places = windows.shingles()
        lengths = sorted(set(np.minimum(windows.lengths, SHINGLE_WORDS).tolist()))
        found.append(_hits(F.col("text"), Finder(windows, shingle_counts(documents, hashes[places], lengths))))
    if len(found) == 1:
        whole = found[0]
        return F.transform(F.array(whole), lambda x: _summed(x["n_words"], x["runs"], x["items"]))[0]
    return F.transform(F.array(F.struct(F.array(*found).alias("all"))), lambda x: _summed(
        x["all"][0]["n_words"], F.array_sort(F.flatten(x["all"]["runs"])), F.flatten(x["all"]["items"])))[0]


def _summed(n_words: Column, runs: Column, items: Column) -> Column:
    def step(done: Column, run: Column) -> Column:
        more = F.greatest(F.lit(0), run["stop"] - F.greatest(run["start"], done["upto"]))
        return F.struct(F.greatest(done["upto"], run["stop"]).alias("upto"), (done["n"] + more).alias("n"))

    start = F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n"))
    n_hit = F.aggregate(runs, start, step, lambda done: done["n"].cast("long"))
    return F.struct(n_words.alias("n_words"), n_hit.alias("n_hit"), F.array_sort(F.array_distinct(items)).alias("items"))


def is_contaminated(hits: Column) -> Column:
    return (hits["n_hit"] > 0) & (LEAST_SHARE * hits["n_hit"] >= hits["n_words"])


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and a digest of the items found in it."""
    documents = tables.read_table(spark, tables_dir, "documents").select("doc_id", "text")
    hits = benchmark_hits(documents, tables.read_table(spark, tables_dir, "benchmark"))
    found, own = documents.select("doc_id", hits.alias("hits")), F.col("hits")
    return found.select(
        "doc_id", own["n_words"].alias("n_words"), own["n_hit"].alias("n_hit"),
        F.size(own["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(own["items"], ","), 256).alias("items_sha256"), is_contaminated(own).alias("contaminated"))


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Keep the documents that are not contaminated; all columns stay."""
    return documents.filter(~is_contaminated(benchmark_hits(documents, benchmark)))
