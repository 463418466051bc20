"""Collocations: phrases whose words occur together far more often than their parts alone would suggest.

A phrase of two to LONGEST words that occurs ``a`` times is cut after each of its words. With ``l`` and
``r`` occurrences of the two parts and ``n`` words in all, a cut scores ``1000 * a * n / (l * r)``, and the
phrase has its lowest cut's score. A phrase that only occurs inside one longer phrase is left out.

The search for the best phrases of each language is a best-first branch and bound:

1. Words are counted, then pairs of frequent words. The pairs are the first phrases with a score.
2. A phrase is no more frequent than its parts, so cutting off its first word shows that no phrase that
   begins with a word counted ``f`` times scores more than ``1000 * n / f``. The same holds for its last word.
3. Phrases grow from frequent prefixes, those with the highest bound first. The first wave takes the words
   whose bound reaches the score of a good pair. If the last phrase wanted then scores less than that, a second
   wave takes all words that can still matter. What is left can't change the result.

Words and phrases are compared by 64-bit hashes, which include the language. The tasks know which words and
pairs are frequent from bit tables of bounded size. A wrong hit there costs a little time and changes no count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climawatch.llm import text_hashing
from climawatch.llm.batches import in_small_batches
from climawatch.sources import tables
from climawatch.workspace import materialize

LONGEST = 5
LEAST_COUNT = 100
BEST = 2000
BREAKS = b".,;:!?\n\v\f\r"
WORD_BYTES = text_hashing.byte_values(text_hashing.bytes_except(b" \t" + BREAKS))
_IS_BREAK = np.isin(np.arange(256), list(BREAKS))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
#: Bit tables have about so many bits for each entry, within these limits (as powers of two).
BITS_PER_ENTRY = 16
TABLE_BITS = (16, 27)
#: Bits in one row of Spark's bitmap functions.
ROW_BITS = 32768
UNKNOWN = "und"
WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]


class BitTable:
    """Says of 64-bit hashes whether they may be in a set; it never misses one that is."""

    def __init__(self, bits: int, rows: Iterable[tuple[int, bytes]]):
        self.shift = np.uint64(64 - bits)
        table = np.zeros((max(1, (1 << bits) // ROW_BITS), ROW_BITS // 8), np.uint8)
        for bucket, row in rows:
            table[bucket - 1] = np.frombuffer(row, np.uint8)
        self.table = table.ravel()

    @classmethod
    def of(cls, hashes: DataFrame) -> BitTable:
        """The table of a column of hashes, put together by Spark; at most 16 MB come to the driver."""
        column = F.col(hashes.columns[0])
        bits = min(max(TABLE_BITS[0], (BITS_PER_ENTRY * hashes.count()).bit_length()), TABLE_BITS[1])
        slot = F.shiftrightunsigned(column, 64 - bits)
        rows = hashes.groupBy(F.bitmap_bucket_number(slot + 1).alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(slot + 1)))
        return cls(bits, rows.toLocalIterator())

    def __getitem__(self, hashes: np.ndarray) -> np.ndarray:
        slots = (hashes >> self.shift).astype(np.int64)
        return (self.table[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return text_hashing.mixed(first * np.uint64(3) + second)


class Words:
    """The words of one language's texts in order: their hashes, places and pieces."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lang: str):
        hashes, _ = text_hashing.word_hashes(data, offsets, WORD_BYTES)
        inside = WORD_BYTES[data] != 0
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = offsets[:-1][offsets[:-1] < len(data)]
        begins[edges] = inside[edges]
        self.data, self.inside, self.starts = data, inside, np.flatnonzero(begins)
        tag, _ = text_hashing.word_hashes(*text_hashing.utf8(pa.array([f"{lang}/"])), text_hashing.byte_values(np.ones(256, bool), False))
        self.hashes = text_hashing.mixed(hashes + tag[0])
        pieces = np.cumsum(_IS_BREAK[data])[self.starts] + np.searchsorted(offsets, self.starts, "right")
        #: Whether a word and the next one are in the same piece.
        self.goes_on = np.append(pieces[1:] == pieces[:-1], False) if len(pieces) else np.zeros(0, bool)

    def texts(self, chosen: np.ndarray) -> pa.Array:
        """The text of some of the words, in lower case."""
        ends = np.flatnonzero(self.inside & ~np.append(self.inside[1:], False))
        stops = np.searchsorted(ends, self.starts[chosen])
        limits = np.append(self.starts, len(self.data))[chosen + 1]
        sizes = np.minimum(ends[stops] + 1, limits) - self.starts[chosen]
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        places = np.repeat(self.starts[chosen] - bounds[:-1], sizes) + np.arange(bounds[-1])
        return pa.Array.from_buffers(pa.large_string(), len(chosen), [
            None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(_LOWER[self.data[places]])])


def _words_of(batch: pa.RecordBatch) -> Iterator[tuple[str, Words]]:
    """The words of a batch, one language and about a megabyte of text at a time."""
    langs = pc.fill_null(batch["lang"], UNKNOWN)
    for lang in pc.unique(langs).to_pylist():
        data, offsets = text_hashing.utf8(batch["text"].filter(pc.equal(langs, lang)))
        for first, last in text_hashing.steps(offsets):
            words = Words(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], lang)
            if len(words.hashes):
                yield lang, words


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def count_words(documents: DataFrame) -> DataFrame:
    """How often each word occurs in each language: w1 (its hash), lang, word, a."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, words in _words_of(batch):
                known, first, n = np.unique(words.hashes, return_index=True, return_counts=True)
                yield pa.record_batch({"w1": _signed(known), "lang": pa.array([lang] * len(known)),
                                       "word": words.texts(first).cast(pa.string()), "a": pa.array(n)})

    found = documents.select("lang", "text").mapInArrow(counted, "w1 long, lang string, word string, a long")
    return found.groupBy("w1", "lang", "word").agg(F.sum("a").alias("a"))


def _count_phrases(documents: DataFrame, lengths: range, places: Callable[[Words], Iterator[np.ndarray]]) -> DataFrame:
    """Count the phrases of each length that begin at the words that ``places`` gives for it.

    The columns w1 to w5 hold the hashes of a phrase's words, 0 after its last.
    """

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words in _words_of(batch):
                for length, at in zip(lengths, places(words), strict=True):
                    phrases = [words.hashes[at + i] for i in range(length)]
                    _, first, n = np.unique(reduce(pair_hash, phrases), return_index=True, return_counts=True)
                    none = np.zeros(len(first), np.uint64)
                    yield pa.record_batch([*[_signed(p[first]) for p in phrases], *[_signed(none)] * (LONGEST - length),
                                           pa.array(n)], names=[*WORDS, "a"])

    schema = ", ".join(f"{c} long" for c in [*WORDS, "a"])
    return documents.select("lang", "text").mapInArrow(counted, schema).groupBy(*WORDS).agg(F.sum("a").alias("a"))


def frequent_pairs(documents: DataFrame, frequent: BitTable, least: int) -> DataFrame:
    """The hashes of all pairs of words that occur ``least`` times, in the column pair.

    Most pairs are rare, so only their hashes are shuffled.
    """

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words in _words_of(batch):
                known = frequent[words.hashes]
                at = np.flatnonzero(words.goes_on[:-1] & known[:-1] & known[1:])
                pairs, n = np.unique(pair_hash(words.hashes[at], words.hashes[at + 1]), return_counts=True)
                yield pa.record_batch({"pair": _signed(pairs), "a": pa.array(n)})

    found = documents.select("lang", "text").mapInArrow(counted, "pair long, a long")
    return found.groupBy("pair").agg(F.sum("a").alias("a")).filter(F.col("a") >= least).select("pair")


def count_pairs(documents: DataFrame, pairs: BitTable) -> DataFrame:
    """How often each pair of words in the table occurs."""

    def places(words: Words) -> Iterator[np.ndarray]:
        yield np.flatnonzero(_in_pairs(words, pairs))

    return _count_phrases(documents, range(2, 3), places)


def _in_pairs(words: Words, pairs: BitTable) -> np.ndarray:
    """Whether each word but the last makes a pair of the table with the next one."""
    pair = words.goes_on[:-1].copy()
    pair[pair] = pairs[pair_hash(words.hashes[:-1][pair], words.hashes[1:][pair])]
    return pair


def grow_phrases(documents: DataFrame, pairs: BitTable, ends: BitTable) -> DataFrame:
    """Count the phrases of 3 words and more that grow from frequent pairs and begin or end with a word in ``ends``.

    With all phrases that begin and end with such words, these are their prefixes and suffixes, and
    the phrases of one word more around them.
    """

    def places(words: Words) -> Iterator[np.ndarray]:
        hashes, pair = words.hashes, _in_pairs(words, pairs)
        end, at = ends[hashes], np.flatnonzero(pair)
        for length in range(3, LONGEST + 1):
            at = at[at + length - 1 < len(hashes)]
            at = at[pair[at + length - 2]]
            yield at[end[at] | end[at + length - 1]]

    return _count_phrases(documents, range(3, LONGEST + 1), places)


def score_cuts(phrases: DataFrame, counted: DataFrame) -> DataFrame:
    """Add l, r and score of the lowest-scoring cut to phrases with ``words`` (hashes), ``a`` and ``n``.

    ``counted`` has ``words`` and ``a`` of all parts. Of equal cuts the one after the fewest words counts.
    """
    parts = counted.select(F.col("words").alias("part"), F.col("a").alias("part_a"))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumn("part", F.slice("words", F.lit(1), F.col("k"))).join(parts, "part").withColumnRenamed("part_a", "l")
    cuts = cuts.withColumn("part", F.slice("words", F.col("k") + 1, F.size("words"))).join(parts, "part").withColumnRenamed("part_a", "r")
    score = F.expr("(1000BD * CAST(a AS DECIMAL(20,0)) * n) DIV (CAST(l AS DECIMAL(19,0)) * r)")
    lowest = cuts.withColumn("score", score).groupBy("lang", "words", "a", "n").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"), F.count(F.lit(1)).alias("n_cuts"))
    return lowest.filter("n_cuts = size(words) - 1").select("lang", "words", "a", "n", "cut.l", "cut.r", "cut.score")


def without_parts(phrases: DataFrame, counted: DataFrame) -> DataFrame:
    """Leave out phrases that occur only inside one longer phrase, which then occurs as often.

    A phrase within a much longer one is also within one of one word more that occurs as often.
    """
    longer = counted.filter("size(words) > 2")
    inside = longer.select(F.explode(F.array(
        F.slice("words", F.lit(1), F.size("words") - 1), F.slice("words", F.lit(2), F.size("words") - 1))).alias("words"), "a")
    return phrases.join(inside, ["words", "a"], "left_anti")


def best_of_each(phrases: DataFrame, best: int) -> DataFrame:
    """The first ``best`` phrases of each language by score and count, and all that tie with the last."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    return phrases.withColumn("place", F.rank().over(order)).filter(F.col("place") <= best)


def collocations(documents: DataFrame, best: int = BEST, least: int = LEAST_COUNT) -> DataFrame:
    """The ``best`` phrases of each language that occur ``least`` times or more.

    ``documents`` has lang (null counts as ``und``) and text (null counts as empty). Returns lang, rank,
    phrase (in lower case, its words joined by spaces), a, l, r, n and score. Ties go to the more frequent phrase,
    then to the lesser in byte order. A language may have fewer phrases, or none.
    """
    documents = in_small_batches(documents)
    all_words = materialize(count_words(documents))
    totals = all_words.groupBy("lang").agg(F.sum("a").cast("decimal(20,0)").alias("n"))
    words = materialize(all_words.filter(F.col("a") >= least).join(totals, "lang").withColumn(
        "bound", F.expr("(1000BD * n) DIV a")))
    in_pairs = BitTable.of(materialize(frequent_pairs(documents, BitTable.of(words.select("w1")), least)))
    pairs = materialize(count_pairs(documents, in_pairs).filter(F.col("a") >= least))
    known = words.select(F.array("w1").alias("words"), "a").unionByName(pairs.select(F.array("w1", "w2").alias("words"), "a"))

    def placed(phrases: DataFrame) -> DataFrame:
        """Add lang, n and ``bound``: the most that a phrase with such ends can score."""
        ends = words.select(F.col("w1").alias("first"), "lang", "n", F.col("bound").alias("bound_first"))
        last = words.select(F.col("w1").alias("last"), F.col("bound").alias("bound_last"))
        return phrases.select("*", F.col("words")[0].alias("first"), F.element_at("words", -1).alias("last")).join(
            ends, "first").join(last, "last").withColumn("bound", F.least("bound_first", "bound_last"))

    # A good pair is one that still counts if half of the better ones turn out to be parts of longer phrases.
    scored_pairs = score_cuts(placed(known.filter("size(words) = 2")), known)
    row = Window.partitionBy("lang").orderBy(F.desc("score"))
    good = scored_pairs.withColumn("place", F.row_number().over(row)).filter(F.col("place") == 2 * best)
    wave = totals.select("lang").join(good, "lang", "left").select(
        "lang", F.coalesce("score", F.lit(0)).alias("from_bound"), F.lit(False).alias("settled"))
    while True:
        wave = materialize(wave)
        ends = words.join(wave, "lang").filter("bound >= from_bound").select("w1")
        longer = grow_phrases(documents, in_pairs, BitTable.of(ends)).filter(F.col("a") >= least)
        counted = materialize(known.unionByName(longer.select(F.array_remove(F.array(*WORDS), 0).alias("words"), "a")))
        grown = placed(counted.filter("size(words) > 1")).join(wave.drop("settled"), "lang").filter("bound >= from_bound")
        found = materialize(best_of_each(without_parts(score_cuts(grown, counted), counted), best))
        last = found.groupBy("lang").agg(F.when(F.count(F.lit(1)) >= best, F.min("score")).alias("last_score"))
        reached = F.coalesce("last_score", F.lit(0))
        wave = materialize(wave.join(last, "lang", "left").select(
            "lang", F.least("from_bound", reached).alias("from_bound"), (reached >= F.col("from_bound")).alias("settled")))
        if wave.filter(~F.col("settled")).isEmpty():
            return with_texts(found, words, best)


def with_texts(found: DataFrame, words: DataFrame, best: int) -> DataFrame:
    """Turn the hashes of the phrases into text and rank them."""
    spelled = found.select("*", F.posexplode("words").alias("at", "w1")).join(words.select("w1", "word"), "w1")
    numbers = ["a", "l", "r", "n", "score"]
    phrase = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ")
    phrases = spelled.groupBy("lang", "words", *numbers).agg(phrase.alias("phrase"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = phrases.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= best)
    return ranked.select("lang", "rank", "phrase", *[F.col(c).cast("long").alias(c) for c in numbers])


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best phrases of each language over all documents."""
    return collocations(tables.read_table(spark, tables_dir, "documents"))
