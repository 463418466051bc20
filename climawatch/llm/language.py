"""Language of texts by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A
word can be cut into pieces in many ways; the forward algorithm sums the
probability of all of them. The probabilities are learned by expectation
maximisation over the same segmentations. A text belongs to the language under
which its words are likeliest.

Words are runs of letters in lower case, with a blank in front. All distinct
words of a batch are scored at once.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climawatch.llm import labelled, text_hashing
from climawatch.llm.batches import in_small_batches
from climawatch.sources import tables

UNKNOWN = "und"
#: At most so many documents of each language are learned from.
TRAIN_ROWS = 400
ROUNDS = 3
SMOOTHING = 0.05
#: Most pieces found in words have at most so many bytes; they are looked up together, longer ones one by one.
SHORT_PIECE = 8
#: Only for learning, words are cut after so many bytes, which keeps their probabilities within a double's range.
LEARNED_BYTES = 32
#: Probabilities are scaled by e to this power for each byte, for the same reason.
BYTE_SCALE = 3.0
#: Words are scored in groups of about so many bytes, the longest word at most so many times as long as the shortest.
GROUP_BYTES = 200_000
WIDTH_STEP = 1.3
#: Running sums are scaled to 1 after so many bytes.
RESCALED_BYTES = 16

_BYTE = text_hashing.mixed(np.arange(1, 257, dtype=np.uint64))
_STEP = np.uint64(0x9E3779B97F4A7C15)


def vocabulary_path() -> str:
    """The rank file of a vocabulary for many languages, in the folder TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


#: Pieces that a word can hold: letters in lower case, or parts of other characters, with or without a blank in front.
IN_WORDS = re.compile(rb" ?[a-z\x80-\xff]*")


@dataclass(frozen=True)
class Found:
    """The pieces in some words of one width, by the place where they end.

    ``short`` has the piece of each length, from 1, that ends after each byte of each word (bytes x lengths x words).
    ``long`` has, for such a place, the lengths of longer pieces with the words and pieces concerned.
    """

    short: np.ndarray
    long: dict[int, list[tuple[int, np.ndarray, np.ndarray]]]


class Pieces:
    """Finds vocabulary pieces in many words at once. Number ``size`` stands for no piece."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            tokens = [base64.b64decode(line.split()[0]) for line in lines]
        tokens = sorted({t for t in tokens if IN_WORDS.fullmatch(t)} | {bytes([b]) for b in range(256)})
        hashes = np.array([self._hash(t) for t in tokens], np.uint64)
        self.keys, self.size = np.sort(hashes), len(tokens)
        self.lengths = np.array([len(t) for t in tokens])[np.argsort(hashes)]
        self.longest = int(self.lengths.max())
        self.marks = np.zeros(1 << 20, bool)
        self.marks[(self.keys >> np.uint64(44)).astype(np.int64)] = True

    @staticmethod
    def _hash(token: bytes) -> int:
        value = 0
        for byte in token:
            value = (value * int(_STEP) + int(_BYTE[byte])) % (1 << 64)
        return value

    def find(self, words: np.ndarray) -> Found:
        """The pieces in each word (a row of bytes, 0 after its end)."""
        count, width = words.shape
        values, hashes = _BYTE[words], np.zeros((count, width), np.uint64)
        short = np.full((width, SHORT_PIECE, count), self.size, np.int32)
        long: dict[int, list[tuple[int, np.ndarray, np.ndarray]]] = {}
        for length in range(1, min(self.longest, width) + 1):
            hashes = hashes[:, :width - length + 1] * _STEP + values[:, length - 1:]
            starts, rows = np.nonzero(self.marks[(hashes >> np.uint64(44)).astype(np.int64)].T)
            wanted = hashes[rows, starts]
            slots = np.minimum(np.searchsorted(self.keys, wanted), self.size - 1)
            same = self.keys[slots] == wanted
            ends, rows, slots = starts[same] + length, rows[same], slots[same]
            if length <= SHORT_PIECE:
                short[ends - 1, length - 1, rows] = slots
            else:
                at = np.flatnonzero(np.diff(ends, prepend=-1))
                for end, first, last in zip(ends[at].tolist(), at.tolist(), np.append(at, len(ends))[1:].tolist(), strict=True):
                    long.setdefault(end, []).append((length, rows[first:last], slots[first:last]))
        return Found(short, long)

    def scaled(self, probabilities: np.ndarray) -> np.ndarray:
        """Rows of probabilities for ``forward``: scaled by length, and 0 for no piece."""
        return np.vstack([probabilities * np.exp(BYTE_SCALE * self.lengths)[:, None],
                          np.zeros((1, probabilities.shape[1]))])


@lru_cache(maxsize=1)
def pieces(path: str) -> Pieces:
    """One vocabulary for each Python process."""
    return Pieces(path)


def forward(found: Found, scaled: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Summed probability of all segmentations of the first 0, 1, 2 ... bytes of each word, in each language.

    Returns sums and the logs of what each was divided by. In long words the sums that a later piece can still
    begin at are all divided by the latest one from time to time.
    """
    width, _, count = found.short.shape
    sums = np.zeros((SHORT_PIECE + width + 1, count, scaled.shape[1]))  # places before the word's start have 0
    logs = np.zeros((width + 1, count, scaled.shape[1]))
    sums[SHORT_PIECE] = 1
    for end in range(1, width + 1):
        at = SHORT_PIECE + end
        logs[end] = logs[end - 1]
        np.einsum("lwg,lwg->wg", sums[at - SHORT_PIECE:at][::-1], scaled[found.short[end - 1]], out=sums[at])
        for length, rows, slots in found.long.get(end, ()):
            sums[at, rows] += sums[at - length, rows] * scaled[slots]
        if end % RESCALED_BYTES == 0 and width > LEARNED_BYTES:
            by = np.where(sums[at] > 0, sums[at], 1)
            first = max(0, end - longest)
            sums[SHORT_PIECE + first:at + 1] /= by
            logs[first:end + 1] += np.log(by)
    return sums[SHORT_PIECE:], logs


def _byte_rows(words: list[bytes], width: int) -> np.ndarray:
    return np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(len(words), width)


def _whole(word: str) -> bytes:
    return b" " + word.encode("utf-8", "surrogatepass")


def _cut(words: Iterable[str]) -> Iterator[tuple[int, bytes]]:
    """Index and bytes of each word with a blank in front, long ones in several parts."""
    for index, word in enumerate(words):
        whole = _whole(word)
        for at in range(0, len(whole), LEARNED_BYTES):
            yield index, whole[at:at + LEARNED_BYTES]


def word_scores(words: list[str], vocabulary: Pieces, scaled: np.ndarray) -> np.ndarray:
    """Log-probability of each word in each language."""
    whole = [_whole(w) for w in words]
    lengths = np.array([len(w) for w in whole], np.int64)
    out = np.zeros((len(words), scaled.shape[1]))
    order = np.argsort(lengths, kind="stable")
    first = 0
    while first < len(order):
        # Words of similar length, GROUP_BYTES of them at a time
        limit = int(np.searchsorted(lengths[order], WIDTH_STEP * lengths[order[first]] + 1, "right"))
        last = min(limit, first + max(1, GROUP_BYTES // int(lengths[order[limit - 1]])))
        some, first = order[first:last], last
        sums, logs = forward(vocabulary.find(_byte_rows([whole[i] for i in some], int(lengths[some[-1]]))), scaled, vocabulary.longest)
        each = np.arange(len(some))
        out[some] = np.log(sums[lengths[some], each]) + logs[lengths[some], each] - BYTE_SCALE * lengths[some, None]
    return out


def learn_pieces(words: list[str], counts: np.ndarray, vocabulary: Pieces) -> np.ndarray:
    """Piece probabilities of one language from its word counts, by expectation maximisation."""
    owners, parts = zip(*_cut(words), strict=True)
    weights, lengths = counts[list(owners)].astype(float), np.array([len(p) for p in parts])
    probabilities = np.full((vocabulary.size, 1), 1 / vocabulary.size)
    groups = [g for g in np.array_split(np.argsort(lengths, kind="stable"), 1 + len(parts) // 20_000) if len(g)]
    found = [vocabulary.find(_byte_rows([parts[i] for i in g], int(lengths[g].max()))) for g in groups]
    for _ in range(ROUNDS):
        scaled = vocabulary.scaled(probabilities)
        expected = np.full(vocabulary.size + 1, SMOOTHING)
        for group, own in zip(groups, found, strict=True):
            before = forward(own, scaled, vocabulary.longest)[0][:, :, 0]
            width, after = before.shape[0] - 1, np.zeros_like(before)
            each = np.arange(len(group))
            after[lengths[group], each] = weights[group] / before[lengths[group], each]
            for end in range(width, 0, -1):
                short = [(n, slice(None), own.short[end - 1, n - 1]) for n in range(1, min(SHORT_PIECE, end) + 1)]
                for length, rows, piece in short + own.long.get(end, []):
                    share = scaled[piece, 0] * after[end, rows]
                    after[end - length, rows] += share
                    expected += np.bincount(piece, before[end - length, rows] * share, len(expected))
        probabilities = (expected[:-1] / expected[:-1].sum())[:, None]
    return probabilities[:, 0]


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    probabilities: np.ndarray  # pieces x languages
    vocabulary: str

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its share of the likelihood; UNKNOWN and 0 without letters."""
        known = pieces(self.vocabulary)
        scaled = known.scaled(self.probabilities)
        names, shares = [UNKNOWN] * len(texts), np.zeros(len(texts))
        _, offsets = text_hashing.utf8(texts)
        for first, last in text_hashing.steps(offsets, 4 * text_hashing.STEP_BYTES):
            split = letter_words(texts.slice(first, last - first))
            coded = split.flatten().dictionary_encode()
            distinct = coded.dictionary.to_pylist()
            scores = word_scores(distinct, known, scaled)
            real = np.array([bool(w) for w in distinct], bool)
            scores[~real] = 0
            indices, bounds = coded.indices.to_numpy(), split.offsets.to_numpy() - split.offsets[0].as_py()
            for text, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True), first):
                own = indices[a:b]
                if self.languages and real[own].any():
                    total = scores[own].sum(0)
                    best = int(total.argmax())
                    names[text], shares[text] = self.languages[best], 1 / np.exp(np.maximum(total - total[best], -700)).sum()
        return names, shares


def letter_words(texts: pa.Array) -> pa.ListArray:
    """The words of each text in lower case; some may be empty."""
    lower = pc.utf8_lower(pc.fill_null(texts, ""))
    return pc.split_pattern(pc.replace_substring_regex(lower, r"\P{L}+", " "), " ")


def fit_languages(documents: DataFrame, vocabulary: str) -> LanguageModel:
    """Learn from doc_id, text and lang of TRAIN_ROWS documents of each language, chosen evenly by id.

    Rows without lang are left out.
    """
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = documents.filter("lang is not null").select("doc_id", "lang").withColumn(
        "place", F.row_number().over(by_hash)).filter(F.col("place") <= TRAIN_ROWS)
    sample = in_small_batches(documents).join(F.broadcast(chosen.select("doc_id", "lang")), ["doc_id", "lang"])

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = letter_words(batch["text"])
            langs = batch["lang"].take(pc.list_parent_indices(words))
            counts = pa.table({"lang": langs, "word": words.flatten()}).group_by(["lang", "word"]).aggregate([([], "count_all")])
            yield from counts.rename_columns(["lang", "word", "n"]).to_batches()

    counts = (
        sample.select("lang", "text").mapInArrow(counted, "lang string, word string, n long").filter("word <> ''")
        .groupBy("lang", "word").agg(F.sum("n").alias("n")).toPandas()
    )
    known, languages = pieces(vocabulary), sorted(counts["lang"].unique())
    learned = [learn_pieces(own["word"].tolist(), own["n"].to_numpy(), known)
               for own in (counts[counts["lang"] == name] for name in languages)]
    return LanguageModel(languages, np.array(learned).reshape(-1, known.size).T, vocabulary)


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, the predicted language and its score for each document; UNKNOWN and 0 for null texts and those without letters."""

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, shares = model.predict(batch["text"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "lang_pred": pa.array(names, pa.string()), "score": pa.array(shares)})

    return in_small_batches(documents).select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language with a model learned from three of four folds of the documents."""
    documents = tables.read_table(spark, tables_dir, "documents")
    held_out = labelled.fold(F.col("doc_id"), 4) == 2
    model = fit_languages(documents.filter(~held_out), vocabulary_path())
    return with_language(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
