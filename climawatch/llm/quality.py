"""Quality of texts by Naive Bayes support vectors.

A text is described by which n-grams occur in it. Each indicator is scaled by
the log-ratio of its frequency in good and in bad texts, and a linear hinge-loss
model is fitted to the scaled indicators by dual coordinate descent.

The n-grams run over the kinds of characters (small letters, capitals, digits,
line ends, each punctuation mark), with a run of letters as one, and over
whether each word repeats the one before. So the model learns what damaged or
machine-made text looks like in any language, not what good texts are about.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climawatch.llm import labelled, text_hashing
from climawatch.sources import tables

#: n-grams are counted in so many hash buckets.
BUCKET_BITS = 16
#: One bit for each bucket.
PACKED_BYTES = (1 << BUCKET_BITS) // 8
LONGEST = 5
#: At most so many labelled documents are learned from.
TRAIN_ROWS = 8000
GOOD = 0.7


def _character_kinds() -> np.ndarray:
    kinds = np.full(256, 5, np.uint8)  # control characters and blanks
    for byte in range(33, 127):
        kinds[byte] = byte
    kinds[ord("a"):ord("z") + 1] = 1
    kinds[128:] = 1
    kinds[ord("A"):ord("Z") + 1] = 2
    kinds[ord("0"):ord("9") + 1] = 3
    kinds[ord("\n")] = 4
    return kinds


_KINDS = _character_kinds()


def _n_grams(symbols: np.ndarray, salt: int) -> list[np.ndarray]:
    symbols = text_hashing.mixed(symbols.astype(np.uint64) + np.uint64(salt))
    return [text_hashing.joined(symbols, n) >> np.uint64(64 - BUCKET_BITS)
            for n in range(1, LONGEST + 1) if len(symbols) >= n]


def indicators(texts: pa.Array) -> list[np.ndarray]:
    """The buckets of the n-grams that occur in each text; none for an empty or null one."""
    data, offsets = text_hashing.utf8(texts)
    found = []
    seen = np.zeros(1 << BUCKET_BITS, bool)
    for first, last in text_hashing.steps(offsets):
        part, own = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        words, bounds = text_hashing.word_hashes(part, own, text_hashing.BETWEEN_SPACES)
        repeats = np.zeros(len(words), np.uint8)
        repeats[1:] = words[1:] == words[:-1]
        kinds = _KINDS[part]
        kept = np.ones(len(kinds), bool)
        kept[1:] = (kinds[1:] != kinds[:-1]) | (kinds[1:] > 3)
        kept[own[:-1][own[:-1] < len(kept)]] = True
        for text in range(last - first):
            span = slice(own[text], own[text + 1])
            seen[:] = False
            for grams in (*_n_grams(kinds[span][kept[span]], 1), *_n_grams(repeats[bounds[text]:bounds[text + 1]], 999)):
                seen[grams] = True
            found.append(np.flatnonzero(seen).astype(np.int32))
    return found


def packed(found: np.ndarray) -> bytes:
    """Buckets as 16-bit numbers or, where that is shorter, one bit for each bucket: never over 8 KB, however long the text."""
    if len(found) < PACKED_BYTES // 2:
        return found.astype(np.uint16).tobytes()
    bits = np.zeros(1 << BUCKET_BITS, bool)
    bits[found] = True
    return np.packbits(bits).tobytes()


def unpacked(found: bytes) -> np.ndarray:
    """The buckets that ``packed`` was given."""
    if len(found) < PACKED_BYTES:
        return np.frombuffer(found, np.uint16)
    return np.flatnonzero(np.unpackbits(np.frombuffer(found, np.uint8)))


@dataclass(frozen=True)
class QualityModel:
    """Weight of each n-gram bucket, and the line that turns sums of weights into log-odds."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        sums = np.array([self.weights[found].sum() for found in indicators(texts)])
        return labelled.sigmoid(self.slope * (sums + self.bias) + self.offset)


def log_count_ratios(found: list[bytes], labels: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """Log of how much likelier each bucket occurs in good texts than in bad ones."""
    counts = np.full((2, 1 << BUCKET_BITS), smoothing)
    for text, label in zip(found, labels, strict=True):
        counts[label, unpacked(text)] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def fit_hinge(rows: list[bytes], scale: np.ndarray, signs: np.ndarray, cost: float = 1.0,
              epochs: int = 20) -> tuple[np.ndarray, float]:
    """Fit a linear hinge-loss model to scaled (packed) indicators by dual coordinate descent."""
    weights, bias, duals = np.zeros(len(scale)), 0.0, np.zeros(len(rows))
    norms = np.array([(scale[unpacked(r)] ** 2).sum() + 1 for r in rows])
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            r, sign = unpacked(rows[i]), signs[i]
            slope = sign * (weights[r] @ scale[r] + bias) - 1
            dual = min(max(duals[i] - slope / norms[i], 0.0), cost)
            if change := (dual - duals[i]) * sign:
                weights[r] += change * scale[r]
                bias += change
                duals[i] = dual
    return weights, bias


def fit_quality(examples: DataFrame) -> QualityModel:
    """Fit to the columns ``text`` and ``label`` (1 good, 0 bad) of a bounded number of examples.

    With examples of one label only, or none, every text gets that label's smoothed share.
    """

    def described(batches):
        for batch in batches:
            yield pa.record_batch({
                "label": batch["label"],
                "found": pa.array([packed(f) for f in indicators(batch["text"])], pa.binary()),
            })

    rows = examples.select("text", "label").mapInArrow(described, "label int, found binary").toArrow()
    labels = np.array(rows["label"].to_pylist(), dtype=np.int64)
    found = rows["found"].to_pylist()  # at most PACKED_BYTES each
    if len(set(labels.tolist())) < 2:
        share = (labels.sum() + 1) / (len(labels) + 2)
        return QualityModel(np.zeros(1 << BUCKET_BITS), 0.0, 1.0, float(np.log(share / (1 - share))))
    scale = log_count_ratios(found, labels)
    scale /= np.sqrt(np.mean([(scale[unpacked(f)] ** 2).sum() for f in found]) + 1e-12)
    weights, bias = fit_hinge(found, scale, np.where(labels == 1, 1.0, -1.0))
    weights *= scale
    margins = np.array([weights[unpacked(f)].sum() + bias for f in found])
    slope, offset = labelled.fit_logistic(margins[:, None], labels)
    return QualityModel(weights, bias, float(slope), float(offset))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability that a text is good. An empty or null text gets the score of no n-gram at all."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts), pa.float64())

    return score(text)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model learned from three of four folds of the labelled ones."""
    documents = tables.read_table(spark, tables_dir, "documents")
    labels = tables.read_table(spark, tables_dir, "labels")
    held_out = labelled.fold(F.col("doc_id"), 4) == 2
    model = fit_quality(labelled.labelled_texts(documents, labels.filter(~held_out), "quality", TRAIN_ROWS))
    scored = documents.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
