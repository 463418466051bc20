"""Training sequences packed from neighbouring documents along a space-filling curve.

1. Each text is tokenised once. Its words' hashes make a document vector, which
   a fixed projection takes to a few dimensions; the Hilbert curve through them
   gives a sort key, so that documents with like words lie close together.
2. The documents' keys and lengths, not their tokens, are range-sorted. Sums of
   the lengths give each document its place in one long stream of tokens.
3. The stream is cut every 2048 tokens. Its last part is cut at powers of two,
   so no sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climawatch import workspace
from climawatch.llm import text_hashing, tokens
from climawatch.llm.batches import in_small_batches
from climawatch.sources import tables

SEQUENCE_TOKENS = 2048
END_TOKEN = 1

VECTOR_SIZE = 256
DIMENSIONS, BITS = 4, 8
#: Mean projections of texts lie mostly within this distance from 0.
SPREAD = 0.3

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def document_points(texts: pa.Array) -> np.ndarray:
    """Grid points of the texts' projected word vectors; a text without words is in the middle."""
    projection = np.random.default_rng(11).standard_normal((VECTOR_SIZE, DIMENSIONS))
    data, offsets = text_hashing.utf8(texts)
    means = np.zeros((len(texts), DIMENSIONS))
    for first, last in text_hashing.steps(offsets):
        own = offsets[first:last + 1] - offsets[first]
        words, bounds = text_hashing.word_hashes(data[offsets[first]:offsets[last]], own, text_hashing.BETWEEN_SPACES)
        counts = np.diff(bounds)
        some = np.flatnonzero(counts)
        if len(some):
            places = projection[(words & np.uint64(VECTOR_SIZE - 1)).astype(np.int64)]
            means[first + some] = np.add.reduceat(places, bounds[:-1][some]) / counts[some, None]
    return ((np.tanh(means / SPREAD) + 1) / 2 * ((1 << BITS) - 1)).round().astype(np.int64)


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position of each grid point along the Hilbert curve through the grid."""
    axes = [points[:, i].copy() for i in range(points.shape[1])]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in axes:
            high = (axis >> level & 1).astype(bool)
            swapped = np.where(high, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(high, low, swapped)
            if axis is not axes[0]:
                axis ^= swapped
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    flips = np.zeros(len(points), np.int64)
    for level in range(bits - 1, 0, -1):
        flips ^= (axes[-1] >> level & 1) * ((1 << level) - 1)
    keys = np.zeros(len(points), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (axis ^ flips) >> level & 1
    return keys


def tokenised(documents: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, curve key and token ids (STORED numbers, the end token last) of each document."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([END_TOKEN], tokens.STORED).tobytes()
        for batch in batches:
            texts = batch["text"]
            found = [ids + end for ids in tokens.encoder(vocabulary).encode(texts)]
            yield pa.record_batch({
                "doc_id": batch["doc_id"],
                "place": pa.array(hilbert_keys(document_points(texts))),
                "n_tokens": pa.array([len(ids) // tokens.STORED.itemsize for ids in found], pa.int64()),
                "ids": pa.array(found, pa.binary()),
            })

    return in_small_batches(documents).select("doc_id", "text").mapInArrow(encode, "doc_id long, place long, n_tokens long, ids binary")


def running_starts(lengths: DataFrame, order: list[str], length: str, start: str) -> tuple[DataFrame, int]:
    """Add to each row the sum of ``length`` over all rows before it, and return the sum over all.

    Partitions are sorted ranges. Only their sums, one number each, come to the driver.
    """
    ranges = workspace.materialize(lengths.repartitionByRange(*order).sortWithinPartitions(*order))
    sums = dict(ranges.groupBy(F.spark_partition_id()).agg(F.sum(length)).collect())
    before, total = {}, 0
    for part in sorted(sums):
        before[part] = total
        total += sums[part]

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = before.get(TaskContext.get().partitionId(), 0)
        for batch in batches:
            ends = at + np.cumsum(batch[length].to_numpy())
            yield batch.append_column(start, pa.array(ends - batch[length].to_numpy(), pa.int64()))
            at = int(ends[-1]) if len(ends) else at

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranges.schema)
    return ranges.mapInArrow(add, f"{schema}, `{start}` long"), total


def sequence_edges(total: int, size: int = SEQUENCE_TOKENS) -> tuple[int, np.ndarray]:
    """Number of full sequences, and where those of the rest begin and end: each as long as a power of two."""
    full, rest = divmod(total, size)
    lengths = [1 << bit for bit in range(size.bit_length(), -1, -1) if rest >> bit & 1]
    return full, full * size + np.cumsum([0, *lengths])


def pack_documents(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Pack doc_id and text into sequences of at most SEQUENCE_TOKENS tokens.

    Returns one row for each piece of a document that lies in one sequence: doc_id, start
    (its document's tokens before it), length, ids (little-endian unsigned 32-bit token
    ids), doc_tokens, sequence_id and offset (its place in the sequence). A null or empty
    text is its end token. Rows that repeat a doc_id are packed one by one.
    """
    spark = documents.sparkSession
    path = workspace.new_location(spark, "tokens")
    rows = tokenised(documents, vocabulary).withColumn("row", F.monotonically_increasing_id())
    rows.write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)
    starts, total = running_starts(stored.select("row", "place", "doc_id", "n_tokens"), ["place", "doc_id", "row"],
                                   "n_tokens", "stream_start")
    full, edges = sequence_edges(total)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = []
            for doc_id, first, ids in zip(*(batch[c].to_pylist() for c in ("doc_id", "stream_start", "ids")), strict=True):
                ids = np.frombuffer(ids, tokens.STORED).astype("<u4")
                at = first
                while at < first + len(ids):
                    sequence = at // SEQUENCE_TOKENS
                    begin, end = sequence * SEQUENCE_TOKENS, (sequence + 1) * SEQUENCE_TOKENS
                    if sequence >= full:
                        tail = int(np.searchsorted(edges, at, "right")) - 1
                        sequence, begin, end = full + tail, int(edges[tail]), int(edges[tail + 1])
                    stop = min(end, first + len(ids))
                    own = ids[at - first:stop - first]
                    pieces.append((doc_id, at - first, len(own), own.tobytes(), len(ids), sequence, at - begin))
                    at = stop
            columns = zip(*pieces, strict=True) if pieces else [[]] * 7
            kinds = [pa.binary() if i == 3 else pa.int64() for i in range(7)]
            names = [c.split()[0] for c in PIECES.split(", ")]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    placed = stored.select("row", "doc_id", "ids").join(
        starts.select("row", "stream_start").hint("shuffle_hash"), "row")
    return placed.select("doc_id", "stream_start", "ids").mapInArrow(cut, PIECES)


def ids_digest(ids: Column) -> Column:
    return F.crc32(ids).cast("long")


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a CRC-32 of its ids."""
    pieces = pack_documents(tables.read_table(spark, tables_dir, "documents"), tokens.vocabulary_path())
    return pieces.select("doc_id", "start", "length", ids_digest(F.col("ids")).alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
