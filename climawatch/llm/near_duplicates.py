"""Near-duplicate texts by SimHash fingerprints and covering locality-sensitive hashing.

A text's 64-bit fingerprint has a bit set where more than half of its shingle
hashes have it. Near copies differ in few bits. To find every pair within the
allowed distance without comparing all pairs, each fingerprint is filed under
several masks of its bits. The masks are built so that any set of differing
bits up to that size is left out by at least one mask: such a pair then meets
in that mask's table.

Exact copies share one fingerprint and are compared once. What meets in one
bucket of a table are therefore different fingerprints that agree in about half
of their bits. Within a bucket only as many links are made as connect its
members.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climawatch import workspace
from climawatch.llm.batches import in_small_batches
from climawatch.llm.components import connected_components
from climawatch.sources import tables

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
#: Shingles whose bits are counted in one step.
STEP = 1 << 15


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text; 0 if it has no word."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    blanks = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = np.concatenate([[0], blanks + 1])
    stops = np.concatenate([blanks, [len(joined)]])
    length = min(shingle_words, len(words))
    count = len(words) - length + 1
    starts, stops = starts[:count].tolist(), stops[length - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    totals = np.zeros(BITS, np.int64)
    for at in range(0, count, STEP):
        spans = zip(starts[at:at + STEP], stops[at:at + STEP], strict=True)
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], np.uint64)
        totals += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * totals > count, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each text as a (signed) long; a null text counts as empty."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        found = np.fromiter((simhash(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return of(text)


def covering_masks(max_distance: int = MAX_DISTANCE) -> list[int]:
    """Masks of which at least one leaves out any ``max_distance`` bits.

    Each bit gets a non-zero vector of max_distance + 1 binary digits. The mask of a vector
    v holds the bits whose vectors have an odd product with v. So many bits' vectors cannot
    span the space: some v is orthogonal to all of them, and its mask leaves them out.
    """
    vectors = range(1, 1 << (max_distance + 1))
    own = [1 + i % len(vectors) for i in range(BITS)]
    return [sum(1 << i for i in range(BITS) if (own[i] & v).bit_count() % 2) for v in vectors]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _linked(fingerprints: np.ndarray, max_distance: int) -> Iterator[tuple[np.ndarray, np.uint64]]:
    """Split one bucket into connected groups: each root with the members it is not itself.

    Members found are taken out at once, so a dense bucket takes few comparisons a member.
    """
    left = fingerprints
    while len(left) > 1:
        root, left = left[0], left[1:]
        queue, members = [root], []
        while queue and len(left):
            near = np.bitwise_count(left ^ queue.pop()) <= max_distance
            if near.any():
                members.append(left[near])
                queue.extend(left[near])
                left = left[~near]
        if members:
            yield np.concatenate(members), root


def _bucket_links(keys: np.ndarray, fingerprints: np.ndarray, max_distance: int) -> pa.RecordBatch:
    """Links within runs of equal keys."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(starts, len(keys)))
    pairs = starts[sizes == 2]
    a, b = fingerprints[pairs], fingerprints[pairs + 1]
    near = np.bitwise_count(a ^ b) <= max_distance
    ones, others = [a[near]], [b[near]]
    for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
        for members, root in _linked(fingerprints[start:start + size], max_distance):
            ones.append(members)
            others.append(np.full(len(members), root))
    return pa.record_batch({n: pa.array(np.concatenate(x).view(np.int64)) for n, x in (("a", ones), ("b", others))})


def fingerprint_links(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Edges (a, b) that connect all fingerprints linked within ``max_distance`` bits.

    ``fingerprints`` has distinct values in the long column ``fingerprint``. Its buckets are
    sorted runs of each partition, read as a stream.
    """
    values = F.col("fingerprint")
    keys = [F.xxhash64(F.lit(i), values.bitwiseAND(F.lit(_signed(m)))) for i, m in enumerate(covering_masks(max_distance))]
    filed = fingerprints.select(F.explode(F.array(*keys)).alias("key"), values)

    def links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_keys, held = [], []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch["key"].to_numpy()
            own = batch["fingerprint"].to_numpy().view(np.uint64)
            last = int(np.searchsorted(keys, keys[-1]))  # the last bucket may go on in the next batch
            if last or held_keys and held_keys[-1][0] != keys[0]:
                held_keys.append(keys[:last])
                held.append(own[:last])
                yield _bucket_links(np.concatenate(held_keys), np.concatenate(held), max_distance)
                held_keys, held = [], []
            held_keys.append(keys[last:])
            held.append(own[last:])
        if held_keys:
            yield _bucket_links(np.concatenate(held_keys), np.concatenate(held), max_distance)

    return filed.repartition("key").sortWithinPartitions("key").mapInArrow(links, "a long, b long")


def grouped(marked: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Add component_id, the smallest doc_id that a row's fingerprint is linked with, directly or through others.

    ``marked`` has doc_id (of any type with an order) and fingerprint, and is read several times.
    """
    first = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(first.select("fingerprint"), max_distance))
    placed = first.join(roots, first["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(placed.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Takes ``doc_id`` and ``text``. Returns for each row doc_id, fingerprint (long) and
    component_id, the smallest doc_id of its group. Texts without words share fingerprint 0.
    """
    return grouped(workspace.materialize(
        in_small_batches(documents).select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint"))),
        max_distance)


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, with its fingerprint in hexadecimal."""
    groups = near_duplicate_groups(tables.read_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """Keep one row of each near-duplicate group, the one with the smallest doc_id; all columns stay.

    Of rows with equal ids the first stays, and a row without an id only if its whole group
    has none. The rows are written once with their fingerprints and a number each, so that
    repeated ids don't take each other's texts along.
    """
    spark = documents.sparkSession
    path = workspace.new_location(spark, "fingerprinted")
    whole = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document")
    in_small_batches(documents).select(
        whole, fingerprint(F.col("text")).alias("fingerprint"), F.monotonically_increasing_id().alias("row"),
    ).write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)
    order = F.struct(F.col("document.doc_id").isNull().alias("no_id"), "document.doc_id", "row")
    groups = grouped(stored.select(order.alias("doc_id"), "fingerprint"))
    copies = groups.filter("doc_id > component_id").select("doc_id.row")
    return stored.join(copies, "row", "left_anti").select("document.*")
