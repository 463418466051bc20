"""Fill-in-the-middle training texts: a text is cut at two line ends and its parts change places.

A model that reads ``<P>prefix<S>suffix<M>middle`` learns to write what belongs between two
parts. Both cuts lie between lines and follow from the document's id, so that a rerun gives
the same texts.

A text is divided into blocks of BLOCK_BYTES bytes. A Fenwick tree holds how many lines end
and how many code points begin in them. Walking down the tree finds the block of a cut, and
only that block is searched for the line's end, however long the text is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climawatch.llm import text_hashing
from climawatch.llm.batches import in_small_batches
from climawatch.sources import tables

BLOCK_BYTES = 4096
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
LINE_END = ord("\n")


class LineTree:
    """Finds where the k-th line of one UTF-8 text ends, in code points.

    ``lines`` and ``chars`` hold the line ends and the code points of each block of ``data``.
    """

    def __init__(self, data: np.ndarray, lines: list[int], chars: list[int], block: int = BLOCK_BYTES):
        self.data, self.block = data, block
        self.lines, self.chars = [0, *lines], [0, *chars]
        self.n_chars = sum(chars)
        for i in range(1, len(self.lines)):
            parent = i + (i & -i)
            if parent < len(self.lines):
                self.lines[parent] += self.lines[i]
                self.chars[parent] += self.chars[i]

    def end_of(self, k: int) -> int:
        """Code points up to the end of line ``k``, counted from 1; 0 has none before it, and the last line may lack an end."""
        if k == 0:
            return 0
        at, left, chars = 0, k, 0
        step = 1 << len(self.lines).bit_length()
        while step := step >> 1:
            if at + step < len(self.lines) and self.lines[at + step] < left:
                at += step
                left -= self.lines[at]
                chars += self.chars[at]
        found = self.data[at * self.block:(at + 1) * self.block]
        ends = np.flatnonzero(found == LINE_END)
        return chars + _code_points(found[:ends[left - 1] + 1]) if left <= len(ends) else self.n_chars


def _code_points(data: np.ndarray) -> int:
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def _sums(marks: np.ndarray, starts: np.ndarray) -> list[int]:
    return np.add.reduceat(marks, starts, dtype=np.int64).tolist() if len(starts) else []


def line_cuts(texts: pa.Array, first: pa.Array, second: pa.Array, block: int = BLOCK_BYTES) -> list[dict]:
    """For each text its number of lines n, and the code points before two cuts, the smaller first.

    A cut comes after ``first`` (``second``) modulo n + 1 lines.
    """
    data, offsets = text_hashing.utf8(texts)
    sizes = np.diff(offsets)
    n_blocks = -(-sizes // block)
    bounds = np.concatenate([[0], np.cumsum(n_blocks)])
    starts = np.repeat(offsets[:-1] - bounds[:-1] * block, n_blocks) + np.arange(bounds[-1]) * block
    lines, chars = _sums(data == LINE_END, starts), _sums((data & 0xC0) != 0x80, starts)
    rows = []
    for i, (a, b) in enumerate(zip(first.to_pylist(), second.to_pylist(), strict=True)):
        own, blocks = data[offsets[i]:offsets[i + 1]], slice(bounds[i], bounds[i + 1])
        n = sum(lines[blocks]) + (1 if len(own) and own[-1] != LINE_END else 0)
        tree = LineTree(own, lines[blocks], chars[blocks], block)
        low, high = sorted((a % (n + 1), b % (n + 1)))
        rows.append({"n": n, "low": tree.end_of(low), "high": tree.end_of(high)})
    return rows


def _cuts(text: Column, first: Column, second: Column) -> Column:
    kind = pa.struct([("n", pa.int64()), ("low", pa.int64()), ("high", pa.int64())])

    @F.arrow_udf("struct<n:long,low:long,high:long>")
    def cut(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        return pa.array(line_cuts(texts, first, second), kind)

    return cut(text, first, second)


def _draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2^32 from the SHA-256 of the seed and the document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def with_middle_last(documents: DataFrame, into: str = "filled", seed: int = 7, percent: int = 100,
                     suffix_first_percent: int = 50) -> DataFrame:
    """Add the column ``into``: each text rearranged for filling in its middle.

    The struct has n (lines), form, prefix_chars, middle_chars (code points) and text. The form is
    ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) for ``suffix_first_percent`` of
    the texts, or ``plain``. Plain texts stay as they are and have no lengths: empty and null ones (a null
    counts as empty), those that contain a marker, and all but ``percent`` of the others. Documents
    without an id all draw the same numbers. Other columns stay; one named ``into`` is replaced.
    """
    kept = [F.col(f"`{c}`") for c in documents.columns if c != into]
    text = F.coalesce("text", F.lit(""))
    first, second, share, order = _draws(F.col("doc_id"), seed)
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = F.when((text == "") | marked | (share % 100 >= percent), "plain").when(
        order % 100 < suffix_first_percent, "spm").otherwise("psm")
    cut = in_small_batches(documents).select(*kept, F.struct(
        _cuts(text, first, second).alias("at"), form.alias("form")).alias(into))
    at, form = F.col(f"`{into}`")["at"], F.col(f"`{into}`")["form"]
    prefix = F.concat(F.lit(PREFIX), F.substr(text, F.lit(1), at["low"].cast("int")))
    middle = F.concat(F.lit(MIDDLE), F.substr(text, at["low"].cast("int") + 1, (at["high"] - at["low"]).cast("int")))
    suffix = F.concat(F.lit(SUFFIX), F.substr(text, at["high"].cast("int") + 1))
    is_cut = form != "plain"
    return cut.select(*kept, F.struct(
        at["n"].alias("n"), form.alias("form"),
        F.when(is_cut, at["low"]).alias("prefix_chars"), F.when(is_cut, at["high"] - at["low"]).alias("middle_chars"),
        F.when(form == "psm", F.concat(prefix, suffix, middle)).when(
            form == "spm", F.concat(suffix, prefix, middle)).otherwise(text).alias("text")).alias(into))


def original_text(text: Column, form: Column) -> Column:
    """The text that ``with_middle_last`` rearranged, exactly."""
    parts = F.split(text, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(
        form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(text)


def fill_in_middle_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rearrange every document, with digests of the result and of the text rebuilt from it."""
    documents = tables.read_table(spark, tables_dir, "documents").select("doc_id", "text")
    own = F.col("filled")
    return with_middle_last(documents).select(
        "doc_id", own["n"].alias("n"), own["form"].alias("form"), own["prefix_chars"].alias("prefix_chars"),
        own["middle_chars"].alias("middle_chars"), F.sha2(own["text"], 256).alias("output_sha256"),
        F.sha2(original_text(own["text"], own["form"]), 256).alias("restored_sha256"))
