"""Secrets in texts: credentials of known form, and random strings that a tokenizer can hardly shorten.

Kinds, in order:

* ``assign`` a value of 12 or more characters given to a name such as ``password`` or ``api_key``
* ``access`` an access key id: ``AKIA`` and capitals or digits, 18 or more characters in all
* ``hex``    16 or more hexadecimal digits
* ``random`` any other string with letters and digits that a public vocabulary needs many tokens for

A vocabulary learned from text has long tokens for what people write, and only short ones for what a
random generator writes. So a string with few characters per token is likely a key or a password. Digests and
identifiers are as random but no secret: those of known form are left out before the test.

A null or empty text has no secrets. Spans of one kind never overlap; a ``random`` one overlaps no other.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climawatch.llm import tokens
from climawatch.llm.batches import in_small_batches
from climawatch.sources import tables

NAMES = r"(?:password|passwd|secret|token|api_?key)[\"']? *[:=]"
ASSIGNED = re.compile(NAMES + r" *[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}+")
#: Strings that may be random: this many letters, digits and signs used in keys, padding last.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}+")
#: Digests and identifiers of known form: UUIDs, digests in capitals, numbers, dated names, and digests named by their algorithm.
KNOWN = re.compile(
    r"(?:[A-Za-z]*[-_/])?[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"
    r"|[0-9A-F]{32}|[0-9A-F]{40}|[0-9A-F]{56}|[0-9A-F]{64}|[0-9A-F]{96}|[0-9A-F]{128}"
    r"|[0-9+/_-]+|(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}.*|sha(?:1|256|384|512)-.*")
#: What a text must contain to have spans of a kind, for a quick look at whole columns.
SIGNS = (f"(?i){NAMES}", "AKIA[A-Z0-9]", "[0-9a-f]{16}", r"[A-Za-z0-9+/_-]{20}")
KINDS = ("assign", "access", "hex", "random")
#: A random string has fewer characters per token than this: 99 of 100 such strings of 20 to 40 letters and digits.
CHARS_PER_TOKEN = 1.9
#: Long strings are encoded in pieces, so that the time grows with their length only.
PIECE_CHARS = 256


def chars_per_token(string: str, vocabulary: str) -> float:
    """How many characters of a string a token of the vocabulary covers on average."""
    encoding = tokens.encoder(vocabulary).encoding
    pieces = [string[i:i + PIECE_CHARS] for i in range(0, len(string), PIECE_CHARS)]
    return len(string) / sum(len(encoding.encode_ordinary(piece)) for piece in pieces)


def looks_random(string: str, vocabulary: str) -> bool:
    """Whether a string has letters and digits, is no known digest or identifier, and is hard to shorten."""
    return (any(c.isdigit() for c in string) and any(c.isalpha() for c in string)
            and not KNOWN.fullmatch(string) and chars_per_token(string, vocabulary) < CHARS_PER_TOKEN)


def _found(text: str, signs: list[bool], vocabulary: str) -> Iterator[tuple[int, int, int]]:
    """Start, rank of the kind and end of each secret in one text."""
    known = []
    if signs[0]:
        known += [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[1]) >= 12]
    if signs[1]:
        known += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 18]
    if signs[2]:
        known += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    yield from known
    if signs[3]:
        known.sort()
        ends, next_known = 0, 0
        for m in CANDIDATE.finditer(text):
            while next_known < len(known) and known[next_known][0] < m.end():
                ends = max(ends, known[next_known][2])
                next_known += 1
            if ends <= m.start() and looks_random(m[0], vocabulary):
                yield m.start(), 3, m.end()


def secrets_in(texts: pa.Array, vocabulary: str) -> list[list[dict]]:
    """The secrets of each text by start and then by kind, places counted in code points."""
    texts = pc.fill_null(texts, "")
    signs = [pc.match_substring_regex(texts, sign) for sign in SIGNS]
    rows: list[list[dict]] = [[] for _ in range(len(texts))]
    for i in pc.indices_nonzero(pc.or_(pc.or_(signs[0], signs[1]), pc.or_(signs[2], signs[3]))).to_pylist():
        spans = sorted(_found(texts[i].as_py(), [s[i].as_py() for s in signs], vocabulary))
        rows[i] = [{"start": a, "rank": rank, "stop": b, "kind": KINDS[rank]} for a, rank, b in spans]
    return rows


def secret_spans(text: Column, vocabulary: str | None = None) -> Column:
    """An array of the secrets in a text, each with start, rank (its kind's place in KINDS), stop (exclusive) and kind.

    ``vocabulary`` is the path of a rank file, by default the one in the folder that TOKENIZER_DIR names.
    """
    path = vocabulary or tokens.vocabulary_path()
    kind = pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("stop", pa.int32()), ("kind", pa.string())]))

    @F.arrow_udf("array<struct<start:int,rank:int,stop:int,kind:string>>")
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array(secrets_in(texts, path), kind)

    return spans(text)


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def _is_kind(name: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == name


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and list the secrets of every document; ``base_sha256`` is a digest of those of known form."""
    documents = in_small_batches(tables.read_table(spark, tables_dir, "documents"))
    spans = F.col("spans")
    counts = [F.size(F.filter(spans, _is_kind(name))).cast("long").alias(f"n_{name}") for name in KINDS]
    base = F.filter(spans, lambda s: s["kind"] != "random")
    return documents.select("doc_id", secret_spans(F.col("text")).alias("spans")).select(
        "doc_id", *counts[:3], F.sha2(_listed(base), 256).alias("base_sha256"), _listed(spans).alias("spans"), counts[3])
