"""Secrets, fill-in-the-middle texts and collocations against plain-Python versions.

All texts, keys and passwords here are made up for the tests.
"""

import hashlib
import random
import re
import string
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from climawatch.llm import batches, fill_in_middle, phrases, secrets, tokens
from tests.llm.conftest import document

A_TO_Z = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


# Batches of text

@pytest.mark.parametrize("before, after", [("67108864b", "8388608b"), ("64m", "8388608b"),
                                           ("1m", "1m"), ("2097152", "2097152")])
def test_batches_are_limited_and_a_lower_limit_stays(spark, before, after):
    kept = spark.conf.get(batches.BATCH_SIZE)
    spark.conf.set(batches.BATCH_SIZE, before)
    try:
        batches.in_small_batches(spark.range(1))
        assert spark.conf.get(batches.BATCH_SIZE) == after
    finally:
        spark.conf.set(batches.BATCH_SIZE, kept)


# Fill in the middle

def rearranged(doc_id, text):
    """The arrangement of one document by plain Python: n, form, prefix and middle lengths, text."""
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    draws = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    low, high = sorted(d % (len(lines) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(part) for part in (lines[:low], lines[low:high], lines[high:]))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    form = "spm" if draws[3] % 100 < 50 else "psm"
    ordered = f"<P>{prefix}<S>{suffix}<M>{middle}" if form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), form, len(prefix), len(middle), ordered


def odd_texts():
    rng = random.Random(5)
    texts = ["", "\n", "\n\n\n", "no end", "end\n", "\r\n a\n\nb", "<", "<P\n<S\nM>", "has <M> inside\n", "\U0001f600\né\n" * 900, "x" * 9000]
    return texts + ["".join(rng.choices("abü\U0001f600\n\n ", k=rng.choice([3, 40, 5000, 30000]))) for _ in range(40)]


def test_texts_are_cut_at_lines_and_can_be_restored(spark):
    texts = dict(enumerate(odd_texts())) | {900: None}
    table = spark.createDataFrame([(i, t, "kept", "gone") for i, t in texts.items()],
                                  "doc_id long, text string, at string, filled string")
    own = F.col("filled")
    found = fill_in_middle.with_middle_last(table).select(
        "doc_id", "at", own["n"], own["form"], own["prefix_chars"], own["middle_chars"], own["text"],
        fill_in_middle.original_text(own["text"], own["form"])).collect()
    assert len(found) == len(texts)
    for doc_id, at, *arranged, restored in found:
        text = texts[doc_id] or ""
        assert at == "kept" and restored == text
        assert tuple(arranged) == rearranged(doc_id, text), doc_id


@pytest.mark.parametrize("block", [1, 3, 64])
def test_cuts_do_not_depend_on_the_block_size(block):
    texts = pa.array(["", "a\nbc\nüü\nd", "\n" * 50, "one line"])
    for first in range(6):
        draws = pa.array([first] * 4), pa.array([first + 2] * 4)
        assert fill_in_middle.line_cuts(texts, *draws, block=block) == fill_in_middle.line_cuts(texts, *draws)


def test_only_a_share_of_texts_is_rearranged(spark):
    table = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("a\nb\nc\n").alias("text"))
    forms = fill_in_middle.with_middle_last(table, percent=40, suffix_first_percent=0).groupBy("filled.form").count()
    counts = {r["form"]: r["count"] for r in forms.collect()}
    assert set(counts) == {"plain", "psm"} and 700 < counts["psm"] < 900


# Secrets

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
RANDOM = random.Random(11)


def known_secrets(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16])


def random_string(length, letters=string.ascii_letters + string.digits):
    return "".join(RANDOM.choices(letters, k=length))


def secret_texts():
    parts = ["password", "PassWd", "api_key", "apikey", "Token", "ſecret", " ", "  ", ":", "=", "'", '"', "AKIA", "AKIA7Q2",
             "deadbeef", "0123456789abcdef", "ABCDEFGHIJKLMN", "word", "ü\U0001f600", "\n", ".", "x-y_z/"]
    return ["".join(RANDOM.choices(parts, k=RANDOM.choice([4, 12, 60]))) for _ in range(600)]


def test_known_secrets_equal_plain_patterns(spark, write_tables):
    texts = ["", None, "token: short", "secret=token=abcdefghijklmnop", *secret_texts()]
    folder = write_tables(documents=[document(i, t) for i, t in enumerate(texts)])
    for row in secrets.document_secrets(spark, folder).collect():
        want = known_secrets(texts[row["doc_id"]] or "")
        listed = ",".join(f"{secrets.KINDS[rank]}:{a}:{b}" for a, rank, b in want)
        assert row["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest(), texts[row["doc_id"]]
        assert (row["n_assign"], row["n_access"], row["n_hex"]) == tuple(sum(r == k for _, r, _ in want) for k in range(3))
        assert ",".join(s for s in row["spans"].split(",") if not s.startswith("random")) == listed


def kinds_in(text):
    return [s["kind"] for s in secrets.secrets_in(pa.array([text]), tokens.vocabulary_path())[0]]


def test_random_strings_are_found():
    texts = [f"use {random_string(n)} here" for n in (20, 24, 32, 40, 900) for _ in range(40)]
    found = [kinds_in(t) for t in texts]
    assert sum("random" in f for f in found) >= 0.95 * len(texts)


@pytest.mark.parametrize("text", [
    "Donaudampfschifffahrtsgesellschaft", "ConvolutionalNeuralNetwork2", "linux-image-5-15-0-91-generic",
    "get_user_by_id_2024_final", "2024-06-01T12-30-00Z-backup", "4111-1111-1111-1111-2222", "z" * 30 + "1",
    "1B4E28BA-2FA1-11D2-883F-0016D3CCA427", "1b4e28ba-2fa1-11d2-883f-b9a761bde3fb", "D41D8CD98F00B204E9800998ECF8427E",
    "sha256-47DEQpj8HBSa+/TImW+5JCeuQeRkm5NMpJWZG3hSuFU="])
def test_words_digests_and_identifiers_are_no_secrets(text):
    assert kinds_in(f"see {text} there") == []


def test_one_secret_is_not_reported_as_random_too():
    assert kinds_in(f"token = {random_string(30)}") == ["assign"]
    assert kinds_in("x 9f86d081884c7d659a2feaa0c55ad015a3bf4f1b2b0b822cd15d6c15b0f00a08") == ["hex"]


def test_a_very_long_string_takes_little_time():
    assert kinds_in(random_string(2_000_000)) == ["random"]


# Collocations

def plain_collocations(rows, best, least):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", (text or "").translate(A_TO_Z)):
            words = re.findall(r"[^ \t]+", piece)
            for size in range(1, 6):
                counts["und" if lang is None else lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        n = sum(a for p, a in f.items() if len(p) == 1)
        frequent = {p: a for p, a in f.items() if a >= least}
        parts = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if j - i < len(p) and f[p[i:j]] == a}
        scored = []
        for p, a in frequent.items():
            if len(p) > 1 and p not in parts:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:best])]
    return sorted(found)


def phrase_documents():
    rng = random.Random(3)
    words = ["the", "of", "New", "YORK", "city", "café", "ÉTÉ", "a-b", "x'", " ", "I", *"klmnop"]
    texts = [(rng.choice(["en", "de", None]), "".join(
        rng.choices(words, weights=[9, 6] + [2] * (len(words) - 2))[0] + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "\v "])
        for _ in range(rng.choice([1, 8, 200])))) for _ in range(120)]
    passage = "only found in this long passage of words "
    return texts + [("en", passage * 3)] * 4 + [("fr", "la la la la la la"), ("fr", ""), ("fr", None), (None, None), ("es", "uno"), ("", "b c b c b c")]


@pytest.mark.parametrize("best, least", [(2000, 3), (25, 2), (3, 4), (1, 1)])
def test_collocations_equal_a_full_count(spark, best, least):
    rows = phrase_documents()
    table = spark.createDataFrame([(i, *row, 7) for i, row in enumerate(rows)], "doc_id long, lang string, text string, a int")
    found = phrases.collocations(table, best, least).collect()
    assert sorted(tuple(r) for r in found) == plain_collocations(rows, best, least)


def test_scores_are_exact_beyond_64_bits(spark):
    big = 3_000_000_019_000
    counted = spark.createDataFrame([([1], big), ([2], big + 7), ([1, 2], big - 5)], "words array<long>, a long")
    phrase = counted.filter("size(words) = 2").selectExpr("'en' lang", "words", "a", f"CAST({big * 9} AS DECIMAL(20,0)) n")
    assert phrases.score_cuts(phrase, counted).first()["score"] == 1000 * (big - 5) * big * 9 // (big * (big + 7))


@pytest.mark.parametrize("query", [secrets.document_secrets, fill_in_middle.fill_in_middle_texts, phrases.document_collocations])
def test_empty_tables_give_no_rows(spark, write_tables, query):
    assert query(spark, write_tables()).count() == 0
