"""Personal data, web pages, packing, URL lists and the learned models."""

import base64
import datetime
import hashlib
import math
import os
import random
import re
import time
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from pyspark.sql import functions as F

from climawatch.llm import (
    html_text, language, packing, personal_data, quality, tokens, toxicity, url_lists,
)
from tests.llm.conftest import document


def _luhn(digits):
    values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 if v > 9 else v for v in values) % 10 == 0


def _base_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, pattern, holds) in enumerate(kinds)
             for m in re.finditer(pattern, text or "") if holds(m[0])]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_personal_data_spans(spark):
    rng = random.Random(1)  # made-up texts of the characters that the patterns look at
    texts = ["".join(rng.choice("ab1.2@+- 34()9_%é🙂\n") for _ in range(rng.randint(0, 80))) for _ in range(4000)]
    texts += [None, "a" * 3000 + " b@c.de", "1" * 3000]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in personal_data.with_personal_data(frame).collect():
        assert [(s.kind, s.start, s.stop) for s in row.spans if s.rank < 4] == _base_spans(row.text)


def test_personal_data_counts_and_digests(spark, write_tables):
    rng = random.Random(8)  # made-up addresses and numbers
    parts = ["4111 1111 1111 1111", "0", "7", "25", "256", ".", ".", "-", " ", "+49 (30) 1234567", "@", "a.b@c.de", "é", "10.0.0.255"]
    texts = [None, ""] + ["".join(rng.choices(parts, k=rng.choice([3, 9, 40]))) for _ in range(500)]
    folder = write_tables(documents=[document(i, t) for i, t in enumerate(texts)])
    for row in personal_data.personal_data(spark, folder).collect():
        want = _base_spans(texts[row.doc_id])
        listed = ",".join(f"{kind}:{a}:{b}" for kind, a, b in want)
        assert ",".join(s for s in row.spans.split(",") if s.split(":")[0] not in ("iban", "secret")) == listed
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [row[f"n_{k.name}"] for k in personal_data.KINDS[:4]] == [
            sum(kind == k.name for kind, _, _ in want) for k in personal_data.KINDS[:4]]


def test_columns_of_any_name_stay(spark):
    table = spark.createDataFrame([("mail a@b.de now", 15, "kept", "too")],
                                  "text string, n_chars long, personal_data string, `spans.x` string")
    assert tuple(personal_data.without_personal_data(table).first()) == ("mail [EMAIL] now", 16, "kept", "too")


def test_personal_data_is_replaced(spark):
    # Made-up numbers: a test card, a documentation account number and an invented token.
    rows = [document(1, "card 4111 1111 1111 1111@x.com now"), document(2, "IBAN DE89370400440532013000."),
            document(3, f'token = "{"9a" * 20}"'), document(4, "9a" * 20), document(5, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    found = {r.doc_id: r.text for r in personal_data.without_personal_data(frame).collect()}
    assert found == {1: "card [CARD] now", 2: "IBAN [IBAN].", 3: 'token = "[SECRET]"', 4: "9a" * 20, 5: None}


def test_account_numbers_end_where_they_end(spark):
    # Documentation account numbers in made-up sentences.
    texts = {
        "DE89370400440532013000 Please pay": "[IBAN] Please pay", "DE89370400440532013000 BIC COBADEFF": "[IBAN] BIC COBADEFF",
        "to DE89 3704 0044 0532 0130 00 12 EUR": "to [IBAN] 12 EUR", "GB29 NWBK 6016 1331 9268 19 A": "[IBAN] A",
        "NR12 INVOICE 2024 GB29NWBK60161331926819 I": "NR12 INVOICE 2024 [IBAN] I",
        "DE89370400440532013000 GB29NWBK60161331926819": "[IBAN] [IBAN]",
        "DE89370400440532013000x": "DE89370400440532013000x", "DE88370400440532013000 BIC": "DE88370400440532013000 BIC",
        "MT84MALT011000012345MTLCAST001S Is": "[IBAN] Is",
    }
    frame = spark.createDataFrame([document(i, t) for i, t in enumerate(texts)],
                                  "doc_id long, text string, lang string, source string, n_chars long")
    found = {r.doc_id: r.text for r in personal_data.without_personal_data(frame).collect()}
    assert [found[i] for i in range(len(texts))] == list(texts.values())


def test_texts_with_very_many_spans(spark):
    addresses = [f"10.{i % 256}.{i // 256}.7" for i in range(30_000)]  # made-up log lines
    frame = spark.createDataFrame([document(1, "é ".join(addresses))], "doc_id long, text string, lang string, source string, n_chars long")
    found = personal_data.with_personal_data(frame).first()
    assert [(s.kind, s.start, s.stop) for s in found.spans] == _base_spans(found.text)
    assert personal_data.without_personal_data(frame).first().text == "é ".join(["[IP]"] * len(addresses))


def test_page_text_and_template(spark, write_tables):
    # Made-up pages of one site: the box and the plain paragraph around the text are on all of them.
    page = ("<body><div class=x>Our site</div><p>Welcome<main><h1>T{0} &amp; u</h1><p>a<b>b</b>\n c<br>d{0}"
            "<div>Read on</div><form>f</form><script>var a='</p>'</script></main><div id='comments'>hi</div>")
    rows = [(i, "https://x.example/p", page.format(i)) for i in range(8)] + [(90, None, None), (91, "?", "a<p>b")]
    found = {r.page_id: r.text for r in html_text.page_texts(spark, write_tables(pages=rows)).collect()}
    assert found == {i: f"T{i} & u\nab c d{i}" for i in range(8)} | {90: "", 91: "a\nb"}


def test_boxes_of_a_large_site(spark, write_tables):
    # Made-up pages of one site: each section of five pages has its own box.
    rows = [(i, "https://x.example/p", f"<div>Section {i // 5}</div><p>text {i}") for i in range(100)]
    found = {r.page_id: r.text for r in html_text.page_texts(spark, write_tables(pages=rows)).collect()}
    assert found == {i: f"text {i}" for i in range(100)}


@pytest.mark.parametrize("page, text", [
    ("<div>Our site</div><div class='content has-sidebar'><article><h1>T</h1><p>Long text</article><div class=sidebar>s</div>"
     "<div class=comments><article>a comment longer than the text</article></div></div>", "T\nLong text"),
    ("<form><nav>n</nav><main><p>text<div class=comments>c</div></main><p>x</form>", "text"),
    ("<main><h1>Top</h1><div class=has-sidebar><article><p>long text</article></div></main>", "long text"),
    ("<main><p>text<section class=comments><article>a longer comment</article></section></main>", "text"),
    ("<p>text is here</p><aside><article>teaser</article></aside>", "text is here"),
])
def test_wrappers_of_the_article_are_no_menus(page, text):
    assert html_text.read_page(page)[0] == text  # made-up pages


def test_repeated_pages_and_sentences_keep_their_text(spark, write_tables):
    # Made-up pages: one published five times, threads in which the same sentence occurs, articles with the same box.
    same = "<div><div>All about it</div><div>in two boxes</div></div>"
    thread = "<main><p>Question {0}</p><p>Thank you, that works.</p></main>"
    boxed = "<article><p>Story {0}</p><div><b>Read our</b> magazine</div><p>End {0}</p></article>"
    rows = [(i, "https://a.example/", same) for i in range(5)]
    rows += [(10 + i, "https://b.example/", thread.format(i)) for i in range(5)]
    rows += [(20 + i, "https://c.example/", boxed.format(i)) for i in range(5)]
    found = {r.page_id: r.text for r in html_text.page_texts(spark, write_tables(pages=rows)).collect()}
    assert found == {i: "All about it\nin two boxes" for i in range(5)} | {
        10 + i: f"Question {i}\nThank you, that works." for i in range(5)} | {20 + i: f"Story {i}\nEnd {i}" for i in range(5)}


@pytest.mark.parametrize("page, text", [
    ("<a " * 350_000, None), ("<div>" * 100_000 + "x" + "</b>" * 100_000, "x"), ("<b>" * 100_000 + "<p>x</p>" * 50_000, None),
    ("<a '>'" * 150_000, None), ("<a \"" * 250_000 + ">x", "x"), ("</script " * 100_000 + "<script>" + "</script " * 100_000, None),
    ("x<!-- " + "<!--" * 250_000, "x"), ("<td><tr>" * 100_000 + "x", "x"), ("x" + "<html><body>" * 80_000, "x"),
])
def test_malformed_pages_take_time_by_their_size(page, text):
    began = time.process_time()
    found = html_text.read_page(page)[0]  # about a megabyte
    assert time.process_time() - began < 10
    assert text is None or found == text


@pytest.mark.parametrize("page, text", [
    ("<p title='a > b'>x</p>y", "x\ny"), ("<p title='open>x</p>y", "x\ny"), ("a<!-- b > c", "a"), ("a > b <!-- c", "a > b"),
    ("<p>a<script>b</p>", "a"), ("a < b and <i", "a < b and <i"), ("<ul><li>a<li>b</ul>c", "a\nb\nc"),
])
def test_odd_markup(page, text):
    assert html_text.read_page(page)[0] == text  # made-up pages


def test_packed_tokens_are_those_of_the_texts(spark, write_tables):
    rng = random.Random(4)
    texts = ["".join(rng.choice(["the", " ", "a", "\n", "é", " cat", "1", "'s"]) for _ in range(rng.randint(0, 3000)))
             for _ in range(60)] + [None, ""]
    frame = spark.read.parquet(f"{write_tables(documents=[document(i, t) for i, t in enumerate(texts)])}/documents.parquet")
    pieces = packing.pack_documents(frame, tokens.vocabulary_path()).orderBy("doc_id", "start").collect()
    whole = tokens.encoder(tokens.vocabulary_path())
    for i, text in enumerate(texts):
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in pieces if p.doc_id == i])
        assert ids.tolist() == [*np.frombuffer(whole.whole(text or ""), tokens.STORED).tolist(), packing.END_TOKEN]
    filled = {}
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == filled.get(piece.sequence_id, 0)
        filled[piece.sequence_id] = piece.offset + piece.length
    assert all(size <= 2048 and size & (size - 1) == 0 for size in filled.values())


def test_added_tokens_count_in_texts():
    path = tokens.vocabulary_path()
    whole = tokenizers.Tokenizer.from_file(path.replace(".tiktoken", ".json"))
    texts = ["a <|endoftext|> b", "a<|endoftext|>", "a  b <|endoftext|>\n<|endoftext|> c", "a <|endoftext| > b", "a b"]
    found = [np.frombuffer(ids, tokens.STORED).tolist() for ids in tokens.encoder(path).encode(pa.array(texts))]
    assert found == [whole.encode(text, add_special_tokens=False).ids for text in texts]
    assert found[0] == [64, 220, 50256, 275]


def test_hilbert_neighbours_touch():
    grid = np.array([[a, b, c] for a in range(8) for b in range(8) for c in range(8)])
    keys = packing.hilbert_keys(grid, bits=3)
    assert sorted(keys) == list(range(512))
    assert np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(1).max() == 1


def test_lists_count_as_they_stood(spark):
    day = lambda n: datetime.date(2025, 1, n)
    changes = spark.createDataFrame([
        ("spam", "x.example", "add", day(5)), ("spam", "x.example", "remove", day(9)), ("ads", "a.x.example", "add", day(7)),
        ("ads", "a.x.example", "add", day(8)), ("spam", None, "add", day(1)), ("ads", "y.example", "remove", day(2)),
    ], "list string, domain string, action string, changed_on date")
    captures = spark.createDataFrame(
        [(n, f"http://A.x.example:80/{n}", datetime.datetime(2025, 1, n, 23)) for n in (4, 5, 7, 9)]
        + [(20, None, datetime.datetime(2025, 1, 7)), (21, "http://x.example", None)],
        "host long, url string, fetched_at timestamp")
    found = {r[0]: (r.blocked, r.matched_domain, r.lists) for r in url_lists.listed_captures(captures, changes).collect()}
    assert found == {
        4: (False, None, []), 5: (True, "x.example", ["spam"]), 7: (True, "a.x.example", ["ads", "spam"]),
        9: (True, "a.x.example", ["ads"]), 20: (False, None, []), 21: (False, None, []),
    }


def test_lists_equal_a_replay_day_by_day(spark):
    rng = random.Random(3)
    domains = ["example", "a.example", "b.a.example", "c.example", "d.test"]
    first = datetime.date(2025, 1, 1)
    changes = [(rng.choice(["ads", "spam"]), rng.choice(domains), rng.choice(["add", "remove"]),
                first + datetime.timedelta(rng.randrange(30))) for _ in range(60)]
    captures = [(i, f"http://{rng.choice(['www.', ''])}{rng.choice(domains)}/{i}",
                 datetime.datetime(2025, 1, 1) + datetime.timedelta(hours=rng.randrange(24 * 32))) for i in range(300)]
    found = {r.n: (r.matched_domain, r.lists) for r in url_lists.listed_captures(
        spark.createDataFrame(captures, "n long, url string, fetched_at timestamp"),
        spark.createDataFrame(changes, "list string, domain string, action string, changed_on date")).collect()}
    for n, url, fetched_at in captures:
        active, host = set(), url.split("/")[2]
        for name, domain, action, day in sorted(changes, key=lambda c: (c[3], c[2])):  # of one day, removals come last
            if day <= fetched_at.date():
                (active.add if action == "add" else active.discard)((name, domain))
        hits = [(name, domain) for name, domain in active if f".{host}".endswith(f".{domain}")]
        assert found[n] == (max((d for _, d in hits), key=len, default=None), sorted({name for name, _ in hits}))


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/Los_Angeles"])
def test_lists_go_by_the_day_in_utc(spark, zone):
    kept = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        changes = spark.createDataFrame([("spam", "x.example", "add", datetime.date(2025, 1, 5))],
                                        "list string, domain string, action string, changed_on date")
        seconds = [1736035199, 1736035200]  # the last second of 4 January and the next one, UTC
        captures = spark.createDataFrame([(s, "http://x.example/", "old") for s in seconds], "s long, url string, blocked string")
        found = url_lists.listed_captures(captures.withColumn("fetched_at", F.timestamp_seconds("s")), changes)
        assert found.columns == ["s", "url", "fetched_at", "blocked", "matched_domain", "lists"]
        assert sorted((r.s, r.blocked) for r in found.collect()) == [(seconds[0], False), (seconds[1], True)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", kept)


def test_labels_of_one_kind_remove_no_document(spark):
    rows = [document(i, f"a clean text with number {i}") for i in range(20)]  # made up, as are the labels
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for toxic in (0, 1):
        labels = spark.createDataFrame([(i, 1, toxic) for i in range(20)], "doc_id long, quality int, toxic int")
        assert toxicity.without_toxic(documents, labels).count() == 20


def test_lexicon_matches_one_edit():
    matcher = toxicity.Matcher(["idiot$", "scum$", "lowei"])
    text = "idiot idot idiiot ldiot idioot idiots xidiot scum scim loweiab lowexab low idxxt"
    starts, stops, how = matcher.matches(np.frombuffer(text.encode("utf-32-le"), np.uint32))
    found = {text[a:b]: int(h) for a, b, h in zip(starts, stops, how, strict=True)}
    assert found == {"idiot": 2, "idot": 1, "idiiot": 1, "idioot": 1, "idiots": 1, "scum": 2, "loweiab": 2, "lowexab": 1,
                     "ldiot": 3, "xidiot": 3}
    assert toxicity.context_weight('he said "', '" to us') < 0.2 < 1 < toxicity.context_weight("you ", "")


def test_lexicon_of_many_words_and_letters():
    words = [chr(0x4E00 + i) * 4 + "$" for i in range(300)]  # made-up words
    assert toxicity._closed(dict.fromkeys(words, 20)) == words
    found = toxicity.Matcher(words).matches(np.frombuffer(" ".join(w[:-1] for w in words).encode("utf-32-le"), np.uint32))
    assert found[2].tolist() == [2] * 300


def test_labels_weigh_misspelled_first_letters():
    # Made-up texts: "ldiot" is in toxic ones only, or in clean ones too.
    for other, is_toxic in (("hello", True), ("ldiot", False)):
        rows = [("idiot", 1), ("ldiot", 1), ("hello", 0), (other, 0), (other, 0)] * 30
        matcher = toxicity.Matcher(["idiot$"])
        values = toxicity.evidence(pa.array([text for text, _ in rows]), matcher)
        weights = toxicity.fit_weights(values, np.array([label for _, label in rows]))
        scores = toxicity.ToxicityModel(matcher, weights).scores(pa.array(["ldiot", "idiot", "idiot ldiot"]))
        assert (scores >= toxicity.TOXIC).tolist() == [is_toxic, True, True]


@pytest.mark.parametrize("size", [0, 1, 4095, 4096, 1 << quality.BUCKET_BITS])
def test_packed_indicators_are_short_and_whole(size):
    buckets = np.sort(np.random.default_rng(size).permutation(1 << quality.BUCKET_BITS)[:size])
    text = quality.packed(buckets)
    assert len(text) <= 8192 and quality.unpacked(text).tolist() == buckets.tolist()


def test_hinge_loss_is_as_low_as_by_gradient_steps():
    rng = np.random.default_rng(5)
    has = rng.random((40, 6)) < 0.5
    signs = np.where(has[:, 0] ^ (rng.random(40) < 0.2), 1.0, -1.0)
    scale = np.zeros(1 << quality.BUCKET_BITS)
    scale[:6] = rng.normal(size=6)
    inputs = np.column_stack([has * scale[:6], np.ones(40)])

    def loss(w):
        return w @ w / 2 + np.maximum(0, 1 - signs * (inputs @ w)).sum()

    weights, bias = quality.fit_hinge([quality.packed(np.flatnonzero(row)) for row in has], scale, signs, epochs=500)
    plain, best = np.zeros(7), np.inf
    for step in range(1, 20001):
        missed = signs * (inputs @ plain) < 1
        plain = plain - (plain - (signs * missed) @ inputs) / (step + 50)
        best = min(best, loss(plain))
    assert loss(np.append(weights[:6], bias)) <= best * 1.001


@pytest.mark.parametrize("job, label, least", [
    (quality.document_quality, "quality", 0.97), (toxicity.document_toxicity, "toxic", 0.95)])
def test_held_out_accuracy(spark, data_root, job, label, least):
    folder = os.path.join(data_root, "sf0.1")
    scored = job(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    assert scored.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] > least


def test_words_are_summed_over_all_segmentations():
    vocabulary = language.pieces(language.vocabulary_path())
    with open(language.vocabulary_path(), "rb") as lines:
        tokens_of_file = {base64.b64decode(line.split()[0]) for line in lines}
    rng = np.random.default_rng(4)
    chances = rng.random((vocabulary.size, 2)) / 1000
    words = ["a", "international", "straßenbahnhaltestelle" * 3, "информация" * 4, "x" * 70, "responsibility", "ésß", "été" * 2000]
    found = language.word_scores(words, vocabulary, vocabulary.scaled(chances))
    longest = 0
    for word, scores in zip(words, found, strict=True):
        whole = b" " + word.encode()
        if len(whole) > 300:  # too long for exact sums
            assert np.isfinite(scores).all()
            continue
        totals = [[Fraction(1)] * 2]
        for end in range(1, len(whole) + 1):
            sums = [Fraction(0)] * 2
            for start in range(end):
                piece = whole[start:end]
                if piece in tokens_of_file or len(piece) == 1:
                    longest = max(longest, len(piece))
                    slot = int(np.searchsorted(vocabulary.keys, np.uint64(vocabulary._hash(piece))))
                    sums = [s + totals[start][i] * Fraction(float(chances[slot, i])) for i, s in enumerate(sums)]
            totals.append(sums)
        plain = [math.log(t.numerator) - math.log(t.denominator) for t in totals[-1]]
        assert np.allclose(scores, plain, rtol=1e-9), word
    assert longest > 8


def test_held_out_languages(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    found = language.document_language(spark, folder).where("held_out").join(
        spark.read.parquet(f"{folder}/documents.parquet"), "doc_id")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.97


@pytest.mark.parametrize("rows", [[], [document(1, None, None), document(2, "", None), document(2, "12 !?", "en")]])
@pytest.mark.parametrize("job", [quality.document_quality, toxicity.document_toxicity, language.document_language,
                                 packing.document_packing, personal_data.personal_data])
def test_empty_tables_and_texts(spark, write_tables, job, rows):
    assert job(spark, write_tables(documents=rows)).count() == len(rows)
