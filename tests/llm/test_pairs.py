"""Near duplicates, fingerprints and benchmark passages against plain-Python versions."""

import itertools
import random
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from climawatch.llm import components, contamination, fingerprints, near_duplicates
from tests.llm.conftest import document

#: Made-up texts: repeated rows, nulls, blanks only and one long text are among them.
WORDS = "a B c D é 1 b. c, a".split()


def _texts(count, longest, seed=3):
    rng = random.Random(seed)
    texts = [" ".join(rng.choice(WORDS) for _ in range(rng.randint(0, longest))) for _ in range(count)]
    return [*texts, None, "", " \n\t ", texts[0], texts[0], "word " * 30_000]


def _simhash(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_are_all_links(spark, write_tables):
    texts = _texts(250, 12)
    folder = write_tables(documents=[document(i, t) for i, t in enumerate(texts)])
    found = {r.doc_id: r for r in near_duplicates.document_near_duplicates(spark, folder).collect()}
    marks = [_simhash(t) for t in texts]
    assert [found[i].fingerprint for i in range(len(texts))] == [f"{m:016x}" for m in marks]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if (marks[a] ^ marks[b]).bit_count() <= 4 and group[a] != group[b]:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    assert [found[i].component_id for i in range(len(texts))] == group


def test_some_mask_leaves_out_any_four_bits():
    masks = near_duplicates.covering_masks()
    for bits in random.Random(1).sample(list(itertools.combinations(range(64), 4)), 20_000):
        assert any(not any(mask >> b & 1 for b in bits) for mask in masks)


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (3, 2)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert dict(found.collect()) == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 150)}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def _word_runs(documents, items):
    def words(text):
        return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {}
    for item, text in items:
        own = words(text)
        size = min(13, len(own))
        for at in range(len(own) - size + 1) if size else ():
            windows.setdefault(tuple(own[at:at + size]), set()).add(item)
    for doc_id, text in documents:
        own, hit, seen = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(own) - size + 1):
                if owners := windows.get(tuple(own[at:at + size])):
                    hit.update(range(at, at + size))
                    seen |= owners
        yield doc_id, len(own), len(hit), len(seen), bool(hit) and 20 * len(hit) >= len(own)


def test_benchmark_windows_in_one_and_several_blocks(spark, write_tables, monkeypatch):
    documents = list(enumerate(_texts(300, 60)[:-1]))
    items = [*enumerate(_texts(60, 22, seed=5)[:-1]), (900, "a b"), (901, "é")]
    folder = write_tables(documents=[document(*d) for d in documents], benchmark=items)
    expected = sorted(_word_runs(documents, items))
    for size in (8_000_000, 700):
        monkeypatch.setattr(contamination, "BLOCK_CHARS", size)
        found = contamination.document_contamination(spark, folder).drop("items_sha256").collect()
        assert sorted(map(tuple, found)) == expected


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_fingerprints_estimate_and_merge(spark):
    rng = random.Random(2)
    one = " ".join(str(rng.randrange(9999)) for _ in range(3000))
    texts = [one, one[:len(one) // 2] + " x" * 9, "a b c", "A  b\nc", "", None]
    sketches = [fingerprints._read(s) for s in fingerprints.text_fingerprints(pa.array(texts))]
    for a, b in itertools.combinations(range(len(texts)), 2):
        x, y = _shingles(texts[a]), _shingles(texts[b])
        true = len(x & y) / len(x | y) if x | y else 1.0
        assert abs(fingerprints.likeness(sketches[a], sketches[b]) - true) < 0.12
    assert fingerprints.held_share(sketches[1], sketches[0]) > 0.9
    assert abs(fingerprints.n_distinct(sketches[0]) / 2996 - 1) < 0.25
    rows = spark.createDataFrame([("k", t) for t in texts], "key string, text string")
    merged = fingerprints.merged_fingerprints(
        rows.select("key", fingerprints.fingerprint(F.col("text")).alias("fingerprint")), "key").first()
    both = fingerprints._smallest(np.concatenate(sketches))
    assert fingerprints._read(merged.fingerprint).tolist() == both.tolist()


def test_stages_keep_clashing_columns(spark):
    names = ["fingerprint", "component_id", "root", "key", "hits", "spans", "personal_data", "toxicity"]
    rows = [(i, t, None, None, 0, *"x" * len(names)) for i, t in enumerate([None, "", "a b c d e", "a b c d e", "f@g.hi"])]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                  + ", ".join(f"{n} string" for n in names))
    kept = near_duplicates.one_of_each_group(frame)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 4]
    items = spark.createDataFrame([(1, "c d")], "item_id long, text string")
    assert sorted(r.doc_id for r in contamination.without_benchmark(frame, items).collect()) == [0, 1, 4]


def test_repeated_and_missing_ids_keep_one_row_of_each_text(spark):
    texts = {"one": "a b c d e f", "two": "g h i j k l", "three": "m n o p q r"}
    rows = [(1, "one"), (1, "one"), (1, "two"), (None, "one"), (None, "three"), (None, "three"), (2, "two")]
    frame = spark.createDataFrame([(i, texts[t]) for i, t in rows], "doc_id long, text string")
    kept = near_duplicates.one_of_each_group(frame).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [(texts["one"], 1), (texts["two"], 1), (texts["three"], None)]
