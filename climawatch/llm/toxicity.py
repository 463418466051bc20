"""Toxicity of texts: a learned lexicon, matched with misspellings, and the context of each match.

1. A lexicon is learned from labelled documents: words, and stems that take
   many endings, which occur almost only in toxic texts.
2. The lexicon is a trie. Levenshtein automata intersected with it give one
   transition table that accepts every entry and every word one edit away.
   The table runs over all words of a batch at once. Edits of a word's first
   letter count apart, as they often give another ordinary word.
3. A match counts less inside quotation marks or beside reporting words, and
   more where someone is addressed. The document's sums of such scores give
   its probability.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climawatch import workspace
from climawatch.llm import labelled, text_hashing
from climawatch.sources import tables

#: At most so many labelled documents are learned from.
TRAIN_ROWS = 8000
TOXIC = 0.7

SHORTEST_ENTRY = 4
#: Shorter entries are matched as they are written only.
SHORTEST_MISSPELLED = 5
#: Least share of an entry's occurrences that are in toxic texts, and least log-likelihood gain over chance.
LEAST_PRECISION, LEAST_GAIN = 0.9, 15.0
WORD_END = "$"

#: Code points before and after a match in which context counts.
CONTEXT_CHARS = 40
QUOTED = re.compile(r"[\"“”«»„]")
REPORTED = re.compile(r"\b(said|says|wrote|called|quoted?|the word|the term|sagte|schrieb|dit|écrit|dijo|escribió)\b")
ADDRESSED = re.compile(r"\b(you|your|you're|du|dein|ihr|tu|ton|vous|votre|tú|eres|usted)\b")


def _word_counts(examples: DataFrame) -> DataFrame:
    """In how many distinct toxic and other texts each word occurs.

    Of near copies, which share their smallest shingle hash, one text counts: else every
    word of a text with many copies looked like a sign of its label.
    """

    def first_shingles(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            words, bounds = text_hashing.word_hashes(*text_hashing.utf8(batch["text"]), text_hashing.BETWEEN_SPACES)
            hashes, starts = text_hashing.shingle_hashes(words, bounds, 5)
            least = [int(hashes[a:b].min() >> np.uint64(1)) if b > a else -1 for a, b in zip(starts, starts[1:])]
            yield pa.record_batch({"text": batch["text"], "label": batch["label"], "family": pa.array(least, pa.int64())})

    families = examples.mapInArrow(first_shingles, "text string, label int, family long")
    distinct = families.groupBy("family", "label").agg(F.min("text").alias("text"))
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    return distinct.select("label", F.explode(words).alias("word")).groupBy("word").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("other"))


def learn_lexicon(examples: DataFrame) -> list[str]:
    """Words (with WORD_END) and stems that mark toxic texts, from columns ``text`` and ``label``.

    Prefixes are tested like words. A prefix whose occurrences are nearly all of one longer
    prefix gives way to that one.
    """
    words = workspace.materialize(_word_counts(examples).filter(F.length("word") >= SHORTEST_ENTRY))
    totals = words.agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).first()
    if not totals["toxic"] or not totals["other"]:
        return []
    share = totals["toxic"] / (totals["toxic"] + totals["other"])
    ended = F.concat("word", F.lit(WORD_END))
    prefixes = F.transform(F.sequence(F.lit(SHORTEST_ENTRY), F.length(ended)), lambda n: F.substring(ended, F.lit(1), n))
    counts = (
        words.select(F.explode(prefixes).alias("prefix"), "toxic", "other")
        .groupBy("prefix").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    )
    precision = F.col("toxic") / (F.col("toxic") + F.col("other"))
    other_gain = F.when(F.col("other") > 0, F.col("other") * F.log((1 - precision) / (1 - share))).otherwise(0.0)
    found = (
        counts.filter(precision >= LEAST_PRECISION)
        .withColumn("gain", F.col("toxic") * F.log(precision / share) + other_gain)
        .filter(F.col("gain") >= LEAST_GAIN).select("prefix", "toxic", "gain").collect()
    )
    return _closed({r["prefix"]: int(r["toxic"]) for r in found})


def _closed(toxic: dict[str, int]) -> list[str]:
    """The shortest marking prefixes, each grown while one continuation holds nearly all its occurrences."""
    longer: dict[str, list[str]] = {}
    for prefix in toxic:
        longer.setdefault(prefix[:-1], []).append(prefix)
    entries = set()
    for top in toxic:
        if top[:-1] in toxic:
            continue
        entry = top
        while follow := [p for p in longer.get(entry, ()) if toxic[p] >= 0.9 * toxic[entry]]:
            entry = follow[0]
        entries.add(entry)
    return sorted(entries)


@dataclass(frozen=True)
class Matcher:
    """Finds lexicon entries among words, with at most one letter inserted, left out or replaced.

    ``accepts`` gives 0 for no match, 1 for a match with one edit, 2 for an exact match and 3
    for a match with another, no or one more first letter.
    """

    lexicon: list[str]
    table: np.ndarray = field(init=False, repr=False)
    accepts: np.ndarray = field(init=False, repr=False)

    def __post_init__(self):
        table, accepts = self._compiled()
        object.__setattr__(self, "table", table)
        object.__setattr__(self, "accepts", accepts)

    @cached_property
    def alphabet(self) -> str:
        return "".join(sorted(set("".join(self.lexicon)) - {WORD_END}))

    def _compiled(self) -> tuple[np.ndarray, np.ndarray]:
        children: list[dict[str, int]] = [{}]
        depth, ends = [0], {}
        for entry in self.lexicon:
            node = 0
            for letter in entry.removesuffix(WORD_END):
                if letter not in children[node]:
                    children[node][letter] = len(children)
                    children.append({})
                    depth.append(depth[node] + 1)
                node = children[node][letter]
            ends[node] = ends.get(node, False) or not entry.endswith(WORD_END)  # whether any ending may follow
        stem = -1  # a stem has been read: the rest of the word is free
        inner, first = 1, 2  # where the edit was

        def closed(pairs: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
            """Add what leaving out a letter reaches, and drop what an equal node with fewer edits covers."""
            pairs |= {(child, inner if node else first) for node, edits in pairs if not edits and node != stem
                      for child in children[node].values()}
            pairs |= {(stem, edits) for node, edits in pairs
                      if ends.get(node) and (not edits or depth[node] >= SHORTEST_MISSPELLED)}
            return frozenset(p for p in pairs if not any((p[0], fewer) in pairs for fewer in range(p[1])))

        def follow(state: frozenset[tuple[int, int]], letter: str | None) -> frozenset[tuple[int, int]]:
            reached = set()
            for node, edits in state:
                if node == stem:
                    reached.add((stem, edits))
                    continue
                if letter in children[node]:
                    reached.add((children[node][letter], edits))
                if not edits:
                    reached.add((node, inner if node else first))
                    reached |= {(child, inner if node else first) for child in children[node].values()}
            return closed(reached)

        start = closed({(0, 0)})
        numbers, queue, rows = {frozenset(): 0, start: 1}, [frozenset(), start], []
        columns = {letter: column for column, letter in enumerate(self.alphabet, 2)}

        def number(reached: frozenset[tuple[int, int]]) -> int:
            if reached not in numbers:
                numbers[reached] = len(queue)
                queue.append(reached)
            return numbers[reached]

        for state in queue:
            row = np.full(len(columns) + 2, number(follow(state, None)), np.int32)
            row[0] = 0
            for letter in {c for node, _ in state if node != stem for c in children[node]}:
                row[columns[letter]] = number(follow(state, letter))
            rows.append(row)

        def accepted(state: frozenset[tuple[int, int]]) -> int:
            found = [edits for node, edits in state if node == stem or node in ends and (
                not edits or depth[node] >= SHORTEST_MISSPELLED)]
            return {0: 2, inner: 1, first: 3}[min(found)] if found else 0

        return np.array(rows), np.array([accepted(s) for s in queue], np.int8)

    @cached_property
    def letters(self) -> np.ndarray:
        """The table's column for each code point: 0 between words, 1 for letters and digits of no entry."""
        columns = np.zeros(0x110000, np.min_scalar_type(len(self.alphabet) + 1))
        columns[[c for c in range(0x3000) if chr(c).isalnum()]] = 1
        columns[0x3000:] = 1
        for column, letter in enumerate(self.alphabet, 2):
            columns[ord(letter)] = column
        return columns

    def matches(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of each matching word among the code points, and what ``accepts`` says of it."""
        columns = self.letters[codes]
        inside = np.concatenate([[0], columns > 0, [0]]).astype(np.int8)
        edges = np.diff(inside)
        starts, stops = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        result = np.zeros(len(starts), np.int8)
        alive, at = np.arange(len(starts)), starts.copy()
        state = np.ones(len(starts), np.int32)
        while len(alive):
            state = self.table[state, columns[at]]
            at += 1
            over = at >= stops[alive]
            result[alive[over]] = self.accepts[state[over]]
            going = ~over & (state > 0)
            alive, at, state = alive[going], at[going], state[going]
        found = np.flatnonzero(result)
        return starts[found], stops[found], result[found]


def context_weight(before: str, after: str) -> float:
    """How much a match counts: quoted or reported speech less, an address more."""
    around = f"{before} {after}"
    weight = 1.0
    if len(QUOTED.findall(before)) % 2 and QUOTED.search(after):
        weight *= 0.3
    if REPORTED.search(around):
        weight *= 0.5
    if ADDRESSED.search(around):
        weight *= 1.3
    return weight


@dataclass(frozen=True)
class ToxicityModel:
    matcher: Matcher
    weights: np.ndarray

    def evidence(self, texts: pa.Array) -> np.ndarray:
        return evidence(texts, self.matcher)

    def scores(self, texts: pa.Array) -> np.ndarray:
        return labelled.sigmoid(self.evidence(texts) @ self.weights[:-1] + self.weights[-1])


def evidence(texts: pa.Array, matcher: Matcher) -> np.ndarray:
    """For each text the logs of its scores.

    They are those of distinct exact matches, of all exact matches, of distinct misspelled
    ones, and of distinct ones whose first letter is misspelled.
    """
    out = np.zeros((len(texts), 4))
    _, offsets = text_hashing.utf8(texts)
    lower = pc.utf8_lower(pc.fill_null(texts, ""))
    for first, last in text_hashing.steps(offsets):
        own = lower.slice(first, last - first).to_pylist()
        whole = "\n".join(own)
        bounds = np.cumsum([0, *(len(t) + 1 for t in own)])
        found = matcher.matches(np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), np.uint32))
        best: dict[tuple[int, str, int], float] = {}
        for start, stop, how in zip(*(x.tolist() for x in found), strict=True):
            text = int(np.searchsorted(bounds, start, "right")) - 1
            left, right = max(int(bounds[text]), start - CONTEXT_CHARS), min(int(bounds[text + 1]) - 1, stop + CONTEXT_CHARS)
            weight = context_weight(whole[left:start], whole[stop:right])
            key = (text, whole[start:stop], how)
            best[key] = max(best.get(key, 0.0), weight)
            if how == 2:
                out[first + text, 1] += weight
        for (text, _, how), weight in best.items():
            out[first + text, {2: 0, 1: 2, 3: 3}[how]] += weight
    return np.log1p(out)


def fit_weights(values: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of the evidence. Misspelled first letters may count for nothing, but never excuse a text."""
    weights = labelled.fit_logistic(values, labels)
    return weights if weights[3] >= 0 else np.insert(labelled.fit_logistic(values[:, :3], labels), 3, 0.0)


def fit_toxicity(examples: DataFrame) -> ToxicityModel:
    """Fit to the columns ``text`` and ``label`` (1 toxic, 0 not) of a bounded number of examples.

    Without examples of both labels the lexicon is empty and every text gets the same score.
    """
    matcher = Matcher(learn_lexicon(examples))

    def measured(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            values = evidence(batch["text"], matcher)
            yield pa.record_batch({"label": batch["label"], **{n: pa.array(values[:, i]) for i, n in enumerate("abcd")}})

    rows = examples.select("text", "label").mapInArrow(measured, "label int, a double, b double, c double, d double").toArrow()
    labels = np.array(rows["label"].to_pylist(), dtype=np.int64)
    values = np.column_stack([np.array(rows[n].to_pylist(), dtype=float) for n in "abcd"])
    return ToxicityModel(matcher, fit_weights(values, labels))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic. An empty or null text gets that of a text without any match."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts), pa.float64())

    return score(text)


def learned_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit to two of three folds of the labelled documents; the third is left for evaluation."""
    learned = labels.filter(labelled.fold(F.col("doc_id"), 3) != 1)
    return fit_toxicity(labelled.labelled_texts(documents, learned, "toxic", TRAIN_ROWS))


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep the documents that score below TOXIC; all columns stay.

    Where no term tells toxic texts from others, as with labels of one kind, all documents stay.
    """
    model = learned_model(documents, labels)
    return documents.filter(toxicity_score(F.col("text"), model) < TOXIC) if model.matcher.lexicon else documents


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; ``held_out`` marks those whose labels were never learned from."""
    documents = tables.read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = learned_model(documents, tables.read_table(spark, tables_dir, "labels"))
    scored = documents.select("doc_id", (labelled.fold(F.col("doc_id"), 3) == 1).alias("held_out"),
                              toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))
