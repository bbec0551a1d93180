"""Toxicity from a weighted lexicon of word beginnings.

The lexicon is learned from labelled documents: word beginnings that toxic
texts hold far more often than clean ones, weighted by the log of that ratio.
Texts are folded first (look-alike letters, digits that stand for letters), one
Aho-Corasick pass finds all terms, exception phrases cancel the hits that they
cover, and a text's total is set against its length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from medallion.llm.common import fit_logistic, keep, labelled_sample, sigmoid, slices

# Cyrillic and Greek letters, and signs, that look like the Latin letters below them.
LOOKALIKES = str.maketrans(
    "авсеһіјкморѕтухԁԛԝαεικνορτυχ",
    "abcehijkmopstyxdqwaeiknoptux")
# Digits and signs used in place of letters, next to letters.
DIGITS = dict(zip("013457@$", "oieastas"))
INSIDE = re.compile(r"(?<=[^\W\d_])[013457@$]+(?=[^\W\d_])|(?<![\w@$])[013457@$](?=[^\W\d_])")
WORD = re.compile(r"[^\W\d_]+")
WORD_GAP = re.compile(r"([^\W\d_]+)( ?)")  # with the space that follows
PREFIXES = range(3, 9)


def fold(text: str) -> str:
    """Lower case, with look-alike letters and digit substitutions undone; keeps the length of ASCII texts."""
    text = text.lower()
    if not text.isascii():
        text = text.translate(LOOKALIKES)
    return INSIDE.sub(lambda m: "".join(DIGITS[c] for c in m[0]), text)


class Lexicon(NamedTuple):
    """Weights per word beginning, exception phrases, and the fitted scale of the score."""

    terms: dict[str, float]
    exceptions: tuple[str, ...]
    scale: np.ndarray

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.terms.items():
            found.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), 0.0))
        found.make_automaton()
        return found


def features(text: str | None, automaton: ahocorasick.Automaton) -> tuple[float, float, float]:
    """The weight of a text's hits per hundred words and per root of its words, and 1.

    A hit starts where a word starts; of several terms on one word the heaviest
    counts. Hits inside an exception phrase don't count.
    """
    folded = fold(text or "")
    words = folded.count(" ") + folded.count("\n") + 1
    hits: dict[int, float] = {}
    covered: list[tuple[int, int]] = []
    for last, (length, weight) in automaton.iter(folded) if len(automaton) else ():
        start = last - length + 1
        if start and folded[start - 1].isalpha():
            continue
        if weight:
            hits[start] = max(hits.get(start, 0.0), weight)
        elif not folded[last + 1:last + 2].isalpha():
            covered.append((start, last))
    if covered:
        hits = {at: w for at, w in hits.items() if not any(a <= at <= b for a, b in covered)}
    total = sum(hits.values())
    return float(np.log1p(100 * total / words)), float(np.log1p(total / np.sqrt(words))), 1.0


def learn_lexicon(documents: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = 3_000,
                  least_texts: int = 5, least_weight: float = 1.5, exceptions: Sequence[str] = ()) -> Lexicon | None:
    """Learn from (doc_id, label 0 or 1); None if one of the classes is missing.

    At most ``per_class`` documents of either class are read. A term is in the
    lexicon if at least ``least_texts`` toxic ones hold it and the log of
    the odds between the classes, less its doubt, is ``least_weight`` or more.
    ``exceptions`` are phrases in which a term is harmless. To these come the pairs
    of neighbouring words that hold a term in ``least_texts`` clean documents and in
    no toxic one.
    """
    sample, sizes = labelled_sample(documents, labels, label, per_class)
    if len(sizes) < 2:
        return None
    sample = keep(sample, "labelled-texts")

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            marks, terms = [], []
            for text, mark in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                own = {w[:k] for w in set(WORD.findall(fold(text))) for k in PREFIXES if len(w) >= k}
                terms += own
                marks += [mark] * len(own)
            yield pa.record_batch([pa.array(terms, pa.string()), pa.array(marks, pa.int32())], names=["term", "label"])

    drawn = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    odds = lambda n, size: (F.col(n) + 0.5) / F.lit(size + 1.0)
    doubt = F.sqrt(1 / (F.col("_toxic") + 0.5) + 1 / (F.col("_clean") + 0.5))
    weighed = sample.select("text", "label").mapInArrow(begin, "term string, label int") \
        .groupBy("term").agg(F.count_if(F.col("label") == 1).alias("_toxic"), F.count_if(F.col("label") == 0).alias("_clean")) \
        .where(F.col("_toxic") >= least_texts) \
        .withColumn("weight", F.log(odds("_toxic", drawn[1]) / odds("_clean", drawn[0])) - doubt)
    # The sample is bounded, and so are the terms that can pass.
    found = {r["term"]: (r["weight"], r["_toxic"]) for r in weighed.where(F.col("weight") >= least_weight).collect()}
    # "idio" stands for "idiot" where nearly all its texts hold that; and a longer
    # term that says no more than its own beginning adds nothing.
    longer = {t[:-1] for t, (_, n) in found.items() if n >= 0.95 * found.get(t[:-1], (0, np.inf))[1]}
    closed = {t: w for t, (w, _) in found.items() if t not in longer}
    terms = {t: w for t, w in closed.items() if all(closed.get(t[:k], 0) < w - 0.2 for k in PREFIXES if k < len(t))}

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The two-word phrases around every word that begins with a term, once per text."""
        for part in slices(batches):
            marks, phrases = [], []
            for text, mark in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                words = WORD_GAP.findall(fold(text))
                hit = [any(w[:k] in terms for k in PREFIXES) for w, _ in words]
                own = {f"{w}{gap}{after}" for (w, gap), (after, _), a, b in zip(words, words[1:], hit, hit[1:]) if (a or b) and gap}
                phrases += own
                marks += [mark] * len(own)
            yield pa.record_batch([pa.array(phrases, pa.string()), pa.array(marks, pa.int32())], names=["phrase", "label"])

    harmless = sample.select("text", "label").mapInArrow(around, "phrase string, label int").groupBy("phrase") \
        .agg(F.count_if(F.col("label") == 1).alias("_toxic"), F.count_if(F.col("label") == 0).alias("_clean")) \
        .where((F.col("_toxic") == 0) & (F.col("_clean") >= least_texts))
    learned = sorted(r["phrase"] for r in harmless.collect())
    lexicon = Lexicon(terms, tuple(dict.fromkeys([*map(fold, exceptions), *learned])), np.zeros(3))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for part in slices(batches):
            found = [features(t, automaton) for t in part.column(0).to_pylist()]
            yield pa.record_batch([pa.array([list(f) for f in found], pa.list_(pa.float64())), part.column(1)], names=["features", "label"])

    rows = sample.select("text", "label").mapInArrow(measure, "features array<double>, label int").collect()
    x, y = np.array([r["features"] for r in rows]), np.array([r["label"] for r in rows])
    scale = fit_logistic(x, y, ridge=0.1, free=2)
    # The sample holds the classes in other shares than the labels do.
    scale[2] += np.log(sizes[1] / sizes[0]) - np.log(drawn[1] / drawn[0])
    return lexicon._replace(scale=scale)


def score_toxicity(documents: DataFrame, lexicon: Lexicon | None, text: str = "text") -> DataFrame:
    """(doc_id, score, predicted) of every whole text; score 0 everywhere without a lexicon.

    ``predicted`` is 1 from a score of 0.5 on. A null or empty text has the
    score of a text without hits.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton() if lexicon else None
        for part in slices(batches):
            score = sigmoid(np.array([features(t, automaton) for t in part.column(1).to_pylist()]).reshape(-1, 3) @ lexicon.scale) \
                if lexicon else np.zeros(part.num_rows)
            yield pa.record_batch([part.column(0), pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                                  names=["doc_id", "score", "predicted"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col(text)).mapInArrow(run, f"doc_id {kind}, score double, predicted int")
