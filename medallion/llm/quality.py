"""Document quality as a ranking learned from preference pairs.

Bradley-Terry: a document of good quality should beat one of bad quality, and
the chance that it does is the logistic function of the difference of their
scores. A score is linear in features of the text, so the model is a logistic
regression on feature differences. The training score that separates the classes
best then tells what to keep.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from medallion.llm.common import keep, known_labels, newton, sigmoid, slices, slopes
from medallion.operators.ranking import running_totals

# Groups of ASCII characters whose shares describe a text's style.
GROUPS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"()-?", b"!", b"|", b"#$%&*@^~+=<>[]{}\\/_`")
FEATURES = 3 * len(GROUPS) + 9


def quality_features(text: str | None) -> np.ndarray:
    """Features of a whole text; all zero but the constant ones for an empty text."""
    raw = (text or "").encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    size = max(1, len(raw))
    shares = np.array([counts[list(group)].sum() / size for group in GROUPS])
    words = (text or "").split()
    n = max(1, len(words))
    distinct = len(set(words)) / n
    repeats = sum(map(eq, words, words[1:])) / n
    # How much lower the share of distinct words is than is usual for this length.
    usual = np.log(max(2, len(set(words)))) / np.log(max(2, n))
    letters = size / n / 10
    return np.r_[shares, np.sqrt(shares), shares > 0.03, distinct, usual, repeats, np.sqrt(repeats), repeats > 0.2,
                 usual < 0.75, np.log1p(n) / 10, letters, min(letters, 3.0) ** 2]


class Ranking(NamedTuple):
    """Feature means and spreads, weights, and the score at which a document is kept."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; 0.5 is the threshold."""
        return sigmoid((features - self.mean) / self.spread @ self.weights - self.threshold)


def _features(rows: DataFrame, *keep_columns: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = pa.array([quality_features(t).tolist() for t in part.column(0).to_pylist()], pa.list_(pa.float64()))
            yield pa.record_batch([*part.columns[1:], found], names=[*keep_columns, "features"])

    kinds = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in keep_columns)
    return rows.select("text", *keep_columns).mapInArrow(run, f"{kinds}, features array<double>")


def _total(rows: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The sum of ``measure`` over all batches; every task sends one short vector."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [measure(part) for batch in batches for part in slices([batch], 4096) if part.num_rows]
        if found:
            yield pa.record_batch([pa.array([np.sum(found, axis=0).tolist()], pa.list_(pa.float64()))], names=["total"])

    return np.sum([r["total"] for r in rows.mapInArrow(run, "total array<double>").collect()], axis=0)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, FEATURES)


def _blocks(rows: DataFrame, sizes: dict[int, int], per_block: int) -> DataFrame:
    """The feature vectors dealt at random into blocks of about ``per_block`` of either class: (good, bad).

    Where a class is rare its documents stand in several blocks, so that each block has both.
    """
    blocks = -(-max(sizes.values()) // per_block)
    copies = F.create_map(*[F.lit(v) for label, n in sizes.items() for v in (label, min(blocks, -(-100 * blocks // n)))])
    places = F.transform(F.sequence(F.lit(0), copies[F.col("label")] - 1), lambda i: F.pmod(F.xxhash64("doc_id") + i, F.lit(blocks)))
    members = lambda label: F.transform(
        F.array_sort(F.collect_list(F.when(F.col("label") == label, F.struct("doc_id", "features")))), lambda m: m["features"])
    return rows.withColumn("block", F.explode(places)).groupBy("block").agg(
        F.flatten(members(1)).alias("good"), F.flatten(members(0)).alias("bad")).drop("block")


def _best_cut(scored: DataFrame, sizes: dict[int, int]) -> float:
    """The score that separates the classes best: the middle of the gap with the largest sum of shares on the right side."""
    weight = F.when(F.col("label") == 0, F.lit(sizes[1])).otherwise(F.lit(-sizes[0])).cast("bigint")
    counts = scored.groupBy("score").agg(F.sum(weight).alias("weight")).withColumn("all", F.lit(0))
    upto = keep(running_totals(counts, ["all"], ["score"], "weight"), "quality-cuts")
    below = upto.agg(F.max_by("score", F.struct("_total", -F.col("score")))).first()[0]
    above = upto.where(F.col("score") > below).agg(F.min("score")).first()[0]
    return below if above is None else (below + above) / 2


def learn_ranking(documents: DataFrame, labels: DataFrame, label: str = "quality", per_block: int = 5_000,
                  pairs_each: int = 8) -> Ranking | None:
    """Learn from (doc_id, label 0 or 1); None if one of the classes is missing.

    Every labelled document counts. Each is paired with ``pairs_each`` documents
    of the other class, drawn from its own random block. Tasks add up the slopes
    of their pairs, so only sums reach the driver. The threshold is the score that
    separates the classes best, so it does not depend on the scale of the scores.
    """
    known = known_labels(labels, label).withColumnRenamed("_label", "label")
    # Features are much shorter than texts, so the join moves them instead.
    features = _features(documents.where(F.col("doc_id").isNotNull()), "doc_id")
    rows = keep(features.join(known, "doc_id"), "quality-features")
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None
    n = sum(sizes.values())
    mean = _total(rows, lambda part: _matrix(part["features"]).sum(axis=0)) / n
    spread = np.sqrt(_total(rows, lambda part: ((_matrix(part["features"]) - mean) ** 2).sum(axis=0)) / n) + 1e-6
    blocks = keep(_blocks(rows, sizes, per_block), "quality-blocks")

    def pair_slopes(part: pa.RecordBatch, weights: np.ndarray) -> np.ndarray:
        """Number of pairs, gradient and curvature."""
        total = np.zeros(1 + FEATURES + FEATURES ** 2)
        for at in range(part.num_rows):
            good, bad = ((_matrix(part.column(side).slice(at, 1)) - mean) / spread for side in ("good", "bad"))
            if len(good) and len(bad):
                rng = np.random.default_rng(11)
                pairs = max(len(good), len(bad)) * pairs_each
                draw = lambda rows: rows[np.concatenate([rng.permutation(len(rows)) for _ in range(-(-pairs // len(rows)))])[:pairs]]
                gradient, curvature = slopes(draw(good) - draw(bad), 1.0, weights)
                total += np.r_[pairs, gradient, curvature.ravel()]
        return total

    def sums(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        total = _total(blocks, lambda part: pair_slopes(part, weights))
        return total[0], total[1:FEATURES + 1], total[FEATURES + 1:].reshape(FEATURES, FEATURES)

    pairs, *_ = sums(np.zeros(FEATURES))
    weights = newton(lambda w: sums(w)[1:], np.full(FEATURES, pairs / 1000))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            yield pa.record_batch([part["label"], pa.array((_matrix(part["features"]) - mean) / spread @ weights)], names=["label", "score"])

    return Ranking(mean, spread, weights, _best_cut(rows.mapInArrow(score, "label int, score double"), sizes))


def rank_documents(documents: DataFrame, ranking: Ranking | None, text: str = "text") -> DataFrame:
    """(doc_id, score, predicted) per row; without a ranking all scores are 0.5, which keeps everything.

    ``predicted`` is 1 from a score of 0.5 on. Null texts count as empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = np.array([quality_features(t) for t in part.column(1).to_pylist()]).reshape(-1, FEATURES)
            score = ranking.scores(found) if ranking else np.full(len(found), 0.5)
            yield pa.record_batch([part.column(0), pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                                  names=["doc_id", "score", "predicted"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col(text)).mapInArrow(run, f"doc_id {kind}, score double, predicted int")
