"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from medallion.session import scratch_folder


def keep(df: DataFrame, purpose: str, partition_by: str | None = None) -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs a few tasks and no step computes its input twice.
    """
    path = scratch_folder(df.sparkSession, purpose)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into short ones, which bounds the Python copies of long texts."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def fold_of(doc_id: Column | str, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    c = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(c.cast("string").cast("binary")) % folds


def known_labels(labels: DataFrame, label: str) -> DataFrame:
    """(doc_id, _label) with the smallest label 0 or 1 of every labelled document."""
    return labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()) \
        .groupBy("doc_id").agg(F.min(label).cast("int").alias("_label"))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int) -> tuple[DataFrame, dict[int, int]]:
    """Texts of at most ``per_class`` labelled documents of either class, and the class sizes.

    The sample holds the documents with the smallest hashed ids, so it does not
    depend on row order. Null labels are ignored; a document with several
    labels counts with its smallest. Returns (doc_id, text, label).
    """
    known = keep(known_labels(labels, label).join(documents.select("doc_id").distinct(), "doc_id", "left_semi"), "labels")
    sizes = {int(r["_label"]): int(r["count"]) for r in known.groupBy("_label").count().collect()}
    chosen = None
    for value in (0, 1):
        part = known.where(F.col("_label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    # At most 2 * per_class ids, so the broadcast does not grow with the input.
    picked = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")) \
        .join(F.broadcast(chosen), "doc_id").withColumnRenamed("_label", "label")
    return picked, sizes


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, rounds: int = 50,
                 free: int | None = None) -> np.ndarray:
    """Weights of a ridge-regularised logistic regression, by Newton's method.

    ``free`` names a column whose weight is not shrunk (an intercept).
    """
    penalty = np.full(x.shape[1], ridge)
    if free is not None:
        penalty[free] = 1e-6
    return newton(lambda w: slopes(x, y, w), penalty, rounds)


def slopes(x: np.ndarray, y: np.ndarray | float, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and curvature of the log likelihood of a logistic regression; those of parts of the rows add up."""
    p = sigmoid(x @ w)
    return x.T @ (y - p), (x * (p * (1 - p))[:, None]).T @ x


def newton(slopes_at: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], penalty: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The weights at which the gradient equals the ridge ``penalty`` times the weights."""
    w = np.zeros(len(penalty))
    for _ in range(rounds):
        gradient, curvature = slopes_at(w)
        step = np.linalg.solve(curvature + np.diag(penalty), gradient - penalty * w)
        step *= min(1.0, 5.0 / max(np.abs(step).max(), 1e-12))
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(z, -35, 35)))
