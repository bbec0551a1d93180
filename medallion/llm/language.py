"""Language identification with hyperdimensional vectors.

Every letter has a random vector of +1 and -1. A trigram's vector is the product
of its letters' vectors, each rotated by its place; a text's vector is the sum
over its trigrams. Texts of one language point the same way, so a language's
prototype is the sum of its training texts, and the closest prototype by cosine
names the language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from medallion.llm.common import slices

DIMENSIONS = 512
GRAMS = 16_384  # trigram vectors held at a time
LETTERS = 4096  # letter vectors; letters of rare scripts may share one


def _letter_vectors() -> np.ndarray:
    return np.random.default_rng(7).choice(np.array([-1, 1], np.int8), size=(LETTERS, DIMENSIONS))


def text_vectors(texts: list[str | None], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors of whole texts, and which of them hold a letter."""
    turned = [np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1), letters]
    grams, owners, counts, has = [], [], [], np.zeros(len(texts), bool)
    for at, text in enumerate(texts):
        codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds, place = np.unique(codes, return_inverse=True)
        alphabet = np.array([chr(c).isalpha() for c in kinds.tolist()], bool)
        if not alphabet.any():
            continue
        has[at] = True
        codes = np.where(alphabet[place], 1 + codes % (LETTERS - 1), 0).astype(np.int64)
        codes = np.r_[0, codes[(codes > 0) | (np.r_[1, codes[:-1]] > 0)], 0]  # one gap between words
        gram, n = np.unique((codes[:-2] * LETTERS + codes[1:-1]) * LETTERS + codes[2:], return_counts=True)
        grams.append(gram)
        counts.append(n)
        owners.append(np.full(len(gram), at))
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    if grams:
        distinct, column = np.unique(np.concatenate(grams), return_inverse=True)
        owner, count = np.concatenate(owners), np.concatenate(counts)
        for at in range(0, len(distinct), GRAMS):  # bounds the memory where nearly every trigram is new
            some, own = distinct[at:at + GRAMS], (column >= at) & (column < at + GRAMS)
            table = np.zeros((len(texts), len(some)), np.float32)
            table[owner[own], column[own] - at] = count[own]
            bound = turned[0][some // LETTERS**2] * turned[1][some // LETTERS % LETTERS] * turned[2][some % LETTERS]
            out += table @ bound.astype(np.float32)
        out /= np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)
    return out, has


def language_prototypes(training: DataFrame, per_language: int = 5_000) -> dict[str, np.ndarray]:
    """Prototype vectors from (text, lang); about ``per_language`` texts of each language are used.

    The choice hashes the text itself, so it does not depend on row order, and
    copies of a text count once, for the choice and for the prototype. Rows
    without a language or a letter teach nothing. The result holds one short
    vector per language.
    """
    known = training.where("lang is not null and text is not null")
    sizes = known.select("lang", F.xxhash64("text")).distinct().groupBy("lang").count()
    chosen = known.join(F.broadcast(sizes), "lang").where(
        F.pmod(F.xxhash64("text"), F.lit(1_000_000)) * F.col("count") < F.lit(1_000_000 * per_language)).select("lang", "text").distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, sums = _letter_vectors(), {}
        for part in slices(batches, 64):
            vectors, _ = text_vectors(part.column(1).to_pylist(), letters)
            for language, vector in zip(part.column(0).to_pylist(), vectors):
                sums[language] = sums.get(language, 0) + vector.astype(np.float64)
        yield pa.record_batch([pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))],
                              names=["lang", "vector"])

    totals: dict[str, np.ndarray] = {}
    for row in chosen.mapInArrow(run, "lang string, vector array<double>").collect():
        totals[row["lang"]] = totals.get(row["lang"], 0) + np.array(row["vector"])
    return {k: (v / np.linalg.norm(v)).astype(np.float32) for k, v in sorted(totals.items()) if np.linalg.norm(v) > 0}


def identify_languages(documents: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) for every row, from the whole text.

    ``lang_pred`` is ``und`` with score 0 where the text is null or has no
    letter, and everywhere if there are no prototypes. Else the score is the
    winner's cosine, cut to 0..1; ties go to the first language by name.
    """
    names, matrix = list(prototypes), np.array(list(prototypes.values()), np.float32).reshape(-1, DIMENSIONS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = _letter_vectors()
        for part in slices(batches, 64):
            vectors, has = text_vectors(part.column(1).to_pylist(), letters)
            if names:
                cosines = vectors @ matrix.T
                best, score = cosines.argmax(axis=1), np.clip(cosines.max(axis=1), 0, 1)
                found = [names[b] if h else "und" for b, h in zip(best, has)]
            else:
                found, score = ["und"] * part.num_rows, np.zeros(part.num_rows)
                has = np.zeros(part.num_rows, bool)
            yield pa.record_batch([part.column(0), pa.array(found, pa.string()), pa.array(np.where(has, score, 0).astype(np.float64))],
                                  names=["doc_id", "lang_pred", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col(text)).mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")
