"""Spelling variants of words, found by their letter counts.

One inserted, deleted or replaced letter moves a word's letter counts by at most
two, whatever the order of the letters. K-d trees over those counts therefore
find everything that may be one edit away: a box is searched only if taking one
letter away and adding one at most leads into it. What is found is compared
letter by letter. Words are searched per pair of lengths, in cells that a tree
over a sample draws, so no task holds all words of a length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from medallion.llm.common import keep

LETTERS = 32  # a to z; all others share the last six places
RUN = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SAMPLE = 50_000  # words that the cells are drawn from
LEAF = 24


def count_words(documents: DataFrame, text: str = "text", least_length: int = 5) -> DataFrame:
    """(word, n) over all whole texts: runs of Latin letters, A to Z in lower case. Null texts have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()

        def counted() -> pa.RecordBatch:
            out = pa.record_batch([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], names=["word", "n"])
            seen.clear()
            return out

        for batch in batches:
            for value in batch.column(0):
                seen.update(w for w in RUN.findall((value.as_py() or "").translate(LOWER)) if len(w) >= least_length)
                if len(seen) > 500_000:
                    yield counted()
        yield counted()

    return documents.select(F.col(text)).mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def letter_counts(words: list[str]) -> np.ndarray:
    """How often each word has each letter (255 at most): one row per word."""
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    plain = (codes >= 97) & (codes <= 122)
    place = np.where(plain, codes - 97, 26 + codes % (LETTERS - 26))
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    found = np.bincount(owner * LETTERS + place, minlength=len(words) * LETTERS).reshape(-1, LETTERS)
    return np.minimum(found, 255).astype(np.int16)


class LetterTree:
    """A k-d tree over letter counts, split where a letter's count parts the rows best.

    A node is (least counts, greatest counts, children, rows). Boxes of a ``tight``
    tree just hold its rows; those of another one share out the whole space, so
    rows that the tree has never seen fall into exactly one leaf.
    """

    def __init__(self, rows: np.ndarray, leaf: int, tight: bool = True):
        self.nodes: list[tuple] = []
        space = (np.zeros(LETTERS, np.int16), np.full(LETTERS, 255, np.int16))
        todo = [(np.arange(len(rows)), *space, None)]
        while todo:
            own, low, high, parent = todo.pop()
            counts = rows[own]
            if tight and len(own):
                low, high = counts.min(axis=0), counts.max(axis=0)
            if parent is not None:
                self.nodes[parent][2].append(len(self.nodes))
            self.nodes.append((low, high, [], own))
            if len(own) <= leaf:
                continue
            most = np.floor(counts.mean(axis=0)).astype(np.int16)
            below = (counts <= most).mean(axis=0)
            letter = np.abs(below - 0.5).argmin()
            if below[letter] == 1:
                continue  # all rows are alike
            left = counts[:, letter] <= most[letter]
            at = len(self.nodes) - 1
            upper, lower = high.copy(), low.copy()
            upper[letter], lower[letter] = most[letter], most[letter] + 1
            todo += [(own[left], low, upper, at), (own[~left], lower, high, at)]

    def search(self, counts: np.ndarray, add: int) -> Iterator[tuple[int, np.ndarray]]:
        """(leaf, queries) for all that may reach a leaf's box by taking one letter away and adding up to ``add``."""
        todo = [(0, np.arange(len(counts)))]
        while todo:
            node, who = todo.pop()
            low, high, children, _ = self.nodes[node]
            own = counts[who]
            who = who[(np.maximum(low - own, 0).sum(axis=1) <= add) & (np.maximum(own - high, 0).sum(axis=1) <= 1)]
            if len(who):
                if children:
                    todo += [(child, who) for child in children]
                else:
                    yield node, who


def _codes(words: list[str], length: int) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), length)


def near_pairs(words: list[str], others: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Rows (i, j) where ``others[j]`` turns into ``words[i]`` by one replaced or one deleted letter.

    All ``words`` have one length; all ``others`` have the same, or all one letter more.
    """
    if not words or not others:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    length, longer = len(words[0]), len(others[0]) - len(words[0])
    kinds, small = np.unique(np.r_[_codes(words, length).ravel(), _codes(others, length + longer).ravel()], return_inverse=True)
    small = small.astype(np.uint8 if len(kinds) <= 256 else np.uint32)
    a, b = small[:len(words) * length].reshape(-1, length), small[len(words) * length:].reshape(-1, length + longer)
    tree = LetterTree(letter_counts(words), LEAF)
    found = []
    for node, who in tree.search(letter_counts(others), add=1 - longer):
        rows = tree.nodes[node][3]
        step = max(1, 4_000_000 // (len(rows) * length))  # bounds the memory of one comparison
        for at in range(0, len(who), step):
            some = who[at:at + step]
            if longer:
                # Equal up to some letter, and equal after it once that letter is left out.
                head = np.logical_and.accumulate(b[some][:, None, :-1] == a[rows][None], axis=2).sum(axis=2)
                tail = np.logical_and.accumulate((b[some][:, None, 1:] == a[rows][None])[:, :, ::-1], axis=2).sum(axis=2)
                near = head + tail >= length
            else:
                near = (b[some][:, None] != a[rows][None]).sum(axis=2) == 1
            j, i = np.nonzero(near)
            found.append((rows[i], some[j]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64), np.empty(0, np.int64))


def near_words(words: DataFrame, cell_words: int = 20_000) -> DataFrame:
    """Every two words of (word, n) that differ by one inserted, deleted or replaced letter.

    Returns (word, near, near_n), each pair from both sides. ``words`` must be
    distinct and not empty.
    """
    spark = words.sparkSession
    total = words.count()
    rate = max(1, total // SAMPLE)
    # About 50,000 words, however many there are.
    sample = [r[0] for r in words.where(F.pmod(F.xxhash64("word"), F.lit(rate)) == 0).select("word").orderBy("word").collect()]
    lengths: dict[int, list[str]] = {}
    for word in sample:
        lengths.setdefault(len(word), []).append(word)
    cells = {k: LetterTree(letter_counts(v), max(4, cell_words // rate), tight=False) for k, v in lengths.items()}
    whole = LetterTree(np.zeros((0, LETTERS), np.int16), 1, tight=False)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send words to the cell they lie in and to all that may hold a near word of their length or one less."""
        for batch in batches:
            texts = batch.column(0).to_pylist()
            counts, size = letter_counts(texts), np.array([len(t) for t in texts])
            for length in np.unique(size).tolist():
                own = np.flatnonzero(size == length)
                for longer in (0, 1):
                    tree = cells.get(length - longer, whole)
                    for cell, who in tree.search(counts[own], add=1 - longer) if length > longer else ():
                        low, high = tree.nodes[cell][:2]
                        rows = own[who]
                        inside = ((counts[rows] >= low) & (counts[rows] <= high)).all(axis=1) & (longer == 0)
                        yield pa.record_batch(
                            [pa.array(np.full(len(rows), length - longer, np.int32)), pa.array(np.full(len(rows), cell, np.int32)),
                             pa.array(inside), batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows))],
                            names=["length", "cell", "inside", "word", "n"])

    def search(cell: pa.Table) -> pa.Table:
        texts, n, inside = cell["word"].to_pylist(), cell["n"].to_numpy(), cell["inside"].to_numpy()
        size = np.array([len(t) for t in texts])
        own = np.flatnonzero(inside)
        word, near = [], []
        for others in (np.flatnonzero(size == size.min()), np.flatnonzero(size > size.min())) if len(own) else ():
            if not len(others) or size[others[0]] - size[own[0]] > 1:
                continue
            i, j = near_pairs([texts[r] for r in own], [texts[r] for r in others])
            i, j = own[i], others[j]
            # Words of one length meet from both sides, a shorter and a longer one only here.
            longer = size[j] > size[i]
            word += [j, i[longer]]
            near += [i, j[longer]]
        word, near = (np.concatenate(x).astype(np.int64) if x else np.empty(0, np.int64) for x in (word, near))
        return pa.table({"word": cell["word"].take(pa.array(word)), "near": cell["word"].take(pa.array(near)), "near_n": pa.array(n[near])})

    return words.select("word", F.col("n").cast("bigint").alias("n")).mapInArrow(deal, "length int, cell int, inside boolean, word string, n bigint") \
        .groupBy("length", "cell").applyInArrow(search, "word string, near string, near_n bigint")


def group_variants(words: DataFrame, least_ratio: int = 2) -> DataFrame:
    """Name the usual spelling of every word of (word, n).

    ``form`` is the near word with the largest n (ties: the smallest), if it has
    at least ``least_ratio`` times (2 or more) the word's own n, else null. ``root`` is where
    following forms ends, the word itself if it has none. Also returns n, n_near
    (how many near words there are) and form_n. Rows with a null or empty word are
    left out, repeated words count together, an empty table gives no rows.
    """
    words = keep(words.where("word != ''").groupBy("word").agg(F.sum("n").alias("n")), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("_best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    usual = -F.col("_best.n") >= least_ratio * F.col("n")
    formed = keep(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(usual, F.col("_best.word")).alias("form"), F.when(usual, -F.col("_best.n")).alias("form_n")), "word-forms")
    # Counts at least double with every step, so chains are short; each round doubles the steps taken.
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = keep(roots.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")), "word-roots")
        if roots.where("_moved").isEmpty():
            break
        roots = roots.drop("_moved")
    return formed.join(roots.select("word", "root"), "word", "left") \
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
