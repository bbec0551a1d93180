"""Benchmark items in training documents, reworded ones included.

Passages of the corpus and the benchmark items are compared in a latent space:
TF-IDF vectors over the benchmark's own words, projected on the leading right
singular vectors of the corpus's passages, which a randomised SVD finds in a few
distributed passes. Passages that point the way of an item are candidates, and so
is every passage that holds enough of an item's words, whatever the latent space
makes of it: no item that stands word for word in a text is missed. A candidate
counts if the longest common subsequence covers enough of the item's
words and the item's answer is there too.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from medallion.llm.common import keep, slices

BLOCK = 16  # words; passages start at every block
PASSAGE = 5  # blocks
MARKS = ".,;:!?\"'()[]{}|*#$%&<>-"


def words_of(text: str | None) -> list[str]:
    """Lower-case words; punctuation separates them."""
    text = (text or "").lower()
    for mark in MARKS:
        text = text.replace(mark, " ")
    return text.split()


class Item(NamedTuple):
    """A benchmark item, or a part of a long one, as word numbers."""

    item_id: int
    text: int  # number of the item's text; items may have several
    part: int
    words: np.ndarray
    answer: np.ndarray  # the words of the whole item's answer
    size: int  # words of the whole item

    @property
    def whole(self) -> bool:
        return self.size == len(self.words)


def benchmark_items(rows: list, most_words: int) -> tuple[list[Item], dict[str, int]]:
    """Items with at least one word, and the numbers of all their words.

    The answer is the column of that name, or else an item's last quarter. Items
    longer than ``most_words`` are cut, and each part is looked for; what is found of
    them is added up later.
    """
    numbers: dict[str, int] = {}
    number = lambda words: np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    items = []
    for at, row in enumerate(rows):
        text, answer = number(words_of(row["text"])), number(words_of(row["answer"]))
        answer = answer if len(answer) else text[-max(1, len(text) // 4):]
        for part, words in enumerate(np.array_split(text, max(1, -(-len(text) // most_words)))):
            if len(words):
                items.append(Item(row["item_id"], at, part, words, answer, len(text)))
    return items, numbers


def common_subsequence(item: np.ndarray, passage: np.ndarray) -> int:
    """Length of the longest common subsequence, by bit-parallel rows."""
    masks: dict[int, int] = {}
    for at, word in enumerate(item.tolist()):
        masks[word] = masks.get(word, 0) | 1 << at
    full = (1 << len(item)) - 1
    row = full
    for word in passage.tolist():
        match = row & masks.get(word, 0)
        row = (row + match | row - match) & full
    return len(item) - row.bit_count()


class Holders(NamedTuple):
    """The rarer words of every item, and how many of them a passage with enough of its words has.

    A passage with ``enough`` of an item's ``n`` words lacks at most ``n - enough``,
    so it has at least ``k`` of any ``n - enough + k``. The rarest ones tell most.
    """

    first: np.ndarray  # by word, where its items begin in ``items``
    items: np.ndarray
    least: np.ndarray  # by item

    @classmethod
    def of(cls, items: list[Item], frequency: np.ndarray, least_common: float) -> Holders:
        words, owners, least = [], [], []
        for at, item in enumerate(items):
            n = len(item.words)
            enough = max(1, int(np.ceil(least_common * n - 1e-9)))
            least.append((enough + 1) // 2)
            rare = item.words[np.lexsort((item.words, frequency[item.words]))][:n - enough + least[-1]]
            words.append(rare)
            owners.append(np.full(len(rare), at))
        words, owners = np.concatenate(words), np.concatenate(owners)
        first = np.r_[0, np.cumsum(np.bincount(words, minlength=len(frequency)))]
        return cls(first, owners[np.argsort(words, kind="stable")], np.array(least))

    def among(self, words: np.ndarray, block: np.ndarray, n: int) -> np.ndarray:
        """Which of the passages that start at the blocks 0 to ``n`` (rows) may hold which items (columns)."""
        count = self.first[words + 1] - self.first[words]
        entry = np.arange(count.sum()) + np.repeat(self.first[words] - np.cumsum(count) + count, count)
        width = len(self.least)
        hits = np.bincount(np.repeat(block, count) * width + self.items[entry], minlength=(n + PASSAGE) * width).astype(np.uint8).reshape(-1, width)  # a block has few words
        return sum(hits[i:i + n] for i in range(PASSAGE)) >= self.least


def _read(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers, their blocks, and each document's first block.

    Blocks are numbered through, with a gap after each document that no passage spans.
    """
    words, places = ([np.frombuffer(b, np.int32) for b in part.column(c).to_pylist()] for c in (1, 2))
    sizes = np.array([len(w) for w in words])
    blocks = np.array([p[-1] // BLOCK + 1 if len(p) else 0 for p in places]) + PASSAGE
    first = np.r_[0, np.cumsum(blocks)]
    block = np.concatenate(places) // BLOCK + np.repeat(first[:-1], sizes) if len(places) else np.empty(0, np.int64)
    return np.concatenate(words) if words else np.empty(0, np.int32), block, first


def _passages(words: np.ndarray, block: np.ndarray, n: int, table: np.ndarray) -> np.ndarray:
    """The projected TF-IDF vector of the passage that starts at each of ``n`` blocks."""
    sums = np.zeros((n + PASSAGE, table.shape[1]), np.float32)
    if len(words):
        starts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
        sums[block[starts]] = np.add.reduceat(table[words], starts, axis=0)
    return sum(sums[i:i + n] for i in range(PASSAGE))


def find_leaks(documents: DataFrame, benchmark: DataFrame, text: str = "text", least_cosine: float = 0.4,
               least_common: float = 0.7, least_answer: float = 0.6, dimensions: int = 48, rounds: int = 2,
               most_items: int = 20_000) -> DataFrame:
    """Every (document, benchmark item) where the document holds the item.

    Returns doc_id, item_id, cosine (of the best passage), common (the share of
    the item's words in the longest common subsequence with the text around
    that passage) and answer (the share of the answer's words there). Of a long item
    every part is looked for by itself; common counts the words of all parts found
    against the whole item, so one part of five is no leak. A document
    that holds an item several times has one row for it. The search misses no
    passage that holds enough of an item's words; only items that insertions spread
    over more text than a passage depend on the latent space. An item without words,
    a null or empty text and an empty table match nothing. ``benchmark`` has item_id, text and perhaps answer; it is a
    stated query set, and ``most_items`` of its rows are searched at a time.
    """
    if "answer" not in benchmark.columns:
        benchmark = benchmark.withColumn("answer", F.lit(""))
    asked = benchmark.where("item_id is not null").select("item_id", "text", "answer").distinct()
    parts = max(1, -(-asked.count() // most_items))
    found = None
    for number in range(parts):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == number).orderBy("item_id", "text").collect()
        some = _search(documents, rows, text, least_cosine, least_common, least_answer, dimensions, rounds)
        found = some if found is None else found.unionByName(some)
    best = F.max_by(F.struct("cosine", "common", "answer"), F.struct("common", "answer", "cosine")).alias("_best")
    parts_found = found.groupBy("doc_id", "item_id", "text", "part").agg(best)
    texts = parts_found.groupBy("doc_id", "item_id", "text").agg(
        F.max("_best.cosine").alias("cosine"), F.sum("_best.common").alias("common"), F.max("_best.answer").alias("answer")) \
        .where((F.col("common") >= least_common - 1e-9) & (F.col("answer") >= least_answer))
    return texts.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "_best.*")


def _search(documents: DataFrame, rows: list, text: str, least_cosine: float, least_common: float, least_answer: float,
            dimensions: int, rounds: int) -> DataFrame:
    items, numbers = benchmark_items(rows, most_words=(PASSAGE - 1) * BLOCK)
    kind = documents.schema["doc_id"].dataType.simpleString()
    result = f"doc_id {kind}, item_id bigint, text int, part int, cosine double, common double, answer double"
    if not items:
        return documents.sparkSession.createDataFrame([], result)

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = numbers.get
        for part in slices(batches):
            words, places = [], []
            for text in part.column(1).to_pylist():
                found = np.array([number(w, -1) for w in words_of(text)], np.int32)
                at = np.flatnonzero(found >= 0)
                words.append(found[at].tobytes())
                places.append(at.astype(np.int32).tobytes())
            yield pa.record_batch([part.column(0), pa.array(words, pa.binary()), pa.array(places, pa.binary())], names=["doc_id", "words", "places"])

    seen = keep(documents.select("doc_id", F.col(text)).mapInArrow(occurrences, f"doc_id {kind}, words binary, places binary"),
                "benchmark-words")

    def summed(of_part, width: int) -> np.ndarray:
        """Add up a matrix with a row per benchmark word over all documents."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(numbers), width))
            for part in slices(batches):
                of_part(part, total)
            used = np.flatnonzero(total.any(axis=1))
            yield pa.record_batch([pa.array(used), *(pa.array(total[used, c]) for c in range(width))],
                                  names=["word", *(f"c{c}" for c in range(width))])

        columns = [f"c{c}" for c in range(width)]
        sums = seen.mapInArrow(run, "word bigint, " + ", ".join(f"{c} double" for c in columns)) \
            .groupBy("word").agg(*[F.sum(c).alias(c) for c in columns])
        out = np.zeros((len(numbers), width))
        for row in sums.collect():  # a row per word of the benchmark
            out[row["word"]] = row[1:]
        return out

    def frequency(part: pa.RecordBatch, total: np.ndarray) -> None:
        for words in part.column(1).to_pylist():
            total[np.unique(np.frombuffer(words, np.int32)), 0] += 1
        total[0, 1] += part.num_rows

    counts = summed(frequency, 2)
    n = max(1.0, counts[:, 1].sum())
    # Cubed, so that a passage's few rare words outweigh its many common ones.
    idf = (np.log1p(n / np.maximum(counts[:, 0], 1)) ** 3).astype(np.float32)
    # Words of next to no weight are left out of the vectors; they count again for the subsequence.
    telling = idf >= 0.02 * idf.max()

    def once(words: np.ndarray, block: np.ndarray, which: np.ndarray = telling) -> tuple[np.ndarray, np.ndarray]:
        """Telling words, one occurrence per block, so that a repeated word can't pass for many."""
        cells = np.unique((block * len(numbers) + words)[which[words]])
        return cells % len(numbers), cells // len(numbers)

    basis = np.linalg.qr(np.random.default_rng(5).standard_normal((len(numbers), dimensions)))[0]
    for _ in range(rounds):
        table = (idf[:, None] * basis).astype(np.float32)

        def back_and_forth(part: pa.RecordBatch, total: np.ndarray) -> None:
            # Row by row of the passage matrix A: A' (A basis).
            words, block, first = _read(part)
            words, block = once(words, block)
            if len(words):
                ahead = _passages(words, block, first[-1], table)
                padded = np.r_[np.zeros((PASSAGE - 1, ahead.shape[1]), np.float32), ahead]
                around = sum(padded[i:i + len(ahead)] for i in range(PASSAGE))  # of all passages over a block
                order = np.argsort(words, kind="stable")
                starts = np.flatnonzero(np.r_[True, np.diff(words[order]) != 0])
                total[words[order][starts]] += np.add.reduceat(around[block[order]], starts, axis=0)

        basis = np.linalg.qr(idf[:, None] * summed(back_and_forth, basis.shape[1]) + 1e-9 * basis)[0]
    table = (idf[:, None] * basis).astype(np.float32)
    wanted = np.array([table[np.unique(i.words[telling[i.words]])].sum(axis=0) for i in items], np.float32).reshape(len(items), -1)
    size = np.maximum(np.linalg.norm(wanted, axis=1), 1e-9)
    directions = np.ascontiguousarray((wanted / size[:, None]).T)
    holders = Holders.of(items, counts[:, 0], least_common)
    listed = np.diff(holders.first) > 0
    stretch = max(PASSAGE, 4_000_000 // len(items))  # passages compared at a time, which bounds the memory

    def candidates(words: np.ndarray, block: np.ndarray, n: int) -> Iterator[tuple[int, int, float]]:
        """(passage, item, cosine) where the vectors agree or the passage has the words."""
        passages = _passages(*once(words, block), n, table)
        words, block = once(words, block, listed)
        for low in range(0, n, stretch):
            some = passages[low:low + stretch]
            products, norms = some @ directions, np.maximum(np.linalg.norm(some, axis=1), 1e-9)
            begin, end = np.searchsorted(block, [low, low + len(some) + PASSAGE])
            # A passage with the whole item reaches at least the item's own length in its direction.
            alike = products >= np.maximum(least_cosine * norms[:, None], least_common * 0.7 * size)
            for at, which in zip(*np.nonzero(alike | holders.among(words[begin:end], block[begin:end] - low, len(some)))):
                yield low + at, which, float(products[at, which] / norms[at])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            out, done = [], set()
            words, block, first = _read(part)
            if len(words):
                ids = part.column(0).to_pylist()
                for at, which, cosine in candidates(words, block, first[-1]):
                    item = items[which]
                    doc = np.searchsorted(first, at, side="right") - 1
                    if (doc, which) in done:
                        continue
                    low, high = np.searchsorted(block, [max(first[doc], at - PASSAGE), min(first[doc + 1], at + 2 * PASSAGE)])
                    near = words[low:high]
                    if np.isin(item.words, near).mean() < least_common:
                        continue
                    common = common_subsequence(item.words, near) / len(item.words)
                    answer = np.isin(item.answer, near).mean()
                    if common >= least_common and (answer >= least_answer or not item.whole):
                        if item.whole:
                            done.add((doc, which))
                        out.append((ids[doc], item.item_id, item.text, item.part, cosine, common * len(item.words) / item.size, float(answer)))
            columns = list(zip(*out)) or [[]] * 7
            types = [part.schema.field(0).type, pa.int64(), pa.int32(), pa.int32(), pa.float64(), pa.float64(), pa.float64()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)],
                                  names=["doc_id", "item_id", "text", "part", "cosine", "common", "answer"])

    return seen.mapInArrow(verify, result)
