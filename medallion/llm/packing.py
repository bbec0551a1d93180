"""Packing of tokenized documents into sequences of a fixed length.

Best fit needs only the number of pieces of each length, and there are no more
lengths than tokens in a sequence. The plan is therefore made over that
histogram: groups of equally filled sequences take groups of equally long
pieces. Pieces then find their place by joining on their rank within their
length.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from medallion.llm.common import keep, slices

CACHED_CHUNKS = 700_000
# Tokenizers with these two steps drop white space and split the rest as PIECE does.
WORDWISE = {
    "normalizer": {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
         "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}}
# Printable ASCII and the Latin letters up to ÿ, where one character is one code point in any normal form.
PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
PIECE = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")


class ChunkIds(dict):
    """Token ids of chunks between white space, as little-endian 32-bit numbers, found when first asked for.

    A chunk is put together from its words, digits and marks, so "word," costs no
    more once "word" is known. Only chunks with rarer characters go through the
    whole tokenizer.
    """

    def __init__(self, tokenizer: tokenizers.Tokenizer):
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.as_bytes = tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= CACHED_CHUNKS:
            self.clear()
        if not PLAIN.fullmatch(chunk):
            ids = array("I", self.tokenizer.encode(chunk, add_special_tokens=False).ids).tobytes()
        else:
            pieces = PIECE.findall(chunk.lower())
            if pieces == [chunk]:
                mapped = chunk if chunk.isascii() else self.as_bytes.pre_tokenize_str(chunk)[0][0]
                ids = array("I", [t.id for t in self.model.tokenize(mapped)]).tobytes()
            else:
                ids = b"".join([self[piece] for piece in pieces])
        self[chunk] = ids
        return ids


def token_encoder(tokenizer: tokenizers.Tokenizer) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their token ids as little-endian 32-bit numbers.

    Where white space always ends a token and is dropped, a text's ids are those of
    its chunks, one after the other. Other tokenizers read whole texts.
    """
    steps = json.loads(tokenizer.to_str())
    if {k: steps[k] for k in WORDWISE} != WORDWISE or steps["post_processor"] or steps["model"]["type"] != "BPE":
        return lambda texts: [array("I", e.ids).tobytes() for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    ids = ChunkIds(tokenizer)
    ids[""] = b""
    return lambda texts: [b"".join(map(ids.__getitem__, t.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")))
                          for t in texts]


def tokenized_pieces(documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int,
                     text: str = "text", with_ids: bool = False) -> DataFrame:
    """Cut every document's ids, ``end_id`` appended, into pieces of at most ``capacity``.

    Besides doc_id, piece, start, length and ids_crc32, a piece carries the task
    that made it and its number among that task's pieces of the same length.
    ``with_ids`` adds the ids themselves. A null text counts as empty.
    """
    end = array("I", [end_id]).tobytes()
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "_task", "_nth"] + ["ids"] * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        # Kept on the imported library, so that later tasks of a reused worker find it filled.
        shared = vars(tokenizers).setdefault("_chunk_ids", {})
        if tokenizer_file not in shared:
            tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file)
            tokenizer.encode_special_tokens = True
            shared[tokenizer_file] = token_encoder(tokenizer)
        encode = shared[tokenizer_file]
        task, seen = TaskContext.get().partitionId(), defaultdict(int)
        for part in slices(batches):
            rows = []
            texts = [t or "" for t in part.column(1).to_pylist()]
            for doc_id, ids in zip(part.column(0).to_pylist(), encode(texts)):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at:at + 4 * capacity]
                    length = len(own) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(own), task, seen[length],
                                 *([memoryview(own).cast("I").tolist()] if with_ids else ())))
                    seen[length] += 1
            columns = zip(*rows) if rows else [[] for _ in names]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int64())]
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, _task int, _nth bigint"
    return documents.select(F.col("doc_id").cast("bigint"), F.col(text)).mapInArrow(
        run, schema + ", ids array<bigint>" * with_ids)


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit-decreasing over a histogram of lengths.

    Each row (length, first rank, pieces, pieces per sequence, first sequence,
    offset) places a range of ranks: ``pieces per sequence`` pieces side by side
    from ``offset`` on, sequence after sequence. The plan's size depends on the
    capacity, not on the number of pieces.
    """
    plan, used = [], 0
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens -> ranges (first sequence, sequences)
    free: list[int] = []  # the keys of room, sorted

    def put(left: int, first: int, n: int) -> None:
        if left and n:
            if not room[left]:
                insort(free, left)
            room[left].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, todo = 0, counts[length]
        while todo:
            at = bisect_left(free, length)
            if at < len(free):
                left = free[at]
                first, n = room[left].pop()
                if not room[left]:
                    free.pop(at)
            else:
                left, first, n = capacity, used, -(-todo // (capacity // length))
                used += n
            fit = left // length  # the fullest sequence that has room keeps being the fullest
            whole = min(n, todo // fit)
            if whole:
                plan.append((length, rank, whole * fit, fit, first, capacity - left))
                put(left - fit * length, first, whole)
                rank, todo = rank + whole * fit, todo - whole * fit
            if todo and whole < n:
                plan.append((length, rank, todo, todo, first + whole, capacity - left))
                put(left - todo * length, first + whole, 1)
                put(left, first + whole + 1, n - whole - 1)
                todo = 0
            else:
                put(left, first + whole, n - whole)
    return plan


def pack(documents: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1,
         text: str = "text", with_ids: bool = False) -> DataFrame:
    """Place every token of ``documents`` in sequences of at most ``capacity`` tokens.

    Returns per piece: doc_id, piece, start (ids of its document before it),
    length, ids_crc32 (of the ids as little-endian 32-bit numbers), sequence_id
    and offset; ``with_ids`` adds the ids. Only documents longer than a sequence
    are cut. A null or empty text is a document of one id, its end. Repeated
    rows are packed as often as they occur. An empty table gives no rows.
    """
    spark = documents.sparkSession
    pieces = keep(tokenized_pieces(documents, tokenizer_file, capacity, end_id, text, with_ids), "token-pieces")
    per_task = keep(pieces.groupBy("length", "_task").agg(F.count("*").alias("_n")), "piece-lengths")
    before = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select("length", "_task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    # One row per length at most, whatever the number of pieces.
    counts = {r["length"]: r["_n"] for r in per_task.groupBy("length").agg(F.sum("_n").alias("_n")).collect()}
    plan = spark.createDataFrame(best_fit_plan(counts, capacity),
                                 "length bigint, _from bigint, _size bigint, _fit bigint, _first bigint, _start bigint")
    ranked = pieces.join(offsets, ["length", "_task"]).withColumn("_rank", F.col("_before") + F.col("_nth"))
    at = F.col("_rank") - F.col("_from")
    placed = ranked.join(F.broadcast(plan), "length").where((at >= 0) & (at < F.col("_size")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32",
                         (F.col("_first") + F.floor(at / F.col("_fit"))).alias("sequence_id"),
                         (F.col("_start") + at % F.col("_fit") * F.col("length")).alias("offset"), *["ids"] * with_ids)
