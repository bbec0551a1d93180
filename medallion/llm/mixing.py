"""A mix of sources in set proportions, as shards of equally long blocks.

The words of a source form one long line, document after document in hashed
order, which is cut into blocks. Every output shard draws how many of its blocks
come from which source. The n-th block that a source gives is found by a
pseudorandom permutation of its block numbers, so a source that is used once and
a half gives each block once before any comes again. Blocks and documents then
meet by block number.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from medallion.llm.common import keep

WORD = r"[^\x20\x09-\x0D]+"
BUCKET = 5_000  # documents that are put in order together


def source_targets(sizes: Mapping[Hashable, int], weights: Mapping[Hashable, float], total: float,
                   most_repeats: float = 2.0) -> dict[Hashable, float]:
    """Share ``total`` among sources by weight, none above ``most_repeats`` times its size.

    What a full source can't take is shared again among the others. Sources
    without a positive weight get nothing.
    """
    targets = dict.fromkeys(sizes, 0.0)
    waiting = [s for s in sizes if weights.get(s, 0) > 0]
    while waiting:
        each = total / sum(weights[s] for s in waiting)
        full = [s for s in waiting if weights[s] * each > most_repeats * sizes[s]]
        targets |= {s: most_repeats * sizes[s] if s in full else weights[s] * each for s in waiting}
        if not full:
            break
        total -= sum(targets[s] for s in full)
        waiting = [s for s in waiting if s not in full]
    return targets


def permuted(at: np.ndarray, n: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Places ``at`` in pseudorandom permutations of 0 to n - 1, one permutation per key.

    A Feistel network permutes the next power of four; numbers that leave the
    range go through it again until they are back.
    """
    half = np.array([(int(size - 1).bit_length() + 1) // 2 or 1 for size in np.unique(n)], np.uint64)[np.unique(n, return_inverse=True)[1]]
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = at.astype(np.uint64), np.arange(len(at))
    while len(todo):
        h, m, k = half[todo], mask[todo], key[todo].astype(np.uint64)
        left, right = out[todo] >> h, out[todo] & m
        for turn in range(1, 5):
            mixed = (right + k * np.uint64(4) + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & m)
        out[todo] = left << h | right
        todo = todo[out[todo] >= n[todo].astype(np.uint64)]
    return out.astype(np.int64)


class Mix(NamedTuple):
    """The documents with their sizes and targets, and the pieces of them that the mix takes."""

    documents: DataFrame
    pieces: DataFrame


def mix_sources(documents: DataFrame, weights: Mapping[str | None, float], share: float = 1.5, most_repeats: float = 2.0,
                block: int = 1024, shard_blocks: int = 4096, seed: int = 0) -> Mix:
    """Mix all sources of ``documents`` (doc_id, source, text) by ``weights``.

    The mix has ``share`` times the words of all documents; a source gives at
    most ``most_repeats`` times its own. ``weights`` names every source to use,
    None for rows without one, so sources are as few as someone can list.

    ``documents`` of the result has row (a number per row), doc_id, source, size
    (words; 0 for a null or empty text), source_size and target (both of its
    source). ``pieces`` has shard, place (read a shard in this order), source,
    row, doc_id, start and words: which words of which document stand where. A
    source gives exactly its target, rounded down. Repeated rows count as rows of
    their own. An empty table gives an empty mix. The result depends on the rows
    and the seed alone, not on how they are stored or dealt.
    """
    spark = documents.sparkSession
    sized = keep(documents.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("bigint").alias("size"),
        F.xxhash64("doc_id").alias("_order"), F.xxhash64("text").alias("_text")), "document-sizes")
    per_source = sorted(sized.groupBy("source").agg(F.sum("size"), F.count("*")).collect(), key=lambda r: (r[0] is None, r[0] or ""))
    sizes = {r[0]: r[1] for r in per_source}
    targets = source_targets(sizes, weights, share * sum(sizes.values()), most_repeats)
    sources = spark.createDataFrame([(i, s, sizes[s], targets[s]) for i, s in enumerate(sizes)],
                                    "_source int, _name string, source_size bigint, target double")
    named = sized.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("_name"))).drop("_name")

    # Where each document begins in its source: hashed buckets bound what one task puts in order.
    buckets = max(1, sum(r[2] for r in per_source) // BUCKET)
    dealt = named.where("size > 0").withColumn("_bucket", F.pmod("_order", F.lit(buckets)))
    before = lambda w: F.coalesce(F.sum("size").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ahead = dealt.groupBy("_source", "_bucket").agg(F.sum("size").alias("size")) \
        .select("_source", "_bucket", before(Window.partitionBy("_source").orderBy("_bucket")).alias("_ahead"))
    inside = before(Window.partitionBy("_source", "_bucket").orderBy("_order", "doc_id", "_text", "size", "row"))
    placed = dealt.withColumn("_inside", inside).join(ahead, ["_source", "_bucket"]) \
        .withColumn("_from", F.col("_ahead") + F.col("_inside")).withColumn("_to", F.col("_from") + F.col("size"))
    parts = placed.select("source", "_source", "row", "doc_id", "_from", "_to", F.explode(
        F.sequence(F.floor(F.col("_from") / block), F.floor((F.col("_to") - 1) / block))).alias("_block"))

    slots = _slots(spark, [(sizes[s], int(targets[s])) for s in sizes], block, shard_blocks, seed)
    first = F.greatest("_from", F.col("_block") * block)
    words = F.least("_to", F.col("_block") * block + F.col("_words")) - first
    pieces = parts.join(slots, ["_source", "_block"]).select(
        "shard", "place", "source", "row", "doc_id", (first - F.col("_from")).alias("start"), words.alias("words")).where("words > 0")
    return Mix(named.select("row", "doc_id", "source", "size", "source_size", "target"), pieces)


def _slots(spark, sources: list[tuple[int, int]], block: int, shard_blocks: int, seed: int) -> DataFrame:
    """Every place for a block in the mix: (shard, place, _source, _block, _words).

    ``sources`` has each source's words and how many the mix takes of it.
    """
    size, wanted = np.array(sources, np.int64).reshape(-1, 2).T
    blocks = -(-size // block)
    rounds = wanted // np.maximum(size, 1)
    quota = rounds * blocks + -(-(wanted - rounds * size) // block)
    shards = -(-int(quota.sum()) // shard_blocks)
    odds = quota / max(1, quota.sum())

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            counts = np.array([np.random.default_rng([seed, i]).multinomial(shard_blocks, odds) for i in ids.tolist()]).reshape(len(ids), -1)
            at, source = np.nonzero(counts)
            yield pa.record_batch([pa.array(ids[at]), pa.array(source.astype(np.int32)), pa.array(counts[at, source])],
                                  names=["shard", "_source", "_n"])

    drawn = keep(spark.range(shards).mapInArrow(draw, "shard bigint, _source int, _n bigint"), "shard-draws")
    # A source whose draws fall short gives the rest to shards at the end.
    given = {r[0]: r[1] for r in drawn.groupBy("_source").agg(F.sum("_n")).collect()}
    rest, full = [], 0
    for source, missing in enumerate(max(0, int(q) - given.get(i, 0)) for i, q in enumerate(quota)):
        done = given.get(source, 0)
        while missing:
            n = min(missing, shard_blocks - full % shard_blocks)
            rest.append((shards + full // shard_blocks, source, n, done))
            missing, done, full = missing - n, done + n, full + n
    earlier = Window.partitionBy("_source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    draws = drawn.withColumn("_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0))) \
        .unionByName(spark.createDataFrame(rest, "shard bigint, _source int, _n bigint, _first bigint"))

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                shard, source, n, first = (c.to_numpy() for c in batch.slice(at, 256).columns)
                n = np.clip(quota[source] - first, 0, n)  # draws beyond the target are void
                nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first, n)
                shard, source = np.repeat(shard, n), np.repeat(source, n)
                turn, place = np.divmod(nth, blocks[source])
                # A source's last block may be short; it always comes last, so the words before a place are known.
                whole = size[source] // block
                number, moves = place.copy(), place < whole
                number[moves] = permuted(place[moves], whole[moves], (seed * 1_000_003 + source[moves]) * 64 + turn[moves])
                left = wanted[source] - turn * size[source] - place * block
                words = np.minimum(np.minimum(left, block), size[source] - number * block)
                mixed = (nth * 2654435761 + source * 40503 + shard) * 0x9E3779B97F4A7C1 % (2**63 - 1)
                yield pa.record_batch([pa.array(c) for c in (shard, mixed, source.astype(np.int32), number, words)],
                                      names=["shard", "place", "_source", "_block", "_words"])

    return draws.select("shard", "_source", "_n", "_first") \
        .mapInArrow(expand, "shard bigint, place bigint, _source int, _block bigint, _words bigint")


def mixed_texts(documents: DataFrame, mix: Mix) -> DataFrame:
    """The mix itself: (shard, place, source, text), a row per block, its words joined by spaces.

    ``documents`` must have unique doc_ids here.
    """
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    part = F.array_join(F.slice(words, F.col("start") + 1, F.col("words")), " ")
    return mix.pieces.join(documents.select("doc_id", "text"), "doc_id") \
        .groupBy("shard", "place", "source").agg(F.sort_array(F.collect_list(F.struct("doc_id", "start", part.alias("part")))).alias("_parts")) \
        .select("shard", "place", "source", F.array_join("_parts.part", " ").alias("text"))
