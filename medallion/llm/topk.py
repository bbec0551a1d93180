"""Exact nearest vectors by inner product, with a ball tree per shard.

Candidates are dealt to shards by hashed id. In a shard, a ball tree bounds the
inner product of a query with everything below a node, so branches that cannot
reach a query's current k-th score are never scored. Every query first searches
one shard; the k-th score found there goes with it to all the others.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from medallion.llm.common import keep

LEAF = 128
NONE = np.iinfo(np.int64).min + 1  # below every score, and so is its negative above
FOUND = "query_id bigint, vec_id bigint, score bigint"


class BallTree:
    """Vectors in nested balls; each node is (centre, radius, first row, end row, children)."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.nodes: list[tuple] = []
        order = self._split(rows, np.arange(len(rows)))
        self.ids, self.rows = ids[order], rows[order]

    def _split(self, rows: np.ndarray, order: np.ndarray) -> np.ndarray:
        todo = [(0, len(order), None)]
        while todo:
            first, end, parent = todo.pop()
            own = rows[order[first:end]]
            centre = own.mean(axis=0)
            far = np.sqrt(((own - centre) ** 2).sum(axis=1))
            if parent is not None:
                self.nodes[parent][4].append(len(self.nodes))
            self.nodes.append((centre, far.max(), first, end, []))
            if end - first > LEAF and far.max() > 0:
                pole = own[far.argmax()]
                other = own[((own - pole) ** 2).sum(axis=1).argmax()]
                half = (end - first) // 2
                order[first:end] = order[first:end][np.argpartition(own @ (other - pole), half)]
                node = len(self.nodes) - 1
                todo += [(first, first + half, node), (first + half, end, node)]
        return order

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The k best (scores, ids) per query that reach ``floor``; unused places score below every number."""
        exact = np.abs(queries).max(initial=0) * np.abs(self.rows).max(initial=0) * queries.shape[1] < 2**53
        best = np.full((len(queries), k), NONE)
        names = np.full((len(queries), k), np.iinfo(np.int64).max)
        length = np.sqrt((queries ** 2).sum(axis=1))

        def bound(node: int, who: np.ndarray) -> np.ndarray:
            centre, radius = self.nodes[node][:2]
            top = queries[who] @ centre + length[who] * radius
            return top + np.abs(top) * 1e-9 + 1  # above any rounding

        def able(who: np.ndarray, top: np.ndarray) -> np.ndarray:
            return top >= np.maximum(best[who, -1].astype(float), floor[who])

        everyone = np.arange(len(queries))
        heap = [(0.0, 0, everyone, bound(0, everyone))]
        while heap:
            _, node, who, top = heapq.heappop(heap)
            open_ = able(who, top)
            who = who[open_]
            if not len(who):
                continue
            _, _, first, end, children = self.nodes[node]
            for child in children:
                top = bound(child, who)
                open_ = able(who, top)
                if open_.any():
                    heapq.heappush(heap, (-top[open_].max(), child, who[open_], top[open_]))
            for at in range(first, end, 4 * LEAF) if not children else ():
                rows, ids = self.rows[at:min(end, at + 4 * LEAF)], self.ids[at:min(end, at + 4 * LEAF)]
                scores = ((queries[who] @ rows.T) if exact else queries[who].astype(np.int64) @ rows.astype(np.int64).T).astype(np.int64)
                scores[query_ids[who][:, None] == ids[None, :]] = NONE
                better = scores.max(axis=1) >= np.maximum(best[who, -1].astype(float), floor[who])
                now = who[better]
                if len(now):
                    all_scores = np.concatenate([best[now], scores[better]], axis=1)
                    all_ids = np.concatenate([names[now], np.broadcast_to(ids, (len(now), len(ids)))], axis=1)
                    pick = np.lexsort((all_ids, -all_scores))[:, :k]
                    best[now] = np.take_along_axis(all_scores, pick, axis=1)
                    names[now] = np.take_along_axis(all_ids, pick, axis=1)
        return best, names


def _matrix(column: pa.ChunkedArray, n: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(n, -1)


def all_finite(vector: str) -> Column:
    """Whether no component is null, NaN or infinite; null for a null vector."""
    return F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5, shard_bytes: int = 100_000_000,
                       block_bytes: int = 20_000_000) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, exactly.

    Both tables have ``vec_id`` and ``vector`` (array of whole numbers as
    doubles). A query is not compared with rows of its own vec_id, and only with
    vectors of its own length. Ties go to the smaller vec_id. Rows whose vector
    is null, empty or holds a null or non-finite component take no part; a
    query without candidates has no rows. Scores are exact as long as they fit
    64 bits. Returns query_id, rank (from 1), vec_id and score. Rows that share a
    vec_id are candidates of their own and may take several ranks.

    Queries are a stated set and go to the shards in blocks, so a task holds one
    shard and one block at a time, both of bounded size whatever the vectors' length.
    """
    spark = vectors.sparkSession
    usable = F.col("vector").isNotNull() & (F.size("vector") > 0) & all_finite("vector")
    rows = keep(vectors.where(usable).select("vec_id", "vector"), "vectors")
    asked = keep(queries.where(usable).select(F.col("vec_id").alias("query_id"), "vector"), "queries")
    size = lambda df: df.agg(F.count("*"), F.coalesce(F.sum(8 * F.size("vector")), F.lit(0))).first()
    (n, in_rows), (_, in_queries) = size(rows), size(asked)
    shards = max(1, min(n, max(spark.sparkContext.defaultParallelism * 2, -(-in_rows // shard_bytes))))
    blocks = max(1, -(-in_queries // block_bytes))
    deal = lambda name, n: F.pmod(F.xxhash64(name), F.lit(n)).cast("int")
    dealt = rows.select("vec_id", "vector", F.size("vector").alias("_dim"), deal("vec_id", shards).alias("_shard"))
    asked = asked.select("query_id", "vector", F.size("vector").alias("_dim"), deal("query_id", blocks).alias("_block"))

    def search(candidates: pa.Table, wanted: pa.Table) -> pa.Table:
        n, m = candidates.num_rows, wanted.num_rows
        if not n or not m:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        tree = BallTree(candidates["vec_id"].to_numpy(), _matrix(candidates["vector"], n))
        query_ids = wanted["query_id"].to_numpy()
        scores, ids = tree.search(query_ids, _matrix(wanted["vector"], m), k, wanted["_floor"].to_numpy())
        used = scores > NONE
        return pa.table({"query_id": np.repeat(query_ids, k)[used.ravel()], "vec_id": ids[used], "score": scores[used]})

    def over(candidates: DataFrame, wanted: DataFrame) -> DataFrame:
        cell = ["_dim", "_shard", "_block"]
        return candidates.groupBy(*cell).cogroup(wanted.groupBy(*cell)).applyInArrow(search, FOUND)

    cells = dealt.withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    home = F.pmod(F.xxhash64(F.lit(1), "query_id"), F.lit(shards)).cast("int")
    first = keep(over(cells, asked.withColumns({"_shard": home, "_floor": F.lit(float("-inf"))})), "first-shard")
    kth = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("_kth"))
    others = asked.join(kth, "query_id", "left").withColumn("_floor", F.coalesce("_kth", F.lit(float("-inf")))).drop("_kth") \
        .withColumn("_shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where(F.col("_shard") != home)
    found = first.unionByName(over(cells, others))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
