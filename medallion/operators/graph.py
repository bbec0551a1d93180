"""Iterative graph operators on DataFrames.

Each iteration is a few joins and aggregations. The state is written as a
Parquet table under the session's checkpoint root after every round, which
cuts the lineage (a lost executor recomputes one round at most) and gives
the planner real sizes; a checkpointed frame would carry forward the
unknown size estimates of its plan, which grow with every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from medallion.session import scratch_folder


class _Rounds:
    """Writes each round's state to its own folder and reads it back."""

    def __init__(self, spark, purpose: str):
        self.spark, self.root, self.n = spark, scratch_folder(spark, purpose), 0

    def keep(self, df: DataFrame) -> DataFrame:
        self.n += 1
        path = f"{self.root}/round-{self.n:04d}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)


def connected_components_by_keys(members: DataFrame, node: str, key: str) -> DataFrame:
    """Connected components of nodes linked by sharing any key.

    ``members`` holds (node, key) pairs; two nodes are linked when they share
    a key, and components are taken transitively. Returns (node, component)
    where component is the smallest node of the component, for every node
    with at least one key.

    Instead of emitting all pairs of nodes that share a key (quadratic in a
    popular key), each round takes the smallest label per key with partial
    aggregation and offers it to the key's nodes and to the nodes that their
    labels name. Every label is then replaced by its own label, so a chain
    shortens by a factor per round. Labels only fall, and the loop ends when
    none does.
    """
    rounds = _Rounds(members.sparkSession, "components")
    edges = rounds.keep(members.select(F.col(node).alias("_node"), F.col(key).alias("_key"))
                        .where(F.col("_node").isNotNull() & F.col("_key").isNotNull()).distinct())
    labels = rounds.keep(edges.select("_node").distinct().select("_node", F.col("_node").alias("_label")))
    while True:
        labelled = edges.join(labels, "_node")
        offered = labelled.join(labelled.groupBy("_key").agg(F.min("_label").alias("_new")), "_key") \
            .where(F.col("_new") < F.col("_label"))
        best = offered.select("_node", "_new").unionByName(offered.select(F.col("_label").alias("_node"), "_new")) \
            .groupBy("_node").agg(F.min("_new").alias("_new"))
        hooked = rounds.keep(labels.join(best, "_node", "left").select(
            "_node", F.least("_label", F.coalesce("_new", "_label")).alias("_label"), F.col("_new").isNotNull().alias("_changed")))
        if hooked.where("_changed").isEmpty():
            return hooked.select(F.col("_node").alias(node), F.col("_label").alias("component"))
        parents = hooked.select(F.col("_node").alias("_label"), F.col("_label").alias("_above"))
        labels = rounds.keep(hooked.join(parents, "_label").select("_node", F.col("_above").alias("_label")))


def modularity_communities(edges: DataFrame, src: str, dst: str, weight: str) -> DataFrame:
    """Communities by greedy modularity moves (the local-moving phase of Louvain).

    Each round, the nodes of one half (a hash of node and round picks the
    halves, so neighbours rarely move at once) may move to the neighbouring
    community that most increases modularity,
    ``k_in(C) - deg * tot(C without the node) / 2m``; a node stays unless a
    move strictly improves it, ties go to the smallest community label, and
    two singletons merge only towards the smaller label. Stops when four
    rounds in a row do not raise the modularity, and returns the best round. Returns (node, community), the community
    named by its smallest node.
    """
    rounds = _Rounds(edges.sparkSession, "modularity")
    w = F.col(weight).cast("double")
    one_way = edges.where(F.col(src) != F.col(dst)).select(F.col(src).alias("_a"), F.col(dst).alias("_b"), w.alias("_w"))
    both = rounds.keep(one_way.unionByName(one_way.select(F.col("_b").alias("_a"), F.col("_a").alias("_b"), "_w")))
    total = both.agg(F.sum("_w")).first()[0] or 0.0
    degree = both.groupBy("_a").agg(F.sum("_w").alias("_deg"))
    comm = rounds.keep(degree.select(F.col("_a").alias("_node"), F.col("_a").alias("_c"), "_deg"))
    if total <= 0:
        return comm.select(F.col("_node").alias("node"), F.col("_c").alias("community"))
    best_comm, highest, round_no, quiet = comm, float("-inf"), -1, 0
    while quiet < 4:
        round_no += 1
        tot = comm.groupBy("_c").agg(F.sum("_deg").alias("_tot"), F.count(F.lit(1)).alias("_size"))
        links = both.join(comm.select(F.col("_node").alias("_b"), F.col("_c").alias("_cb")), "_b") \
            .groupBy("_a", "_cb").agg(F.sum("_w").alias("_kin"))
        me = comm.join(tot.select("_c", F.col("_size").alias("_cur_size")), "_c") \
            .select(F.col("_node").alias("_a"), F.col("_c").alias("_cur"), "_deg", "_cur_size")
        target = tot.select(F.col("_c").alias("_cb"), "_tot", F.col("_size").alias("_cb_size"))
        scored = links.join(me, "_a").join(target, "_cb").select(
            "_a", "_cb", "_cur",
            (F.col("_kin") - F.col("_deg") * (F.col("_tot") - F.when(F.col("_cb") == F.col("_cur"), F.col("_deg"))
                                                .otherwise(0.0)) / F.lit(total)).alias("_score"),
            # Two singletons may merge only towards the smaller label, so they never swap.
            ((F.col("_cur_size") == 1) & (F.col("_cb_size") == 1) & (F.col("_cb") > F.col("_cur"))).alias("_barred"))
        allowed = scored.where(~F.col("_barred") | (F.col("_cb") == F.col("_cur")))
        best = allowed.join(allowed.groupBy("_a").agg(F.max("_score").alias("_best")), "_a") \
            .where(F.col("_score") == F.col("_best")).groupBy("_a").agg(F.min("_cb").alias("_to"), F.first("_best").alias("_best"))
        stay = scored.where(F.col("_cb") == F.col("_cur")).select("_a", F.col("_score").alias("_stay"))
        mover = F.abs(F.xxhash64(F.col("_node"), F.lit(round_no // 2))) % 2 == round_no % 2
        proposal = best.join(stay, "_a", "left").select(
            F.col("_a").alias("_node"), "_to",
            (F.col("_best") > F.coalesce(F.col("_stay"), F.lit(float("-inf"))) + F.lit(1e-12)).alias("_better"))
        updated = comm.join(proposal, "_node", "left").select(
            "_node", "_deg",
            F.when(mover & F.coalesce(F.col("_better"), F.lit(False)), F.col("_to")).otherwise(F.col("_c")).alias("_c"),
            (mover & F.coalesce(F.col("_better"), F.lit(False)) & (F.col("_to") != F.col("_c"))).alias("_moved"))
        updated = rounds.keep(updated)
        comm = updated.select("_node", "_c", "_deg")
        inside = both.join(comm.select(F.col("_node").alias("_a"), F.col("_c").alias("_ca")), "_a") \
            .join(comm.select(F.col("_node").alias("_b"), F.col("_c").alias("_cb")), "_b") \
            .where("_ca = _cb").agg(F.coalesce(F.sum("_w"), F.lit(0.0))).first()[0]
        apart = comm.groupBy("_c").agg(F.sum("_deg").alias("_tot")).agg(F.sum((F.col("_tot") / total) ** 2)).first()[0]
        modularity = inside / total - apart
        quiet += 1
        if modularity > highest + 1e-9:
            best_comm, highest, quiet = comm, modularity, 0
    comm = best_comm
    named = comm.groupBy("_c").agg(F.min("_node").alias("community"))
    return comm.join(named, "_c").select(F.col("_node").alias("node"), "community")
