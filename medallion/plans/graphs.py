"""Graph reports: breeds that are likely the same, and trait communities."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StringType

from medallion.operators.graph import connected_components_by_keys, modularity_communities
from medallion.plans.layers import BreedLayers


def nfkc(c) -> F.Column:
    """Unicode NFKC normalization (Spark has no built-in for it), Arrow-batched.

    The function is built here so it ships to Python workers by value.
    """
    def normalize(values: pd.Series) -> pd.Series:
        import unicodedata
        return values.map(lambda v: None if v is None else unicodedata.normalize("NFKC", v))

    return F.pandas_udf(normalize, StringType())(c)


def normalized_name(c) -> F.Column:
    """NFKC, lowercased, inner white space runs made one space, trimmed."""
    text = F.lower(nfkc(c))
    return F.regexp_replace(F.regexp_replace(text, r"(?U)\s+", " "), r"(?U)^\s+|\s+$", "")


def identity_groups(silver: DataFrame) -> DataFrame:
    """(id, component) of every current breed with an id: ids linked by an equal
    normalized name or an equal image, transitively, named by the smallest."""
    silver = silver.where(F.col("id").isNotNull())
    keys = silver.select("id", F.concat(F.lit("name:"), normalized_name(F.col("breed_name"))).alias("k")) \
        .unionByName(silver.where(F.col("image_url").isNotNull())
                     .select("id", F.concat(F.lit("image:"), F.col("image_url")).alias("k")))
    return connected_components_by_keys(keys, "id", "k")


def breed_identity_clusters(layers: BreedLayers) -> DataFrame:
    """Current ids that likely describe the same breed.

    One row per id in a cluster of two or more: the cluster's smallest id and
    its size.
    """
    comps = identity_groups(layers.silver)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").where(F.col("cluster_size") >= 2).select(
        "id", F.col("component").alias("cluster_id"), F.col("cluster_size").cast("bigint"))


def trait_communities(layers: BreedLayers, min_lift: float = 1.0) -> DataFrame:
    """Communities of traits on the co-occurrence graph of accepted breeds.

    An edge joins two traits that co-occur more often than independence
    predicts (lift above ``min_lift``); its weight is the number of breeds
    beyond that prediction, so a rare pair counts, but little. Greedy modularity moves then group the
    traits. One row per trait: its community (the label trait), the
    community's size and the trait's breed count.
    """
    from medallion.plans.reports import trait_pair_cooccurrence
    gold = layers.gold.where(F.col("breed_id").isNotNull())
    total = gold.agg(F.count(F.lit(1))).scalar()
    freq = gold.select(F.explode("temperament_list").alias("trait")).groupBy("trait") \
        .agg(F.count(F.lit(1)).alias("num_breeds"))
    pairs = trait_pair_cooccurrence(layers)
    fa = freq.select(F.col("trait").alias("trait_a"), F.col("num_breeds").alias("_na"))
    fb = freq.select(F.col("trait").alias("trait_b"), F.col("num_breeds").alias("_nb"))
    lifted = pairs.join(fa, "trait_a").join(fb, "trait_b").select(
        "trait_a", "trait_b", "num_breeds", (F.col("num_breeds") * total / (F.col("_na") * F.col("_nb"))).alias("lift"))
    edges = lifted.where(F.col("lift") > min_lift) \
        .select("trait_a", "trait_b", (F.col("num_breeds") * (1 - 1 / F.col("lift"))).alias("weight"))
    comms = modularity_communities(edges, "trait_a", "trait_b", "weight")
    nodes = freq.join(comms.withColumnRenamed("node", "trait"), "trait", "left") \
        .select("trait", F.coalesce("community", "trait").alias("community"), "num_breeds")
    sizes = nodes.groupBy("community").agg(F.count(F.lit(1)).alias("community_size"))
    return nodes.join(sizes, "community").select("trait", "community", F.col("community_size").cast("bigint"),
                                                  F.col("num_breeds").cast("bigint"))
