"""Master records: ids that describe one breed, merged into one row."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from medallion.plans import breeds
from medallion.plans.breeds import KEY, MERGED_FIELDS
from medallion.plans.build import state_from_rows, state_to_current
from medallion.plans.graphs import identity_groups


def master_crosswalk(silver: DataFrame) -> DataFrame:
    """(id, master_id) of every current breed with an id.

    Ids with the same normalized name or the same image are one breed, also over
    several steps; its smallest id in string order is the master.
    """
    return identity_groups(silver).select("id", F.col("component").alias("master_id"))


def breed_states(history: DataFrame) -> DataFrame:
    """The newest value of every field per id, with the load and row it comes from.

    Merging such rows again, under any other key, gives what merging the raw rows
    under that key would give, so the history is read once.
    """
    return state_from_rows(history.where(F.col(KEY).isNotNull()))


def breed_master(states: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """One row per master id: the current state of all raw rows of its ids together.

    ``n_ids`` is how many ids were merged. Numbers, tags and flags are derived from
    the merged texts.
    """
    fields = [*MERGED_FIELDS, "_newest"]
    renamed = states.join(crosswalk, KEY).select(F.col("master_id").alias(KEY), *fields)
    merged = renamed.groupBy(KEY).agg(*[F.max(f).alias(f) for f in fields])
    sizes = crosswalk.groupBy("master_id").agg(F.count("*").alias("n_ids"))
    return state_to_current(merged).withColumnRenamed(KEY, "master_id").join(sizes, "master_id") \
        .select("master_id", "n_ids", *breeds.SILVER_COLUMNS[1:])
