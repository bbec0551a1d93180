"""Bridge and wide tables by lateral expansion."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, functions as F

from medallion.functions.text import COMPOUND_SEPARATORS, canonical_tokens


def tag_bridge(df: DataFrame, keys: Sequence[str], tags: str, out: str) -> DataFrame:
    """One row per (entity, tag); an entity with no tags has no row."""
    return df.select(*keys, F.explode(tags).alias(out))


def group_bridge(df: DataFrame, keys: Sequence[str], label: str, aliases: Mapping[str, str],
                 out: str, pattern: str = COMPOUND_SEPARATORS, keys_unique: bool = True) -> DataFrame:
    """One row per distinct (entity, canonical group) of a compound label.

    With unique keys the dedup happens inside each row's array, so no shuffle
    is needed; otherwise a ``distinct`` follows.
    """
    bridged = df.select(*keys, F.explode(canonical_tokens(label, aliases, pattern)).alias(out))
    return bridged if keys_unique else bridged.distinct()
