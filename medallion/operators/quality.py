"""Quality gate: rank duplicates, collect broken rules, split accepted rows
from quarantined ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def flag_smaller_key_exists(df: DataFrame, by: Sequence[str], key: str, flag: str = "_has_smaller") -> DataFrame:
    """Flag rows for which another row has the same ``by`` values and a smaller ``key``.

    This is ``row_number() over (partition by by order by key) > 1`` for
    unique keys, computed as an aggregate of the smallest key per value and
    an equi-join back. Partial aggregation keeps a very common value from
    landing whole in one task, and adaptive execution broadcasts the
    per-value table when it is small or splits skewed join partitions when
    it is not. Null keys sort last, as in an ascending SQL ordering: a row
    with a null key loses to any non-null key of the same value.
    """
    smallest = df.dropna(subset=[*by, key]).groupBy(*by).agg(F.min(key).alias("_min_key"))
    joined = df.join(smallest, on=list(by), how="left")
    cols = [c for c in df.columns]
    loses = F.when(F.col(key).isNull(), F.col("_min_key").isNotNull()).otherwise(F.col(key) > F.col("_min_key"))
    return joined.select(*cols, F.coalesce(loses, F.lit(False)).alias(flag))


def duplicate_rank(df: DataFrame, by: str, order: Sequence[str], rank: str = "_rank") -> DataFrame:
    """``row_number`` within rows sharing ``by``; window form for small inputs."""
    w = Window.partitionBy(by).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn(rank, F.row_number().over(w))


def quality_reasons(rules: Sequence[tuple[Column, str]]) -> Column:
    """Ordered array of the reasons of every rule whose condition is true.

    A null condition (a null measurement) breaks no rule.
    """
    return F.array_compact(F.array(*[F.when(cond, F.lit(reason)) for cond, reason in rules]))


def quality_accept(flagged: DataFrame, reasons: str = "exclusion_reasons") -> DataFrame:
    """Rows that break no rule."""
    return flagged.where(F.size(reasons) == 0)


def quality_quarantine(flagged: DataFrame, cols: Sequence[str],
                       reasons: str = "exclusion_reasons") -> DataFrame:
    """Rows that break at least one rule, with their reasons."""
    return flagged.where(F.size(reasons) > 0).select(*cols, reasons)
