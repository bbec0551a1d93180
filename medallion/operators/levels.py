"""Totals of entities for every combination of filters."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, functions as F


def totals_at_every_level(entities: DataFrame, filters: Mapping[str, Column], totals: Mapping[str, Column]) -> DataFrame:
    """Aggregate one row per entity for every combination of filter values.

    ``filters`` maps each output column to an array of the entity's distinct
    values. Every array gets one more entry, null, which means all values, so an
    entity counts once in each combination that it belongs to, however many
    values it has, and no distinct count is needed. An entity with an empty or
    null array belongs nowhere. ``totals`` maps output columns to aggregates over
    the entities' columns.

    Rows grow with the entities' own lists and are combined before the shuffle, so
    the row for "everything" costs no more than any other.
    """
    inputs = [c for c in entities.columns if c not in filters]
    rows = entities.select(*inputs, *[v.alias(f"_{k}_values") for k, v in filters.items()])
    for name in filters:
        rows = rows.where(F.size(f"_{name}_values") > 0)
    for name in filters:
        rows = rows.withColumn(name, F.explode(F.array_append(f"_{name}_values", F.lit(None)))).drop(f"_{name}_values")
    return rows.groupBy(*filters).agg(*[v.alias(k) for k, v in totals.items()])
