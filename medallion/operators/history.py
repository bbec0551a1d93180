"""Collapsing an append-only history to current state.

The history holds one row per (entity, load). The newest non-null value of
each column is picked independently, so one current row can mix loads.
Both operators are aggregations: partial aggregation runs before the
shuffle by key, so a key holding a large share of the rows does not land
whole in one task, and the same expressions run unchanged in a streaming
aggregation in update mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def _order(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def latest_value_exprs(cols: Sequence[str], order: Sequence[str]) -> list[Column]:
    """Aggregate expressions: newest non-null value of each column.

    ``max_by`` skips rows whose ordering is null, so nulling the ordering of
    rows where the column is null picks the newest non-null value.
    """
    key = _order(order)
    return [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), key)).alias(c) for c in cols]


def latest_non_null(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                    cols: Sequence[str]) -> DataFrame:
    """One row per key with the newest non-null value of each column.

    Null keys form one group, as in SQL grouping.
    """
    return df.groupBy(*keys).agg(*latest_value_exprs(cols, order))


def latest_non_null_window(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                           cols: Sequence[str]) -> DataFrame:
    """Window form of :func:`latest_non_null`, kept to check the aggregate form.

    It shuffles every history row without partial aggregation, so prefer
    :func:`latest_non_null` on large data.
    """
    w = (Window.partitionBy(*keys).orderBy(*[F.col(c) for c in order])
         .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    rn = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    out = df.select(*keys, *[F.last(F.col(c), ignorenulls=True).over(w).alias(c) for c in cols],
                    F.row_number().over(rn).alias("_rn"))
    return out.where(F.col("_rn") == 1).drop("_rn")


def latest_row(df: DataFrame, keys: Sequence[str], order: Sequence[str],
               cols: Sequence[str] | None = None) -> DataFrame:
    """The newest row per key (by ``order``), as an aggregation."""
    cols = list(cols) if cols is not None else [c for c in df.columns if c not in keys]
    newest = F.max(F.struct(*[F.col(c) for c in order],
                            *[F.col(c) for c in cols if c not in order])).alias("_newest")
    out = df.groupBy(*keys).agg(newest)
    return out.select(*keys, *[F.col("_newest")[c].alias(c) for c in cols])


def collapse_history(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                     cols: Sequence[str], lineage: Sequence[str] = ()) -> DataFrame:
    """Current state in one aggregation: newest non-null value per column
    plus the lineage columns of the newest row."""
    aggs = latest_value_exprs(cols, order)
    if lineage:
        aggs.append(F.max(_order(order)).alias("_newest"))
    out = df.groupBy(*keys).agg(*aggs)
    if lineage:
        out = out.select(*keys, *cols, *[F.col("_newest")[c].alias(c) for c in lineage])
    return out


def value_as_of_each_load(df: DataFrame, key: str, load_col: str, row_col: str,
                          cols: Sequence[str]) -> DataFrame:
    """The merged value of each column as of every load in which the key has a row.

    Per (key, load), the newest non-null value within the load is taken by
    aggregation; a running ``last(ignorenulls)`` over the key's loads then
    carries values forward. The window sorts one row per (key, load), not
    per raw row.
    """
    per_load = latest_non_null(df, [key, load_col], [load_col, row_col], cols)
    w = (Window.partitionBy(key).orderBy(load_col)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_load.select(key, load_col,
                           *[F.last(F.col(c), ignorenulls=True).over(w).alias(c) for c in cols])
