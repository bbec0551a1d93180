"""Data checks. Each returns the violating rows (a check passes on none),
except the report, which summarizes many checks in one table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is null."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str, count_col: str = "n_records") -> DataFrame:
    """Non-null values that occur more than once, with their counts.

    A grouped count with partial aggregation, so a very common value costs
    one row per partition before the shuffle.
    """
    return (df.where(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1))


def check_accepted_values(df: DataFrame, col: str, values: Sequence, count_col: str = "n_records") -> DataFrame:
    """Non-null values outside ``values``, with their counts."""
    allowed = F.col(col).isin(list(values))
    return (df.where(F.col(col).isNotNull() & ~allowed).groupBy(col)
            .agg(F.count(F.lit(1)).alias(count_col)))


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-null ``col`` matches no parent ``field``."""
    keys = parent.select(F.col(field).alias(col))
    return child.where(F.col(col).isNotNull()).join(keys, on=col, how="left_anti")


def _outside(value: Column, lo, hi) -> Column:
    return value.isNotNull() & ((value < F.lit(lo)) | (value > F.lit(hi)))


def _inverted(low: Column, high: Column) -> Column:
    return low.isNotNull() & high.isNotNull() & (low > high)


def check_bounded_range(df: DataFrame, low: str, high: str, lo, hi) -> DataFrame:
    """Rows with a bound outside [lo, hi] or the minimum above the maximum; nulls pass."""
    l, h = F.col(low), F.col(high)
    return df.where(_outside(l, lo, hi) | _outside(h, lo, hi) | _inverted(l, h))


def check_positive_range(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows with a bound at or below zero or an inverted pair; nulls pass."""
    cond = None
    for low, high in pairs:
        l, h = F.col(low), F.col(high)
        bad = (l.isNotNull() & (l <= 0)) | (h.isNotNull() & (h <= 0)) | _inverted(l, h)
        cond = bad if cond is None else cond | bad
    return df.where(cond)


def check_array_not_empty(df: DataFrame, col: str) -> DataFrame:
    """Rows whose array is null or empty."""
    return df.where(F.coalesce(F.size(col), F.lit(0)) == 0)


def union_keys(frames: Sequence[tuple[DataFrame, str]], name: str) -> DataFrame:
    """Bag union of one key column from each frame, renamed to ``name``."""
    out = None
    for df, col in frames:
        part = df.select(F.col(col).alias(name))
        out = part if out is None else out.unionByName(part)
    return out


def check_exact_partition(source: DataFrame, key: str, parts: Sequence[tuple[DataFrame, str]],
                          count_col: str = "times_accounted_for") -> DataFrame:
    """Source keys not found exactly once across the parts, with the count.

    Keys are matched by equality, so a null source key is found zero times.
    Keys found only in a part are not reported. The parts are counted per
    key first, so the join meets one row per key.
    """
    counted = (union_keys(parts, key).where(F.col(key).isNotNull())
               .groupBy(key).agg(F.count(F.lit(1)).alias("_n")))
    joined = source.select(key).join(counted, on=key, how="left")
    return (joined.select(key, F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias(count_col))
            .where(F.col(count_col) != 1))


def check_entity_count(wide: DataFrame, wide_key: str, dim: DataFrame,
                       wide_name: str, dim_name: str) -> DataFrame:
    """One row when the distinct keys of ``wide`` differ in number from ``dim``'s rows."""
    left = wide.agg(F.count_distinct(wide_key).alias(wide_name))
    dim_rows = dim.agg(F.count(F.lit(1))).scalar()
    return left.select(wide_name, dim_rows.alias(dim_name)).where(F.col(wide_name) != F.col(dim_name))


def failure_count(check_name: str, violations: DataFrame) -> DataFrame:
    """One report row: the number of violating rows of a check."""
    return violations.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit(check_name).alias("check"), "failures")


def check_report(counts: Sequence[DataFrame], severities: dict[str, str],
                 default_severity: str = "error") -> DataFrame:
    """Table of (check, severity, failures, status) from (check, failures) rows."""
    out = None
    for df in counts:
        out = df if out is None else out.unionByName(df)
    sev = F.lit(default_severity)
    for name, level in severities.items():
        sev = F.when(F.col("check") == F.lit(name), F.lit(level)).otherwise(sev)
    return out.select(
        "check", sev.alias("severity"), F.col("failures").cast("bigint").alias("failures"),
        F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"))


def fused_check_counts(df: DataFrame, aggregates: dict[str, Column]) -> DataFrame:
    """Failures of many row-level checks of one relation in a single pass.

    ``aggregates`` maps a check name to an aggregate expression giving its
    failure count (for example ``count_if(col IS NULL)``). Returns rows of
    (check, failures).
    """
    names = list(aggregates)
    agg = df.agg(*[aggregates[n].cast("bigint").alias(f"_c{i}") for i, n in enumerate(names)])
    stacked = F.explode(F.array(*[F.struct(F.lit(n).alias("check"), F.col(f"_c{i}").alias("failures"))
                                  for i, n in enumerate(names)]))
    return agg.select(stacked.alias("s")).select("s.check", "s.failures")


def null_failures(col: str) -> Column:
    return F.count_if(F.col(col).isNull())


def accepted_value_failures(col: str, values: Sequence) -> Column:
    """Number of distinct non-null values outside ``values``."""
    c = F.col(col)
    return F.count_distinct(F.when(c.isNotNull() & ~c.isin(list(values)), c))
