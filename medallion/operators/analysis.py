"""Aggregations and rankings used by the reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from medallion.operators.ranking import numbered_rows, value_profiles


def rounded_pct(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded to one decimal (round(x*10)/10); null on a zero whole."""
    return F.round(F.try_divide(F.lit(100.0) * part, whole) * 10) / 10


def numbered(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number the rows of a small, already aggregated frame from 1 in ``order``.

    The numbering window has no partition, so it gathers the rows in one
    task; use it only on outputs bounded by a vocabulary or a top-k.
    """
    w = Window.orderBy(*order)
    return df.select(F.row_number().over(w).cast("bigint").alias(name), *df.columns)


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered from 1.

    ``orderBy().limit()`` plans as a per-partition top-k merged on one task,
    so only k rows per partition move.
    """
    head = df.orderBy(*order).limit(k)
    return numbered(head, order, name)


def pearson(x: Column, y: Column) -> Column:
    """Sample Pearson correlation; null when n < 2 or either variance is zero."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def complete_pairs(x: Column, y: Column) -> Column:
    return x.isNotNull() & y.isNotNull()


def column_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, n, min_value, max_value, median_value) per column, in one pass over ``df``.

    The median is exact. A column without values has n 0 and nulls.
    """
    cell = lambda c: F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
    profiles = value_profiles(df.select(F.explode(F.array(*map(cell, cols))).alias("_c")).select("_c.*"), "column_name", "value")
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(profiles, "column_name", "left").select(
        "column_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "min_value", "max_value", "median_value")


def keyword_coverage(df: DataFrame, text_cols: Sequence[str], words: Sequence[str]) -> DataFrame:
    """(keyword, num_breeds, total_breeds): rows whose texts contain each word, any case."""
    texts = [F.lower(F.col(c)) for c in text_cols]
    aggs = [F.count(F.lit(1)).alias("_total")]
    for i, word in enumerate(words):
        needle = F.lower(F.lit(word))
        hit = None
        for t in texts:
            h = F.coalesce(t.contains(needle), F.lit(False))
            hit = h if hit is None else hit | h
        aggs.append(F.count_if(hit).alias(f"_w{i}"))
    agg = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(w).alias("keyword"), F.col(f"_w{i}").cast("bigint").alias("num_breeds"))
        for i, w in enumerate(words)]))
    return agg.select(stacked.alias("k"), F.col("_total").cast("bigint").alias("total_breeds")) \
        .select("k.keyword", "k.num_breeds", "total_breeds")


def percent_of_total(df: DataFrame, count_col: str, name: str = "pct_of_total") -> DataFrame:
    """Add each row's share of the column total, rounded to one decimal.

    The window has no partition, so use it on aggregated rows only.
    """
    total = F.sum(count_col).over(Window.partitionBy())
    return df.select("*", (F.round(F.lit(100.0) * F.col(count_col) / total * 10) / 10).alias(name))


def order_nulls_last(df: DataFrame, key: str, name: str = "position") -> DataFrame:
    """Number aggregated rows by ``key`` ascending with nulls last, from 1."""
    return numbered(df, [F.col(key).asc_nulls_last()], name)


def class_summary(df: DataFrame, bucket: Column, measures: Mapping[str, Column],
                  order_key: Column | None = None) -> DataFrame:
    """Count, share and the given aggregates per class.

    ``bucket`` names the class (aliased), ``measures`` maps output names to
    aggregate expressions, and ``order_key`` (an aggregate) orders the
    classes with nulls last into a ``position`` column.
    """
    aggs = [F.count(F.lit(1)).alias("num_breeds"), *[e.alias(n) for n, e in measures.items()]]
    if order_key is not None:
        aggs.append(order_key.alias("_order"))
    per_class = df.groupBy(bucket).agg(*aggs)
    shared = percent_of_total(per_class, "num_breeds")
    if order_key is None:
        return shared
    return order_nulls_last(shared, "_order").drop("_order")


def distinct_entity_metrics(rows: DataFrame, key: str, by: str, flags: Sequence[str]) -> DataFrame:
    """Distinct entities, and distinct flagged entities, per slice of a fanned-out table.

    Counting rows of a table that repeats an entity per trait would
    overcount; these are exact distinct counts.
    """
    aggs = [F.count_distinct(key).alias("num_entities")]
    aggs += [F.count_distinct(F.when(F.col(f), F.col(key))).alias(f"num_{f}") for f in flags]
    return rows.groupBy(by).agg(*aggs)


def tag_frequency(dim: DataFrame, tags: str, where: Column | None = None,
                  exclude: Sequence[str] = (), name: str = "tag") -> DataFrame:
    """Entities per tag within a cohort, most common first, optionally without
    the tags that define the cohort."""
    cohort = dim if where is None else dim.where(where)
    exploded = cohort.select(F.explode(tags).alias(name))
    if exclude:
        exploded = exploded.where(~F.col(name).isin(list(exclude)))
    counts = exploded.groupBy(name).agg(F.count(F.lit(1)).cast("bigint").alias("num_breeds"))
    return numbered_rows(counts, [-F.col("num_breeds"), F.col(name)])


def flag_share(dim: DataFrame, flags: Sequence[str]) -> DataFrame:
    """(flag, num_breeds, total_breeds, pct_of_breeds) for boolean columns, in one pass."""
    agg = dim.agg(F.count(F.lit(1)).alias("_total"), *[F.count_if(F.col(f)).alias(f"_n{i}") for i, f in enumerate(flags)])
    stacked = F.explode(F.array(*[F.struct(F.lit(f).alias("flag"), F.col(f"_n{i}").alias("n"))
                                  for i, f in enumerate(flags)]))
    return agg.select(stacked.alias("s"), "_total").select(
        "s.flag", F.col("s.n").cast("bigint").alias("num_breeds"),
        F.col("_total").cast("bigint").alias("total_breeds"),
        rounded_pct(F.col("s.n"), F.col("_total")).alias("pct_of_breeds"))


def correlation(df: DataFrame, pairs: Mapping[str, tuple[str, str]]) -> DataFrame:
    """(measure, n, correlation): Pearson correlation of each named column pair
    over rows where both are non-null, in one pass; null when n < 2 or a
    variance is zero."""
    aggs = []
    for name, (x, y) in pairs.items():
        xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
        ok = complete_pairs(xc, yc)
        aggs += [F.count_if(ok).alias(f"{name}__n"), pearson(F.when(ok, xc), F.when(ok, yc)).alias(f"{name}__r")]
    agg = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("measure"), F.col(f"{name}__n").cast("bigint").alias("n"),
                 F.col(f"{name}__r").alias("correlation")) for name in pairs]))
    return agg.select(stacked.alias("s")).select("s.*")
