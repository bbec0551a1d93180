"""Exact ranks, running totals and medians without gathering a group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from medallion.session import scratch_folder, written


def rank_within_groups(df: DataFrame, group: str, order: Sequence[str], rank: str = "_rank",
                       partitions: int | None = None) -> DataFrame:
    """Add a 1-based row number within each ``group`` by ``order``.

    ``group`` must be non-null and ``order`` must make rows unique within a
    group. A window would sort a
    whole group in one task, which fails when one group holds a large share
    of the rows. Instead rows are range partitioned and sorted by
    (group, order), so a group may span many partitions; each row's position
    inside its partition comes from ``monotonically_increasing_id``, and a
    small table of (group, partition) offsets shifts it to a rank within the
    group. The partitioned rows are written once, because a second run of the
    range partitioning may draw other bounds. That table has at most one row per group plus one per partition.
    """
    keys = [F.col(group)] + [F.col(c) for c in order]
    parted = (df.repartitionByRange(partitions, *keys) if partitions
              else df.repartitionByRange(*keys)).sortWithinPartitions(*keys)
    placed = parted.select("*", F.spark_partition_id().alias("_pid"),
                           F.monotonically_increasing_id().alias("_pos"))
    path = scratch_folder(df.sparkSession, "ranks")
    placed.write.mode("errorifexists").parquet(path)
    placed = df.sparkSession.read.schema(placed.schema).parquet(path)
    per_part = placed.groupBy(group, "_pid").agg(F.min("_pos").alias("_first"),
                                                  F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(group, "_pid", "_first",
                              F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = placed.join(offsets, on=[group, "_pid"], how="inner")
    position = F.col("_offset") + (F.col("_pos") - F.col("_first")) + 1
    return joined.select(*df.columns, position.cast("bigint").alias(rank))


def numbered_rows(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number all rows from 1 in ``order``, which must make them unique; any number of rows."""
    keyed = df.select("*", F.lit(0).alias("_all"), *[c.alias(f"_order_{i}") for i, c in enumerate(order)])
    ranked = rank_within_groups(keyed, "_all", [f"_order_{i}" for i in range(len(order))])
    return ranked.select(F.col("_rank").alias(name), *df.columns)


def running_totals(df: DataFrame, group: Sequence[str], order: Sequence[str], amount: str, name: str = "_total") -> DataFrame:
    """Add the sum of ``amount`` over a row and all rows before it in its group.

    Rows are dealt to tasks by ranges of (group, order), so a group may span many
    tasks; each task sums its own rows, and one total per group and task shifts them.
    Rows that are equal in ``order`` are taken in any order.
    """
    placed = written(df.repartitionByRange(*group, *order).select("*", F.spark_partition_id().alias("_part")), "running-totals")
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy(*group, "_part").agg(F.sum(amount).alias("_sum")) \
        .select(*group, "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    so_far = Window.partitionBy(*group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return placed.withColumn("_inside", F.sum(amount).over(so_far)).join(before, [*group, "_part"]) \
        .select(*df.columns, (F.col("_before") + F.col("_inside")).alias(name))


def value_profiles(values: DataFrame, group: str, value: str) -> DataFrame:
    """(group, n, min_value, max_value, median_value) over the non-null values of each group, exactly.

    Equal values are counted first. The middle is where the running count reaches
    half, so no task holds all distinct values of a group.
    """
    counts = values.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count("*").alias("_n"))
    upto = written(running_totals(counts, [group], [value], "_n"), "value-counts")
    sizes = upto.groupBy(group).agg(F.sum("_n").alias("n"), F.min(value).alias("min_value"), F.max(value).alias("max_value"))
    reached = lambda place: F.min(F.when(F.col("_total") >= F.floor(place), F.col(value)))
    middle = upto.join(sizes.select(group, "n"), group).groupBy(group).agg(
        ((reached((F.col("n") + 1) / 2) + reached(F.col("n") / 2 + 1)) / 2).alias("median_value"))
    return sizes.join(middle, group)


def count_later_but_lower(df: DataFrame, key: str, value: str, name: str = "_count") -> DataFrame:
    """Add how many rows have a greater ``key`` but a smaller ``value``; neither may be null.

    Blocks of neighbouring keys are merged pair by pair, as in merge sort: any two
    keys lie in the two halves of exactly one block, and there a row of the lower half
    counts the rows of the upper half with smaller values by a running total. All
    sizes of blocks are handled together, so a row is sorted as often as the number of
    keys has binary digits.
    """
    rows = written(df.select(F.monotonically_increasing_id().alias("_row"), F.struct("*").alias("_data")), "keyed-rows")
    numbers = written(numbered_rows(rows.select(F.col("_data")[key].alias("_key")).distinct(), [F.col("_key")], "_number"), "key-numbers")
    levels = max(1, numbers.count()).bit_length()
    halves = rows.join(numbers, F.col("_data")[key] == F.col("_key")).select(
        "_row", F.col("_data")[value].alias("_value"), F.col("_number"), F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("_level")) \
        .select("_row", "_value", "_level", F.expr("shiftright(_number, _level + 1)").alias("_block"),
                F.expr("shiftright(_number, _level) & 1").alias("_upper"))
    # Of equal values the lower half comes first, so it does not count them.
    counted = running_totals(halves, ["_level", "_block"], ["_value", "_upper"], "_upper").where("_upper = 0") \
        .groupBy("_row").agg(F.sum("_total").alias(name))
    return rows.join(counted, "_row", "left").select("_data.*", F.coalesce(name, F.lit(0)).cast("bigint").alias(name))
