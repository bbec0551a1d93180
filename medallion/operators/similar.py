"""The most similar rows by shared tags, found without comparing all rows that share one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from medallion.session import written

KIND = ("tags", "measured", "at")  # rows with equal tags and measure have the same neighbours


def _first(df: DataFrame, within: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows of each group; Spark cuts every group to ``n`` rows before the shuffle too."""
    numbered = df.withColumn("_n", F.row_number().over(Window.partitionBy(*within).orderBy(*order)))
    return numbered.where(F.col("_n") <= n).drop("_n")


def _subsets(tags: str) -> Column:
    """All non-empty subsets of a sorted list, each in its order."""
    grown = F.aggregate(tags, F.expr("array(cast(array() as array<string>))"), lambda found, tag: F.concat(
        found, F.transform(found, lambda some: F.concat(some, F.array(tag)))))
    return F.filter(grown, lambda some: F.size(some) > 0)


def most_similar(rows: DataFrame, key: str, tags: str, measure: str, k: int = 5, longest: int = 10) -> DataFrame:
    """The ``k`` rows most similar to each row: key, position, similar_key, similarity.

    Similarity is the number of shared tags over the number of distinct tags in
    either list. Ties go to the smaller difference in ``measure``, a number given in
    tenths (an unknown difference comes last), then to the smaller key, null last.
    ``key`` is unique. Null tags don't count, and a row that shares no tag with
    another is left out.

    Every row stands in one bucket per subset of its tags. If a neighbour shares
    exactly the tags S, then whatever comes before it in the bucket of S by (number
    of tags, difference, key) is at least as similar. So the first ``k`` rows of
    each bucket, seen from the row's own measure, hold all its neighbours, and a
    popular tag never pairs its rows. Rows with more than ``longest`` tags have too
    many subsets; they are compared with the rows that share a tag.

    The joins are merge joins. Their sides come from well compressed files, which
    look small enough to broadcast but are many times larger in memory.
    """
    at = F.round(F.col(measure).cast("double") * 10)
    items = written(rows.select(
        F.col(key).alias("key"), F.array_sort(F.array_distinct(F.array_compact(tags))).alias("tags"),
        at.isNotNull().alias("measured"), F.coalesce(at, F.lit(0.0)).alias("at")).where(F.size("tags") > 0), "tagged")
    # One more than k everywhere, since a row finds itself.
    kinds = written(_first(items, KIND, [F.col("key").asc_nulls_last()], k + 1), "kinds")
    found = _by_subset(kinds.where(F.size("tags") <= longest), k + 1).unionByName(_by_tag(kinds, longest))
    found = found.groupBy(*KIND, "similar").agg(F.max("similarity").alias("similarity"), F.min("distance").alias("distance"))
    order = [F.col("similarity").desc(), F.col("distance"), F.col("similar.absent"), F.col("similar.key")]
    ranked = F.struct((-F.col("similarity")).alias("unlike"), "distance", "similar", "similarity")
    best = _first(found, KIND, order, k + 1).groupBy(*KIND).agg(F.array_sort(F.collect_list(ranked)).alias("best"))
    others = F.slice(F.filter("best", lambda b: ~b["similar"]["key"].eqNullSafe(F.col("key"))), 1, k)
    return items.join(best.hint("merge"), list(KIND)).select("key", F.posexplode(others).alias("before", "other")).select(
        "key", (F.col("before") + 1).cast("bigint").alias("position"),
        F.col("other.similar.key").alias("similar_key"), F.col("other.similarity").alias("similarity"))


def _by_subset(kinds: DataFrame, n: int) -> DataFrame:
    """Neighbours of each kind from the buckets of its subsets, with a similarity that is never too high."""
    bucket, place = ["shared", "measured"], ["shared", "measured", "at"]
    # Rows without a measure are infinitely far from the others; seen from them, all are equally far.
    places = F.array(F.struct(F.lit(True).alias("measured"), F.when(F.col("measured"), F.col("at")).otherwise(float("inf")).alias("at")),
                     F.struct(F.lit(False).alias("measured"), F.lit(0.0).alias("at")))
    members = kinds.select("key", F.size("tags").alias("size"), F.explode(_subsets("tags")).alias("shared"), places.alias("places")) \
        .select("key", "size", "shared", F.inline("places"))
    members = _first(members, [*place, "size"], [F.col("key").asc_nulls_last()], n)
    level = members.groupBy(*place, "size").agg(
        F.array_sort(F.collect_list(F.struct(F.col("key").isNull().alias("absent"), "key"))).alias("keys"))
    level = written(level, "levels")
    # Rows with more tags don't matter once n rows with fewer are there.
    fewer = Window.partitionBy(*bucket).orderBy("size").rangeBetween(Window.unboundedPreceding, -1)
    level_order = Window.partitionBy(*bucket, "size").orderBy("at")
    needed = level.withColumn("_fewer", F.coalesce(F.sum(F.size("keys")).over(fewer), F.lit(0))).where(F.col("_fewer") < n)
    around = needed.select(*place, "size", F.collect_list(F.struct("at", "keys")).over(level_order.rowsBetween(-n, n)).alias("around"))

    # Every place looks at every level; where a level has nothing at that measure, what lies next to it is near.
    seen = level.select(*place).distinct().join(needed.select(*bucket, "size").distinct().hint("merge"), bucket) \
        .join(around.hint("merge"), [*place, "size"], "left")
    below = F.last("around", ignorenulls=True).over(level_order.rowsBetween(Window.unboundedPreceding, 0))
    above = F.first("around", ignorenulls=True).over(level_order.rowsBetween(0, Window.unboundedFollowing))
    near = F.flatten(F.transform(F.coalesce(below, above), lambda a: F.transform(a["keys"], lambda other: F.struct(
        F.col("size").alias("size"), F.abs(a["at"] - F.col("at")).alias("distance"), other.alias("similar")))))
    first = lambda found: F.slice(F.array_sort(found), 1, n)
    nearest = seen.select(*place, first(near).alias("near")).groupBy(*place).agg(first(F.flatten(F.collect_list("near"))).alias("near"))

    asked = kinds.select(*KIND).distinct().select(*KIND, F.explode(_subsets("tags")).alias("shared"))
    common = F.size("shared")
    return asked.join(nearest.hint("merge"), place).select(*KIND, common.alias("common"), F.inline("near")).select(
        *KIND, "similar", (F.col("common") / (F.size("tags") + F.col("size") - F.col("common"))).alias("similarity"), "distance")


def _by_tag(kinds: DataFrame, longest: int) -> DataFrame:
    """Neighbours where one of the two has more than ``longest`` tags, by counting the tags they share."""
    mine = kinds.select(*KIND).distinct().withColumn("tag", F.explode("tags"))
    other = kinds.select(F.struct(F.col("key").isNull().alias("absent"), "key").alias("similar"), F.size("tags").alias("size"),
                         F.col("measured").alias("known"), F.col("at").alias("there"), F.explode("tags").alias("tag"))
    long = F.size("tags") > longest
    pairs = mine.where(long).join(other.hint("merge"), "tag").unionByName(mine.where(~long).join(other.where(F.col("size") > longest).hint("merge"), "tag"))
    distance = F.when(~F.col("measured"), 0.0).when(~F.col("known"), float("inf")).otherwise(F.abs(F.col("at") - F.col("there")))
    counted = pairs.groupBy(*KIND, "similar", "size", distance.alias("distance")).agg(F.count("*").alias("common"))
    return counted.select(*KIND, "similar", (F.col("common") / (F.size("tags") + F.col("size") - F.col("common"))).alias("similarity"), "distance")
