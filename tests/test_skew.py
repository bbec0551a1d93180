"""A key or name holding a third of all rows: results stay exact."""

from pyspark.sql import functions as F

from medallion.operators.history import collapse_history, latest_non_null_window
from medallion.operators.quality import duplicate_rank, flag_smaller_key_exists
from medallion.operators.ranking import rank_within_groups
from tests.compare import bag


def hot_history(spark, n=30000):
    base = spark.range(n)
    hot = F.col("id") % 3 == 0
    return base.select(
        F.when(hot, F.lit("hot")).otherwise((F.col("id") % 997).cast("string")).alias("key"),
        F.format_string("L%03d", (F.col("id") % 17).cast("int")).alias("_load_id"),
        F.format_string("r%08d", F.col("id")).alias("_row_id"),
        F.when(F.col("id") % 5 == 0, F.lit(None)).otherwise(F.concat(F.lit("v"), (F.col("id") % 11).cast("string"))).alias("value"),
        F.when(hot | (F.col("id") % 7 == 0), F.lit("Village Mix")).otherwise(F.concat(F.lit("n"), (F.col("id") % 991).cast("string"))).alias("name"),
    )


def test_collapse_with_hot_key(spark):
    h = hot_history(spark).repartition(8)
    agg = collapse_history(h, ["key"], ["_load_id", "_row_id"], ["value", "name"])
    win = latest_non_null_window(h, ["key"], ["_load_id", "_row_id"], ["value", "name"])
    assert bag(agg.collect()) == bag(win.select(*agg.columns).collect())


def test_name_ranking_with_hot_name(spark):
    h = hot_history(spark).select(F.col("_row_id").alias("id"), "name")
    flagged = flag_smaller_key_exists(h, ["name"], "id", "dup")
    ranked = duplicate_rank(h, "name", ["id"], "rank")
    a = {r.id: r.dup for r in flagged.collect()}
    b = {r.id: r["rank"] > 1 for r in ranked.collect()}
    assert a == b


def test_rank_within_hot_group(spark):
    h = hot_history(spark).select(F.when(F.col("key") == "hot", "hot").otherwise("cold").alias("g"), "_row_id")
    ranked = rank_within_groups(h, "g", ["_row_id"], "r", partitions=6)
    counts = {r.g: (r.n, r.lo, r.hi) for r in ranked.groupBy("g").agg(
        F.count("*").alias("n"), F.min("r").alias("lo"), F.max("r").alias("hi")).collect()}
    assert all(n == hi and lo == 1 for n, lo, hi in counts.values())
    assert ranked.select("g", "r").distinct().count() == ranked.count()
