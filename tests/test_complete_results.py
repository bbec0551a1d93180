"""Results that must stay whole and right however large or odd the input is."""

import bisect
import random
import statistics

from pyspark.sql import functions as F

from medallion.operators.ranking import count_later_but_lower, rank_within_groups, value_profiles
from medallion.plans import breeds, jobs
from medallion.plans.audit import load_summary, schema_drift_report
from medallion.sources.catalog import publish_table


def test_ranks_are_exact_with_many_rows_and_extra_columns(spark):
    rows = spark.range(300_000).select(
        F.when(F.col("id") % 3 == 0, "rare").otherwise("hot").alias("g"), F.xxhash64("id").alias("k"), "id",
        F.repeat(F.lit("x"), 50).alias("extra"))
    ranked = rank_within_groups(rows, "g", ["k", "id"], rank="r")
    got = {r.g: (r.low, r.high, r.n, r.total) for r in ranked.groupBy("g").agg(
        F.min("r").alias("low"), F.max("r").alias("high"), F.count_distinct("r").alias("n"), F.count("*").alias("total")).collect()}
    assert got == {"rare": (1, 100_000, 100_000, 100_000), "hot": (1, 200_000, 200_000, 200_000)}


def test_a_number_of_thirty_digits_does_not_stop_a_mean(spark):
    frame = spark.createDataFrame([(1e29,), (2.5,), (None,)], "x double")
    assert frame.agg(breeds.tenths_mean("x")).first()[0] > 1e28


def test_gold_relations_are_stored_tables(spark, sf001):
    first = jobs.gold_breeds(spark, sf001)
    stored = spark.table("dog_breeds_gold_dev.gold_breeds")
    assert stored.count() == first.count() > 0
    assert jobs.gold_breeds(spark, sf001).exceptAll(first).isEmpty()


def test_replacing_a_table_shows_the_new_rows(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS replaced")
    for rows in (3, 5):
        publish_table(spark, "replaced", "numbers", spark.range(rows))
        assert spark.table("replaced.numbers").count() == rows
    publish_table(spark, "replaced", "numbers", spark.range(2).withColumn("more", F.lit("x")))
    assert spark.table("replaced.numbers").columns == ["id", "more"]


def test_a_load_with_two_log_rows_is_summarized_once(spark, sf001):
    history = spark.read.parquet(f"{sf001}/breed_history.parquet")
    runs = spark.read.parquet(f"{sf001}/load_runs.parquet")
    twice = load_summary(history, runs.unionByName(runs))
    assert twice.count() == load_summary(history, runs).count() == history.select("_load_id").distinct().count()


def test_schema_drift_sees_new_columns(spark, sf001):
    history = spark.read.parquet(f"{sf001}/breed_history.parquet")
    last = history.agg(F.max("_load_id")).first()[0]
    wider = history.withColumn("reference_image_id", F.when(F.col("_load_id") == last, "x"))
    drift = schema_drift_report(wider, spark.read.parquet(f"{sf001}/load_runs.parquet"))
    assert drift.where("column_name = 'reference_image_id' and change = 'appeared'").count() == 1


def test_rows_with_greater_keys_and_smaller_values_are_counted(spark):
    rng = random.Random(6)
    rows = [(rng.randrange(40_000), rng.randrange(50_000)) for _ in range(100_000)]
    frame = spark.createDataFrame(rows, "k long, v long")
    want, seen = [], []
    rows.sort(key=lambda r: -r[0])
    at = 0
    while at < len(rows):  # rows of one key do not count each other
        end = at
        while end < len(rows) and rows[end][0] == rows[at][0]:
            want.append((*rows[end], bisect.bisect_left(seen, rows[end][1])))
            end += 1
        for _, v in rows[at:end]:
            bisect.insort(seen, v)
        at = end
    assert sorted(tuple(r) for r in count_later_but_lower(frame, "k", "v", "n").collect()) == sorted(want)
    assert count_later_but_lower(frame.where("false"), "k", "v").isEmpty()


def test_medians_are_exact(spark):
    rng = random.Random(7)
    groups = {"even": [rng.randrange(900) / 4 for _ in range(5000)], "odd": [rng.gauss(0, 1) for _ in range(3001)], "one": [2.5], "hot": [1.0] * 4000 + [9.0] * 3999}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("one", None), ("none", None)]
    found = {r.g: (r.n, r.min_value, r.max_value, r.median_value) for r in value_profiles(spark.createDataFrame(rows, "g string, v double"), "g", "v").collect()}
    assert found == {g: (len(v), min(v), max(v), statistics.median(v)) for g, v in groups.items()}
