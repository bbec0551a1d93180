"""Added audits against brute force over the as-of layers."""

from pyspark.sql import functions as F

from medallion.plans import audit, breeds, jobs, reports
from medallion.plans.layers import BreedLayers


def test_weight_class_transitions_match_two_builds(spark, sf01):
    history = jobs._history(spark, sf01)
    runs = jobs._runs(spark, sf01)
    ids = audit.completed_load_ids(history, runs)

    def classes(bound):
        gold = BreedLayers(history.where(F.col("_load_id") <= bound)).gold.where(F.col("breed_id").isNotNull())
        return {r.breed_id: r.c for r in gold.select("breed_id", breeds.weight_class().alias("c")).collect()}

    before, after = classes(ids[-2]), classes(ids[-1])
    expected = {b: (before[b], after[b]) for b in before.keys() & after.keys() if before[b] != after[b]}
    got = {r.breed_id: (r.previous_class, r.latest_class)
           for r in audit.weight_class_transitions(history, runs).collect()}
    assert got == expected


def test_weight_class_transitions_on_built_history(spark):
    from tests.history_rows import history_frame
    rows = [dict(id="1", load="L1", name="A", weight__metric="5 - 8"),
            dict(id="1", load="L2", name="A", weight__metric="20 - 30"),
            dict(id="2", load="L1", name="B", weight__metric="5 - 8"),
            dict(id="3", load="L2", name="C", weight__metric="50"),
            dict(id="4", load="L3", name="D", weight__metric="1")]
    runs = spark.createDataFrame([("L1", 0), ("L2", 0), ("L3", 1)], "load_id string, status bigint")
    got = [tuple(r) for r in audit.weight_class_transitions(history_frame(spark, rows), runs).collect()]
    assert got == [("1", "A", "Small (<=10kg)", "Large (25-45kg)")]


def test_schema_drift_on_built_history(spark):
    from tests.history_rows import history_frame
    cols = ["id", "name", "perfect_for", "_load_id", "_row_id"]
    rows = [dict(id="1", load="L1", name="A", perfect_for=None), dict(id="1", load="L2", name="A", perfect_for="x"),
            dict(id="1", load="L3", name=None, perfect_for="y")]
    runs = spark.createDataFrame([("L1", "h1"), ("L2", "h2"), ("L3", "h2")],
                                 "load_id string, schema_version_hash string") \
        .withColumn("inserted_at", F.current_timestamp())
    got = {(r.load_id, r.column_name, r.change, r.previous_schema_version_hash)
           for r in audit.schema_drift_report(history_frame(spark, rows, cols), runs).collect()}
    assert got == {("L2", "perfect_for", "appeared", "h1"), ("L3", "name", "disappeared", "h2")}


def test_gold_dimension_changes_match_two_builds(spark, sf01):
    history = jobs._history(spark, sf01)
    runs = jobs._runs(spark, sf01)
    ids = audit.completed_load_ids(history, runs)

    def gold(bound):
        g = BreedLayers(history.where(F.col("_load_id") <= bound)).gold.where(F.col("breed_id").isNotNull())
        return {r.breed_id: r.breed_name for r in g.collect()}

    before, after = gold(ids[-2]), gold(ids[-1])
    expected = {(b, after[b], "entered") for b in after.keys() - before.keys()} | \
        {(b, before[b], "left") for b in before.keys() - after.keys()}
    got = {tuple(r) for r in audit.gold_dimension_changes(history, runs).collect()}
    assert got == expected


def test_quarantine_trend_equals_the_counts_up_to_each_load(spark, sf001, odd):
    for folder in (sf001, odd):
        history, runs = jobs._history(spark, folder), jobs._runs(spark, folder)
        loads = audit.completed_load_ids(history, runs)
        got = audit.quarantine_reason_trend(history, runs).collect()
        assert {r.load_id for r in got} <= set(loads)
        for load in {loads[0], loads[len(loads) // 2], loads[-1]}:
            expected = reports.quarantine_reason_counts(BreedLayers(history.where(F.col("_load_id") <= load)))
            assert {tuple(r)[1:] for r in got if r.load_id == load} == {tuple(r) for r in expected.collect()}
