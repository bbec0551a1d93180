"""Generic operators: scans, lineage, appends, publishing and metrics."""

import json
import os

import pytest
from pyspark.sql import functions as F

from medallion.operators.analysis import distinct_entity_metrics, tag_frequency
from medallion.operators.projection import  stamp_lineage
from medallion.plans import jobs, reports
from medallion.sources.catalog import publish_layers
from medallion.sources.store import LoadLog, RawHistory, append_snapshot


def test_stamp_lineage_is_stable(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "x string, y int")
    one = sorted(tuple(r) for r in stamp_lineage(df, "L1").collect())
    two = sorted(tuple(r) for r in stamp_lineage(df.repartition(3), "L1").collect())
    assert one == two and len({r[-1] for r in one}) == 2 and all(len(r[-1]) == 14 for r in one)
    other = {r[-1] for r in stamp_lineage(df, "L2").collect()}
    assert other.isdisjoint({r[-1] for r in one})


def test_append_snapshot_refuses_completed_load(spark, sf001, scratch_dir):
    log = LoadLog(spark, f"{scratch_dir}/log", [f"{sf001}/load_runs.parquet"])
    history = RawHistory(spark, f"{scratch_dir}/history", [f"{sf001}/breed_history.parquet"])
    rows = stamp_lineage(spark.createDataFrame([("900", "New")], "id string, name string"), "Z1")
    before = history.read().count()
    append_snapshot(history, log, rows, "Z1")
    assert history.read().count() == before + 1
    with pytest.raises(ValueError):
        append_snapshot(history, log, rows, "Z1")
    assert history.read().count() == before + 1


def test_publish_layers(spark):
    df = spark.createDataFrame([(1,)], "x int")
    out = publish_layers(spark, {"v": ("bronze", "SELECT 1 AS x")}, {"t": ("gold", df)}, target="qa")
    assert out == [("dog_breeds_bronze_dev", "v", "view"), ("dog_breeds_gold_dev", "t", "table")]
    assert spark.table("dog_breeds_gold_dev.t").count() == 1


def test_distinct_metrics_agree_with_share_report(spark, sf001):
    layers = jobs.breed_layers(spark, sf001)
    generic = distinct_entity_metrics(layers.attributes, "breed_id", "breed_group",
                                      ["good_for_apartments", "good_for_families"])
    report = reports.apartment_share_by_group(layers)
    a = {r.breed_group: (r.num_entities, r.num_good_for_apartments, r.num_good_for_families) for r in generic.collect()}
    b = {r.breed_group: (r.num_breeds, r.num_apartment_breeds, r.num_family_breeds) for r in report.collect()}
    assert a == b


def test_tag_frequency_orders_and_excludes(spark):
    df = spark.createDataFrame([(["a", "b"], True), (["b"], True), (["c"], False)], "tags array<string>, f boolean")
    rows = [tuple(r) for r in tag_frequency(df, "tags", where=F.col("f"), exclude=["a"]).collect()]
    assert rows == [(1, "b", 2)]
