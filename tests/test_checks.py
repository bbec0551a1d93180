"""Each check is seen to fail on corrupted input, not only to pass."""

from pyspark.sql import functions as F

from medallion.operators import checks as C
from medallion.plans import breeds


def silver_rows(spark, rows):
    cols = ["id", "breed_name", "life_span_min_years", "life_span_max_years", "weight_metric_min_kg",
            "weight_metric_max_kg", "height_metric_min_cm", "height_metric_max_cm", "temperament_list"]
    return spark.createDataFrame(rows, "id string, breed_name string, life_span_min_years bigint, "
                                 "life_span_max_years bigint, weight_metric_min_kg double, weight_metric_max_kg double, "
                                 "height_metric_min_cm double, height_metric_max_cm double, "
                                 "temperament_list array<string>").select(*cols)


def test_bounded_range(spark):
    df = silver_rows(spark, [("a", "A", 1, 25, None, None, None, None, ["x"]),
                             ("b", "B", 0, 10, None, None, None, None, ["x"]),
                             ("c", "C", 12, 10, None, None, None, None, ["x"]),
                             ("d", "D", None, 30, None, None, None, None, ["x"]),
                             ("e", "E", None, None, None, None, None, None, ["x"])])
    bad = C.check_bounded_range(df, "life_span_min_years", "life_span_max_years", 1, 25)
    assert sorted(r.id for r in bad.collect()) == ["b", "c", "d"]


def test_positive_range(spark):
    df = silver_rows(spark, [("a", "A", None, None, 1.0, 2.0, 3.0, 4.0, ["x"]),
                             ("b", "B", None, None, -1.0, None, None, None, ["x"]),
                             ("c", "C", None, None, 5.0, 2.0, None, None, ["x"]),
                             ("d", "D", None, None, None, None, 9.0, 3.0, ["x"]),
                             ("e", "E", None, None, None, None, None, 0.0, ["x"])])
    pairs = [("weight_metric_min_kg", "weight_metric_max_kg"), ("height_metric_min_cm", "height_metric_max_cm")]
    assert sorted(r.id for r in C.check_positive_range(df, pairs).collect()) == ["b", "c", "d", "e"]


def test_array_not_empty(spark):
    df = silver_rows(spark, [("a", "A", None, None, None, None, None, None, [""]),
                             ("b", "B", None, None, None, None, None, None, []),
                             ("c", "C", None, None, None, None, None, None, None)])
    assert sorted(r.id for r in C.check_array_not_empty(df, "temperament_list").collect()) == ["b", "c"]


def test_unique_accepted_relationship(spark):
    df = spark.createDataFrame([("1", "x"), ("1", "y"), ("2", None), ("3", "x")], "id string, v string")
    assert [(r.id, r.n_records) for r in C.check_unique(df, "id").collect()] == [("1", 2)]
    assert [r.v for r in C.check_accepted_values(df, "v", ["x"]).collect()] == ["y"]
    parent = spark.createDataFrame([("1",), ("2",)], "id string")
    assert [r.id for r in C.check_relationship(df, "id", parent, "id").collect()] == ["3"]


def test_exact_partition_reports_missing_and_doubled(spark):
    source = spark.createDataFrame([("1",), ("2",), ("3",), (None,)], "id string")
    accepted = spark.createDataFrame([("1",), ("2",)], "breed_id string")
    quarantined = spark.createDataFrame([("2",), ("9",)], "id string")
    out = C.check_exact_partition(source, "id", [(accepted, "breed_id"), (quarantined, "id")])
    assert sorted((r.id or "", r.times_accounted_for) for r in out.collect()) == [("", 0), ("2", 2), ("3", 0)]


def test_entity_count(spark):
    wide = spark.createDataFrame([("1",), ("1",), ("2",)], "breed_id string")
    dim = spark.createDataFrame([("1",), ("2",), ("3",)], "breed_id string")
    rows = C.check_entity_count(wide, "breed_id", dim, "attr_breeds", "gold_breeds_count").collect()
    assert [(r.attr_breeds, r.gold_breeds_count) for r in rows] == [(2, 3)]
    assert C.check_entity_count(wide, "breed_id", dim.where(F.col("breed_id") != "3"),
                                "attr_breeds", "gold_breeds_count").count() == 0


def test_weight_class_labels(spark):
    summary = spark.createDataFrame([(c,) for c in breeds.WEIGHT_CLASSES + ["Tiny"]], "weight_class string")
    assert [r.weight_class for r in C.check_accepted_values(summary, "weight_class", breeds.WEIGHT_CLASSES).collect()] == ["Tiny"]


def test_report_agrees_with_individual_checks(spark, sf001):
    from medallion.plans import checks, jobs
    layers = jobs.breed_layers(spark, sf001)
    report = {r.check: r.failures for r in checks.data_check_report(layers).collect()}
    assert len(report) == 38
    assert report["not_null_breed_history_name"] == checks.check_raw_name_not_null(layers).count()
    assert report["unique_silver_breeds_breed_name"] == checks.check_silver_duplicate_names(layers).count()
    assert report["relationships_gold_breeds_breed_id"] == checks.check_gold_ids_in_silver(layers).count()
    assert report["accepted_values_gold_weight_class_summary_weight_class"] == \
        checks.check_weight_class_labels(layers).count()
    for name, fn in checks.ASSERTIONS.items():
        assert report[name] == fn(layers).count(), name
