"""The hand-worked golden case: a small history with one instance of every rule."""

import pytest
from pyspark.sql import functions as F

from medallion.plans import checks, reports
from medallion.plans.layers import BreedLayers
from tests.history_rows import history_frame

ROWS = [
    dict(id="1", load="L1", name="Alpha", temperament="Calm, calm, Loyal", weight__metric="3 - 6"),
    dict(id="1", load="L2", name=None, temperament=None, weight__metric="4 - 7"),
    dict(id="2", load="L1", name="Bravo", breed_group="Sighthound & Pariah", temperament="Gentle, Energetic",
         weight__metric="Male: 20-25; Female: 18-22", life_span="10.5 - 12.5"),
    dict(id="3", load="L1", name="Charlie", weight__metric="30 - 40"),
    dict(id="3", load="L2", name="Charlie", weight__metric="unknown", temperament="Docile"),
    dict(id="4", load="L2", name="Delta", breed_group="Spitz-type / Spitz", weight__metric="45.1", life_span="8 - 9"),
    dict(id="269", load="L2", name="Echo", weight__metric="30 - 45"),
    dict(id="70", load="L2", name="Echo"),
    dict(id="5", load="L2", name="Foxtrot", temperament=None, life_span="0 - 30", weight__metric="0"),
    dict(id="6", load="L2", name=None),
    dict(id="7", load="L2", name="Golf", height__metric="0"),
    dict(id="8", load="L2", name="Golf"),
    dict(id="9", load="L2", name="Hotel", temperament=""),
]


@pytest.fixture(scope="module")
def layers(spark):
    return BreedLayers(history_frame(spark, ROWS))


def by_id(df, key="id"):
    return {r[key]: r for r in df.collect()}


def test_row_counts(layers):
    assert layers.bronze.count() == 13
    assert layers.silver.count() == 10
    assert layers.gold.count() == 6
    assert layers.excluded.count() == 4
    assert layers.groups.count() == 7
    assert layers.temperaments.count() == 8
    assert layers.attributes.count() == 10


def test_silver_merge_and_parse(layers):
    s = by_id(layers.silver)
    alpha = s["1"]
    assert alpha.breed_name == "Alpha"
    assert alpha.temperament_list == ["calm", "loyal"]
    assert alpha.weight_metric_avg_kg == 5.5
    assert alpha.good_for_families and alpha.good_for_apartments
    assert (alpha.load_id, alpha.raw_row_id) == ("L2", "1-L2")
    bravo = s["2"]
    assert (bravo.weight_metric_min_kg, bravo.weight_metric_max_kg) == (18.0, 25.0)
    assert (bravo.life_span_min_years, bravo.life_span_max_years, bravo.life_span_avg_years) == (11, 13, 12.0)
    assert bravo.good_for_families and not bravo.good_for_apartments
    charlie = s["3"]
    assert charlie.weight_metric_max_kg is None
    assert charlie.good_for_families and not charlie.good_for_apartments
    assert "6" not in s
    assert s["9"].temperament_list == [""]


def test_quarantine_reasons(layers):
    ex = by_id(layers.excluded)
    dup = "duplicate breed_name (kept one row, string-order tie-break on id)"
    assert ex["70"].exclusion_reasons == [dup]
    assert ex["8"].exclusion_reasons == [dup]
    assert ex["5"].exclusion_reasons == [
        "empty temperament_list", "life_span_min_years out of range", "life_span_max_years out of range",
        "weight_metric_min_kg <= 0", "weight_metric_max_kg <= 0"]
    assert ex["7"].exclusion_reasons == ["height_metric_min_cm <= 0", "height_metric_max_cm <= 0"]
    assert "Golf" not in {r.breed_name for r in layers.gold.collect()}


def test_groups_and_wide(layers):
    groups = {(r.breed_id, r.breed_group) for r in layers.groups.collect()}
    assert ("2", "Sighthound") in groups and ("2", "Pariah") in groups
    assert [g for b, g in groups if b == "4"] == ["Spitz"]
    wide = layers.attributes
    assert wide.where(F.col("breed_id") == "2").count() == 4
    classes = {r.breed_id: r.weight_class for r in wide.select("breed_id", "weight_class").distinct().collect()}
    assert classes["4"] == "Giant (>45kg)" and classes["269"] == "Large (25-45kg)"
    assert classes["3"] == "Unknown" and classes["9"] == "Small (<=10kg)"


def test_weight_class_summary(layers):
    rows = [tuple(r) for r in layers.weight_class_summary.orderBy("position").collect()]
    assert rows == [
        (1, "Small (<=10kg)", 2, 33.3, 6.5, 11.0),
        (2, "Medium (10-25kg)", 1, 16.7, 21.5, 12.0),
        (3, "Large (25-45kg)", 1, 16.7, 37.5, 11.0),
        (4, "Giant (>45kg)", 1, 16.7, 45.1, 8.5),
        (5, "Unknown", 1, 16.7, None, 11.0),
    ]


def test_check_report(layers):
    report = {r.check: r for r in checks.data_check_report(layers).collect()}
    assert len(report) == 38
    failing = {name: r.failures for name, r in report.items() if r.status == "fail"}
    assert failing == {"not_null_breed_history_name": 2, "unique_silver_breeds_breed_name": 2,
                       "check_life_span_bounds": 1, "check_body_size_bounds": 2,
                       "check_temperament_not_empty": 1}
    assert report["unique_silver_breeds_breed_name"].severity == "warn"
    assert checks.failing_errors(checks.data_check_report(layers)) == sorted(
        ["not_null_breed_history_name", "check_life_span_bounds", "check_body_size_bounds",
         "check_temperament_not_empty"])


def test_duplicate_report(layers):
    rows = by_id(reports.duplicate_name_report(layers), "breed_name")
    assert rows["Echo"].kept_id == "269" and rows["Echo"].dropped_ids == ["70"] and rows["Echo"].kept_in_gold
    assert rows["Golf"].kept_id == "7" and not rows["Golf"].kept_in_gold
