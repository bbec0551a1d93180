"""The breed pipeline's declared data checks and assertions.

Each ``check_*`` function returns violating rows. ``data_check_report``
evaluates all 38 checks and ``failing_errors`` tells whether a build must
stop: only error-severity failures stop it, warnings do not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from medallion.operators import checks as C
from medallion.plans import breeds
from medallion.plans.layers import BreedLayers

WARN_CHECKS = {"unique_silver_breeds_breed_name": "warn"}

NOT_NULL = {
    "breed_history": ["name"],
    "silver_breeds": ["id", "breed_name", "breed_group", "species_id", "image_url"],
    "gold_breeds": ["breed_id", "breed_name"],
    "gold_breeds_excluded": ["id", "exclusion_reasons"],
    "gold_breed_groups": ["breed_id", "breed_name", "breed_group"],
    "gold_breed_temperaments": ["breed_id", "breed_name", "trait"],
    "gold_breed_attributes": ["breed_id", "breed_name", "breed_group", "trait", "weight_class"],
    "gold_weight_class_summary": ["weight_class", "num_breeds", "avg_life_span_years"],
}
UNIQUE = [
    ("silver_breeds", "id"),
    ("silver_breeds", "breed_name"),
    ("gold_breeds", "breed_id"),
    ("gold_breeds", "breed_name"),
    ("gold_breeds_excluded", "id"),
]
ACCEPTED = [
    ("silver_breeds", "good_for_families", [True, False]),
    ("silver_breeds", "good_for_apartments", [True, False]),
    ("gold_weight_class_summary", "weight_class", breeds.WEIGHT_CLASSES),
]


def _relations(layers: BreedLayers) -> dict[str, DataFrame]:
    return {
        "breed_history": layers.bronze,
        "silver_breeds": layers.silver,
        "gold_breeds": layers.gold,
        "gold_breeds_excluded": layers.excluded,
        "gold_breed_groups": layers.groups,
        "gold_breed_temperaments": layers.temperaments,
        "gold_breed_attributes": layers.attributes,
        "gold_weight_class_summary": layers.weight_class_summary,
    }


def check_raw_name_not_null(layers: BreedLayers) -> DataFrame:
    return C.check_not_null(layers.bronze, "name")


def check_silver_duplicate_names(layers: BreedLayers) -> DataFrame:
    return C.check_unique(layers.silver, "breed_name")


def check_life_span_bounds(layers: BreedLayers) -> DataFrame:
    lo, hi = breeds.LIFE_SPAN_RANGE
    return C.check_bounded_range(layers.silver, "life_span_min_years", "life_span_max_years", lo, hi) \
        .select("id", "breed_name", "life_span", "life_span_min_years", "life_span_max_years")


def check_body_size_bounds(layers: BreedLayers) -> DataFrame:
    pairs = [("weight_metric_min_kg", "weight_metric_max_kg"),
             ("height_metric_min_cm", "height_metric_max_cm")]
    return C.check_positive_range(layers.silver, pairs).select(
        "id", "breed_name", "weight_metric", "weight_metric_min_kg", "weight_metric_max_kg",
        "height_metric", "height_metric_min_cm", "height_metric_max_cm")


def check_temperament_not_empty(layers: BreedLayers) -> DataFrame:
    return C.check_array_not_empty(layers.silver, "temperament_list").select("id", "breed_name")


def check_gold_ids_in_silver(layers: BreedLayers) -> DataFrame:
    return C.check_relationship(layers.gold.select("breed_id"), "breed_id", layers.silver, "id")


def check_silver_accounted_once(layers: BreedLayers) -> DataFrame:
    return C.check_exact_partition(layers.silver, "id",
                                   [(layers.gold, "breed_id"), (layers.excluded, "id")])


def check_attributes_breed_count(layers: BreedLayers) -> DataFrame:
    return C.check_entity_count(layers.attributes, "breed_id", layers.gold,
                                "attr_breeds", "gold_breeds_count")


def check_weight_class_labels(layers: BreedLayers) -> DataFrame:
    return C.check_accepted_values(layers.weight_class_summary, "weight_class", breeds.WEIGHT_CLASSES)


ASSERTIONS = {
    "check_life_span_bounds": check_life_span_bounds,
    "check_body_size_bounds": check_body_size_bounds,
    "check_temperament_not_empty": check_temperament_not_empty,
    "check_silver_accounted_once": check_silver_accounted_once,
    "check_attributes_breed_count": check_attributes_breed_count,
}


def _life_span_failures() -> Column:
    lo, hi = breeds.LIFE_SPAN_RANGE
    l, h = F.col("life_span_min_years"), F.col("life_span_max_years")
    outside = lambda v: v.isNotNull() & ((v < lo) | (v > hi))
    return F.count_if(outside(l) | outside(h) | (l.isNotNull() & h.isNotNull() & (l > h)))


def _body_size_failures() -> Column:
    cond = None
    for low, high in [("weight_metric_min_kg", "weight_metric_max_kg"),
                      ("height_metric_min_cm", "height_metric_max_cm")]:
        l, h = F.col(low), F.col(high)
        bad = (l.isNotNull() & (l <= 0)) | (h.isNotNull() & (h <= 0)) | (l.isNotNull() & h.isNotNull() & (l > h))
        cond = bad if cond is None else cond | bad
    return F.count_if(cond)


def data_check_report(layers: BreedLayers) -> DataFrame:
    """All 38 checks: (check, severity, failures, status), one row each.

    Every row-level check of a relation (not-null, accepted values and the
    range, size and empty-list assertions) is fused into one aggregation
    over that relation; only uniqueness, the relationship and the two
    reconciliations need their own grouping or join.
    """
    rel = _relations(layers)
    fused: dict[str, dict[str, Column]] = {name: {} for name in rel}
    for relation, cols in NOT_NULL.items():
        for c in cols:
            fused[relation][f"not_null_{relation}_{c}"] = C.null_failures(c)
    for relation, col, values in ACCEPTED:
        fused[relation][f"accepted_values_{relation}_{col}"] = C.accepted_value_failures(col, values)
    fused["silver_breeds"]["check_life_span_bounds"] = _life_span_failures()
    fused["silver_breeds"]["check_body_size_bounds"] = _body_size_failures()
    fused["silver_breeds"]["check_temperament_not_empty"] = F.count_if(
        F.coalesce(F.size("temperament_list"), F.lit(0)) == 0)
    counts: list[DataFrame] = [C.fused_check_counts(rel[name], aggs) for name, aggs in fused.items() if aggs]
    for relation, col in UNIQUE:
        counts.append(C.failure_count(f"unique_{relation}_{col}", C.check_unique(rel[relation], col)))
    counts.append(C.failure_count("relationships_gold_breeds_breed_id", check_gold_ids_in_silver(layers)))
    counts.append(C.failure_count("check_silver_accounted_once", check_silver_accounted_once(layers)))
    counts.append(C.failure_count("check_attributes_breed_count", check_attributes_breed_count(layers)))
    return C.check_report(counts, WARN_CHECKS)


def failing_errors(report: DataFrame) -> list[str]:
    """Names of error-severity checks that failed (a small, bounded list)."""
    rows = report.where((F.col("severity") == "error") & (F.col("status") == "fail")).select("check").collect()
    return sorted(r["check"] for r in rows)
