"""The breed catalog configuration of the generic operators.

Raw history (one row per breed and load) -> silver current state (one row
per breed id) -> gold: accepted dimension, quarantine, bridges, wide table
and the weight-class rollup. Every constant the layers depend on is here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from medallion.functions.rules import bucketize, tag_flag_any, tag_flag_rule
from medallion.functions.text import canonical_tokens, normalize_tags, range_midpoint, text_numbers
from medallion.operators.history import collapse_history
from medallion.operators.projection import optional_columns, require_not_null
from medallion.operators.quality import (
    flag_smaller_key_exists, quality_accept, quality_quarantine, quality_reasons,
)
from medallion.operators.reshape import group_bridge, tag_bridge

# ---------------------------------------------------------------- raw layout
KEY = "id"
LOAD_ID = "_load_id"
ROW_ID = "_row_id"
HISTORY_ORDER = [LOAD_ID, ROW_ID]

# The raw value columns, in table order; perfect_for only arrives in later loads.
RAW_VALUE_COLUMNS = [
    "id", "name", "breed_group", "bred_for", "species_id", "origin", "country_code",
    "description", "history", "temperament", "life_span", "weight__imperial",
    "weight__metric", "height__imperial", "height__metric", "image__url", "perfect_for",
]
RAW_COLUMNS = RAW_VALUE_COLUMNS + [LOAD_ID, ROW_ID]
OPTIONAL_RAW_COLUMNS = {"perfect_for": "string"}

# The fields collapsed to their newest non-null value, each on its own.
MERGED_FIELDS = [
    "name", "breed_group", "species_id", "origin", "country_code", "description",
    "history", "temperament", "life_span", "weight__imperial", "weight__metric",
    "height__imperial", "height__metric", "image__url", "perfect_for",
]

# ------------------------------------------------------------------ flags
# Traits that make a breed suitable for families (any one is enough).
FAMILY_TRAITS = ["affectionate", "friendly", "gentle", "playful", "devoted",
                 "patient", "docile", "good-natured", "sweet-tempered", "calm"]
# Apartment suitability: one wanted trait, no banned trait, and a weight cap.
APARTMENT_TRAITS = ["calm", "docile", "adaptable", "gentle", "easygoing"]
APARTMENT_BANNED_TRAITS = ["energetic", "athletic", "work-focused"]
APARTMENT_MAX_WEIGHT_KG = 25

# ------------------------------------------------------------- size classes
# Upper-inclusive bounds on maximum metric weight (kg) and their labels.
WEIGHT_CLASS_BOUNDS = [10, 25, 45]
WEIGHT_CLASS_LABELS = ["Small (<=10kg)", "Medium (10-25kg)", "Large (25-45kg)", "Giant (>45kg)"]
WEIGHT_CLASS_UNKNOWN = "Unknown"
WEIGHT_CLASSES = WEIGHT_CLASS_LABELS + [WEIGHT_CLASS_UNKNOWN]

# ------------------------------------------------------------------ groups
# Spelling variants of one group label, mapped exactly (case matters).
GROUP_ALIASES = {
    "Mixed breed": "Mixed",
    "Scent Hound": "Scenthound",
    "Spitz-type": "Spitz",
    "Primitive Types": "Primitive",
}

# ------------------------------------------------------------ quality rules
LIFE_SPAN_RANGE = (1, 25)
DUPLICATE_NAME_REASON = "duplicate breed_name (kept one row, string-order tie-break on id)"

SILVER_COLUMNS = [
    "id", "breed_name", "breed_group", "species_id", "origin", "country_code",
    "description", "history", "perfect_for", "temperament", "temperament_list",
    "life_span", "life_span_min_years", "life_span_max_years", "life_span_avg_years",
    "weight_imperial", "weight_metric", "weight_metric_min_kg", "weight_metric_max_kg",
    "weight_metric_avg_kg", "height_imperial", "height_metric", "height_metric_min_cm",
    "height_metric_max_cm", "image_url", "load_id", "raw_row_id",
    "good_for_families", "good_for_apartments",
]
# Free texts, by far the widest columns; no rule and no gold relation reads them.
LONG_TEXTS = ["description", "history"]
MEASURE_COLUMNS = [
    "life_span_min_years", "life_span_max_years", "life_span_avg_years",
    "weight_metric_min_kg", "weight_metric_max_kg", "weight_metric_avg_kg",
    "height_metric_min_cm", "height_metric_max_cm",
]
GOLD_COLUMNS = ["breed_id", "breed_name", "breed_group", "species_id", *MEASURE_COLUMNS,
                "temperament_list", "good_for_families", "good_for_apartments", "image_url"]
WIDE_COLUMNS = ["breed_id", "breed_name", "breed_group", "trait", "weight_class", "species_id",
                *MEASURE_COLUMNS, "good_for_families", "good_for_apartments", "image_url"]


def weight_class(max_weight: Column | str = "weight_metric_max_kg") -> Column:
    """Size class of a maximum metric weight; null weight is Unknown."""
    return bucketize(max_weight, WEIGHT_CLASS_BOUNDS, WEIGHT_CLASS_LABELS, WEIGHT_CLASS_UNKNOWN)


def merge_history(history: DataFrame) -> DataFrame:
    """Newest non-null value of every merged field per id, plus the lineage
    of the id's newest row. One aggregation, one shuffle by id.

    The raw schema is inferred from the loads, so a field that has only ever
    been null may have no column at all; it is read as null.
    """
    history = optional_columns(history, {f: "string" for f in MERGED_FIELDS})
    return collapse_history(history, [KEY], HISTORY_ORDER, MERGED_FIELDS, lineage=HISTORY_ORDER)


def parse_current(merged: DataFrame) -> DataFrame:
    """Silver columns from merged raw text: tags, number bounds, midpoints, flags."""
    named = require_not_null(merged, ["name"])
    # Each number list is projected once and reused for both bounds.
    staged = named.select(
        "*",
        normalize_tags("temperament").alias("_tags"),
        text_numbers("life_span").alias("_life"),
        text_numbers("weight__metric").alias("_weight"),
        text_numbers("height__metric").alias("_height"),
    )
    bounded = staged.select(
        "*",
        F.round(F.array_min("_life")).try_cast("bigint").alias("_life_min"),
        F.round(F.array_max("_life")).try_cast("bigint").alias("_life_max"),
        F.array_min("_weight").alias("_weight_min"),
        F.array_max("_weight").alias("_weight_max"),
    )
    return bounded.select(
        F.col("id"),
        F.col("name").alias("breed_name"),
        "breed_group", "species_id", "origin", "country_code", "description", "history",
        "perfect_for", "temperament",
        F.col("_tags").alias("temperament_list"),
        "life_span",
        F.col("_life_min").alias("life_span_min_years"),
        F.col("_life_max").alias("life_span_max_years"),
        range_midpoint("_life_min", "_life_max").alias("life_span_avg_years"),
        F.col("weight__imperial").alias("weight_imperial"),
        F.col("weight__metric").alias("weight_metric"),
        F.col("_weight_min").alias("weight_metric_min_kg"),
        F.col("_weight_max").alias("weight_metric_max_kg"),
        range_midpoint("_weight_min", "_weight_max").alias("weight_metric_avg_kg"),
        F.col("height__imperial").alias("height_imperial"),
        F.col("height__metric").alias("height_metric"),
        F.array_min("_height").alias("height_metric_min_cm"),
        F.array_max("_height").alias("height_metric_max_cm"),
        F.col("image__url").alias("image_url"),
        F.col(LOAD_ID).alias("load_id"),
        F.col(ROW_ID).alias("raw_row_id"),
        tag_flag_any("_tags", FAMILY_TRAITS).alias("good_for_families"),
        tag_flag_rule("_tags", APARTMENT_TRAITS, APARTMENT_BANNED_TRAITS,
                      F.col("_weight_max") <= F.lit(APARTMENT_MAX_WEIGHT_KG)).alias("good_for_apartments"),
    )


def silver_breeds(history: DataFrame) -> DataFrame:
    """Current state: one row per id whose merged name is not null."""
    return parse_current(merge_history(history))


def quality_rules() -> list[tuple[Column, str]]:
    """The row-level rules, in reporting order (the name rule is added last)."""
    lo, hi = LIFE_SPAN_RANGE
    life_min, life_max = F.col("life_span_min_years"), F.col("life_span_max_years")
    w_min, w_max = F.col("weight_metric_min_kg"), F.col("weight_metric_max_kg")
    h_min, h_max = F.col("height_metric_min_cm"), F.col("height_metric_max_cm")
    return [
        (F.coalesce(F.size("temperament_list"), F.lit(0)) == 0, "empty temperament_list"),
        (~life_min.between(lo, hi), "life_span_min_years out of range"),
        (~life_max.between(lo, hi), "life_span_max_years out of range"),
        (life_min > life_max, "life_span_min_years > life_span_max_years"),
        (w_min <= 0, "weight_metric_min_kg <= 0"),
        (w_max <= 0, "weight_metric_max_kg <= 0"),
        (w_min > w_max, "weight_metric_min_kg > weight_metric_max_kg"),
        (h_min <= 0, "height_metric_min_cm <= 0"),
        (h_max <= 0, "height_metric_max_cm <= 0"),
        (h_min > h_max, "height_metric_min_cm > height_metric_max_cm"),
    ]


def flag_quality(silver: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Silver plus ``exclusion_reasons``: every broken rule, in rule order.

    Names need to be unique ``within`` the given columns, by default in all rows.
    The duplicate-name rank is computed before any other rule filters rows,
    so a name whose smallest id breaks a rule leaves gold altogether.
    """
    ranked = flag_smaller_key_exists(silver, by=[*within, "breed_name"], key="id", flag="_duplicate_name")
    rules = quality_rules() + [(F.col("_duplicate_name"), DUPLICATE_NAME_REASON)]
    return ranked.select(*silver.columns, quality_reasons(rules).alias("exclusion_reasons"))


def gold_breeds(flagged: DataFrame) -> DataFrame:
    """The accepted dimension: flagged silver rows with no reason."""
    return quality_accept(flagged).select(F.col("id").alias("breed_id"), *GOLD_COLUMNS[1:])


def gold_breeds_excluded(flagged: DataFrame) -> DataFrame:
    """The quarantine: id, name and all reasons of every rejected row."""
    return quality_quarantine(flagged, ["id", "breed_name"])


def gold_breed_temperaments(gold: DataFrame) -> DataFrame:
    """One row per (breed, trait)."""
    return tag_bridge(gold, ["breed_id", "breed_name"], "temperament_list", "trait")


def breed_groups(label: Column | str = "breed_group") -> Column:
    """Distinct canonical groups named by a compound group label."""
    return canonical_tokens(label, GROUP_ALIASES)


def gold_breed_groups(gold: DataFrame) -> DataFrame:
    """One row per distinct (breed, canonical group); breed ids are unique in
    gold, so the dedup happens inside each row and nothing is shuffled."""
    return group_bridge(gold, ["breed_id", "breed_name"], "breed_group", GROUP_ALIASES, "breed_group")


def gold_breed_attributes(gold: DataFrame) -> DataFrame:
    """Wide rows: each breed's groups times its traits, with size class.

    Equal to inner-joining gold with both bridges on breed_id, but built by
    exploding the dimension's own lists, so no shuffle is needed. A null
    breed_id matches nothing in such a join, so it yields no row here either.
    """
    exploded = gold.where(F.col("breed_id").isNotNull()).select(
        "*",
        F.explode(breed_groups("breed_group")).alias("_group"),
    ).select("*", F.explode("temperament_list").alias("trait"))
    return exploded.select(
        "breed_id", "breed_name", F.col("_group").alias("breed_group"), "trait",
        weight_class("weight_metric_max_kg").alias("weight_class"),
        "species_id", *MEASURE_COLUMNS, "good_for_families", "good_for_apartments", "image_url",
    )


def gold_breed_attributes_by_join(gold: DataFrame) -> DataFrame:
    """Join form of :func:`gold_breed_attributes`, used to check it."""
    groups = gold_breed_groups(gold).select("breed_id", F.col("breed_group").alias("_group"))
    traits = gold_breed_temperaments(gold).select("breed_id", "trait")
    joined = gold.join(groups, "breed_id").join(traits, "breed_id")
    return joined.select(
        "breed_id", "breed_name", F.col("_group").alias("breed_group"), "trait",
        weight_class("weight_metric_max_kg").alias("weight_class"),
        "species_id", *MEASURE_COLUMNS, "good_for_families", "good_for_apartments", "image_url",
    )


def round_tenths(c: Column) -> Column:
    """Round to one decimal as round(x * 10) / 10: halves away from zero."""
    return F.round(c * 10) / 10


def tenths_mean(c: Column | str) -> Column:
    """Mean of values already rounded to tenths, rounded to one decimal.

    Values are summed as whole tenths. Doubles hold those exactly for any real
    measurement, so the order of summation cannot move a result across a
    rounding tie, and a number of 30 digits in the input is no error.
    """
    col = F.col(c) if isinstance(c, str) else c
    tenths = F.round(col.cast("double") * 10)
    return F.round(F.sum(tenths) / F.count(tenths)) / 10


def gold_weight_class_summary(gold: DataFrame) -> DataFrame:
    """Count, share, average weight and average life span per size class,
    ordered by each class's smallest maximum weight with Unknown last.

    The aggregate has at most five rows, so the share and ordering windows
    over it are cheap.
    """
    from medallion.operators.analysis import class_summary
    summary = class_summary(
        gold, weight_class("weight_metric_max_kg").alias("weight_class"),
        {"avg_weight_kg": tenths_mean("weight_metric_avg_kg"),
         "avg_life_span_years": tenths_mean("life_span_avg_years")},
        order_key=F.min("weight_metric_max_kg"))
    return summary.select("position", "weight_class", F.col("num_breeds").cast("bigint"), "pct_of_total",
                          "avg_weight_kg", "avg_life_span_years")
