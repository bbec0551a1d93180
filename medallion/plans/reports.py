"""Reports over the breed layers: frequencies, shares, rankings, profiles.

Each function takes a :class:`BreedLayers` (and, where needed, other
tables) and returns a DataFrame. Counting happens on the dimension or its
bridges at the grain the question asks for, so the wide table's
group x trait fan-out never inflates a breed count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from medallion.operators.analysis import (
    column_profile, complete_pairs, correlation, keyword_coverage, rounded_pct, tag_frequency, top_k,
)
from medallion.operators.analysis import flag_share as share_of_flags
from medallion.functions.text import NUMBER_PATTERN
from medallion.operators.history import latest_value_exprs
from medallion.operators.levels import totals_at_every_level
from medallion.operators.ranking import numbered_rows, rank_within_groups
from medallion.operators.similar import most_similar
from medallion.plans import breeds
from medallion.plans.breeds import tenths_mean, weight_class
from medallion.plans.layers import BreedLayers

DEFAULT_KEYWORDS = ("family", "apartment")
FLAGS = ("good_for_families", "good_for_apartments")


def _gold_count(layers: BreedLayers):
    """Row count of gold as a scalar subquery column."""
    return layers.gold.agg(F.count(F.lit(1))).scalar()


def trait_frequency(layers: BreedLayers) -> DataFrame:
    """Traits ranked by the number of accepted breeds carrying them."""
    counts = layers.temperaments.groupBy("trait").agg(F.count(F.lit(1)).alias("num_breeds"))
    withpct = counts.select(
        "trait", F.col("num_breeds").cast("bigint").alias("num_breeds"),
        rounded_pct(F.col("num_breeds"), _gold_count(layers)).alias("pct_of_breeds"))
    return numbered_rows(withpct, [-F.col("num_breeds"), F.col("trait")])


def similar_breeds(layers: BreedLayers, k: int = 5) -> DataFrame:
    """The accepted breeds most like each one: by shared traits, then by weight."""
    return most_similar(layers.gold, "breed_id", "temperament_list", "weight_metric_avg_kg", k).select(
        F.col("key").alias("breed_id"), "position", F.col("similar_key").alias("similar_breed_id"), "similarity")


def dashboard_totals(layers: BreedLayers) -> DataFrame:
    """Breeds, flagged breeds and averages for every combination of group, trait and
    weight class, null meaning all values.

    Counts each breed of the wide table once per combination. A breed without a
    group, a trait or an id has no rows there and does not count.
    """
    dim = layers.gold.where(F.col("breed_id").isNotNull()).withColumnRenamed("breed_group", "_label")
    return totals_at_every_level(
        dim, {"breed_group": breeds.breed_groups("_label"), "trait": F.col("temperament_list"), "weight_class": F.array(weight_class())},
        {"num_breeds": F.count("*"), "num_family_breeds": F.count_if("good_for_families"),
         "num_apartment_breeds": F.count_if("good_for_apartments"),
         "avg_weight_kg": tenths_mean("weight_metric_avg_kg"), "avg_life_span_years": tenths_mean("life_span_avg_years")})


def group_membership_counts(layers: BreedLayers) -> DataFrame:
    """Breeds per canonical group, and how many of them have another group.

    A breed's number of groups is the size of its own distinct group list,
    so no second pass over the bridge is needed.
    """
    gold = layers.gold
    groups = breeds.breed_groups("breed_group")
    rows = gold.select(F.explode(groups).alias("breed_group"), F.size(groups).alias("_n_groups"))
    return rows.groupBy("breed_group").agg(
        F.count(F.lit(1)).cast("bigint").alias("num_breeds"),
        F.count_if(F.col("_n_groups") > 1).cast("bigint").alias("num_multi_group_breeds"))


def _breed_group_rows(layers: BreedLayers) -> DataFrame:
    """One row per (breed, group) of the wide table: breeds with at least one
    trait and a non-null id, each group once."""
    gold = layers.gold.where(F.col("breed_id").isNotNull() & (F.size("temperament_list") > 0))
    return gold.select("*", F.explode(breeds.breed_groups("breed_group")).alias("_group"))


def group_weight_class_matrix(layers: BreedLayers) -> DataFrame:
    """Distinct breeds per (group, weight class) of the wide table."""
    rows = _breed_group_rows(layers)
    return rows.groupBy(F.col("_group").alias("breed_group"),
                        weight_class("weight_metric_max_kg").alias("weight_class")) \
        .agg(F.count(F.lit(1)).cast("bigint").alias("num_breeds"))


def apartment_share_by_group(layers: BreedLayers) -> DataFrame:
    """Distinct breeds and flagged breeds per group, without trait fan-out."""
    rows = _breed_group_rows(layers)
    out = rows.groupBy(F.col("_group").alias("breed_group")).agg(
        F.count(F.lit(1)).cast("bigint").alias("num_breeds"),
        F.count_if(F.col("good_for_apartments")).cast("bigint").alias("num_apartment_breeds"),
        F.count_if(F.col("good_for_families")).cast("bigint").alias("num_family_breeds"))
    return out.select("*", rounded_pct(F.col("num_apartment_breeds"), F.col("num_breeds"))
                      .alias("pct_apartment_breeds"))


def trait_share_by_weight_class(layers: BreedLayers) -> DataFrame:
    """How common each trait is within each weight class of accepted breeds."""
    gold = layers.gold.select("breed_id", "temperament_list",
                              weight_class("weight_metric_max_kg").alias("weight_class"))
    class_sizes = gold.groupBy("weight_class").agg(F.count(F.lit(1)).alias("class_breeds"))
    traits = gold.where(F.col("breed_id").isNotNull()) \
        .select("weight_class", F.explode("temperament_list").alias("trait")) \
        .groupBy("weight_class", "trait").agg(F.count(F.lit(1)).alias("num_breeds"))
    # At most five classes on the right side.
    joined = traits.join(class_sizes, "weight_class")
    return joined.select("weight_class", "trait", F.col("num_breeds").cast("bigint"),
                         F.col("class_breeds").cast("bigint"),
                         rounded_pct(F.col("num_breeds"), F.col("class_breeds")).alias("pct_of_class"))


def group_trait_lift(layers: BreedLayers) -> DataFrame:
    """Lift of each trait within each group relative to all accepted breeds."""
    trait_n = layers.temperaments.groupBy("trait").agg(F.count(F.lit(1)).alias("trait_breeds"))
    group_n = layers.groups.groupBy("breed_group").agg(F.count(F.lit(1)).alias("group_breeds"))
    both = _breed_group_rows(layers).select(F.col("_group").alias("breed_group"),
                                            F.explode("temperament_list").alias("trait")) \
        .groupBy("breed_group", "trait").agg(F.count(F.lit(1)).alias("both_breeds"))
    joined = both.join(group_n, "breed_group").join(trait_n, "trait")
    lift = (F.col("both_breeds") / F.col("group_breeds")) / (F.col("trait_breeds") / _gold_count(layers))
    return joined.select("breed_group", "trait", F.col("both_breeds").cast("bigint"),
                         F.col("group_breeds").cast("bigint"), F.col("trait_breeds").cast("bigint"),
                         lift.alias("lift"))


def quarantine_reason_counts(layers: BreedLayers) -> DataFrame:
    """Quarantined breeds per reason, and those where it is the only reason."""
    return count_reasons(layers.excluded)


def count_reasons(excluded: DataFrame, *by: str) -> DataFrame:
    """Rows per reason, and those with no other reason, for each value of ``by``."""
    rows = excluded.select(*by, F.explode("exclusion_reasons").alias("reason"), F.size("exclusion_reasons").alias("_n"))
    return rows.groupBy(*by, "reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("num_breeds"),
        F.count_if(F.col("_n") == 1).cast("bigint").alias("only_reason_breeds"))


def duplicate_name_report(layers: BreedLayers) -> DataFrame:
    """Names held by several current breeds: the id that keeps the name and the
    ids that lose it. The id list is the output itself, so it is gathered per
    name (with partial aggregation before the shuffle)."""
    named = layers.silver.where(F.col("breed_name").isNotNull())
    per_name = named.groupBy("breed_name").agg(
        F.min("id").alias("kept_id"),
        F.array_sort(F.transform(F.collect_list(F.struct("id")), lambda x: x["id"])).alias("_ids"),
        F.count(F.lit(1)).cast("bigint").alias("n_ids")).where(F.col("n_ids") > 1)
    gold_ids = layers.gold.select(F.col("breed_id").alias("kept_id"), F.lit(True).alias("_in_gold")) \
        .where(F.col("kept_id").isNotNull())
    joined = per_name.join(gold_ids, "kept_id", "left")
    dropped = F.filter("_ids", lambda x: ~x.eqNullSafe(F.col("kept_id")))
    return joined.select("breed_name", "kept_id", dropped.alias("dropped_ids"), "n_ids",
                         F.coalesce(F.col("_in_gold"), F.lit(False)).alias("kept_in_gold"))


def unparsed_measurements(layers: BreedLayers) -> DataFrame:
    """Current breeds whose measurement text is present but holds no number."""
    fields = {"life_span": "life_span", "weight_metric": "weight_metric", "height_metric": "height_metric"}
    stacked = layers.silver.select("id", F.explode(F.array(*[
        F.struct(F.lit(name).alias("field"), F.col(col).alias("raw_text")) for name, col in fields.items()
    ])).alias("m")).select("id", "m.field", "m.raw_text")
    return stacked.where(F.col("raw_text").isNotNull() & ~F.col("raw_text").rlike(NUMBER_PATTERN))


def origin_country_summary(layers: BreedLayers) -> DataFrame:
    """Accepted breeds per country code with average life span and weight.

    The accepted rows of the flagged frame already carry silver's
    country_code, so no join back to silver is needed.
    """
    accepted = layers.flagged.where((F.size("exclusion_reasons") == 0) & F.col("id").isNotNull())
    return accepted.groupBy("country_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("num_breeds"),
        tenths_mean("life_span_avg_years").alias("avg_life_span_years"),
        tenths_mean("weight_metric_avg_kg").alias("avg_weight_kg"))


def trait_pair_cooccurrence(layers: BreedLayers) -> DataFrame:
    """Breeds per unordered pair of traits that occur together.

    Pairs come from each breed's own short trait list, so no self-join of
    the bridge is needed.
    """
    gold = layers.gold.where(F.col("breed_id").isNotNull())
    tags = F.col("temperament_list")
    pairs = F.flatten(F.transform(tags, lambda a: F.transform(
        F.filter(tags, lambda b: a < b), lambda b: F.struct(a.alias("trait_a"), b.alias("trait_b")))))
    return gold.select(F.explode(pairs).alias("p")).groupBy("p.trait_a", "p.trait_b") \
        .agg(F.count(F.lit(1)).cast("bigint").alias("num_breeds"))


def longest_lived_breeds(layers: BreedLayers, k: int = 10) -> DataFrame:
    """Top-k accepted breeds by predicted life span."""
    gold = layers.gold.where(F.col("life_span_min_years").isNotNull() & F.col("life_span_max_years").isNotNull())
    scored = gold.select("breed_id", "breed_name", "breed_group", "life_span_min_years", "life_span_max_years",
                         breeds.range_midpoint("life_span_min_years", "life_span_max_years")
                         .alias("predicted_life_span_years"))
    order = [F.col("predicted_life_span_years").desc(), F.col("life_span_max_years").desc(),
             F.col("breed_id").asc_nulls_last()]
    return top_k(scored, order, k)


def family_cooccurring_traits(layers: BreedLayers) -> DataFrame:
    """Traits of family-friendly breeds other than those defining the flag."""
    return tag_frequency(layers.gold, "temperament_list", where=F.col("good_for_families"),
                         exclude=breeds.FAMILY_TRAITS, name="trait")


def size_life_correlation(layers: BreedLayers) -> DataFrame:
    """Pearson correlation of weight and life span on maxima and midpoints."""
    return correlation(layers.gold, {"max": ("weight_metric_max_kg", "life_span_max_years"),
                                     "midpoint": ("weight_metric_avg_kg", "life_span_avg_years")})


def life_span_regression(layers: BreedLayers) -> DataFrame:
    """Least-squares line of predicted life span on midpoint weight."""
    x, y = F.col("weight_metric_avg_kg"), F.col("life_span_avg_years")
    ok = complete_pairs(x, y)
    xs, ys = F.when(ok, x), F.when(ok, y)
    agg = layers.gold.agg(F.count_if(ok).alias("n"), F.var_samp(xs).alias("vx"), F.var_samp(ys).alias("vy"),
                          F.covar_samp(xs, ys).alias("cxy"), F.avg(xs).alias("mx"), F.avg(ys).alias("my"))
    usable = (F.col("n") >= 2) & (F.col("vx") > 0)
    slope = F.when(usable, F.col("cxy") / F.col("vx"))
    r2 = F.when(usable & (F.col("vy") > 0), F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy")))
    return agg.select(F.col("n").cast("bigint").alias("n"), slope.alias("slope"),
                      F.when(usable, F.col("my") - slope * F.col("mx")).alias("intercept"),
                      r2.alias("r_squared"))


def flag_share(layers: BreedLayers) -> DataFrame:
    """Accepted breeds carrying each suitability flag, and their share."""
    return share_of_flags(layers.gold, FLAGS)


def text_keyword_coverage(layers: BreedLayers, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """Current breeds whose description or history mentions each keyword."""
    return keyword_coverage(layers.silver, ["description", "history"], keywords)


def measure_profile(layers: BreedLayers) -> DataFrame:
    """Count, minimum, maximum and exact median of each parsed measurement."""
    return column_profile(layers.silver, breeds.MEASURE_COLUMNS)


def latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Per reviewed breed, the newest non-null verdict of each flag.

    Newest is by (reviewed_at, review_id). One aggregation by breed id.
    """
    ordered = reviews.select("breed_id", "reviewed_at", "review_id", "family_ok", "apartment_ok")
    return ordered.groupBy("breed_id").agg(
        *latest_value_exprs(["family_ok", "apartment_ok"], ["reviewed_at", "review_id"]))


def review_label_agreement(layers: BreedLayers, reviews: DataFrame) -> DataFrame:
    """Confusion table of the rule flags against the latest reviewer verdicts."""
    verdicts = latest_verdicts(reviews)
    joined = layers.gold.join(verdicts, "breed_id")
    pairs = {"good_for_families": "family_ok", "good_for_apartments": "apartment_ok"}
    stacked = joined.select(F.explode(F.array(*[
        F.struct(F.lit(flag).alias("flag"), F.col(flag).alias("rule_value"), F.col(verdict).alias("review_value"))
        for flag, verdict in pairs.items()])).alias("s")).select("s.*")
    return stacked.where(F.col("review_value").isNotNull()) \
        .groupBy("flag", "rule_value", "review_value").agg(F.count(F.lit(1)).cast("bigint").alias("num_breeds"))


# ------------------------------------------------------------ approximations
def approx_distinct_breeds_per_load(layers: BreedLayers, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null ids per load (1% standard error)."""
    return layers.bronze.groupBy(F.col(breeds.LOAD_ID).alias("load_id")).agg(
        F.approx_count_distinct("id", rsd).cast("double").alias("distinct_ids_estimate"))


def approx_top_traits(layers: BreedLayers, k: int = 20, max_items_tracked: int = 10000) -> DataFrame:
    """Most common traits of current breeds from a mergeable frequent-items sketch.

    The sketch keeps at most ``max_items_tracked`` counters per partition and
    merges them, so memory does not grow with the rows.
    """
    traits = layers.silver.select(F.explode("temperament_list").alias("trait"))
    sketch = traits.agg(F.expr(f"approx_top_k(trait, {int(k)}, {int(max_items_tracked)})").alias("top"))
    return sketch.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("trait"), F.col("t.count").cast("double").alias("approx_breeds"))


QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def approx_measure_quantiles(layers: BreedLayers, quantiles: Sequence[float] = QUANTILES,
                             accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of each measurement (rank error about 1/accuracy)."""
    cols = breeds.MEASURE_COLUMNS
    qs = F.array(*[F.lit(q) for q in quantiles])
    agg = layers.silver.agg(*[F.percentile_approx(F.col(c).cast("double"), qs, accuracy).alias(c) for c in cols])
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("values")) for c in cols]))
    per_col = agg.select(rows.alias("r")).select("r.column_name", "r.values")
    return per_col.where(F.col("values").isNotNull()).select(
        "column_name", F.posexplode("values").alias("_i", "value")).select(
        "column_name", F.element_at(F.array(*[F.lit(q) for q in quantiles]), F.col("_i") + 1).alias("quantile"),
        "value")


def review_sample_by_class(layers: BreedLayers, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Exactly max(1, round(fraction * class size)) breeds per weight class,
    uniformly at random without replacement, reproducible by seed.

    Each breed gets a pseudo-random key from a hash of the seed and its id;
    the breeds with the smallest keys in each class are taken. Ranks within a
    class are computed without sorting a class in a single task.
    """
    gold = layers.gold.select("breed_id", "breed_name", weight_class("weight_metric_max_kg").alias("weight_class"))
    keyed = gold.select("*", F.xxhash64(F.lit(seed), F.col("breed_id")).alias("_key"),
                        F.coalesce(F.col("breed_id"), F.lit("")).alias("_tie"))
    ranked = rank_within_groups(keyed, "weight_class", ["_key", "_tie"], rank="_rank")
    sizes = gold.groupBy("weight_class").agg(F.count(F.lit(1)).alias("_size"))
    quota = F.greatest(F.lit(1), F.round(F.lit(float(fraction)) * F.col("_size")).cast("bigint"))
    # One row per weight class on the right side.
    return ranked.join(sizes, "weight_class").where(F.col("_rank") <= quota) \
        .select("breed_id", "breed_name", "weight_class")
