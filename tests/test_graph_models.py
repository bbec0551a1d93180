"""Graph, sketch, sampling and learned outputs against brute force or held-out data."""

import random
import statistics
import unicodedata
from collections import Counter

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from medallion.operators.graph import connected_components_by_keys, modularity_communities
from medallion.plans import breeds, graphs, jobs, models, reports
from medallion.plans.reports import latest_verdicts


def _norm(name):
    return " ".join(unicodedata.normalize("NFKC", name).lower().split())


def brute_clusters(rows):
    parent = {r.id: r.id for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for r in rows:
        by_key.setdefault(("n", _norm(r.breed_name)), []).append(r.id)
        if r.image_url is not None:
            by_key.setdefault(("i", r.image_url), []).append(r.id)
    for ids in by_key.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for i in parent:
        comps.setdefault(find(i), []).append(i)
    return {i: (min(ids), len(ids)) for ids in comps.values() if len(ids) > 1 for i in ids}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_identity_clusters_match_union_find(spark, data_root, folder):
    layers = jobs.breed_layers(spark, f"{data_root}/{folder}")
    rows = layers.silver.where(F.col("id").isNotNull()).select("id", "breed_name", "image_url").collect()
    got = {r.id: (r.cluster_id, r.cluster_size) for r in graphs.breed_identity_clusters(layers).collect()}
    assert got == brute_clusters(rows)


def test_a_long_chain_is_one_component(spark):
    order = random.Random(1).sample(range(300), 300)
    links = [(order[i], k) for i in range(300) for k in (i, i + 1)]
    out = connected_components_by_keys(spark.createDataFrame(links, "node long, key long"), "node", "key")
    assert out.count() == 300 and {r.component for r in out.collect()} == {0}


def test_modularity_splits_two_cliques(spark):
    edges = [("a", "b", 3.0), ("b", "c", 3.0), ("a", "c", 3.0), ("x", "y", 3.0), ("y", "z", 3.0),
             ("x", "z", 3.0), ("c", "x", 0.5)]
    out = modularity_communities(spark.createDataFrame(edges, "s string, d string, w double"), "s", "d", "w")
    comm = {r.node: r.community for r in out.collect()}
    assert comm == {"a": "a", "b": "a", "c": "a", "x": "x", "y": "x", "z": "x"}


def test_trait_communities_cover_every_trait(spark, sf001):
    layers = jobs.breed_layers(spark, sf001)
    out = graphs.trait_communities(layers)
    traits = {r.trait for r in layers.temperaments.select("trait").distinct().collect()}
    assert {r.trait for r in out.collect()} == traits


def test_approx_distinct_within_five_percent(spark, sf01):
    layers = jobs.breed_layers(spark, sf01)
    exact = {r._load_id: r.n for r in layers.bronze.groupBy("_load_id").agg(F.count_distinct("id").alias("n")).collect()}
    for r in reports.approx_distinct_breeds_per_load(layers).collect():
        assert abs(r.distinct_ids_estimate - exact[r.load_id]) <= 0.05 * exact[r.load_id]


def test_approx_top_traits_bounds(spark, sf01):
    layers = jobs.breed_layers(spark, sf01)
    true = Counter(t for r in layers.silver.select("temperament_list").collect() for t in r.temperament_list)
    total = sum(true.values())
    got = {r.trait: r.approx_breeds for r in reports.approx_top_traits(layers).collect()}
    assert len(got) == min(20, len(true))
    for trait, approx in got.items():
        assert abs(approx - true[trait]) <= 0.01 * total
    kth = sorted(true.values(), reverse=True)[min(20, len(true)) - 1]
    assert all(t in got for t, n in true.items() if n > kth + 0.02 * total)


def test_approx_quantiles_rank_error(spark, sf01):
    layers = jobs.breed_layers(spark, sf01)
    values = {c: sorted(float(r[c]) for r in layers.silver.select(c).collect() if r[c] is not None)
              for c in breeds.MEASURE_COLUMNS}
    for r in reports.approx_measure_quantiles(layers).collect():
        vals = values[r.column_name]
        n = len(vals)
        assert r.value in vals
        below = sum(v < r.value for v in vals)
        at_or_below = sum(v <= r.value for v in vals)
        assert below <= (r.quantile + 0.01) * n and at_or_below >= (r.quantile - 0.01) * n


def test_review_sample_sizes_and_reproducibility(spark, sf01):
    layers = jobs.breed_layers(spark, sf01)
    sample = reports.review_sample_by_class(layers, fraction=0.1, seed=3)
    sizes = Counter(r.weight_class for r in layers.gold.select(breeds.weight_class().alias("weight_class")).collect())
    got = Counter(r.weight_class for r in sample.collect())
    for cls, size in sizes.items():
        want = max(1, int(0.1 * size + 0.5))
        assert got[cls] == want
    again = reports.review_sample_by_class(layers, fraction=0.1, seed=3)
    assert {r.breed_id for r in again.collect()} == {r.breed_id for r in sample.collect()}
    other = reports.review_sample_by_class(layers, fraction=0.1, seed=4)
    assert {r.breed_id for r in other.collect()} != {r.breed_id for r in sample.collect()}


@pytest.mark.parametrize("flag,prob,verdict", [("good_for_families", "p_family", "family_ok"),
                                               ("good_for_apartments", "p_apartment", "apartment_ok")])
def test_flag_models_held_out_auc(spark, sf01, flag, prob, verdict):
    layers = jobs.breed_layers(spark, sf01)
    reviews = jobs.read_table(spark, sf01, "flag_reviews")
    out = models.flag_model(layers, reviews, flag, prob, "pred")
    assert out.count() == layers.gold.count()
    assert out.where((F.col(prob) < 0) | (F.col(prob) > 1)).count() == 0
    held = out.join(latest_verdicts(reviews), "breed_id") \
        .where(models.held_out("breed_id") & F.col(verdict).isNotNull()) \
        .select(F.col(prob).alias("rawPrediction"), F.col(verdict).cast("double").alias("label"))
    assert BinaryClassificationEvaluator().evaluate(held) >= 0.70


def test_weight_model_held_out_error(spark, sf01):
    layers = jobs.breed_layers(spark, sf01)
    model, gold = models.weight_imputation_model(layers)
    held = models.predict_weight(model, gold.where(models.held_out("breed_id") & F.col("weight_metric_max_kg").isNotNull()
                                                   & F.col("height_metric_max_cm").isNotNull()))
    errors = [abs(r.predicted_weight_max_kg - r.weight_metric_max_kg) / r.weight_metric_max_kg for r in held.collect()]
    assert statistics.median(errors) <= 0.35
    out = models.impute_missing_weights(layers)
    assert out.where(F.col("predicted_weight_max_kg") <= 0).count() == 0


def test_trait_profile_clusters_cover_gold(spark, sf001):
    layers = jobs.shared_layers(spark, sf001)
    out = models.trait_profile_clusters(layers, k=4)
    rows = out.collect()
    assert len(rows) == layers.gold.count()
    assert len({r.cluster for r in rows}) <= 4
    sizes = Counter(r.cluster for r in rows)
    assert all(r.cluster_size == sizes[r.cluster] for r in rows)


@pytest.mark.parametrize("verdicts,expected", [([], 0.5), ([True] * 3, 1.0), ([False], 0.0), ([True, False, False], None), ([True, True, False, False, True], None)])
def test_flag_models_need_few_labels(spark, sf001, verdicts, expected):
    layers = jobs.shared_layers(spark, sf001)
    ids = [r.breed_id for r in layers.gold.where(~models.held_out("breed_id")).orderBy("breed_id").limit(len(verdicts)).collect()]
    reviews = spark.createDataFrame([(i, b, v, v) for i, (b, v) in enumerate(zip(ids, verdicts))],
                                    "review_id long, breed_id string, family_ok boolean, apartment_ok boolean") \
        .withColumns({"reviewed_at": F.current_timestamp(), "reviewer": F.lit("made up for this test")})
    rows = models.flag_model(layers, reviews, "good_for_apartments", "p", "predicted").collect()
    assert len(rows) == layers.gold.count() and all(0 <= r.p <= 1 and r.predicted == (r.p >= 0.5) for r in rows)
    assert expected is None or {r.p for r in rows} == {expected}
