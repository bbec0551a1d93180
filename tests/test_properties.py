"""Properties over generated histories: equivalent plans agree, outputs
partition their input, and input order does not matter."""

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import Window, functions as F

from medallion.operators.history import collapse_history, latest_non_null_window
from medallion.operators.ranking import rank_within_groups
from medallion.plans import breeds
from medallion.plans.layers import BreedLayers
from tests.compare import bag
from tests.history_rows import history_frame

TEXTS = st.sampled_from([None, "", "unknown", "Calm, Loyal", "Energetic, Gentle", "10 - 12 years",
                         "5 - 10", "0", "30 - 45", "Toy & Herding", "Spitz and Primitive Types"])
NAMES = st.sampled_from([None, "Alpha", "Bravo", "alpha", "Alpha "])
ROW = st.fixed_dictionaries({
    "id": st.sampled_from([None, "1", "2", "10", "269", "70"]),
    "load": st.sampled_from(["L1", "L2", "L3"]),
    "name": NAMES,
    "temperament": TEXTS, "life_span": TEXTS, "weight__metric": TEXTS, "breed_group": TEXTS,
    "image__url": st.sampled_from([None, "a", "b"]),
})
HISTORIES = st.lists(ROW, min_size=1, max_size=25)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _with_row_ids(rows):
    return [dict(r, _row_id=f"r{i:03d}") for i, r in enumerate(rows)]


@SETTINGS
@given(HISTORIES)
def test_aggregate_and_window_collapse_agree(spark, rows):
    h = history_frame(spark, _with_row_ids(rows))
    cols = ["name", "temperament", "life_span", "weight__metric", "breed_group", "image__url"]
    a = collapse_history(h, ["id"], ["_load_id", "_row_id"], cols)
    w = latest_non_null_window(h, ["id"], ["_load_id", "_row_id"], cols)
    assert bag(a.collect()) == bag(w.select(*a.columns).collect())


@SETTINGS
@given(HISTORIES)
def test_gold_and_quarantine_partition_silver(spark, rows):
    layers = BreedLayers(history_frame(spark, _with_row_ids(rows)))
    silver = bag([(r.id,) for r in layers.silver.collect()])
    split = bag([(r.breed_id,) for r in layers.gold.collect()] + [(r.id,) for r in layers.excluded.collect()])
    assert silver == split
    names = [r.breed_name for r in layers.gold.collect()]
    assert len(names) == len(set(names))


@SETTINGS
@given(HISTORIES)
def test_wide_table_forms_agree(spark, rows):
    gold = BreedLayers(history_frame(spark, _with_row_ids(rows))).gold
    exploded = breeds.gold_breed_attributes(gold)
    joined = breeds.gold_breed_attributes_by_join(gold)
    assert bag(exploded.collect()) == bag(joined.collect())


@SETTINGS
@given(HISTORIES, st.integers(min_value=1, max_value=5))
def test_order_and_partitioning_do_not_matter(spark, rows, parts):
    h = history_frame(spark, _with_row_ids(rows))
    base = bag(BreedLayers(h).silver.collect())
    shuffled = h.orderBy(F.rand(seed=parts)).repartition(parts)
    assert bag(BreedLayers(shuffled).silver.collect()) == base


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 10_000)), min_size=1, max_size=60,
                unique_by=lambda t: t[1]),
       st.integers(min_value=1, max_value=6))
def test_rank_within_groups_matches_row_number(spark, rows, parts):
    df = spark.createDataFrame(rows, "g string, k bigint")
    ours = rank_within_groups(df, "g", ["k"], rank="r", partitions=parts)
    ref = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy("k")))
    assert bag(ours.collect()) == bag(ref.select("g", "k", "r").collect())


def test_reloading_newest_snapshot_changes_only_lineage(spark, sf001):
    history = spark.read.parquet(f"{sf001}/breed_history.parquet")
    newest = history.agg(F.max("_load_id")).first()[0]
    again = history.where(F.col("_load_id") == newest).withColumn("_load_id", F.lit("9" * 10 + ".999999"))
    before = BreedLayers(history).silver
    after = BreedLayers(history.unionByName(again)).silver
    values = [c for c in before.columns if c not in ("load_id", "raw_row_id")]
    assert bag(before.select(*values).collect()) == bag(after.select(*values).collect())
    moved = after.where(F.col("load_id") == "9" * 10 + ".999999").count()
    assert moved == before.where(F.col("load_id") == newest).count()


MESSY = st.sampled_from([None, "", " Calm,\tLoyal ", "Calm, calm, CALM", "a,b", " x , y ", "1e3", "-5",
                         "M: 25-30; F: 20.5-25", "10.5 - 12.5", "1" * 30, "n/a", "Gentle, Energetic"])
MESSY_ROW = st.fixed_dictionaries({
    "id": st.sampled_from([None, "1", "2", "10"]),
    "load": st.sampled_from(["L1", "L2"]),
    "name": NAMES,
    "temperament": MESSY, "life_span": MESSY, "weight__metric": MESSY, "height__metric": MESSY,
})


@SETTINGS
@given(st.lists(MESSY_ROW, min_size=1, max_size=20))
def test_view_sql_and_dataframe_agree(spark, rows):
    from medallion.plans.views import current_state_sql
    h = history_frame(spark, _with_row_ids(rows))
    h.createOrReplaceTempView("generated_history")
    view = spark.sql(current_state_sql("generated_history", h.columns))
    assert bag(view.collect()) == bag(BreedLayers(h).silver.collect())
