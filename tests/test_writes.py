"""Jobs that write: appends, exports, publishing and the incremental merge."""

import json
import pathlib

import pytest
from pyspark.sql import functions as F

from medallion.plans import breeds, build, jobs
from medallion.sources import exports
from medallion.sources.store import LoadLog, RawHistory, parquet_sql
from tests.compare import bag
from tests.history_rows import history_frame

# Made-up landed payloads for the tests: odd text, nested objects present,
# missing or null, numbers as ids, a file landing twice, junk content.
RECORDS_A = [
    {"id": 1, "name": "Café, \"Quoted\"", "temperament": "Calm, Loyal", "life_span": "10 - 12 years",
     "weight": {"imperial": "5", "metric": "2 - 3"}, "height": None, "image": {"url": "u1"}},
    {"id": "2", "name": "Line\nBreak ", "weight": {"metric": "30"}, "extra_key": "x"},
    {"name": "No id"},
]
RECORDS_B = [{"id": 1, "name": "Café, \"Quoted\"", "temperament": None, "weight": {"metric": "4"}}]


def landing_frame(spark):
    rows = [
        (1, "landing/L8/a.json", "L8", "2030-01-01 00:00:00", json.dumps(RECORDS_A)),
        (2, "landing/L8/a.json", "L8", "2030-01-01 00:00:05", json.dumps(RECORDS_A)),
        (3, "landing/L8/b.json", "L8", "2030-01-01 00:00:01", "[{\"id\": 3"),
        (4, "landing/L8/c.json", "L8", "2030-01-01 00:00:02", "[]"),
        (5, "landing/L9/a.json", "L9", "2030-01-02 00:00:00", json.dumps(RECORDS_B)),
    ]
    return spark.createDataFrame(rows, "file_id bigint, path string, load_id string, landed_at string, content string") \
        .withColumn("landed_at", F.to_timestamp("landed_at"))


def stores(spark, root, data_dir):
    log = LoadLog(spark, f"{root}/log", [f"{data_dir}/load_runs.parquet"])
    history = RawHistory(spark, f"{root}/history", [f"{data_dir}/breed_history.parquet"])
    return history, log


def test_append_is_idempotent_and_accepts_new_columns(spark, sf001, scratch_dir):
    history, log = stores(spark, scratch_dir, sf001)
    before = history.read().count()
    first = build.append_pending_loads(landing_frame(spark), history, log)
    assert first.loads == ["L8", "L9"]
    rows = {(r.id, r._load_id): r for r in first.rows.collect()}
    assert len(rows) == 4 and "extra_key" in first.rows.columns
    assert rows[("1", "L8")].weight__metric == "2 - 3" and rows[("1", "L8")].height__metric is None
    assert rows[("2", "L8")].name == "Line\nBreak " and rows[("2", "L8")].extra_key == "x"
    assert len({r._row_id for r in first.rows.collect()}) == 4
    again = build.append_pending_loads(landing_frame(spark), history, log)
    assert again.loads == [] and history.read().count() == before + 4
    with pytest.raises(build.LoadAlreadyCompleted):
        build.append_pending_loads(landing_frame(spark), history, log, load_ids=["L8"])
    old = history.read().where(F.col("_load_id") < "L")
    assert old.where(F.col("extra_key").isNotNull()).count() == 0


def test_layer_build_publishes_per_target_and_gates(spark, sf001):
    spark.sql("DROP TABLE IF EXISTS dog_breeds_gold.gold_breeds")  # other tests publish it in the same session
    sql = parquet_sql(f"{sf001}/breed_history.parquet")
    with pytest.raises(build.DataCheckError) as err:
        build.layer_build(spark, sql, target="dev", strict=True)
    assert "not_null_breed_history_name" in err.value.failures
    assert spark.catalog.tableExists("dog_breeds_gold_dev.gold_breeds")
    assert not spark.catalog.databaseExists("dog_breeds_gold") or \
        not spark.catalog.tableExists("dog_breeds_gold.gold_breeds")
    summary = build.layer_build(spark, sql, target="dev")
    assert {r.run_status for r in summary.collect()} == {"failed"}
    kinds = {r.relation: (r.namespace, r.kind, r.row_count) for r in summary.collect()}
    assert kinds["bronze_breeds"][:2] == ("dog_breeds_bronze_dev", "view")
    assert kinds["gold_breeds"][:2] == ("dog_breeds_gold_dev", "table")
    assert kinds["gold_breeds"][2] == jobs.gold_breeds(spark, sf001).count()
    view = spark.table("dog_breeds_silver_dev.silver_breeds")
    assert bag(view.collect()) == bag(jobs.silver_breeds(spark, sf001).collect())


def test_merge_and_append_in_any_order_equal_silver_over_the_extended_history(spark, sf001, scratch_dir):
    files = landing_frame(spark)
    history, log = stores(spark, scratch_dir, sf001)
    store = build.CurrentStateStore(spark, f"{scratch_dir}/state")
    late = build.CurrentStateStore(spark, f"{scratch_dir}/late")
    store.initialize(history)
    late.initialize(history)
    merged = bag(build.merge_landed_into_current(files, store, history, log).collect())
    build.append_pending_loads(files, history, log)
    expected = bag(breeds.silver_breeds(history.read()).collect())
    assert merged == expected
    assert bag(build.merge_landed_into_current(files, late, history, log).collect()) == expected
    assert bag(build.merge_landed_into_current(files, store, history, log).collect()) == expected
    versions = store.tables.attempts()
    build.merge_landed_into_current(files, store, history, log)
    assert store.tables.attempts() == versions


def test_keys_of_any_spelling_load_without_loss(spark, sf001, scratch_dir):
    # Made-up payloads: apostrophes, dots, case twins, and a flat key named like a nested one.
    record = {"id": 1, "name": "A", "Name": "B", "it's": "c", "a.b": "d", "x__y": "e", "weight__metric": "f",
              "weight": {"metric": "2 - 3", "it's": "g"}, "_load_id": "h"}
    rows = [(1, "p/L8/a.json", "L8", json.dumps([record])), (2, "p/L9/a.json", "L9", json.dumps([{"id": 2, "Name": "Z", "NAME": "Y"}]))]
    files = spark.createDataFrame(rows, "file_id bigint, path string, load_id string, content string") \
        .withColumn("landed_at", F.to_timestamp(F.lit("2030-01-01")))
    history, log = stores(spark, scratch_dir, sf001)
    for load in ("L8", "L9"):
        build.append_pending_loads(files, history, log, [load])
    found = {r["_load_id"]: r.asDict() for r in history.read().where("_load_id like 'L%'").collect()}
    first = found["L8"]
    assert (first["name"], first["it's"], first["a.b"], first["x__y"], first["weight__metric"], first["weight__it's"]) == \
        ("A", "c", "d", "e", "2 - 3", "g")
    assert {"B", "f", "h"} <= set(first.values())
    twin = next(k for k, v in first.items() if v == "B")
    assert found["L9"][twin] == "Z" and found["L9"]["name"] is None and "Y" in found["L9"].values()


def test_rejected_files_are_stored(spark, sf001, scratch_dir):
    history, log = stores(spark, scratch_dir, sf001)
    build.append_pending_loads(landing_frame(spark), history, log)
    stored = {(r.path, r.reason) for r in history.rejected().collect()}
    assert stored == {("landing/L8/a.json", "duplicate file"), ("landing/L8/b.json", "unparseable"),
                      ("landing/L8/c.json", "empty"), ("landing/L8/a.json", "missing id")}


def test_a_stop_before_the_load_log_appends_nothing_twice(spark, sf001, scratch_dir, monkeypatch):
    history, log = stores(spark, scratch_dir, sf001)
    before = history.read().count()

    def stop(*args):
        raise OSError("storage is away")

    with monkeypatch.context() as broken, pytest.raises(OSError):
        broken.setattr(LoadLog, "complete", stop)
        build.append_pending_loads(landing_frame(spark), history, log)
    result = build.append_pending_loads(landing_frame(spark), history, log)
    assert result.rows.count() == 4 and history.read().count() == before + 4


def test_an_unreadable_log_is_not_an_empty_one(spark, scratch_dir):
    log = LoadLog(spark, f"{scratch_dir}/log")
    assert log.completed_loads() == set()
    log.complete(["L1"], "s", ["a"])
    log.complete(["L1"], "s", ["a", "b"])
    assert log.read().count() == 1
    (pathlib.Path(scratch_dir) / "log" / "part-broken.parquet").write_text("not Parquet")
    with pytest.raises(Exception):
        log.completed_loads()


def test_clean_history_passes_the_checks_and_shows_every_column(spark, scratch_dir):
    rows = [dict(id=str(i), load="L1", name=name, temperament="Calm", breed_group="Toy", life_span="10 - 12",
                 weight__metric="2 - 3", height__metric="20 - 30") for i, name in enumerate(["A", "B", "B"])]
    path = f"{scratch_dir}/raw"
    history_frame(spark, rows).drop("perfect_for").write.parquet(f"{path}/1")
    later = history_frame(spark, [dict(rows[0], load="L2")]).withColumns({"perfect_for": F.lit("x"), "new_key": F.lit("y")})
    later.write.parquet(f"{path}/2")
    summary = build.layer_build(spark, parquet_sql(path), target="dev")
    assert {r.relation: r.row_count for r in summary.collect()}["bronze_breeds"] == 4 and summary.count() == 8
    # Two breeds share a name, which is only a warning.
    assert {r.run_status for r in summary.collect()} == {"passed"}
    bronze = spark.table("dog_breeds_bronze_dev.bronze_breeds")
    assert {"perfect_for", "new_key"} <= set(bronze.columns) and bronze.where("new_key = 'y'").count() == 1


def test_empty_csv_export_has_a_header(spark, scratch_dir):
    empty = spark.createDataFrame([], "id string, `a,b` string")
    assert "Python" not in exports.csv_lines(empty)._jdf.queryExecution().toString()
    exports.csv_export(empty, f"{scratch_dir}/csv")
    text = "".join(p.read_bytes().decode() for p in pathlib.Path(scratch_dir, "csv").glob("part-*"))
    assert text == 'id,"a,b"\r\n'


def test_daily_refresh_appends_then_publishes_prod(spark, sf001, scratch_dir):
    history, log = stores(spark, scratch_dir, sf001)
    files = landing_frame(spark)
    out = build.daily_refresh(spark, files, history, log)
    rows = {r.relation: r for r in out.collect()}
    assert rows["bronze_breeds"].namespace == "dog_breeds_bronze"
    assert rows["bronze_breeds"].row_count == history.read().count()
    assert rows["silver_breeds"].row_count == breeds.silver_breeds(history.read()).count()
    again = build.daily_refresh(spark, files, history, log)
    assert {(r.relation, r.row_count) for r in again.collect()} == {(r.relation, r.row_count) for r in out.collect()}


def test_a_merge_writes_only_the_buckets_of_its_ids(spark, sf001, scratch_dir):
    history, _ = stores(spark, scratch_dir, sf001)
    store = build.CurrentStateStore(spark, f"{scratch_dir}/state", bucket_rows=5)
    store.initialize(history)
    before = store.read_state()
    ids = [r.id for r in before.where("id is not null").orderBy("id").limit(3).collect()]
    news = history_frame(spark, [dict(id=i, load="9999999999.000000", name="Renamed") for i in [*ids, "brand new", None]])
    want = build.merge_states(before, build.state_from_rows(news)).collect()
    store.merge(build.state_from_rows(news), spark.createDataFrame([("made up for this test",)], "source string"))
    assert bag(store.read_state().collect()) == bag(want)
    attempt = store.tables.attempts()[-1]
    touched = {r._bucket for r in store.tables.read("buckets").where(F.col("_attempt") == attempt).collect()}
    parts = {p.name for p in pathlib.Path(scratch_dir, "state", "state", f"_attempt={attempt}").glob("_bucket=*")}
    assert parts == {f"_bucket={b}" for b in touched} and len(touched) <= 5 < store._versions().count()
