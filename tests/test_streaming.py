"""Streaming jobs reach the batch results, with late loads and a restart."""

import json

from pyspark.sql import functions as F

from medallion.plans import breeds
from medallion.plans.audit import load_summary
from medallion.plans.checks import check_silver_duplicate_names
from medallion.plans.layers import BreedLayers
from medallion.sources.store import LoadLog, RawHistory
from medallion.streaming import history as sh
from medallion.streaming import landing as sl
from tests.compare import bag
from tests.history_rows import history_frame

NEW = [dict(id="1", load="L2", name="Alpha", temperament="Calm"),
       dict(id="2", load="L2", name="Shared", weight__metric="3 - 4"),
       dict(id="3", load="L2", name="Shared")]
LATE_OLDER = [dict(id="1", load="L1", name="Old Alpha", temperament="Energetic", life_span="1 - 2"),
              dict(id="4", load="L1", name="Delta")]
NEWEST = [dict(id="3", load="L3", name="Renamed"), dict(id="2", load="L3", name=None, weight__metric="")]


def _offer(spark, rows, folder):
    history_frame(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def _run(spark, start, source, schema, *args):
    q = start(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source), *args)
    q.awaitTermination()


def test_current_state_stream_with_late_loads_and_restart(spark, scratch_dir):
    source, sink, ckpt = f"{scratch_dir}/src", f"{scratch_dir}/sink", f"{scratch_dir}/ckpt"
    schema = history_frame(spark, NEW).schema
    _offer(spark, NEW, source)
    _offer(spark, LATE_OLDER, source)
    _run(spark, sh.start_current_state, source, schema, sink, ckpt)
    dupes = {r.breed_name for r in sh.duplicate_names(spark, sink).collect()}
    assert dupes == {"Shared"}
    _offer(spark, NEWEST, source)
    _run(spark, sh.start_current_state, source, schema, sink, ckpt)
    expected = BreedLayers(history_frame(spark, NEW + LATE_OLDER + NEWEST)).silver
    got = sh.read_current_state(spark, sink)
    assert bag(got.collect()) == bag(expected.collect())
    assert {r.id: r.breed_name for r in got.collect()}["1"] == "Alpha"
    assert sh.duplicate_names(spark, sink).count() == 0
    assert check_silver_duplicate_names(BreedLayers(history_frame(spark, NEW + LATE_OLDER + NEWEST))).count() == 0


def test_load_metrics_stream(spark, scratch_dir):
    source, sink, ckpt = f"{scratch_dir}/src", f"{scratch_dir}/sink", f"{scratch_dir}/ckpt"
    rows = NEW + LATE_OLDER + [dict(id=None, load="L2", name=None)]
    schema = history_frame(spark, NEW).schema
    _offer(spark, rows[:2], source)
    _run(spark, sh.start_load_metrics, source, schema, sink, ckpt)
    _offer(spark, rows[2:], source)
    _run(spark, sh.start_load_metrics, source, schema, sink, ckpt)
    got = {r.load_id: (r.rows, r.distinct_ids, r.null_name_rows) for r in sh.read_load_metrics(spark, sink).collect()}
    assert got == {"L2": (4, 3, 1), "L1": (2, 2, 0)}


def test_landing_stream_ingests_each_path_once(spark, sf001, scratch_dir):
    # Made-up landed payloads for the test.
    payload = json.dumps([{"id": 1, "name": "A", "weight": {"metric": "1 - 2"}}, {"id": 2, "name": "B"}])
    files = [(1, "p/L8/a.json", "L8", "2030-01-01 00:00:00", payload),
             (2, "p/L8/b.json", "L8", "2030-01-01 00:00:01", "not json"),
             (3, "p/L8/a.json", "L8", "2030-01-01 00:00:02", payload),
             (4, "p/L9/a.json", "L9", "2030-01-02 00:00:00", payload)]
    frame = spark.createDataFrame(files, "file_id bigint, path string, load_id string, landed_at string, content string") \
        .withColumn("landed_at", F.to_timestamp("landed_at"))
    log = LoadLog(spark, f"{scratch_dir}/log", [f"{sf001}/load_runs.parquet"])
    history = RawHistory(spark, f"{scratch_dir}/history", [f"{sf001}/breed_history.parquet"])
    source, ckpt = f"{scratch_dir}/src", f"{scratch_dir}/ckpt"
    for i, row in enumerate(files):
        frame.where(F.col("file_id") == row[0]).coalesce(1).write.mode("append").parquet(source)
        if i == 1:
            _run(spark, sl.start_landing_ingest, source, frame.schema, history, log, ckpt)
    _run(spark, sl.start_landing_ingest, source, frame.schema, history, log, ckpt)
    rows = sl.streamed_rows(history)
    assert sorted((r._load_id, r.id) for r in rows.collect()) == [("L8", "1"), ("L8", "2"), ("L9", "1"), ("L9", "2")]
    assert {(r.path, r.reason) for r in history.rejected().collect()} == {("p/L8/b.json", "unparseable")}
    assert not log.completed_loads() & {"L8", "L9"}
    sl.finish_loads(history, log)
    runs = log.read().where("load_id like 'L%'")
    assert sorted(r.load_id for r in runs.collect()) == ["L8", "L9"]
    summary = load_summary(history.read(), log.read()).where("load_id like 'L%'")
    assert sorted((r.load_id, r.rows) for r in summary.collect()) == [("L8", 2), ("L9", 2)]
    assert breeds.silver_breeds(history.read()).count() >= 2
