"""Reconciling landing, history and layers, over small tables made up for the tests."""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from medallion.plans import audit, breeds, build, jobs, reconcile
from tests.compare import bag
from tests.history_rows import DEFAULTS, history_frame

LANDING = "file_id long, path string, load_id string, landed_at timestamp, content string"
RUNS = "load_id string, schema_name string, status long, inserted_at timestamp, schema_version_hash string"
DAY = datetime.datetime(2026, 1, 1)


def record(**values):
    """A landed record with the usual values; names with __ become nested objects."""
    out = {}
    for name, value in (DEFAULTS | values).items():
        parent, _, child = name.partition("__")
        if child:
            out.setdefault(parent, {})[child] = value
        else:
            out[name] = value
    return out


def landing(spark, *files):
    return spark.createDataFrame([(i, path, load, DAY, json.dumps(content)) for i, (path, load, content) in enumerate(files)], LANDING)


def test_landed_records_are_compared_with_the_rows_of_their_load_and_id(spark):
    history = history_frame(spark, [
        dict(id="1", load="L1", name="A"), dict(id="2", load="L1", name="B", _row_id="r1"), dict(id="2", load="L1", name="C", origin="X", _row_id="r2"),
        dict(id=None, load="L1", name=None), dict(id="3", load="L2", name="D")])
    files = landing(spark, ("a", "L1", [record(id=1, name="A"), record(id=2, name="B", origin="X"), record(id=2, name="B", origin="Z", life_span=None),
                                        record(id=3, name="D"), record(id=None, name=None), record(id=None, name="N")]), ("b", "L3", [record(id=9)]), ("c", "L1", []))
    runs = spark.createDataFrame([("L1", "s", 0, DAY, "h"), ("L1", "s", 0, DAY, "h"), ("L3", "s", 1, DAY, "h")], RUNS)
    found = {r.record_index: (r.id, r.problem, r.differing_columns) for r in reconcile.landed_but_not_in_history(files, runs, history).collect()}
    assert found == {1: ("2", "different", []), 2: ("2", "different", ["origin", "life_span"]), 3: ("3", "missing", None), 5: (None, "different", ["name"])}


def test_what_was_just_appended_is_in_the_history(spark, sf001):
    history, log = jobs.history_store(spark, sf001)
    files = jobs._landing_files(spark, sf001)
    appended = build.append_pending_loads(files, history, log)
    problems = reconcile.landed_but_not_in_history(files, log.read(), history.read())
    assert appended.loads and problems.where(F.col("load_id").isin(appended.loads)).isEmpty()


def test_clearing_carried_values_gives_the_last_row(spark, sf001):
    silver = {r.id: r.asDict() for r in jobs.silver_breeds(spark, sf001).collect()}
    raw = {(r.id, r._load_id, r._row_id): r.asDict() for r in jobs.bronze_breeds(spark, sf001).collect()}
    carried = {(r.id, r.field): r.value for r in jobs.carried_forward_values(spark, sf001).collect()}
    assert carried
    names = {"name": "breed_name", "weight__metric": "weight_metric", "image__url": "image_url", "perfect_for": "perfect_for", "origin": "origin"}
    for breed, row in silver.items():
        last = raw[breed, row["load_id"], row["raw_row_id"]]
        for field, column in names.items():
            assert last[field] == (None if (breed, field) in carried else row[column])
            assert carried.get((breed, field), row[column]) == row[column]


def test_every_id_has_one_outcome(spark, sf001):
    outcomes = {o: n for o, n in jobs.breed_accounting(spark, sf001).groupBy("outcome").count().collect()}
    layers = jobs.shared_layers(spark, sf001)
    assert outcomes["quarantined"] == layers.excluded.count()
    assert outcomes.get("dashboard", 0) + outcomes.get("accepted", 0) == layers.gold.count()
    layers.__dict__["excluded"] = layers.excluded.limit(1)
    with pytest.raises(build.DataCheckError):
        reconcile.breed_accounting(jobs._landing_files(spark, sf001), layers)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_the_preview_says_what_the_refresh_then_does(spark, data_root, scratch_dir, folder):
    path = f"{data_root}/{folder}"
    preview = {r.relation: tuple(r)[1:] for r in jobs.refresh_preview(spark, path, scratch_dir).collect()}
    history, log = jobs.history_store(spark, path, scratch_dir)
    assert history.appended() is None and log.read().count() == jobs._runs(spark, path).count()
    before = jobs.shared_layers(spark, path)
    old = {name: getattr(before, layer).collect() for name, (layer, _) in reconcile.GOLD_KEYS.items()}
    jobs.daily_refresh(spark, path, scratch_dir)
    for name, (_, key) in reconcile.GOLD_KEYS.items():
        of = lambda rows: {tuple(r[k] for k in key): next(iter(bag([r], 12))) for r in rows}
        a, b = of(old[name]), of(spark.table(f"dog_breeds_gold.{name}").collect())
        changed = sum(a[k] != b[k] for k in a.keys() & b.keys())
        assert preview[name] == (len(a), len(b), len(b.keys() - a.keys()), len(a.keys() - b.keys()), changed), name
    again = jobs.refresh_preview(spark, path, scratch_dir).collect()
    assert all(r.rows_before == r.rows_after and r[3:] == (0, 0, 0) for r in again)


def test_quarantine_history_compares_the_quarantine_of_each_load_with_the_one_before(spark, odd):
    history, runs = jobs._history(spark, odd), jobs._runs(spark, odd)
    want, before = {}, set()
    for load in audit.completed_load_ids(history, runs):
        excluded = breeds.gold_breeds_excluded(breeds.flag_quality(audit.current_state_as_of(history, load)))
        now = {(reason, r.id) for r in excluded.collect() for reason in r.exclusion_reasons}
        for reason in {reason for reason, _ in now | before}:
            of = lambda pairs: sum(1 for r, _ in pairs if r == reason)
            want[load, reason] = (of(now), of(now - before), of(before - now))
        before = now
    rows = jobs.quarantine_history(spark, odd).collect()
    assert len(rows) == len(want) and {tuple(r[:2]): tuple(r[2:]) for r in rows} == want
    assert audit.quarantine_history(history, runs.limit(0)).isEmpty()
