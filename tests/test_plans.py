"""Physical-plan properties: shuffles, pruning, and no Python in the layers."""

import contextlib
import io

from medallion.plans import jobs


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_current_state_is_one_shuffle_without_python(spark, sf001):
    plan = plan_text(jobs.silver_breeds(spark, sf001))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert plan.count("Exchange hashpartitioning(id") == 1


def test_wide_table_adds_no_shuffle_beyond_the_layers(spark, sf001):
    gold = plan_text(jobs.gold_breeds(spark, sf001))
    wide = plan_text(jobs.gold_breed_attributes(spark, sf001))
    assert wide.count("Exchange") == gold.count("Exchange")


def test_scan_reads_only_needed_columns(spark, sf001):
    narrow = jobs.approx_distinct_breeds_per_load(spark, sf001)
    scan = [line for line in plan_text(narrow).splitlines() if "ReadSchema" in line]
    assert scan and all("description" not in line for line in scan)


def test_written_layers_leave_the_long_texts_out(spark, sf001):
    layers = jobs.shared_layers(spark, sf001)
    assert "description" not in layers.flagged.columns and "breed_history" not in plan_text(layers.gold)
    assert "breed_history" not in plan_text(jobs.gold_layers(spark, sf001).gold)


def test_snapshot_diff_scans_the_history_once(spark, sf001):
    assert plan_text(jobs.snapshot_diff(spark, sf001)).count("FileScan") == 1
