"""Master records, totals per filter, compact snapshots and recovered values, against plain Python."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from medallion.operators.levels import totals_at_every_level
from medallion.operators.phrases import mentioned_phrases, phrases_of
from medallion.plans import breeds, jobs, recovery
from medallion.sources import compact
from tests.history_rows import history_frame


def test_an_entity_counts_once_per_combination(spark):
    rng = random.Random(1)
    rows = [(i, sorted(rng.sample("abc", rng.randint(0, 3))), sorted(rng.sample(["x", "", "z"], rng.randint(0, 3))), i % 7) for i in range(80)]
    rows.append((99, None, ["x"], 1))
    frame = spark.createDataFrame(rows, "id long, g array<string>, t array<string>, n long")
    found = totals_at_every_level(frame, {"group": F.col("g"), "tag": F.col("t")}, {"entities": F.count("*"), "total": F.sum("n")})
    want = {}
    for i, groups, tags, n in rows:
        for key in itertools.product([*groups, None], [*tags, None]) if groups and tags else ():
            count, total = want.get(key, (0, 0))
            want[key] = (count + 1, total + n)
    got = [((r.group, r.tag), (r.entities, r.total)) for r in found.collect()]
    assert len(got) == len(want) and dict(got) == want


def test_a_text_is_cut_once_for_all_its_phrases(spark, capsys):
    """Cutting it again for every phrase takes time with the square of its length."""
    spark.range(1).select(phrases_of(F.col("id").cast("string"), [1, 2, 3]).alias("phrases")).explain()
    assert capsys.readouterr().out.count("regexp_extract_all(") == 1


def test_phrases_match_a_search_with_word_boundaries(spark):
    known = ["calm", "good-natured", "sweet tempered", "good", "éclair", "a - b", "calm natured"]
    texts = ["Calm, calmly", "good-natured", "good natured GOOD-NATURED!", "xcalm calm2 2calm", "Éclair—sweet  tempered", "sweet tempered",
             "so a - b.", "a -b", "calm\nnatured calm natured", "", None, "!!!", "1" * 20_000 + " calm"]
    rows = [(i, a, b, ["good"] if i % 3 else None) for i, (a, b) in enumerate(itertools.product(texts, texts))]
    frame = spark.createDataFrame(rows, "id long, one string, two string, own array<string>")
    found = mentioned_phrases(frame, ["id"], ["one", "two"], spark.createDataFrame([(k,) for k in known], "phrase string"), "phrase", "own")
    holds = lambda text, p: bool(re.search(rf"(?<![^\W_]){re.escape(p)}(?![^\W_])", (text or "").lower()))
    want = {(i, p, holds(a, p), holds(b, p)) for i, a, b, own in rows for p in known if p not in (own or []) and (holds(a, p) or holds(b, p))}
    assert {tuple(r) for r in found.select("id", "phrase", "in_one", "in_two").collect()} == want
    assert mentioned_phrases(frame, ["id"], ["one"], spark.createDataFrame([], "phrase string"), "phrase").isEmpty()


def test_a_field_that_only_a_duplicate_knows_reaches_the_master(spark, scratch_dir):
    rows = [dict(id="7", load="L1", name="Dale  Hound", image__url="a", origin=None), dict(id="12", load="L1", name="dale hound", image__url="b", origin="Dale"),
            dict(id="3", load="L2", name="Other", image__url="b", origin=None), dict(id="4", load="L2", name="Alone", image__url=None)]
    history_frame(spark, rows).write.parquet(f"{scratch_dir}/breed_history.parquet")
    found = {r.master_id: (r.n_ids, r.origin, r.breed_name) for r in jobs.breed_master(spark, scratch_dir).collect()}
    assert found == {"12": (3, "Dale", "Other"), "4": (1, "Nowhere", "Alone")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_compact_history_gives_back_every_row(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    raw = jobs.breed_layers(spark, path).bronze.select(*breeds.RAW_COLUMNS)
    stored = jobs.compact_history(spark, path)
    back = compact.expand_rows(stored, jobs.HISTORY_LINEAGE)
    assert back.columns == raw.columns and back.exceptAll(raw).isEmpty() and raw.exceptAll(back).isEmpty()
    assert stored.count() < raw.count()


def test_a_compact_copy_with_a_lost_or_changed_row_is_refused(spark):
    rows = spark.createDataFrame([("a", None, "1"), ("a", None, "1"), (None, "a", "2")], "x string, y string, load string")
    lineage = {"load": "load"}
    whole = compact.compact_rows(rows, ["x", "y"], lineage)
    assert whole.count() == 2
    compact.require_same_rows(compact.expand_rows(whole, lineage), rows)
    for broken in (whole.where("x is null"), whole.withColumn("y", F.lit("a"))):
        with pytest.raises(compact.ContentMismatch):
            compact.require_same_rows(compact.expand_rows(broken, lineage), rows)


def test_repairs_search_older_loads_first_and_then_the_imperial_text(spark):
    base = dict(name="A", life_span="unknown", weight__metric="0", weight__imperial="", height__metric="n/a", height__imperial="10 - 12")
    history = history_frame(spark, [
        dict(base, id="1", load="L1", life_span="9 - 11", weight__imperial="20"), dict(base, id="1", load="L2", life_span="99"), dict(base, id="1", load="L3"),
        dict(base, id=None, load="L1", height__imperial=None, weight__metric="4 - 5"), dict(base, id=None, load="L2", height__imperial=None),
        dict(base, id="2", load="L1", name=None)])
    found = {(r.id, r.field): (r.source, r.load_id, r.repair_text, r.min_value, r.max_value) for r in recovery.measurement_repair(history).collect()}
    assert found == {
        ("1", "life_span"): ("history", "L1", "9 - 11", 9.0, 11.0),
        ("1", "weight_metric"): ("imperial", "L1", "20", 20 * 0.45359237, 20 * 0.45359237),
        ("1", "height_metric"): ("imperial", "L3", "10 - 12", 10 * 2.54, 12 * 2.54),
        (None, "weight_metric"): ("history", "L1", "4 - 5", 4.0, 5.0)}
