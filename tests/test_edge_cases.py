"""Edge cases: empty input, missing optional column, newer empty text, constant columns."""


from medallion.operators.analysis import correlation
from medallion.plans import checks, reports
from medallion.plans.layers import BreedLayers
from tests.history_rows import history_frame


def test_empty_history(spark):
    layers = BreedLayers(history_frame(spark, []))
    for df in (layers.silver, layers.gold, layers.excluded, layers.temperaments, layers.groups,
               layers.attributes, layers.weight_class_summary):
        assert df.count() == 0
    report = {r.check: r.status for r in checks.data_check_report(layers).collect()}
    assert len(report) == 38 and set(report.values()) == {"pass"}
    assert [tuple(r) for r in reports.flag_share(layers).collect()] == [
        ("good_for_families", 0, 0, None), ("good_for_apartments", 0, 0, None)]


def test_history_without_optional_column(spark):
    cols = ["id", "name", "temperament", "weight__metric", "_load_id", "_row_id"]
    layers = BreedLayers(history_frame(spark, [dict(id="1", load="L1", name="A")], cols))
    row = layers.silver.first()
    assert row.perfect_for is None and row.breed_group is None


def test_newer_empty_text_replaces_value(spark):
    rows = [dict(id="1", load="L1", name="A", weight__metric="5 - 10", temperament="Calm"),
            dict(id="1", load="L2", name="A", weight__metric="", temperament=None),
            dict(id="1", load="L2", name="A", weight__metric=None, temperament=None, _row_id="0-first")]
    row = BreedLayers(history_frame(spark, rows)).silver.first()
    assert row.weight_metric == "" and row.weight_metric_max_kg is None
    assert row.temperament_list == ["calm"]
    assert row.raw_row_id == "1-L2"


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, None)], "x double, y double")
    out = {r.measure: (r.n, r.correlation) for r in correlation(df, {"c": ("x", "y")}).collect()}
    assert out == {"c": (2, None)}
    one = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    assert correlation(one, {"c": ("x", "y")}).first().correlation is None


def test_view_sql_equals_dataframe_current_state(spark, odd):
    from medallion.plans import jobs
    from medallion.plans.views import current_state_sql
    from tests.compare import bag
    history = jobs._history(spark, odd)
    history.createOrReplaceTempView("odd_history_for_view_test")
    view = spark.sql(current_state_sql("odd_history_for_view_test", history.columns))
    assert bag(view.collect()) == bag(jobs.silver_breeds(spark, odd).collect())
