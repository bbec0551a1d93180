"""Column functions on edge-case text."""

import pytest
from pyspark.sql import functions as F

from medallion.functions.rules import bucketize
from medallion.functions.text import (
    normalize_tags, range_midpoint, text_max_number, text_min_number, whole_number_bounds,
)
from medallion.plans.breeds import breed_groups


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("x")).first().x


@pytest.mark.parametrize("text,lo,hi", [
    ("M: 25-30; F: 20-25", 20.0, 30.0),
    (".5-1,200", 1.0, 200.0),
    ("-5", 5.0, 5.0),
    ("1e3", 1.0, 3.0),
    ("n/a", None, None),
    (None, None, None),
    ("55.0–62.6", 55.0, 62.6),
])
def test_numbers_in_text(spark, text, lo, hi):
    assert one(spark, text_min_number, text) == lo
    assert one(spark, text_max_number, text) == hi


def test_whole_bounds_round_half_away_and_overflow(spark):
    df = spark.createDataFrame([("10.5 - 12.5",), ("1" * 30,)], "v string")
    lo, hi = whole_number_bounds("v")
    rows = df.select(lo.alias("lo"), hi.alias("hi")).collect()
    assert (rows[0].lo, rows[0].hi) == (11, 13)
    assert (rows[1].lo, rows[1].hi) == (None, None)


def test_midpoint_scaled_rounding(spark):
    df = spark.createDataFrame([(0.1, 6.6), (10.0, 12.0), (None, 3.0)], "a double, b double")
    got = [r.m for r in df.select(range_midpoint("a", "b").alias("m")).collect()]
    assert got == [3.4, 11.0, None]


@pytest.mark.parametrize("text,tags", [
    ("Calm, calm, Loyal", ["calm", "loyal"]),
    ("a,b", ["a,b"]),
    ("Quiet, Smart, ", ["quiet", "smart,"]),
    ("\tAlert, Brave ", ["alert, brave"]),
    ("Alert,  Brave\t", ["alert", "brave"]),
    ("", [""]),
    (None, []),
])
def test_tags(spark, text, tags):
    assert one(spark, normalize_tags, text) == tags


@pytest.mark.parametrize("label,groups", [
    ("A AND B", ["A", "B"]),
    ("Highland", ["Highland"]),
    ("Toy &", ["Toy", ""]),
    ("Herding|Working", ["Herding", "Working"]),
    ("Pastoral/Herding", ["Pastoral", "Herding"]),
    ("mixed breed", ["mixed breed"]),
    ("Mixed breed", ["Mixed"]),
    ("Spitz and Primitive Types", ["Spitz", "Primitive"]),
    ("Spitz-type / Spitz", ["Spitz"]),
    ("Scent Hound", ["Scenthound"]),
    ("Band of brothers", ["Band of brothers"]),
    (None, None),
])
def test_groups(spark, label, groups):
    assert one(spark, breed_groups, label) == groups


def test_bucketize_upper_inclusive(spark):
    df = spark.createDataFrame([(v,) for v in [None, 10.0, 10.1, 25.0, 45.0, 45.1]], "w double")
    expr = bucketize("w", [10, 25, 45], ["S", "M", "L", "G"], "U")
    assert [r.c for r in df.select(expr.alias("c")).collect()] == ["U", "S", "M", "M", "L", "G"]
