"""The most similar rows equal those of a comparison of all pairs."""

import random

import pytest

from medallion.operators.similar import most_similar

SCHEMA = "id string, tags array<string>, kg double"


def all_pairs(rows, k):
    """(key, position, similar_key, similarity), from every pair of rows."""
    sets = [(key, {t for t in tags or [] if t is not None}, kg) for key, tags, kg in rows]
    out = set()
    for key, tags, kg in sets:
        ranked = []
        for other, theirs, there in sets:
            if other != key and tags & theirs:
                unknown = kg is None or there is None
                ranked.append((-len(tags & theirs) / len(tags | theirs), unknown, 0 if unknown else round(abs(kg - there) * 10),
                               other is None, other or ""))
        out |= {(key, n, None if absent else other, -unlike)
                for n, (unlike, _, _, absent, other) in enumerate(sorted(ranked)[:k], 1)}
    return out


def made_up(seed, n, names, most):
    """Rows with few different tags and weights, so that ties abound; some lack a weight."""
    draw = random.Random(seed)
    rows = [(str(i), [draw.choice(names) for _ in range(draw.randint(0, most))],
             None if draw.random() < 0.15 else draw.randint(10, 400) / 10 if seed % 2 else float(draw.randint(1, 5)))
            for i in range(n)]
    return rows + [(None, [names[0], names[1]], 3.0), ("no list", None, 1.0), ("odd", [None, names[0], names[0]], None)]


@pytest.mark.parametrize("seed, most, longest", [(1, 5, 10), (2, 5, 10), (3, 8, 4), (4, 8, 4)])
def test_equals_all_pairs(spark, seed, most, longest):
    rows = made_up(seed, 250, ["", *"abcdefgh"], most)
    got = most_similar(spark.createDataFrame(rows, SCHEMA), "id", "tags", "kg", k=3, longest=longest)
    assert {tuple(r) for r in got.collect()} == all_pairs(rows, 3)


def test_copies_and_lonely_rows(spark):
    rows = [(f"{i:03}", ["calm"], 7.0) for i in range(300)] + [("alone", ["wild"], 7.0)]
    got = most_similar(spark.createDataFrame(rows, SCHEMA), "id", "tags", "kg", k=2).collect()
    assert {tuple(r) for r in got} == all_pairs(rows, 2)
    assert len(got) == 600


def test_empty_table(spark):
    assert most_similar(spark.createDataFrame([], SCHEMA), "id", "tags", "kg").collect() == []


def test_nothing_is_broadcast(spark, capsys):
    """Small files may hold tables that are too large for one machine's memory."""
    most_similar(spark.createDataFrame(made_up(1, 50, ["calm", "wild"], 2), SCHEMA), "id", "tags", "kg").explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
