"""Names compared across rows against a plain-Python version."""

import random

import pytest
from pyspark.sql import functions as F

from landline.llm.frequent import compare_names


@pytest.mark.parametrize("most", [3, 1000])
def test_compare_names(spark, most):
    dealt = random.Random(5)
    rows = [(place, dealt.choice((0, 0, 0, place % 97)), place % 2, dealt.choice((1, 1, place)), dealt.choice((1, 1, 4))) for place in range(900)]
    rows += [(place, 7_000 + place % 50, 0, 7_000 + place % 50, 1) for place in range(900, 1_100)]
    rows += [rows[0]]
    cores, wholes = {}, {}
    for place, core, low, whole, copies in rows:
        cores.setdefault((core, low), set()).add(whole)
        wholes.setdefault((core, low, whole), []).append((place, copies))
    expected = sorted(
        (place, core, low, whole, sum(c for _, c in wholes[core, low, whole]), min(wholes[core, low, whole])[0] == place, len(cores[core, low]) > 1)
        for place, core, low, whole, _ in rows
    )
    table = spark.createDataFrame(rows, "place bigint, core bigint, low int, whole bigint, copies bigint")
    got = compare_names(table, F.struct("place"), most).select("place", "core", "low", "whole", "copies", "is_first", "mixed").collect()
    assert sorted(map(tuple, got)) == expected


def test_compare_no_names(spark):
    table = spark.createDataFrame([], "place bigint, core bigint, low int, whole bigint, copies bigint")
    assert compare_names(table, F.struct("place")).count() == 0


def test_places_are_grouped_once_by_core_and_once_by_whole(spark):
    table = spark.createDataFrame([(1, 2, 0, 3, 1)], "place bigint, core bigint, low int, whole bigint, copies bigint")
    plan = compare_names(table, F.struct("place"))._jdf.queryExecution().optimizedPlan().toString()
    assert sum(line.lstrip(" +-:").startswith("Window ") for line in plan.splitlines()) == 2
