"""Operators on small rows built here, including NULLs and repeated keys."""

from pyspark.sql import functions as F

from landline.operators.indexing import dense_index
from landline.operators.json_flatten import json_flatten
from landline.operators.latest import pick_per_key
from landline.operators.lists import sorted_value_list
from landline.operators.merge import merge_upsert


def test_pick_per_key_orders_nulls_first_and_breaks_ties(spark):
    df = spark.createDataFrame(
        [("a", None, "x"), ("a", 1, "y"), ("b", 2, "p"), ("b", 2, "q"), (None, 5, "n")],
        "k string, o int, v string",
    )
    latest = {r.k: r.v for r in pick_per_key(df, ["k"], [F.col("o")], largest=True).collect()}
    first = {r.k: r.v for r in pick_per_key(df, ["k"], [F.col("o")], largest=False).collect()}
    assert latest == {"a": "y", "b": "q", None: "n"}
    assert first == {"a": "x", "b": "p", None: "n"}


def test_sorted_value_list_keeps_repeats_and_null_only_groups(spark):
    df = spark.createDataFrame(
        [("c1", "savings"), ("c1", "checking"), ("c1", "savings"), ("c2", None), ("c3", "Zed"), ("c3", "alpha")],
        "customer_id string, account_type string",
    )
    got = {r.customer_id: (r.types, r.n) for r in
           sorted_value_list(df, ["customer_id"], "account_type", "types", ", ", "n").collect()}
    assert got == {"c1": ("checking, savings, savings", 3), "c2": (None, 1), "c3": ("Zed, alpha", 2)}


def test_dense_index_on_empty_input(spark):
    assert dense_index(spark.range(0), [F.col("id")]).count() == 0


def test_merge_upsert_inserts_updates_and_keeps_unmatched(spark):
    target = spark.createDataFrame([(1, "old", 1), (2, "keep", 1), (None, "orphan", 1)], "id int, v string, seq int")
    source = spark.createDataFrame([(1, None, 3), (1, "older", 2), (3, "new", 1), (None, "loose", 9)],
                                   "id int, v string, seq int")
    got = sorted((r.id or 0, r.v or "", r.seq) for r in merge_upsert(target, source, ["id"], [F.col("seq")]).collect())
    assert got == [(0, "loose", 9), (0, "orphan", 1), (1, "", 3), (2, "keep", 1), (3, "new", 1)]


def test_json_flatten_objects_arrays_and_outer(spark):
    df = spark.createDataFrame([(1, '{"a": 1, "b": [2, 3]}'), (2, "[]"), (3, "7")], "id int, s string").select(
        "id", F.parse_json("s").alias("v"))
    flat = json_flatten(df, "v", "x")
    assert sorted((r.id, r.x_key) for r in flat.collect()) == [(1, "a"), (1, "b")]
    nested = json_flatten(flat.where("x_key = 'b'"), "x_value", "y")
    assert sorted(r.y_pos for r in nested.collect()) == [0, 1]
    assert json_flatten(df, "v", "x", outer=True).where("id = 2").count() == 1
