"""Flattening keeps every value of a record, whatever its fields are called."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidewater.functions.json_paths import walk
from tidewater.operators import normalize

# Records made up for this test.
RECORDS = [
    '{"value": 7, "size": {"v_max": 2}, "Tags": ["a"], "parts": [{"value": 1}]}',
    '{"value": 8, "size": {"v_max": 2.5}, "tags": ["b", "c"], "parts": [{"value": 2}]}',
]


@pytest.fixture(scope="module")
def records(spark):
    rows = spark.createDataFrame(list(enumerate(RECORDS)), "id long, record string")
    return rows.withColumn("_v", F.parse_json("record")).withColumn("_row_id", F.col("id").cast("string"))


@pytest.fixture(scope="module")
def shape(records):
    return normalize.shape_of(normalize.leaf_values(records.select("id", "record"), ["id"]))


def test_fields_named_like_element_and_sibling_columns_keep_their_values(records, shape):
    flat = normalize.project(records, "_v", shape, ["id"]).orderBy("id").collect()
    assert [(r["value"], r["size__v_max"]) for r in flat] == [(7, 2.0), (8, 2.5)]


def test_arrays_keep_their_elements_in_each_spelling_of_their_key(records, shape):
    children = normalize.unnest(records, "_v", shape, "items", "_row_id", "_row_id", ["id"])
    assert sorted((r["id"], r["_list_idx"], r["value"]) for r in children["items__tags"].collect()) == [
        (0, 0, "a"), (1, 0, "b"), (1, 1, "c")]
    assert sorted((r["id"], r["value"]) for r in children["items__parts"].collect()) == [(0, 1), (1, 2)]


def test_a_walk_opens_each_object_once(spark, capsys):
    records = spark.createDataFrame([('{"a": {"b": 1}, "c": [2]}',)], "record string").select(F.parse_json("record").alias("v"))
    nodes = walk(records, "v", 2).select("segs")
    assert sorted(r["segs"] for r in nodes.collect()) == [["a"], ["a", "b"], ["c"], ["c", "[]"]]
    capsys.readouterr()
    nodes.explain()
    assert capsys.readouterr().out.count("map_entries(") == 2
