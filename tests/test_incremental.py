"""Distributed helpers of incremental loading against plain windows, on skewed keys."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewater.operators import incremental as inc


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(7)
    # Made-up rows for the test: key 0 holds a third of them.
    rows = [(0 if i % 3 == 0 else rng.randrange(1, 200), i, rng.choice([None, rng.randrange(1000)])) for i in range(3000)]
    return spark.createDataFrame(rows, "k long, t long, v long")


@pytest.mark.parametrize("parts", [1, 5, 13])
def test_previous_in_key_equals_lag(spark, skewed, parts):
    got = inc.previous_in_key(skewed, ["k"], ["t"], "v", "prev", partitions=parts)
    want = skewed.withColumn("prev", F.lag("v").over(Window.partitionBy("k").orderBy("t")))
    assert {tuple(r) for r in got.select("k", "t", "prev").collect()} == \
        {tuple(r) for r in want.select("k", "t", "prev").collect()}


@pytest.mark.parametrize("parts", [1, 4, 9])
def test_exclusive_running_max_equals_window(spark, skewed, parts):
    got = inc.exclusive_running_max(skewed, ["t"], "v", "m", partitions=parts)
    w = Window.orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    want = skewed.withColumn("m", F.max("v").over(w))
    assert {tuple(r) for r in got.select("t", "m").collect()} == {tuple(r) for r in want.select("t", "m").collect()}


def test_split_bounds_cover_every_row_evenly(spark, tables_dir):
    rows = spark.read.parquet(os.path.join(tables_dir, "shipment_extracts.parquet"))
    splits = inc.split_bounds(rows, "updated_at", 16).orderBy("split").collect()
    n = rows.where(F.col("updated_at").isNotNull()).count()
    assert [s["split"] for s in splits] == list(range(16))
    assert sum(s["rows"] for s in splits) == n
    assert all(abs(s["rows"] - n / 16) <= 0.01 * n for s in splits)
    assert all(a["upper"] == b["lower"] for a, b in zip(splits, splits[1:]))
    lo, hi = rows.agg(F.min("updated_at"), F.max("updated_at")).first()
    assert splits[0]["lower"] == lo and splits[-1]["upper"] == hi


def test_cursor_bound_text_is_an_instant(spark):
    df = spark.createDataFrame([(1,)], "x long").select(
        F.lit("2025-02-14T23:30:00").cast("timestamp").alias("ts"))
    assert inc.cursor_filter(df, "ts", "2025-02-15T00:00:00+01:00").count() == 1
    assert inc.cursor_filter(df, "ts", "2025-02-15T00:00:00Z").count() == 0
    with pytest.raises(ValueError):
        inc.cursor_filter(df, "missing", "2025-01-01")


@pytest.mark.parametrize("parts", [1, 6, 17])
def test_previous_values_in_key_equal_a_bounded_window(spark, skewed, parts):
    got = inc.previous_values_in_key(skewed.where(F.col("v").isNotNull()), ["k"], ["t"], "v", 4, "prev",
                                     partitions=parts)
    w = Window.partitionBy("k").orderBy("t").rowsBetween(-4, -1)
    want = skewed.where(F.col("v").isNotNull()).withColumn("prev", F.collect_list("v").over(w))
    assert {(r["t"], tuple(r["prev"])) for r in got.collect()} == {(r["t"], tuple(r["prev"])) for r in want.collect()}


def test_previous_values_in_key_carry_rows_of_few_partitions(spark, skewed):
    got = inc.previous_values_in_key(skewed.where(F.col("v").isNotNull()), ["k"], ["t"], "v", 4, "prev", partitions=6)
    plan = got._jdf.queryExecution().analyzed().toString()
    carried = [line for line in plan.splitlines() if "collect_list(_pv_tail" in line and "windowframe" in line]
    assert carried and all("RowFrame, -4, -1" in line for line in carried)
