"""Merge dispositions on small hand-built tables and on account snapshots."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tidewater.jobs import accounts
from tidewater.operators import merge as merges
from tidewater.operators.incremental import latest_per_key


def _h(row) -> tuple:
    return tuple(tuple(v) if isinstance(v, list) else v for v in row)


def test_upsert_overwrites_with_batch_nulls_and_keeps_absent_columns(spark):
    target = spark.createDataFrame([(1, "a", 10.0, "n1"), (2, "b", 20.0, "n2")], "k long, s string, v double, note string")
    batch = spark.createDataFrame([(2, None, 21.0), (3, "c", 30.0)], "k long, s string, v double")
    got = {tuple(r) for r in merges.merge_upsert(target, batch, ["k"]).collect()}
    assert got == {(1, "a", 10.0, "n1"), (2, None, 21.0, "n2"), (3, "c", 30.0, None)}


def test_delete_insert_replaces_whole_rows(spark):
    target = spark.createDataFrame([(1, "a", "n1"), (2, "b", "n2"), (2, "b2", "n3")], "k long, s string, note string")
    batch = spark.createDataFrame([(2, "x")], "k long, s string")
    got = sorted(tuple(r) for r in merges.merge_delete_insert(target, batch, ["k"]).collect())
    assert got == [(1, "a", "n1"), (2, "x", None)]


def test_null_key_fails_the_merge(spark):
    target = spark.createDataFrame([(1, "a")], "k long, s string")
    batch = spark.createDataFrame([(None, "x")], "k long, s string")
    with pytest.raises(Exception):
        merges.merge_delete_insert(target, batch, ["k"]).collect()


def test_dedup_keeps_latest_then_greatest_row(spark):
    # Made-up versions of one key: ties on the cursor are broken by the other columns.
    df = spark.createDataFrame(
        [(1, 5, "a"), (1, 5, "b"), (1, None, "z"), (2, None, "q"), (2, None, None)], "k long, c long, s string")
    got = {tuple(r) for r in merges.dedup_by_key(df, ["k"], ["c"]).collect()}
    assert got == {(1, 5, "b"), (2, None, "q")}


def test_history_from_snapshots_equals_merging_them_one_by_one(spark, tables_dir):
    snaps = spark.read.parquet(os.path.join(tables_dir, "account_snapshots.parquet"))
    one_pass = merges.scd2_from_snapshots(snaps, ["account_id"], "snapshot_at")
    times = [r[0] for r in snaps.select("snapshot_at").distinct().orderBy("snapshot_at").collect()]
    data_cols = [c for c in snaps.columns if c != "snapshot_at"]
    history = spark.createDataFrame([], snaps.drop("snapshot_at").schema).withColumn(
        "_valid_from", F.lit(None).cast("timestamp")).withColumn("_valid_to", F.lit(None).cast("timestamp"))
    for t in times:
        batch = snaps.where(F.col("snapshot_at") == F.lit(t)).select(*data_cols)
        history = merges.merge_scd2(history, batch, ["account_id"], t, full_snapshot=True).checkpoint()
    a = {_h(r) for r in one_pass.collect()}
    b = {_h(r) for r in history.select(*one_pass.columns).collect()}
    assert a == b


def test_history_intervals_never_overlap_and_as_of_matches_snapshot(spark, tables_dir):
    history = accounts.merge_scd2(spark, tables_dir).collect()
    spans = {}
    for r in history:
        spans.setdefault(r["account_id"], []).append((r["_valid_from"], r["_valid_to"]))
    for s in spans.values():
        s.sort(key=lambda x: x[0])
        for (f1, t1), (f2, _) in zip(s, s[1:]):
            assert t1 is not None and t1 <= f2
    snaps = spark.read.parquet(os.path.join(tables_dir, "account_snapshots.parquet"))
    t = accounts.AS_OF
    latest = snaps.where(F.col("snapshot_at") <= F.lit(t)).agg(F.max("snapshot_at")).first()[0]
    want = {_h(r) for r in snaps.where(F.col("snapshot_at") == F.lit(latest)).drop("snapshot_at").distinct().collect()}
    got_rows = accounts.scd2_as_of(spark, tables_dir).collect()
    assert {_h(r)[:-1] for r in got_rows} == want
    assert all(r["_valid_from"] <= latest for r in got_rows)
    assert isinstance(t, datetime) and t.tzinfo == timezone.utc


def test_lineage_ids_are_distinct_and_repeatable(spark, tables_dir):
    from tidewater.plans.destination import add_lineage

    snaps = spark.read.parquet(os.path.join(tables_dir, "account_snapshots.parquet"))
    rows = accounts.latest_snapshot(snaps)
    first = {r["_row_id"] for r in add_lineage(rows, "L1").collect()}
    again = {r["_row_id"] for r in add_lineage(rows, "L1").collect()}
    assert len(first) == rows.count() and first == again


def test_large_groups_of_copies_get_distinct_repeatable_ids(spark):
    from tidewater.plans.destination import add_lineage

    # Made-up rows for the test: one row repeated 3000 times beside 6000 distinct ones.
    rows = spark.createDataFrame([(0, "same")] * 3000 + [(i, f"r{i}") for i in range(1, 6001)],
                                 "id long, s string").repartition(7)
    first = add_lineage(rows, "L9").select("_row_id").collect()
    again = add_lineage(rows, "L9").select("_row_id").collect()
    assert len({r[0] for r in first}) == 9000
    assert {r[0] for r in first} == {r[0] for r in again}


def test_a_merge_shuffles_its_deduplicated_batch_once(spark):
    target = spark.range(50).withColumn("v", F.lit(1))
    batch = latest_per_key(spark.range(90).select((F.col("id") % 40 + 30).alias("id"), F.col("id").cast("int").alias("v")), ["id"], ["v"])
    merged = merges.merge_upsert(target, batch, ["id"])
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
    assert merged.count() == 70
