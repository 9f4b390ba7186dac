"""Jobs that check what loads leave behind, and runs of all due definitions."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pandas as pd
import pytest
from tidewater.plans.destination import Destination
from tidewater.plans.due import run_due
from tidewater.sources.rest import page_records
from tidewater.sources.sql import SqlSource

NOW = datetime(2025, 3, 12, 6, tzinfo=timezone.utc)


def instant(value):
    """A cursor as an instant, or None if it is not one."""
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return pd.Timestamp(value, unit="s", tz="UTC")
    at = pd.to_datetime(value, utc=True, errors="coerce") if isinstance(value, (str, datetime)) else pd.NaT
    return None if pd.isna(at) else at


def test_due_definitions_run_whatever_becomes_of_the_others(spark, tmp_path):
    spark.sql(f"CREATE DATABASE due_source LOCATION '{tmp_path}/db'")
    spark.range(3).selectExpr("id % 2 AS id", "id AS at").write.saveAsTable("due_source.orders")
    spark.sql("ALTER TABLE due_source.orders SET TBLPROPERTIES ('primary_key' = 'id')")

    def definition(spec_id, config, disposition="append", run_id=None, due=True):
        return (spec_id, spec_id, "sql_database", json.dumps(config), '{"connection_string": "made-up"}', "raw", disposition,
                None, None, True, due, run_id, None)

    specs = spark.createDataFrame([
        definition("all", {}, run_id="run-1"), definition("idle", {}, due=False), definition("lost", {"tables": ["gone"]}, run_id=""),
        definition("merged", {"tables_config": [{"name": "orders", "incremental": {"cursor_path": "at"}}]}, "merge"),
        definition("skipped", {"tables": ["gone"]}, "skip"), definition("wrong", {}, "upsert")],
        "spec_id string, name string, source_type string, source_config string, source_credentials string, dataset_name string, "
        "write_disposition string, merge_strategy string, schedule string, enabled boolean, trigger_now boolean, "
        "pending_run_id string, last_run_at timestamp")
    told = []
    reports = run_due(spark, specs, NOW, lambda row: Destination(spark, f"{tmp_path}/lake/{row['spec_id']}"),
                      {"sql": lambda _: SqlSource.connect(spark, "catalog:spark_catalog.due_source")}, told.append)
    assert [(r.pipeline_id, r.run_id, r.status, r.rows_loaded) for r in reports] == [
        ("all", "run-1", "success", 3), ("lost", None, "failed", 0), ("merged", None, "success", 2), ("skipped", None, "success", 0),
        ("wrong", None, "failed", 0)]
    assert [r.status for r in told if r.pipeline_id == "all"] == ["running", "success"]
    assert sorted(r.pipeline_id for r in told if r.status != "running") == ["all", "lost", "merged", "skipped", "wrong"]
    merged = Destination(spark, f"{tmp_path}/lake/merged").read("raw", "orders")
    assert sorted((r.id, r["at"]) for r in merged.collect()) == [(0, 2), (1, 1)]
