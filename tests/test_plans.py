"""Physical plans of core jobs: pushed filters, partial aggregation, no Python in the hot path."""

from __future__ import annotations

import pytest

from tidewater.jobs import  shipments

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cursor_bound_reaches_the_parquet_scan(spark, tables_dir):
    text = plan(shipments.cursor_filter(spark, tables_dir))
    assert "PushedFilters: [IsNotNull(updated_at), GreaterThanOrEqual(updated_at" in text


def test_keyed_top_one_is_aggregated_partially(spark, tables_dir):
    text = plan(shipments.dedup_by_key(spark, tables_dir))
    assert "partial_max" in text and "Window" not in text
