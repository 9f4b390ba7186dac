"""Loads: dispositions, cursor state, idempotent reruns, failure reports, SQL sources."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime, timezone

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidewater.jobs import loads
from tidewater.plans.destination import LOAD_ID, Destination
from tidewater.plans.load import TableLoad, load_tables
from tidewater.sources.sql import SqlSource


def _dest(spark):
    return Destination(spark, tempfile.mkdtemp(prefix="dest-"))


def test_cursor_loads_keep_marks_and_drop_rows_already_loaded(spark):
    dest = _dest(spark)
    # Made-up rows for the test: a tie at the mark, a late row and a null cursor.
    first = spark.createDataFrame([(1, 10, "a"), (2, 20, "b"), (3, None, "c")], "id long, c long, s string")
    second = spark.createDataFrame([(1, 10, "a"), (2, 20, "b"), (4, 20, "d"), (5, 15, "e"), (6, 30, "f")],
                                   "id long, c long, s string")
    for load_id, batch in (("L1", first), ("L2", second)):
        report = load_tables(dest, "ds", load_id, [TableLoad("t", lambda b=batch: b, "append", cursor="c")])
        assert report.status == "success"
    rows = {(r["id"], r[LOAD_ID]) for r in dest.read("ds", "t").collect()}
    assert rows == {(1, "L1"), (2, "L1"), (3, "L1"), (4, "L2"), (6, "L2")}
    assert dest.last_mark("ds", "t", "c") == 30
    empty = spark.createDataFrame([], "id long, c long, s string")
    assert load_tables(dest, "ds", "L3", [TableLoad("t", lambda: empty, "append", cursor="c")]).status == "success"
    assert dest.last_mark("ds", "t", "c") == 30


def test_rerun_of_a_load_replaces_its_rows_and_a_finished_one_is_skipped(spark):
    dest = _dest(spark)
    batch = spark.createDataFrame([(i,) for i in range(10)], "id long")
    partial = batch.limit(3).withColumn(LOAD_ID, F.lit("L1"))
    partial.write.partitionBy(LOAD_ID).parquet(dest.path("ds", "t"))
    for _ in range(2):
        assert load_tables(dest, "ds", "L1", [TableLoad("t", lambda: batch, "append")]).status == "success"
    assert dest.read("ds", "t").count() == 10


def test_skip_never_builds_its_source_and_failures_are_reported(spark):
    dest = _dest(spark)

    def boom():
        raise RuntimeError("token secret-value-123 rejected by postgresql://u:pw-9@host/db")

    report = load_tables(dest, "ds", "L1", [TableLoad("a", boom, "skip")])
    assert report.status == "success" and report.tables == {"a": 0}
    report = load_tables(dest, "ds", "L2", [TableLoad("b", boom, "append")], secrets=["secret-value-123"])
    assert report.status == "failed" and report.rows_loaded == 0
    assert "secret-value-123" not in report.error_message and "pw-9" not in report.error_message


def test_rest_incremental_load_matches_the_records(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    pages = pd.read_parquet(os.path.join(folder, "api_pages.parquet"))
    ok = pages[(pages.http_status == 200) & (pages.resource == "contacts")]

    def records(p):
        kept = p.sort_values(["fetched_at", "response_id"]).drop_duplicates(["spec_id", "resource", "request_url", "body"])
        out = []
        for rid, body in zip(kept.response_id, kept.body):
            for i, rec in enumerate(json.loads(body)):
                out.append((rid, i, rec))
        return out

    split = pd.Timestamp(datetime(2025, 2, 15, tzinfo=timezone.utc))
    run1 = records(ok[ok.fetched_at < split])
    marks = [r["modified"] for _, _, r in run1 if isinstance(r.get("modified"), (int, float))]
    m = max(marks)
    at_mark = {json.dumps(r, sort_keys=True) for _, _, r in run1 if r.get("modified") == m}
    run2 = [(rid, i, r) for rid, i, r in records(ok) if isinstance(r.get("modified"), (int, float))
            and r["modified"] >= m and json.dumps(r, sort_keys=True) not in at_mark]
    want = {(1, rid, i, r.get("contactId"), r.get("modified")) for rid, i, r in run1}
    want |= {(2, rid, i, r.get("contactId"), r.get("modified")) for rid, i, r in run2}
    got = {tuple(r) for r in loads.rest_incremental_load(spark, folder).collect()}
    assert got == want


def test_jdbc_table_is_read_in_parallel_ranges(spark):
    url = "jdbc:derby:memory:tidewater_split;create=true"
    # Made-up rows for the test, with null split values.
    rows = spark.createDataFrame([(i, None if i % 50 == 0 else i * 3) for i in range(1000)], "id int, v int")
    rows.write.mode("overwrite").jdbc(url, "SPLITS")
    source = SqlSource.connect(spark, url, schema="APP")
    bounds = source.range_bounds("SPLITS", "v", 8)
    spark.createDataFrame([(1000, -5), (1001, 9999)], "id int, v int").write.mode("append").jdbc(url, "SPLITS")
    df = source.scan_ranges("SPLITS", "v", bounds, "part")
    assert df.rdd.getNumPartitions() == 9
    assert sorted(r["id"] for r in df.collect()) == list(range(1002))
    assert max(r["count"] for r in df.groupBy("part").count().collect()) < 200


def test_listing_a_folder_by_glob_reads_no_contents(spark):
    from tidewater.sources.files import list_files

    root = tempfile.mkdtemp(prefix="bucket-")
    for rel in ("a.csv", "x/b.csv", "x/y/c.csv", "x/d.json"):
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            fh.write("made-up content\n")
    got = sorted(r["relative_path"] for r in list_files(spark, "file://" + root, "**/*.csv").collect())
    assert got == ["a.csv", "x/b.csv", "x/y/c.csv"]
    assert sorted(r["relative_path"] for r in list_files(spark, "file://" + root, "*/*.csv").collect()) == ["x/b.csv"]


def test_rest_definition_load_counts_match_the_pages(spark, tables_dir):
    pages = pd.read_parquet(os.path.join(tables_dir, "api_pages.parquet"))
    specs = pd.read_parquet(os.path.join(tables_dir, "load_specs.parquet"))
    spec_id = specs[specs.name == "helpdesk_tickets"].spec_id.iloc[0]
    ok = pages[(pages.http_status == 200) & (pages.spec_id == spec_id)].sort_values(["fetched_at", "response_id"])
    kept = ok.drop_duplicates(["spec_id", "resource", "request_url", "body"])
    recs = {"tickets": [], "contacts": [], "agents": []}
    for res, fetched, rid, body in zip(kept.resource, kept.fetched_at, kept.response_id, kept.body):
        value = json.loads(body)
        items = value.get("data") or [] if isinstance(value, dict) else value
        recs[res] += [(fetched, i, rid, r) for i, r in enumerate(items)]
    floor = pd.Timestamp("2025-01-01T00:00:00Z")
    best = {}
    for fetched, i, rid, r in recs["tickets"]:
        ts = pd.to_datetime(r.get("updatedAt"), utc=True, errors="coerce") if isinstance(r.get("updatedAt"), str) else pd.NaT
        if pd.isna(ts) or ts < floor:
            continue
        rank = (ts, fetched, i, rid)
        if r["ticketId"] not in best or rank > best[r["ticketId"]][0]:
            best[r["ticketId"]] = (rank, r)
    tickets = [r for _, r in best.values()]
    want = {
        "tickets": len(tickets),
        "tickets__tags": sum(len(r.get("tags") or []) for r in tickets),
        "tickets__comments": sum(len(r.get("comments") or []) for r in tickets),
        "contacts": len(recs["contacts"]),
        "contacts__phones": sum(len(r.get("phones") or []) for _, _, _, r in recs["contacts"]),
        "agents": len(recs["agents"]),
        "agents__groups": sum(len(r.get("groups") or []) for _, _, _, r in recs["agents"]),
    }
    want = {k: v for k, v in want.items() if v or k in ("tickets", "contacts", "agents")}
    got = {r["table_name"]: r["rows"] for r in loads.rest_api_load(spark, tables_dir).collect()}
    assert {k: v for k, v in got.items() if v or k in want} == want


def test_row_ids_are_stored_in_half_their_length(spark, tmp_path):
    dest = Destination(spark, str(tmp_path))
    dest.write(spark.range(20_000), "raw", "numbers", "append", "L1")
    size = sum(p.stat().st_size for p in tmp_path.rglob("numbers/**/*.parquet"))
    assert size < 20_000 * 50
