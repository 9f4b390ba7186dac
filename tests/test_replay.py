"""The set-based replay of extracts against a sequential, extract-by-extract one."""

from __future__ import annotations

import math
import os
from datetime import datetime

import pandas as pd
import pytest

from tidewater.jobs import shipments

DATA = ["shipment_id", "updated_at", "account_id", "status", "weight_kg", "declared_value", "carrier",
        "dest_postcode", "is_deleted", "notes"]
ORDER = ["updated_at", "extracted_at", "shipment_id", "extract_id", "account_id", "status", "weight_kg",
         "declared_value", "carrier", "dest_postcode", "is_deleted", "notes"]
START = pd.Timestamp("2025-01-01", tz="UTC")


def _isnull(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT


def _rank(row) -> tuple:
    """Greatest wins; nulls lowest in every position."""
    return tuple((0, 0) if _isnull(row[c]) else (1, row[c]) for c in ORDER)


def sequential_replay(rows: pd.DataFrame):
    firsts = rows.groupby("extract_id")["extracted_at"].min().reset_index()
    order = firsts.sort_values(["extracted_at", "extract_id"])
    mark, seen_at_mark, dest, history = START, set(), {}, []
    for _, ex in order.iterrows():
        batch = rows[(rows["extract_id"] == ex["extract_id"]) & rows["updated_at"].notna()]
        batch = batch[batch["updated_at"] >= mark]
        batch = batch[[not (u == mark and (s, u) in seen_at_mark)
                       for s, u in zip(batch["shipment_id"], batch["updated_at"])]]
        kept = {}
        for rec in batch.to_dict("records"):
            best = kept.get(rec["shipment_id"])
            if best is None or _rank(rec) > _rank(best):
                kept[rec["shipment_id"]] = rec
        for sid, rec in kept.items():
            prev = dest.get(sid)
            data = tuple(None if _isnull(rec[c]) else rec[c] for c in DATA)
            if prev is None or prev != data:
                history.append((sid, data, ex["extracted_at"]))
            dest[sid] = data
        if len(batch):
            top = batch["updated_at"].max()
            if top > mark:
                mark, seen_at_mark = top, set()
            seen_at_mark |= {(s, u) for s, u in zip(batch["shipment_id"], batch["updated_at"]) if u == mark}
    return dest, history


def _norm(v):
    if _isnull(v):
        return None
    if isinstance(v, (pd.Timestamp, datetime)):
        return pd.Timestamp(v).tz_localize(None) if pd.Timestamp(v).tzinfo else pd.Timestamp(v)
    if isinstance(v, float):
        return round(v, 9)
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_incremental_replay_matches_sequential_loads(spark, folder):
    rows = pd.read_parquet(os.path.join(folder, "shipment_extracts.parquet"))
    dest, _ = sequential_replay(rows)
    want = {tuple(_norm(v) for v in data) for data in dest.values()}
    got = {tuple(_norm(r[c]) for c in DATA) for r in shipments.incremental_replay(spark, folder).collect()}
    assert got == want


def test_history_matches_sequential_loads(spark, folder):
    rows = pd.read_parquet(os.path.join(folder, "shipment_extracts.parquet"))
    _, history = sequential_replay(rows)
    want = {(tuple(_norm(v) for v in data), _norm(at)) for _, data, at in history}
    got_rows = shipments.shipment_history_scd2(spark, folder).collect()
    got = {(tuple(_norm(r[c]) for c in DATA), _norm(r["_valid_from"])) for r in got_rows}
    assert got == want
    # A key's versions never overlap: each closes when the next opens.
    by_key = {}
    for r in got_rows:
        by_key.setdefault(r["shipment_id"], []).append((r["_valid_from"], r["_valid_to"]))
    for key, spans in by_key.items():
        spans.sort(key=lambda s: s[0])
        for (a_from, a_to), (b_from, _) in zip(spans, spans[1:]):
            assert a_to == b_from, (key, spans)
        assert spans[-1][1] is None, (key, spans)


def test_status_counts_cover_every_shipment(spark, tables_dir):
    counts = shipments.latest_status_counts(spark, tables_dir).collect()
    total = shipments.incremental_replay(spark, tables_dir).count()
    assert sum(r["shipments"] for r in counts) == total
    assert all(r["status"] is None or r["status"] == r["status"].strip().lower() for r in counts)
