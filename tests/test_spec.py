"""Definitions: validation, table plans, auth, schedules, names and globs."""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone

import pytest
from hypothesis import given, strategies as st

from tidewater.functions.names import normalize_name
from tidewater.sources.files import glob_to_regex


def row(**kw):
    base = {"spec_id": "s1", "name": "n", "source_type": "sql_database", "source_config": "{}",
            "source_credentials": json.dumps({"connection_string": "postgresql://u:p@h/db"}),
            "dataset_name": "d", "write_disposition": None, "merge_strategy": None}
    base.update(kw)
    return base


NOW = datetime(2025, 3, 12, 6, 0, tzinfo=timezone.utc)


@given(st.text(alphabet="aAbZ09 _-.é", max_size=12))
def test_normalizing_twice_changes_nothing(name):
    once = normalize_name(name)
    assert normalize_name(once) == once
    assert re.fullmatch(r"[a-z0-9_]*", once)


@pytest.mark.parametrize("key,want", [
    ("ticketId", "ticket_id"), ("SLA Tier", "sla_tier"), ("2ndLine", "_2nd_line"), ("Email", "email"),
    ("contactInfo", "contact_info"), ("HTTPCode", "httpcode"),
])
def test_name_examples(key, want):
    assert normalize_name(key) == want


@pytest.mark.parametrize("glob,path,hit", [
    ("**/*.csv", "a.csv", True), ("**/*.csv", "x/y/a.csv", True), ("**/*.csv", "a.CSV", False),
    ("*/*.jsonl", "hub/a.jsonl", True), ("*/*.jsonl", "a.jsonl", False), ("*/*.jsonl", "x/y/a.jsonl", False),
    ("**/*", "_tmp/x", True), ("?.txt", "a.txt", True), ("?.txt", "ab.txt", False),
])
def test_glob_semantics(glob, path, hit):
    assert bool(re.match(glob_to_regex(glob), path)) is hit
