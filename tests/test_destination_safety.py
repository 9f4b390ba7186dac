"""A destination must not lose stored rows: damaged files, name prefixes, changing columns, empty retries."""

from __future__ import annotations

import glob
import os
import time
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tidewater.functions.json_paths import value_kind
from tidewater.operators.incremental import high_water_mark
from tidewater.plans.destination import Destination


@pytest.fixture()
def dest(spark, tmp_path):
    return Destination(spark, str(tmp_path / "lake"))


def test_merge_fails_on_a_damaged_file_and_keeps_the_table(spark, dest):
    dest.write(spark.range(100), "raw", "orders", "merge", "L1", key=["id"], strategy="upsert")
    part = sorted(glob.glob(f"{dest.path('raw', 'orders')}/*.parquet"))[0]
    os.remove(f"{os.path.dirname(part)}/.{os.path.basename(part)}.crc")
    with open(part, "wb") as out:
        out.write(b"damaged for this test")
    before = set(os.listdir(dest.path("raw", "orders")))
    with pytest.raises(Exception):
        dest.write(spark.range(1), "raw", "orders", "merge", "L2", key=["id"], strategy="upsert")
    assert set(os.listdir(dest.path("raw", "orders"))) == before


def test_replace_clears_only_child_tables(spark, dest):
    dest.write(spark.range(3), "raw", "orders", "append", "L1")
    dest.write(spark.range(50), "raw", "orders__archive", "append", "L1")
    dest.write(spark.range(2), "raw", "orders", "replace", "L2")
    assert dest.read("raw", "orders").count() == 2
    assert dest.read("raw", "orders__archive").count() == 50


def test_columns_missing_from_a_batch_keep_their_recorded_type(spark, dest):
    dest.write(spark.range(2).withColumn("priority", F.lit(1)), "raw", "tickets", "append", "L1")
    dest.write(spark.range(2), "raw", "tickets", "append", "L2")
    assert dest.recorded_types("raw", "tickets")["priority"] == "int"


def test_an_empty_retry_removes_the_rows_of_the_failed_attempt(spark, dest):
    dest.write(spark.range(4), "raw", "orders", "append", "L1")
    dest.write(spark.range(3), "raw", "orders", "append", "L2")
    dest.write(spark.range(0), "raw", "orders", "append", "L2")
    assert dest.read("raw", "orders").count() == 4


def test_marks_do_not_depend_on_the_time_zone_of_the_process(spark, monkeypatch):
    rows = spark.sql("SELECT TIMESTAMP '2025-02-01 10:00:00Z' AS at")
    try:
        monkeypatch.setenv("TZ", "America/New_York")
        time.tzset()
        assert high_water_mark(rows, "at") == datetime(2025, 2, 1, 10, tzinfo=timezone.utc)
    finally:
        monkeypatch.undo()
        time.tzset()


def test_values_are_typed_only_as_what_they_can_be_read_as(spark):
    texts = ['"2025-02-30T10:00:00Z"', '"2025-02-28T10:00:00Z"', "12345678901234567890", "1234567890123456789"]
    kinds = [spark.range(1).select(value_kind(F.parse_json(F.lit(t)))).first()[0] for t in texts]
    assert kinds == ["string", "timestamp", "string", "bigint"]
