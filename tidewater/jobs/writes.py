"""Write dispositions exercised end to end on staged shipment extracts.

Two overlapping loads of shipments: A, the rows extracted before
2025-02-15 (load id ``L1``), and B, the rows extracted from 2025-02-01 on
(``L2``).  Each job runs the loads through a destination and reads the table
back, so what is checked is what was written.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.jobs.accounts import latest_snapshot
from tidewater.plans.destination import LOAD_ID, Destination
from tidewater.plans.load import TableLoad, load_tables
from tidewater.session import new_run_dir, read_table, use_utc

A_BEFORE = datetime(2025, 2, 15, tzinfo=timezone.utc)
B_FROM = datetime(2025, 2, 1, tzinfo=timezone.utc)
DATASET = "raw_logistics"


def load_a(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("extracted_at") < F.lit(A_BEFORE))


def load_b(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("extracted_at") >= F.lit(B_FROM))


def _two_loads(spark: SparkSession, tables_dir: str, second: str) -> tuple[Destination, DataFrame]:
    use_utc(spark)
    rows = read_table(spark, tables_dir, "shipment_extracts")
    dest = Destination(spark, new_run_dir(spark, f"write-{second}"))
    first = load_tables(dest, DATASET, "L1", [TableLoad("shipments", lambda: load_a(rows), "append")])
    if first.status != "success":
        raise RuntimeError(first.error_message)
    return dest, rows


def _table(dest: Destination, rows: DataFrame) -> DataFrame:
    return dest.read(DATASET, "shipments").select(*rows.columns, LOAD_ID)


def write_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load A, then B appended: every row of both loads, nothing deduplicated."""
    dest, rows = _two_loads(spark, tables_dir, "append")
    load_tables(dest, DATASET, "L2", [TableLoad("shipments", lambda: load_b(rows), "append")])
    return _table(dest, rows)


WRITE_APPEND_SQL = """
SELECT *, 'L1' AS _load_id FROM shipment_extracts WHERE extracted_at < TIMESTAMPTZ '2025-02-15 00:00:00+00'
UNION ALL
SELECT *, 'L2' AS _load_id FROM shipment_extracts WHERE extracted_at >= TIMESTAMPTZ '2025-02-01 00:00:00+00'
"""


def write_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load A, then B with disposition replace: only B's rows remain."""
    dest, rows = _two_loads(spark, tables_dir, "replace")
    load_tables(dest, DATASET, "L2", [TableLoad("shipments", lambda: load_b(rows), "replace")])
    return _table(dest, rows)


WRITE_REPLACE_SQL = """
SELECT *, 'L2' AS _load_id FROM shipment_extracts WHERE extracted_at >= TIMESTAMPTZ '2025-02-01 00:00:00+00'
"""


def write_skip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load A, then a load that skips shipments while appending accounts."""
    dest, rows = _two_loads(spark, tables_dir, "skip")
    snapshots = read_table(spark, tables_dir, "account_snapshots")

    def never_read() -> DataFrame:
        raise AssertionError("a skipped table's source must not be read")

    report = load_tables(dest, DATASET, "L2", [
        TableLoad("shipments", never_read, "skip"),
        TableLoad("accounts", lambda: latest_snapshot(snapshots), "append"),
    ])
    if report.status != "success":
        raise RuntimeError(report.error_message)
    return _table(dest, rows)


WRITE_SKIP_SQL = """
SELECT *, 'L1' AS _load_id FROM shipment_extracts WHERE extracted_at < TIMESTAMPTZ '2025-02-15 00:00:00+00'
"""
