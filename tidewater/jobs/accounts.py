"""Jobs over full snapshots of the source table ``accounts``.

Each snapshot is a complete copy of the table at one instant.  From them we
keep type 2 history, read it as of a past instant, derive change events, and
round-trip rows through a destination table.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import merge as merges
from tidewater.plans.destination import LOAD_ID, ROW_ID, Destination, add_lineage as stamp
from tidewater.plans.load import TableLoad, load_tables
from tidewater.session import new_run_dir, read_table, use_utc

KEY = ["account_id"]
AT = "snapshot_at"
AS_OF = datetime(2025, 3, 1, 12, 0, tzinfo=timezone.utc)


def _snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "account_snapshots")


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Rows of the latest snapshot, without the snapshot column (repeats kept)."""
    last = snapshots.agg(F.max(AT).alias("_last"))
    return snapshots.join(last, snapshots[AT] == last["_last"], "left_semi").drop(AT)


def merge_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type 2 history of accounts from all snapshots, each applied as a full snapshot."""
    return merges.scd2_from_snapshots(_snapshots(spark, tables_dir), KEY, AT)


def merge_upsert_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type 2 history built by one load per snapshot, beside the history made in one pass.

    A version that only one of them has, or that differs, shows that loads lose
    or invent history.
    """
    snapshots = _snapshots(spark, tables_dir)
    dest = Destination(spark, new_run_dir(spark, "history"))
    for n, row in enumerate(snapshots.select(AT).distinct().orderBy(AT).select(F.col(AT).cast("string")).collect(), 1):
        rows = snapshots.filter(F.col(AT) == F.lit(row[0]).cast("timestamp")).drop(AT)
        report = load_tables(dest, "raw_crm", f"L{n}", [TableLoad(
            "accounts", lambda rows=rows: rows, "merge", KEY, "scd2", as_of=row[0], full_snapshot=True)])
        if report.status != "success":
            raise RuntimeError(report.error_message)
    data = [c for c in snapshots.columns if c != AT]

    def versions(history: DataFrame, name: str) -> DataFrame:
        return history.select(*KEY, merges.VALID_FROM, F.struct(*data).alias(f"{name}_data"),
                              F.col(merges.VALID_TO).alias(f"{name}_valid_to"), F.lit(True).alias(f"in_{name}"))

    one_pass = versions(merge_scd2(spark, tables_dir), "one_pass")
    if not dest.exists("raw_crm", "accounts"):
        loads = versions(merge_scd2(spark, tables_dir).limit(0), "loads")
    else:
        loads = versions(dest.read("raw_crm", "accounts"), "loads")
    both = loads.join(one_pass, [*KEY, merges.VALID_FROM], "full_outer").na.fill(False, ["in_loads", "in_one_pass"])
    same = (F.col("in_loads") & F.col("in_one_pass") & F.col("loads_data").eqNullSafe(F.col("one_pass_data"))
            & F.col("loads_valid_to").eqNullSafe(F.col("one_pass_valid_to")))
    return both.select(*KEY, merges.VALID_FROM, "in_loads", "in_one_pass", "loads_valid_to", "one_pass_valid_to",
                       same.alias("same"))


def scd2_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts as they stood at 2025-03-01T12:00:00Z, read from the history."""
    history = merge_scd2(spark, tables_dir)
    return merges.scd2_as_of(history, AS_OF).drop(merges.VALID_TO)


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserted, updated and deleted accounts between consecutive snapshots."""
    return merges.snapshot_diff(_snapshots(spark, tables_dir), KEY, AT)


SNAPSHOT_DIFF_SQL = """
WITH s AS (SELECT DISTINCT * FROM account_snapshots),
o AS (SELECT snapshot_at, row_number() OVER (ORDER BY snapshot_at) AS n
      FROM (SELECT DISTINCT snapshot_at FROM s) t),
p AS (SELECT s.*, o.n FROM s JOIN o USING (snapshot_at)),
cur AS (SELECT * FROM p WHERE n >= 2),
prv AS (SELECT * REPLACE (n + 1 AS n) FROM p WHERE n + 1 <= (SELECT MAX(n) FROM o)),
j AS (
  SELECT COALESCE(c.n, q.n) AS n, COALESCE(c.account_id, q.account_id) AS account_id,
    CASE WHEN q.account_id IS NULL THEN 'inserted'
         WHEN c.account_id IS NULL THEN 'deleted'
         WHEN row(c.account_name, c.plan, c.status, c.contact_email, c.country_code, c.monthly_fee,
                  c.tags, c.updated_at)
              IS DISTINCT FROM row(q.account_name, q.plan, q.status, q.contact_email, q.country_code,
                  q.monthly_fee, q.tags, q.updated_at) THEN 'updated' END AS change
  FROM cur c FULL OUTER JOIN prv q ON c.n = q.n AND c.account_id = q.account_id
)
SELECT o.snapshot_at, j.account_id, j.change FROM j JOIN o USING (n) WHERE j.change IS NOT NULL
"""


def table_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All snapshot rows written to ``raw_crm.account_snapshots`` and read back."""
    rows = _snapshots(spark, tables_dir)
    dest = Destination(spark, new_run_dir(spark, "sink"), register=True)
    dest.write(rows, "raw_crm", "account_snapshots", "replace", "L1")
    back = spark.table("raw_crm.account_snapshots")
    return back.select(*rows.columns)


def add_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest snapshot stamped with load id L1: rows and distinct row ids per load."""
    rows = latest_snapshot(_snapshots(spark, tables_dir))
    stamped = stamp(rows, "L1")
    return stamped.groupBy(LOAD_ID).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(ROW_ID).alias("distinct_row_ids")
    )


ADD_LINEAGE_SQL = """
SELECT 'L1' AS _load_id, COUNT(*) AS rows, COUNT(*) AS distinct_row_ids
FROM account_snapshots WHERE snapshot_at = (SELECT MAX(snapshot_at) FROM account_snapshots)
"""
