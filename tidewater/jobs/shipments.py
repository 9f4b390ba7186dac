"""Jobs over staged database extracts of the ``shipments`` table.

``shipment_extracts`` holds one row per row version that an extract read.
These jobs load it the way cursor-based incremental loads would -- filter at
the mark, drop rows already taken at the mark, keep the latest version per
key, merge -- and check what such loading gains and loses.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import incremental as inc
from tidewater.operators import merge as merges
from tidewater.session import new_run_dir, read_table, use_utc

KEY = ["shipment_id"]
CURSOR = "updated_at"
INITIAL_MARK = datetime(2025, 1, 1, tzinfo=timezone.utc)
SPLIT_AT = datetime(2025, 2, 15, tzinfo=timezone.utc)
BATCH_FROM = datetime(2025, 2, 1, tzinfo=timezone.utc)
# Columns that describe the extract rather than the source row.
EXTRACT_COLUMNS = ["extract_id", "extracted_at"]


def _extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "shipment_extracts")


def cursor_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows updated at or after 2025-02-15T00:00:00Z (bound given as ISO text)."""
    return inc.cursor_filter(_extracts(spark, tables_dir), CURSOR, "2025-02-15T00:00:00Z")


CURSOR_FILTER_SQL = """
SELECT * FROM shipment_extracts WHERE updated_at >= TIMESTAMPTZ '2025-02-15 00:00:00+00'
"""


def cursor_high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mark each extract leaves for the next incremental run."""
    marks = inc.extract_marks(_extracts(spark, tables_dir), CURSOR, INITIAL_MARK)
    return marks.select(
        "extract_id",
        F.when(F.col("batch_top") >= F.col("mark_before"), F.col("batch_top")).alias("batch_max"),
        F.col("mark_after").alias("mark"),
    )


CURSOR_HIGH_WATER_MARK_SQL = """
WITH e AS (
  SELECT extract_id, MIN(extracted_at) AS first_at, MAX(updated_at) AS top
  FROM shipment_extracts GROUP BY extract_id
), m AS (
  SELECT *, GREATEST(TIMESTAMPTZ '2025-01-01 00:00:00+00',
    COALESCE(MAX(top) OVER (ORDER BY first_at, extract_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
             TIMESTAMPTZ '2025-01-01 00:00:00+00')) AS mark_before
  FROM e
)
SELECT extract_id, CASE WHEN top >= mark_before THEN top END AS batch_max,
       GREATEST(mark_before, COALESCE(top, mark_before)) AS mark
FROM m
"""


def cursor_boundary_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second-load rows minus those already loaded at exactly the first load's mark."""
    rows = _extracts(spark, tables_dir)
    first = rows.where((F.col("extracted_at") < F.lit(SPLIT_AT)) & F.col(CURSOR).isNotNull())
    mark = inc.high_water_mark(first, CURSOR)
    second = inc.cursor_filter(rows.where(F.col("extracted_at") >= F.lit(SPLIT_AT)), CURSOR, mark)
    return inc.cursor_boundary_dedup(second, first, CURSOR, KEY, mark)


CURSOR_BOUNDARY_DEDUP_SQL = """
WITH first AS (
  SELECT * FROM shipment_extracts
  WHERE extracted_at < TIMESTAMPTZ '2025-02-15 00:00:00+00' AND updated_at IS NOT NULL
), m AS (SELECT MAX(updated_at) AS m FROM first)
SELECT s.* FROM shipment_extracts s, m
WHERE s.extracted_at >= TIMESTAMPTZ '2025-02-15 00:00:00+00' AND s.updated_at >= m.m
  AND NOT (s.updated_at = m.m AND s.shipment_id IN (SELECT shipment_id FROM first WHERE updated_at = m.m))
"""


def dedup_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per shipment: highest cursor, then latest extract time, then the other columns."""
    return merges.dedup_by_key(_extracts(spark, tables_dir), KEY, [CURSOR, "extracted_at"])


DEDUP_BY_KEY_SQL = """
SELECT * FROM shipment_extracts
QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY
  updated_at DESC NULLS LAST, extracted_at DESC NULLS LAST, shipment_id DESC NULLS LAST,
  extract_id DESC NULLS LAST, account_id DESC NULLS LAST, status DESC NULLS LAST,
  weight_kg DESC NULLS LAST, declared_value DESC NULLS LAST, carrier DESC NULLS LAST,
  dest_postcode DESC NULLS LAST, is_deleted DESC NULLS LAST, notes DESC NULLS LAST) = 1
"""


def late_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per extract: rows missed because their cursor is below the mark, and rows with no cursor."""
    rows = _extracts(spark, tables_dir)
    marks = inc.extract_marks(rows, CURSOR, INITIAL_MARK).checkpoint(eager=True)
    late = (
        rows.join(marks.select("extract_id", "mark_before"), "extract_id")
        .groupBy("extract_id")
        .agg(F.count(F.when(F.col(CURSOR) < F.col("mark_before"), 1)).alias("late_rows"))
    )
    return marks.join(late, "extract_id").select("extract_id", "rows", "late_rows", "null_cursor_rows")


LATE_ROW_REPORT_SQL = """
WITH e AS (
  SELECT extract_id, MIN(extracted_at) AS first_at, MAX(updated_at) AS top
  FROM shipment_extracts GROUP BY extract_id
), m AS (
  SELECT extract_id, GREATEST(TIMESTAMPTZ '2025-01-01 00:00:00+00',
    COALESCE(MAX(top) OVER (ORDER BY first_at, extract_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
             TIMESTAMPTZ '2025-01-01 00:00:00+00')) AS mark_before
  FROM e
)
SELECT s.extract_id, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE s.updated_at < m.mark_before) AS late_rows,
       COUNT(*) FILTER (WHERE s.updated_at IS NULL) AS null_cursor_rows
FROM shipment_extracts s JOIN m USING (extract_id)
GROUP BY s.extract_id
"""


def cursor_split_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen cursor ranges of similar row counts for parallel reads."""
    return inc.split_bounds(_extracts(spark, tables_dir), CURSOR, 16)


def replay_batches(rows: DataFrame) -> DataFrame:
    """Every extract's deduplicated merge batch under cursor loading from the initial mark."""
    return inc.replay_batches(rows, CURSOR, KEY, INITIAL_MARK)


def _data_columns(rows: DataFrame) -> list[str]:
    return [c for c in rows.columns if c not in EXTRACT_COLUMNS]


def incremental_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The destination after merging every extract in order as incremental loads."""
    rows = _extracts(spark, tables_dir)
    final = inc.replay_final(replay_batches(rows), KEY)
    return final.select(*_data_columns(rows))


def latest_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipments per current status (white space trimmed, lower-cased) after the incremental replay."""
    final = incremental_replay(spark, tables_dir)
    # Surrounding white space includes tabs and line breaks, not only spaces.
    clean = F.lower(F.regexp_replace("status", r"^\s+|\s+$", ""))
    return final.groupBy(clean.alias("status")).agg(F.count(F.lit(1)).alias("shipments"))


def reconcile_incremental_vs_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys where the incrementally merged table differs from a full reload."""
    rows = _extracts(spark, tables_dir)
    data = _data_columns(rows)
    incremental = inc.replay_final(replay_batches(rows), KEY).select(*data)
    full = merges.dedup_by_key(rows, KEY, [CURSOR, "extracted_at"]).select(*data)
    non_key = [c for c in data if c not in KEY]
    i = incremental.select(*KEY, F.struct(*non_key).alias("_d"), F.lit(True).alias("_i")).alias("i")
    f = full.select(*KEY, F.struct(*non_key).alias("_d"), F.lit(True).alias("_f")).alias("f")
    j = i.join(f, KEY, "full_outer")
    differs = F.col("i._i").isNull() | F.col("f._f").isNull() | ~F.col("i._d").eqNullSafe(F.col("f._d"))
    return j.where(differs).select(
        *KEY,
        F.col("i._i").isNotNull().alias("in_incremental"),
        F.col(f"i._d.{CURSOR}").alias("incremental_updated_at"),
        F.col(f"f._d.{CURSOR}").alias("full_updated_at"),
    )


def shipment_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type 2 history of shipments from the incremental extracts; absent keys stay open."""
    rows = _extracts(spark, tables_dir)
    data = _data_columns(rows)
    batches = replay_batches(rows)
    return merges.scd2_from_batches(batches, KEY, "_first_at", data)


def _target_and_batch(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    data = _data_columns(rows)
    order = [CURSOR, "extracted_at"]
    target = merges.dedup_by_key(rows.where(F.col("extracted_at") < F.lit(SPLIT_AT)), KEY, order).select(*data)
    batch = merges.dedup_by_key(rows.where(F.col("extracted_at") >= F.lit(BATCH_FROM)), KEY, order)
    return target, batch.select(*[c for c in data if c != "notes"])


def _merged_through_destination(spark: SparkSession, tables_dir: str, strategy: str) -> DataFrame:
    from tidewater.plans.destination import Destination

    rows = _extracts(spark, tables_dir)
    target, batch = _target_and_batch(rows)
    dest = Destination(spark, new_run_dir(spark, f"merge-{strategy}"))
    dest.write(target, "raw_logistics", "shipments", "merge", "L1", KEY, strategy)
    dest.write(batch, "raw_logistics", "shipments", "merge", "L2", KEY, strategy)
    return dest.read("raw_logistics", "shipments").select(*_data_columns(rows))


def merge_delete_insert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A batch lacking ``notes`` merged by delete-insert: whole rows replaced."""
    return _merged_through_destination(spark, tables_dir, "delete-insert")


def merge_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A batch lacking ``notes`` merged by upsert: batch columns overwrite, ``notes`` kept."""
    return _merged_through_destination(spark, tables_dir, "upsert")


_LATEST_ORDER = """updated_at DESC NULLS LAST, extracted_at DESC NULLS LAST, shipment_id DESC NULLS LAST,
  extract_id DESC NULLS LAST, account_id DESC NULLS LAST, status DESC NULLS LAST,
  weight_kg DESC NULLS LAST, declared_value DESC NULLS LAST, carrier DESC NULLS LAST,
  dest_postcode DESC NULLS LAST, is_deleted DESC NULLS LAST, notes DESC NULLS LAST"""

MERGE_DELETE_INSERT_SQL = f"""
WITH t AS (
  SELECT * EXCLUDE (extract_id, extracted_at) FROM shipment_extracts
  WHERE extracted_at < TIMESTAMPTZ '2025-02-15 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY {_LATEST_ORDER}) = 1
), b AS (
  SELECT * EXCLUDE (extract_id, extracted_at, notes) FROM shipment_extracts
  WHERE extracted_at >= TIMESTAMPTZ '2025-02-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY {_LATEST_ORDER}) = 1
)
SELECT * FROM t WHERE shipment_id NOT IN (SELECT shipment_id FROM b)
UNION ALL
SELECT shipment_id, updated_at, account_id, status, weight_kg, declared_value, carrier, dest_postcode,
       is_deleted, NULL AS notes FROM b
"""

MERGE_UPSERT_SQL = f"""
WITH t AS (
  SELECT * EXCLUDE (extract_id, extracted_at) FROM shipment_extracts
  WHERE extracted_at < TIMESTAMPTZ '2025-02-15 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY {_LATEST_ORDER}) = 1
), b AS (
  SELECT * EXCLUDE (extract_id, extracted_at, notes) FROM shipment_extracts
  WHERE extracted_at >= TIMESTAMPTZ '2025-02-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY {_LATEST_ORDER}) = 1
)
SELECT t.* FROM t WHERE shipment_id NOT IN (SELECT shipment_id FROM b)
UNION ALL
SELECT b.shipment_id, b.updated_at, b.account_id, b.status, b.weight_kg, b.declared_value, b.carrier,
       b.dest_postcode, b.is_deleted, t.notes
FROM b LEFT JOIN t USING (shipment_id)
"""
