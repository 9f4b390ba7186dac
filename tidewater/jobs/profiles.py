"""Checks that size a load before merging: column profiles, key counts, hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import profile
from tidewater.session import read_table, use_utc
from tidewater.sources import rest


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, range and approximate distinct count of every staged extract column."""
    use_utc(spark)
    return profile.column_profile(read_table(spark, tables_dir, "shipment_extracts"))


def approx_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct merge keys of shipments, accounts and API tickets."""
    use_utc(spark)
    tickets = rest.page_records(read_table(spark, tables_dir, "api_pages")).where(F.col("resource") == "tickets")
    ticket_ids = tickets.select(
        F.try_variant_get(F.parse_json("record"), "$.ticketId", "bigint").alias("ticket_id")
    )
    parts = [
        ("shipment_extracts", "shipment_id", read_table(spark, tables_dir, "shipment_extracts")),
        ("account_snapshots", "account_id", read_table(spark, tables_dir, "account_snapshots")),
        ("api_pages", "ticket_id", ticket_ids),
    ]
    out = None
    for table, column, df in parts:
        one = profile.approx_distinct(df, column).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "estimate"
        )
        out = one if out is None else out.unionByName(one)
    return out


def heavy_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipments holding at least 1% of all extract rows."""
    use_utc(spark)
    return profile.heavy_keys(read_table(spark, tables_dir, "shipment_extracts"), ["shipment_id"], 0.01)


HEAVY_KEYS_SQL = """
SELECT shipment_id, COUNT(*) AS approx_rows FROM shipment_extracts GROUP BY shipment_id
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM shipment_extracts)
"""
