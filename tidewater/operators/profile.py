"""Profiles that size and check a load before it is merged.

All of them are single aggregation passes with partial (map-side)
aggregation: column profiles, approximate distinct keys (HLL sketches) and
heavy keys.  None of them gathers rows of one key into one task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.timestamps import iso_utc_text


def _as_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampType):
        return iso_utc_text(c)
    if isinstance(dtype, T.TimestampNTZType):
        return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    if isinstance(dtype, T.DecimalType):
        # Decimal text keeps the column's scale (two places for decimal(14,2)).
        return c.cast("string")
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    return c.cast("string")


# HLL sketch size: 2^14 buckets, about 0.8% relative standard error.
SKETCH_LG_K = 14


def distinct_sketch(c: Column, dtype: T.DataType, lg_k: int = SKETCH_LG_K) -> Column:
    """Approximate distinct non-null values with a DataSketches HLL sketch.

    The sketch is one binary aggregation buffer, merged partially on the map
    side; types the sketch does not take are hashed through their text form.
    """
    if not isinstance(dtype, (T.IntegerType, T.LongType, T.StringType, T.BinaryType)):
        c = c.cast("string")
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))


def column_profile(df: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per column: exact nulls, min and max as text, approximate distinct count.

    One pass computes every column's figures (distinct counts from HLL
    sketches); the wide result row is then turned into one row per column.  Strings compare in binary order;
    timestamps show as ISO-8601 UTC with microseconds and ``Z``.
    """
    aggs = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        orderable = not isinstance(f.dataType, (T.MapType, T.ArrayType, T.StructType))
        aggs += [
            F.count(F.when(c.isNull(), 1)).alias(f"n{i}"),
            (F.min(c) if orderable else F.lit(None)).alias(f"lo{i}"),
            (F.max(c) if orderable else F.lit(None)).alias(f"hi{i}"),
            distinct_sketch(c, f.dataType, lg_k).alias(f"d{i}"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"n{i}").alias("null_count"),
            _as_text(F.col(f"lo{i}"), f.dataType).alias("min_value"),
            _as_text(F.col(f"hi{i}"), f.dataType).alias("max_value"),
            F.col(f"d{i}").alias("approx_distinct"),
        )
        for i, f in enumerate(df.schema.fields)
    ])
    return wide.select(F.inline(rows))


def approx_distinct(df: DataFrame, column: str, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Approximate distinct non-null values of one column (HLL sketch)."""
    return df.agg(distinct_sketch(F.col(column), df.schema[column].dataType, lg_k).alias("estimate"))


def heavy_keys(df: DataFrame, key: Sequence[str], share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their row counts.

    Counts per key are exact and aggregated partially before the shuffle, so
    the hottest key costs one partial count per task.
    """
    key = list(key)
    total = df.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("approx_rows"))
    return counts.where(F.col("approx_rows") >= F.lit(total * share))
