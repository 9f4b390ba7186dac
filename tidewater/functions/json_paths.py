"""Walking semi-structured JSON records held as Spark variants.

A record is parsed once with ``parse_json`` and then unrolled level by level
into one row per node: every object entry and every array element.  Each
node carries its path of original keys (``[]`` for an array element), the
positions along that path and its value.  The walk is a chain of narrow
``explode`` steps (no shuffle); its depth comes from the merged schema of
all records, computed with one partially aggregated pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.names import normalize_name_col
from tidewater.functions.timestamps import ISO_INSTANT_PATTERN

ARRAY_MARK = "[]"
# Value kinds in the order that breaks ties when choosing a column type.
KIND_ORDER = ("bigint", "double", "boolean", "timestamp", "string")
_NODE_ARRAY = "array<struct<segs:array<string>,poss:array<int>,v:variant,done:boolean>>"


def variant_depth(df: DataFrame, v: str) -> int:
    """Deepest nesting of objects and arrays over all values of a variant column."""
    schema = df.agg(F.schema_of_variant_agg(F.col(v)).alias("s")).first()["s"] or ""
    depth = best = 0
    for ch in schema:
        if ch == "<":
            depth += 1
            best = max(best, depth)
        elif ch == ">":
            depth -= 1
    return best


def _as_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", "map<string,variant>")


def _as_array(v: Column) -> Column:
    return F.try_variant_get(v, "$", "array<variant>")


def walk(df: DataFrame, v: str, depth: int | None = None) -> DataFrame:
    """One row per JSON node below the root of variant column ``v``.

    Adds ``segs`` (original keys, ``[]`` for array elements), ``poss``
    (array positions, -1 for object keys), ``node`` (the value) and
    ``is_container``; other columns of ``df`` are kept as the record's identity.
    """
    if depth is None:
        depth = variant_depth(df, v)
    node = F.struct(
        F.array().cast("array<string>").alias("segs"),
        F.array().cast("array<int>").alias("poss"),
        F.col(v).alias("v"),
        F.lit(False).alias("done"),
    )
    cur = df.withColumn("_n", node).drop(v)
    for level in range(depth):
        n = F.col("_n")
        segs, poss, val = n["segs"], n["poss"], n["v"]
        obj_children = F.transform(
            F.map_entries(_as_object(val)),
            lambda e: F.struct(
                F.concat(segs, F.array(e["key"])).alias("segs"),
                F.concat(poss, F.array(F.lit(-1))).alias("poss"),
                e["value"].alias("v"),
                F.lit(False).alias("done"),
            ),
        )
        arr_children = F.transform(
            _as_array(val),
            lambda x, i: F.struct(
                F.concat(segs, F.array(F.lit(ARRAY_MARK))).alias("segs"),
                F.concat(poss, F.array(i)).alias("poss"),
                x.alias("v"),
                F.lit(False).alias("done"),
            ),
        )
        self_done = F.struct(segs.alias("segs"), poss.alias("poss"), val.alias("v"), F.lit(True).alias("done"))
        # Named once per step, so that no object or array is opened twice.
        children = F.coalesce(obj_children, arr_children, F.array().cast(_NODE_ARRAY))
        # The root record itself is not a node; only its entries or elements are.
        step = children if level == 0 else F.when(n["done"], F.array(n)).otherwise(F.concat(F.array(self_done), children))
        cur = cur.withColumn("_n", F.explode(step))
    val = F.col("_n.v")
    return cur.select(
        *[c for c in cur.columns if c != "_n"],
        F.col("_n.segs").alias("segs"),
        F.col("_n.poss").alias("poss"),
        val.alias("node"),
        (_as_object(val).isNotNull() | _as_array(val).isNotNull()).alias("is_container"),
    )


def value_kind(v: Column) -> Column:
    """The kind of a JSON value judged by itself: bigint, double, boolean, timestamp, string.

    Whole numbers are bigint and fractions double; variant parsing stores a
    written fraction such as ``5.0`` as a scale-0 decimal below 19 digits, so
    that form counts as double.  Text is a timestamp only when it is a full
    ISO-8601 date-time with zone that exists, and a whole number too large for
    bigint stays text.  Null, objects and arrays have no kind.
    """
    text = F.try_variant_get(v, "$", "string")

    def kind(t: Column) -> Column:
        digits = F.regexp_extract(t, r"^DECIMAL\((\d+),0\)$", 1)
        return (
            F.when(t == "STRING", F.when(text.rlike(ISO_INSTANT_PATTERN) & F.try_to_timestamp(text).isNotNull(), F.lit("timestamp")).otherwise(F.lit("string")))
            .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("bigint"))
            .when(t == "BOOLEAN", F.lit("boolean"))
            .when(t.startswith("DECIMAL") & (F.length(digits) > 0) & (digits.try_cast("int") >= 19),
                  F.when(F.try_variant_get(v, "$", "bigint").isNotNull(), F.lit("bigint")).otherwise(F.lit("string")))
            .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), F.lit("double"))
        )

    # Inside the lambda the type is a variable: it is worked out once per value, not for every comparison.
    return F.transform(F.array(F.schema_of_variant(v)), kind)[0]


def normalized_path(segs: Column, sep: str = ".") -> Column:
    """Path of normalised keys joined by ``sep``; array elements append ``[]``."""
    parts = F.transform(
        segs, lambda s: F.when(s == ARRAY_MARK, F.lit(ARRAY_MARK)).otherwise(F.concat(F.lit(sep), normalize_name_col(s)))
    )
    joined = F.array_join(parts, "")
    return F.when(joined.startswith(sep), F.substring(joined, len(sep) + 1, 1 << 20)).otherwise(joined)


def kind_rank(kind: Column) -> Column:
    """Position of a kind in :data:`KIND_ORDER` (ties go to the lowest)."""
    expr = F.lit(len(KIND_ORDER))
    for i, k in reversed(list(enumerate(KIND_ORDER))):
        expr = F.when(kind == k, F.lit(i)).otherwise(expr)
    return expr


def spark_type_of_kind(kind: str) -> str:
    return {"bigint": "bigint", "double": "double", "boolean": "boolean",
            "timestamp": "timestamp", "string": "string"}[kind]


def typed_value(v: Column, kind: str) -> Column:
    """A variant value read as the Spark type of ``kind`` (timestamps parsed from ISO text)."""
    if kind == "timestamp":
        return F.try_variant_get(v, "$", "string").try_cast("timestamp")
    return F.try_variant_get(v, "$", spark_type_of_kind(kind))
