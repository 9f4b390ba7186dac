"""Normalise raw JSON records into typed, flat parent and child tables.

Steps, in load order:

1. :func:`infer_schema` -- a type for every leaf path, looking at all records
   (one walk of the records plus one aggregation by path and kind).
2. :func:`split_type_conflicts` -- for paths holding several kinds of value,
   the most frequent kind becomes the column type and the other values go to
   typed sibling columns ``<leaf>__v_<kind>``; a value is judged by its own
   kind, never by whether it could be cast.
3. :func:`flatten` -- nested objects become ``parent__child`` columns with
   safe snake_case names; several source keys that normalise to one name
   feed one column.
4. :func:`unnest_child_tables` -- every array becomes a linked child table
   ``<table>__<field>`` with ``_parent_id``, ``_root_id``, ``_list_idx`` and its
   own ``_row_id``; scalar elements go in ``value``.

The inferred schema (one row per path) is the only thing gathered on the
driver; records themselves are only ever projected and exploded.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.json_paths import (
    ARRAY_MARK, KIND_ORDER, kind_rank, normalized_path, typed_value, value_kind, walk,
)
from tidewater.functions.names import normalize_name_col


def _widened(kind: Column, has_bigint_and_double: Column) -> Column:
    return F.when((kind == "bigint") & has_bigint_and_double, F.lit("double")).otherwise(kind)


def leaf_values(records: DataFrame, ids: Sequence[str], record_col: str = "record") -> DataFrame:
    """One row per non-null scalar value of JSON text records: ids, ``segs`` (original keys), ``kind``."""
    parsed = records.select(*ids, F.parse_json(record_col).alias("_v"))
    # Only scalars have a kind. Exploding it works it out once per node, where a filter would do so twice.
    kind = F.explode(F.array_compact(F.array(value_kind(F.col("node"))))).alias("kind")
    return walk(parsed, "_v").select(*ids, "segs", "poss", "node", kind).select(*ids, "segs", "poss", "kind", "node")


def path_kind_counts(leaves: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Values per (group, original key path, kind), then the normalised path.

    Names are normalised after the aggregation, on one row per distinct key
    path rather than per value.
    """
    by = list(by)
    agg = leaves.groupBy(*by, "segs", "kind").agg(F.count(F.lit(1)).alias("values"))
    return agg.withColumn("path", normalized_path(F.col("segs")))


def kind_counts(leaves: DataFrame, by: Sequence[str] = ("resource",)) -> DataFrame:
    """Values per (group, path, kind), with bigint widened to double where both occur.

    The result has one row per path and kind; it is staged once so the
    type decisions derived from it never walk the records again.
    """
    by = list(by)
    raw = path_kind_counts(leaves, by).groupBy(*by, "path", "kind").agg(F.sum("values").alias("values"))
    w = Window.partitionBy(*by, "path")
    kinds = F.collect_set("kind").over(w)
    both = F.array_contains(kinds, "bigint") & F.array_contains(kinds, "double")
    widened = raw.withColumn("kind", _widened(F.col("kind"), both))
    return widened.groupBy(*by, "path", "kind").agg(F.sum("values").alias("values")).checkpoint(eager=True)


def infer_schema(leaves: DataFrame, by: Sequence[str] = ("resource",), counts: DataFrame | None = None) -> DataFrame:
    """Column type per (group, path): most frequent widened kind; ties follow the kind order."""
    by = list(by)
    counts = counts if counts is not None else kind_counts(leaves, by)
    ranked = counts.groupBy(*by, "path").agg(
        F.max(F.struct(F.col("values"), -kind_rank(F.col("kind")), F.col("kind"))).alias("_best"),
        F.sort_array(F.collect_list("kind")).alias("_all"),
    )
    return ranked.select(
        *by, "path",
        F.col("_best.kind").alias("spark_type"),
        F.filter("_all", lambda k: k != F.col("_best.kind")).alias("other_kinds"),
    )


def split_type_conflicts(leaves: DataFrame, by: Sequence[str] = ("resource",)) -> DataFrame:
    """For paths with two or more kinds: values per kind, the chosen one, sibling column names."""
    by = list(by)
    counts = kind_counts(leaves, by)
    types = infer_schema(leaves, by, counts).where(F.size("other_kinds") > 0).select(*by, "path", "spark_type")
    leaf = F.element_at(F.split(F.regexp_replace("path", r"\[\]", ""), r"\."), -1)
    chosen = F.col("kind") == F.col("spark_type")
    return counts.join(types, by + ["path"]).select(
        *by, "path", "kind", "values", chosen.alias("chosen"),
        F.when(~chosen, F.concat(leaf, F.lit("__v_"), F.col("kind"))).alias("sibling"),
    )


def object_keys(records: DataFrame, ids: Sequence[str], record_col: str = "record") -> DataFrame:
    """Every object entry: ids, original ``key``, its parent's ``segs``/``poss`` and normalised parent path."""
    parsed = records.select(*ids, F.parse_json(record_col).alias("_v"))
    nodes = walk(parsed, "_v")
    entries = nodes.where(F.try_element_at(F.col("segs"), F.lit(-1)) != ARRAY_MARK)
    parent = F.slice("segs", 1, F.size("segs") - 1)
    return entries.select(
        *ids, F.try_element_at(F.col("segs"), F.lit(-1)).alias("key"),
        parent.alias("parent_segs"), F.slice("poss", 1, F.size("poss") - 1).alias("parent_poss"),
        normalized_path(parent).alias("parent_path"),
    )


def normalize_names(keys: DataFrame) -> DataFrame:
    """Each distinct source key with its safe snake_case name."""
    return keys.select("key").distinct().select("key", normalize_name_col(F.col("key")).alias("normalized"))


def object_key_sets(records: DataFrame, by: Sequence[str], record_col: str = "record") -> DataFrame:
    """The distinct sets of keys that objects have, per group and ``segs``, the original keys from the record root."""
    # As the element of an array, the record itself is a node like the objects in it.
    parsed = records.select(*by, F.parse_json(F.concat(F.lit("["), record_col, F.lit("]"))).alias("_v"))
    keys = F.map_keys(F.try_variant_get("node", F.lit("$"), "map<string,variant>"))
    sets = walk(parsed, "_v").select(*by, "segs", F.explode(F.array_compact(F.array(keys))).alias("keys")).distinct()
    return sets.withColumn("segs", F.slice("segs", 2, F.size("segs")))


def name_collisions(key_sets: DataFrame) -> DataFrame:
    """Distinct keys of one object level that normalise to the same name."""
    path = normalized_path(F.col("segs"))
    parent = F.when(path == "", F.col("resource")).otherwise(F.concat_ws(".", "resource", path))
    keys = key_sets.select("resource", parent.alias("parent_path"), "segs", F.col("keys").alias("_set"), F.explode("keys").alias("key"))
    level = ["resource", "parent_path", "normalized"]
    return keys.withColumn("normalized", normalize_name_col(F.col("key"))).groupBy(*level, "segs", "_set").agg(
        F.collect_set("key").alias("_keys")).groupBy(*level).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("_keys")))).alias("keys"),
        F.max(F.size("_keys") >= 2).alias("same_record")).where(F.size("keys") >= 2).select(*level, "keys", "same_record")


def schema_drift(leaves: DataFrame, day: Column, by: Sequence[str] = ("resource",)) -> DataFrame:
    """When each path first held a value (UTC day), and the kinds seen on that day."""
    by = list(by)
    first = leaves.groupBy(*by, "segs", "kind").agg(F.min(day).alias("_day"))
    paths = first.groupBy(*by, normalized_path(F.col("segs")).alias("path")).agg(
        F.min("_day").alias("first_seen"), F.collect_set(F.struct("_day", "kind")).alias("_kinds"))
    kinds = F.transform(F.filter("_kinds", lambda k: k["_day"] == F.col("first_seen")), lambda k: k["kind"])
    return paths.where(F.col("first_seen").isNotNull()).select(*by, "path", "first_seen", F.array_sort(kinds).alias("kinds"))


# -- typed projection -------------------------------------------------------


@dataclass
class ShapeColumn:
    """A typed column: ``sibling`` holds values of a second kind, ``element`` the array elements themselves."""

    name: str
    kind: str
    sources: list[list[str]] = field(default_factory=list)
    sibling: bool = False
    element: bool = False


@dataclass
class TableShape:
    """The typed columns of one table (or child table) and its child arrays."""

    columns: list[ShapeColumn]
    children: dict[str, "TableShape"] = field(default_factory=dict)
    element_kind: str | None = None
    element_siblings: list[str] = field(default_factory=list)


def _json_path(segs: Sequence[str]) -> str:
    parts = []
    for s in segs:
        if "'" in s:
            if '"' in s:
                raise ValueError(f"JSON key {s!r} cannot be addressed")
            parts.append(f'["{s}"]')
        else:
            parts.append(f"['{s}']")
    return "$" + "".join(parts)


# Stored column types and the value kind each one holds.
_KIND_OF_TYPE = {"bigint": "bigint", "int": "bigint", "double": "double", "float": "double",
                 "boolean": "boolean", "timestamp": "timestamp", "string": "string"}


def shape_of(leaves: DataFrame, sep: str = "__", stored: dict[str, str] | None = None) -> TableShape:
    """Gather the typed shape of one record set (one row per leaf path and kind reaches the driver).

    Columns are ordered by path; mixed kinds get typed siblings named
    ``<column>__v_<kind>``.  ``stored`` maps columns the destination table
    already has to their types: such a column keeps its type, and values of
    other kinds go to siblings, so no load retypes a stored column.
    """
    stored = stored or {}
    counts = path_kind_counts(leaves).collect()
    raw: dict[str, dict[str, int]] = {}
    sources: dict[str, list[list[str]]] = {}
    for r in counts:
        kinds = raw.setdefault(r["path"], {})
        kinds[r["kind"]] = kinds.get(r["kind"], 0) + r["values"]
        segs = list(r["segs"])
        if segs not in sources.setdefault(r["path"], []):
            sources[r["path"]].append(segs)
    by_path: dict[str, dict[str, int]] = {}
    for path, kinds in raw.items():
        if "bigint" in kinds and "double" in kinds:
            kinds = dict(kinds)
            kinds["double"] += kinds.pop("bigint")
        by_path[path] = kinds

    def best_kind(kinds: dict[str, int]) -> str:
        return max(kinds, key=lambda k: (kinds[k], -KIND_ORDER.index(k)))

    root = TableShape(columns=[])
    for path in sorted(by_path):
        kinds = by_path[path]
        chosen = best_kind(kinds)
        parts = path.split(ARRAY_MARK)
        node = root
        # Walk down into child tables for every array level of the path.
        for piece in parts[:-1]:
            name = piece.strip(".").replace(".", sep)
            node = node.children.setdefault(name, TableShape(columns=[]))
        leaf = parts[-1].strip(".")
        segs_list = sorted(sources.get(path, []))
        column = "value" if leaf == "" else leaf.replace(".", sep)
        kept_kind = _KIND_OF_TYPE.get(stored.get(column, ""))
        if len(parts) == 1 and kept_kind is not None:
            chosen = kept_kind
            if chosen == "bigint":
                # The stored column is bigint: fractions of this batch go to a sibling, not widen it.
                kinds = dict(raw[path])
            elif chosen == "double" and "bigint" in kinds:
                kinds = dict(kinds)
                kinds["double"] = kinds.get("double", 0) + kinds.pop("bigint")
        if leaf == "":
            node.element_kind = chosen
            node.element_siblings = [k for k in sorted(kinds, key=KIND_ORDER.index) if k != chosen]
            node.columns.append(ShapeColumn("value", chosen, segs_list, element=True))
            for k in node.element_siblings:
                node.columns.append(ShapeColumn(f"value__v_{k}", k, segs_list, sibling=True, element=True))
            continue
        col = leaf.replace(".", sep)
        node.columns.append(ShapeColumn(col, chosen, segs_list))
        for k in sorted(kinds, key=KIND_ORDER.index):
            if k != chosen:
                node.columns.append(ShapeColumn(f"{col}__v_{k}", k, segs_list, sibling=True))
    return root


def _value_for(v: Column, segs: Sequence[str], kind: str, sibling: bool) -> Column:
    node = F.try_variant_get(v, _json_path(segs), "variant")
    k = value_kind(node)
    if sibling:
        ok = k == kind
    else:
        ok = (k == kind) | ((k == "bigint") & F.lit(kind == "double"))
    return F.when(ok, typed_value(node, kind))


def _relative(segs: list[str]) -> list[str]:
    """Key path below the innermost array element."""
    if ARRAY_MARK in segs:
        last = len(segs) - 1 - segs[::-1].index(ARRAY_MARK)
        return segs[last + 1:]
    return segs


def project(df: DataFrame, v: str, shape: TableShape, keep: Sequence[str]) -> DataFrame:
    """The typed flat columns of ``shape`` read from variant column ``v``."""
    cols = []
    for c in shape.columns:
        places = [[]] if c.element else [_relative(s) for s in c.sources]
        parts = [_value_for(F.col(v), segs, c.kind, c.sibling) for segs in places]
        expr = parts[0] if len(parts) == 1 else F.coalesce(*parts)
        cols.append(expr.alias(c.name))
    return df.select(*keep, *cols)


def unnest(df: DataFrame, v: str, shape: TableShape, table: str, row_id: str, root_id: str,
           keep: Sequence[str], sep: str = "__", depth: int = 0) -> dict[str, DataFrame]:
    """Child tables of every array in ``shape``, recursively, linked by ids.

    ``df`` holds the parent rows with their record variant ``v``, their
    ``row_id`` and ``root_id`` columns and any ``keep`` columns to carry.
    """
    out: dict[str, DataFrame] = {}
    for name, child in shape.children.items():
        spelled = [F.try_variant_get(F.col(v), _json_path(segs), "array<variant>") for segs in _field_segs(child, depth)]
        arr = spelled[0] if len(spelled) == 1 else F.flatten(F.array_compact(F.array(*spelled)))
        child_table = f"{table}{sep}{name}"
        exploded = df.select(
            *keep, F.col(row_id).alias("_parent_id"), F.col(root_id).alias("_root_id"),
            F.posexplode(arr).alias("_list_idx", "_el"),
        ).withColumn("_list_idx", F.col("_list_idx").cast("int"))
        exploded = exploded.withColumn(
            "_row_id", F.sha2(F.concat_ws("|", "_parent_id", F.lit(name), F.col("_list_idx").cast("string")), 256)
        )
        ids = list(keep) + ["_parent_id", "_root_id", "_list_idx", "_row_id"]
        out[child_table] = project(exploded, "_el", child, ids)
        out.update(unnest(exploded, "_el", child, child_table, "_row_id", "_root_id", keep, sep, depth + 1))
    return out


def _field_segs(child: TableShape, depth: int) -> list[list[str]]:
    """Keys from the current element (``depth`` arrays down) to the array of ``child``, in each spelling found."""
    found, pending = [], [child]
    while pending:
        node = pending.pop()
        found += [_array_prefix(segs, depth) for c in node.columns for segs in c.sources]
        pending.extend(node.children.values())
    return [list(segs) for segs in sorted(set(map(tuple, found)))]


def _array_prefix(segs: list[str], depth: int) -> list[str]:
    seen, out = 0, []
    for s in segs:
        if s == ARRAY_MARK:
            if seen == depth:
                break
            seen += 1
            out = []
            continue
        out.append(s)
    return out
