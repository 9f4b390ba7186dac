"""Write dispositions that combine a batch with what a table already holds.

All merges are plain DataFrame plans -- anti joins, full outer joins and
unions on the merge key -- so Spark shuffles both sides by key once and
adaptive execution may broadcast a small batch.  Keys may be composite; a
null key fails the merge.  History (type 2) tables keep one row per version
with ``[_valid_from, _valid_to)`` validity, ``_valid_to`` null while open.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.incremental import latest_per_key, previous_in_key

VALID_FROM, VALID_TO = "_valid_from", "_valid_to"


def require_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Fail the job (lazily, inside the plan) if any key column is null."""
    if not key:
        raise ValueError("a merge needs a key")
    missing = [k for k in key if k not in df.columns]
    if missing:
        raise ValueError(f"merge key {missing} not in batch columns {df.columns}")
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(k).isNotNull()
    return df.where(F.assert_true(cond, F.lit("null merge key in batch")).isNull())


def dedup_by_key(df: DataFrame, key: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """One row per key before a merge: latest by ``order_by``, then by the other columns."""
    return latest_per_key(df, key, order_by)


def merge_delete_insert(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Remove target rows whose key is in the batch, then insert the whole batch.

    Whole rows are replaced: a target column absent from the batch becomes null.
    """
    key = list(key)
    batch = require_keys(batch, key)
    kept = target.join(batch.select(*key).distinct(), key, "left_anti")
    out = kept.unionByName(batch, allowMissingColumns=True)
    return out.select(*target.columns, *[c for c in batch.columns if c not in target.columns])


def merge_upsert(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Update matched rows column by column and insert new keys.

    Every column the batch carries overwrites the target's, explicit nulls
    included; columns the batch lacks keep the target's values.
    """
    key = list(key)
    batch = require_keys(batch, key)
    t = target.withColumn("_in_t", F.lit(True)).alias("t")
    b = batch.withColumn("_in_b", F.lit(True)).alias("b")
    joined = t.join(b, key, "full_outer")
    cols = list(target.columns) + [c for c in batch.columns if c not in target.columns]
    out = []
    for c in cols:
        if c in key:
            out.append(F.col(c))
        elif c in batch.columns and c in target.columns:
            out.append(F.when(F.col("b._in_b"), F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        elif c in batch.columns:
            out.append(F.col(f"b.{c}").alias(c))
        else:
            out.append(F.col(f"t.{c}").alias(c))
    return joined.select(*out)


def _data_struct(cols: Sequence[str], prefix: str = "") -> Column:
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in cols])


def merge_scd2(
    history: DataFrame, batch: DataFrame, key: Sequence[str], as_of, full_snapshot: bool = False
) -> DataFrame:
    """Apply one batch to a type 2 history table at instant ``as_of``.

    A key that is new, returning or whose values differ from its open version
    opens a version at ``as_of`` and closes the old one there.  Unchanged keys
    are untouched.  Keys missing from the batch are closed only for a full
    snapshot.  Values compare exactly (case, white space, array order).
    """
    key = list(key)
    batch = require_keys(batch.distinct(), key)
    data_cols = [c for c in batch.columns]
    as_of_col = F.lit(as_of).cast("timestamp")
    closed = history.where(F.col(VALID_TO).isNotNull())
    open_ = history.where(F.col(VALID_TO).isNull())
    o = open_.withColumn("_o", F.lit(True)).alias("o")
    b = batch.withColumn("_b", F.lit(True)).alias("b")
    j = o.join(b, key, "full_outer")
    non_key = [c for c in data_cols if c not in key]
    same = _data_struct(non_key, "o.").eqNullSafe(_data_struct(non_key, "b."))
    in_o, in_b = F.col("o._o").isNotNull(), F.col("b._b").isNotNull()
    # Old open versions: kept open when unchanged (or absent from a partial batch), else closed at as_of.
    close_old = in_o & ((in_b & ~same) | (~in_b & F.lit(bool(full_snapshot))))
    def version(side: str, begins: Column, ends: Column) -> Column:
        return F.struct(*[F.col(k) for k in key], *[F.col(f"{side}.{c}").alias(c) for c in non_key],
                        begins.alias(VALID_FROM), ends.cast("timestamp").alias(VALID_TO))

    old = F.when(in_o, version("o", F.col(f"o.{VALID_FROM}"), F.when(close_old, as_of_col)))
    new = F.when(in_b & (~in_o | ~same), version("b", as_of_col, F.lit(None)))
    # Both versions of a key come from one row of the join, so it runs once.
    versions = j.select(F.explode(F.array_compact(F.array(old, new))).alias("_version")).select("_version.*")
    cols = data_cols + [VALID_FROM, VALID_TO]
    return closed.select(*cols).unionByName(versions.select(*cols))


def snapshot_ordinals(snapshots: DataFrame, at: str) -> DataFrame:
    """Number the distinct snapshot instants 1, 2, ... (one row per snapshot, a small table)."""
    times = snapshots.select(at).distinct()
    return times.withColumn("_ord", F.row_number().over(Window.orderBy(at)))


def scd2_from_snapshots(snapshots: DataFrame, key: Sequence[str], at: str) -> DataFrame:
    """Type 2 history from many full snapshots in one pass (same result as merging them in order).

    Each key has at most one state per snapshot, so per-key windows hold at
    most as many rows as there are snapshots.
    """
    key = list(key)
    data_cols = [c for c in snapshots.columns if c != at]
    non_key = [c for c in data_cols if c not in key]
    ords = snapshot_ordinals(snapshots, at)
    present = snapshots.distinct().join(ords, at)
    w = Window.partitionBy(*key).orderBy("_ord")
    data = _data_struct(non_key)
    marked = present.withColumn("_d", data).withColumn(
        "_opens",
        (F.lag("_ord").over(w).isNull()
         | (F.lag("_ord").over(w) != F.col("_ord") - 1)
         | ~F.lag("_d").over(w).eqNullSafe(F.col("_d"))).cast("int"),
    )
    runs = marked.withColumn("_run", F.sum("_opens").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    spans = runs.groupBy(*key, "_run").agg(
        F.min_by(F.struct(*[F.col(c) for c in non_key]), F.col("_ord")).alias("_v"),
        F.min("_ord").alias("_start"), F.max("_ord").alias("_end"),
    )
    starts = ords.select(F.col("_ord").alias("_start"), F.col(at).alias(VALID_FROM))
    ends = ords.select((F.col("_ord") - 1).alias("_end"), F.col(at).alias(VALID_TO))
    out = spans.join(starts, "_start").join(ends, "_end", "left")
    return out.select(*[F.col(k) for k in key], *[F.col(f"_v.{c}").alias(c) for c in non_key],
                      VALID_FROM, VALID_TO).select(*data_cols, VALID_FROM, VALID_TO)


def scd2_from_batches(batches: DataFrame, key: Sequence[str], as_of: str, data_cols: Sequence[str]) -> DataFrame:
    """Type 2 history from successive partial batches (absent keys stay open).

    ``batches`` holds one row per key and batch, with the batch's instant in
    ``as_of``.  A row opens a version when its data differ from the key's
    previous row (nulls equal); the version closes when the next one opens.
    Neighbouring rows of a key are found across range partitions, so a key
    with versions in every batch is still spread over many tasks.
    """
    key = list(key)
    non_key = [c for c in data_cols if c not in key]
    d = _data_struct(non_key)
    # Previous row of the same key, without gathering a key's rows into one task.
    marked = previous_in_key(batches.withColumn("_d", d), key, [as_of], "_d", "_prev")
    versions = marked.where(F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(F.col("_d")))
    versions = versions.select(*data_cols, F.col(as_of).alias(VALID_FROM), F.lit(0).alias("_desc"))
    # A version closes when the key's next version opens: the previous row in descending order.
    flipped = versions.withColumn("_neg", -F.unix_micros(VALID_FROM))
    closed = previous_in_key(flipped, key, ["_neg"], VALID_FROM, VALID_TO)
    return closed.select(*data_cols, VALID_FROM, VALID_TO)


def scd2_as_of(history: DataFrame, instant) -> DataFrame:
    """The versions that were current at ``instant``: one row per key."""
    t = F.lit(instant).cast("timestamp")
    return history.where((F.col(VALID_FROM) <= t) & (F.col(VALID_TO).isNull() | (t < F.col(VALID_TO))))


def snapshot_diff(snapshots: DataFrame, key: Sequence[str], at: str) -> DataFrame:
    """Change events between consecutive full snapshots: inserted, updated, deleted.

    Each snapshot's rows are joined with the previous snapshot's on (key,
    snapshot number), a skew-free equi-join; unchanged keys give no row.
    """
    key = list(key)
    non_key = [c for c in snapshots.columns if c != at and c not in key]
    ords = snapshot_ordinals(snapshots, at)
    present = snapshots.distinct().join(ords, at).select(*key, "_ord", _data_struct(non_key).alias("_d"))
    last = ords.agg(F.max("_ord")).first()[0] or 0
    cur = present.withColumn("_c", F.lit(True)).alias("c")
    prev = present.withColumn("_ord", F.col("_ord") + 1).withColumn("_p", F.lit(True)).alias("p")
    j = cur.join(prev, key + ["_ord"], "full_outer").where((F.col("_ord") >= 2) & (F.col("_ord") <= last))
    in_c, in_p = F.col("c._c").isNotNull(), F.col("p._p").isNotNull()
    change = (
        F.when(in_c & ~in_p, F.lit("inserted"))
        .when(~in_c & in_p, F.lit("deleted"))
        .when(~F.col("c._d").eqNullSafe(F.col("p._d")), F.lit("updated"))
    )
    events = j.select(*key, "_ord", change.alias("change")).where(F.col("change").isNotNull())
    return events.join(ords, "_ord").select(at, *key, "change")
