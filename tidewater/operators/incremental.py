"""Cursor-based incremental loading: filters, marks, boundary dedup and replay.

A cursor is a column whose value only grows for new or changed rows.  A load
keeps rows at or after the saved mark (inclusive, so rows that tie with the
mark are not lost), drops the rows it already loaded at exactly the mark, and
saves the new mark -- the greater of the old one and the batch maximum --
after the data is written.

Replaying many extracts in order looks sequential, but it is not: the mark in
force before an extract is the running maximum of the cursor over all earlier
extracts (an extract whose rows are all below the mark cannot raise it).  So
every extract's mark comes from one distributed prefix maximum over the
per-extract maxima, and all extracts are then processed at once with joins
and keyed aggregations.
"""

from __future__ import annotations

from datetime import date, datetime, timezone
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _check_column(df: DataFrame, name: str) -> None:
    if name.split(".")[0] not in df.columns:
        raise ValueError(f"cursor column {name!r} is not in the schema {df.columns}")


def bound_literal(df: DataFrame, cursor: str, value) -> Column:
    """A lower bound as a literal of the cursor column's type (never compared as text).

    ISO-8601 text is parsed as an instant (``Z`` or offset applied; a bare date
    is midnight UTC).  For ``timestamp_ntz`` cursors the text is read as an
    instant first, so a zone offset is not silently dropped.
    """
    _check_column(df, cursor)
    dtype = df.schema[cursor.split(".")[0]].dataType if "." not in cursor else None
    if isinstance(value, (datetime, date)):
        if isinstance(value, datetime) and value.tzinfo is None:
            value = value.replace(tzinfo=timezone.utc)
        lit = F.lit(value)
    else:
        lit = F.lit(value)
    if isinstance(dtype, T.TimestampNTZType):
        return lit.cast("timestamp").cast("timestamp_ntz")
    if dtype is not None:
        return lit.cast(dtype)
    return lit


def cursor_filter(df: DataFrame, cursor: str, start=None) -> DataFrame:
    """Rows whose cursor is at or after ``start``; with no bound every row, nulls included."""
    _check_column(df, cursor)
    if start is None:
        return df
    return df.where(F.col(cursor) >= bound_literal(df, cursor, start))


MARK_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def mark_of_max(df: DataFrame, cursor: str) -> Column:
    """The batch maximum of a cursor as a mark value: UTC text for times, else the value.

    Keeping time marks as canonical text (formatted by Spark in the UTC
    session) makes them compare, store and match exactly, whatever the time
    zone of the Python process.
    """
    dtype = df.schema[cursor].dataType
    top = F.max(cursor)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(top, MARK_TIME_FORMAT)
    if isinstance(dtype, T.DateType):
        return F.date_format(top, "yyyy-MM-dd")
    return top


def high_water_mark(df: DataFrame, cursor: str, previous=None):
    """The mark a batch leaves: the greater of ``previous`` and the batch maximum.

    Returns a Python scalar (one aggregate); an empty batch keeps ``previous``.
    Marks of ``timestamp`` cursors are in UTC with their zone, whatever the
    time zone of this process; a previous mark without a zone is read as UTC.
    """
    _check_column(df, cursor)
    batch_max = df.agg(F.max(cursor).alias("m")).first()["m"]
    if batch_max is None:
        return previous
    if isinstance(df.select(cursor).schema[0].dataType, T.TimestampType):
        batch_max = batch_max.astimezone(timezone.utc)  # Spark hands out times of the local zone, unmarked
        if isinstance(previous, datetime) and previous.tzinfo is None:
            previous = previous.replace(tzinfo=timezone.utc)
    if previous is None:
        return batch_max
    return max(batch_max, previous)


def row_fingerprint(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """A stable hash of whole rows: JSON of the name-sorted columns, microsecond times."""
    cols = sorted(columns or df.columns)
    return F.sha2(
        F.to_json(F.struct(*[F.col(c) for c in cols]), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}),
        256,
    )


def cursor_boundary_dedup(
    df: DataFrame, seen: DataFrame, cursor: str, key: Sequence[str] | None, mark
) -> DataFrame:
    """Drop rows at exactly ``mark`` that an earlier load already took.

    ``seen`` holds rows loaded earlier; only those at the mark matter.  Rows are
    matched by key (by the whole row when there is no key).  New rows that tie
    with the mark are kept, and repeated rows stay repeated.
    """
    if mark is None:
        return df
    at_mark = F.col(cursor) == bound_literal(df, cursor, mark)
    if key:
        keys = seen.where(at_mark).select(*key).distinct().withColumn("_hit", F.lit(True))
        return df.join(keys, list(key), "left").where(~(at_mark & F.col("_hit").isNotNull())).drop("_hit")
    fp = row_fingerprint(df)
    seen_fp = seen.where(at_mark).select(row_fingerprint(seen, df.columns).alias("_fp")).distinct()
    return (
        df.withColumn("_fp", fp)
        .join(seen_fp.withColumn("_hit", F.lit(True)), "_fp", "left")
        .where(~(at_mark & F.col("_hit").isNotNull()))
        .drop("_fp", "_hit")
    )


def exclusive_running_max(
    df: DataFrame, order: Sequence[str], value: str, out: str, partitions: int | None = None
) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over all rows strictly before each row.

    Rows are range-partitioned by ``order``; each partition computes its own
    running maximum, and a prefix over the per-partition maxima (one row per
    partition, so a size fixed by ``partitions``) supplies what came before
    it.  No step holds more than one partition's rows.
    """
    spark = df.sparkSession
    n = partitions or max(spark.sparkContext.defaultParallelism, 1)
    pid, local, before = "_rm_pid", "_rm_local", "_rm_before"
    # Staged once: two branches read the partition ids, and two separate range
    # shuffles could sample different bounds and disagree on them.
    ranged = df.repartitionByRange(n, *order).withColumn(pid, F.spark_partition_id()).checkpoint(eager=True)
    local_w = Window.partitionBy(pid).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    with_local = ranged.withColumn(local, F.max(value).over(local_w))
    part_max = ranged.groupBy(pid).agg(F.max(value).alias("_rm_pmax"))
    before_w = Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)
    offsets = part_max.select(pid, F.max("_rm_pmax").over(before_w).alias(before))
    return (
        with_local.join(F.broadcast(offsets), pid, "left")
        .withColumn(out, F.greatest(F.col(before), F.col(local)))
        .drop(pid, local, before)
    )


def previous_in_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], value: str, out: str, partitions: int | None = None
) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same key in ``order`` (null for a key's first row).

    Rows are range-partitioned by key and order, so one key's rows may span
    several partitions and no task holds more than its share.  Inside a
    partition the previous row comes from a window over the partition; the
    first row of a partition takes the last row of the partition before it
    that has rows (a table with one row per partition) when it has the same key.
    """
    key, order = list(key), list(order)
    spark = df.sparkSession
    n = partitions or max(spark.sparkContext.defaultParallelism, 1)
    pid = "_pk_pid"
    # Staged once so the window and the boundary table see the same partition ids.
    ranged = df.repartitionByRange(n, *key, *order).withColumn(pid, F.spark_partition_id()).checkpoint(eager=True)
    w = Window.partitionBy(pid).orderBy(*key, *order)
    k = F.struct(*[F.col(c) for c in key])
    local = ranged.withColumn("_pk_prev_key", F.lag(k).over(w)).withColumn("_pk_prev", F.lag(value).over(w))
    last = ranged.groupBy(pid).agg(
        F.max_by(F.struct(k.alias("k"), F.col(value).alias("v")), F.struct(*key, *order)).alias("_pk_last"))
    # Range partitions can be empty: carry from the nearest earlier partition that has rows.
    carried = last.select(pid, F.lag("_pk_last").over(Window.orderBy(pid)).alias("_pk_last"))
    joined = local.join(F.broadcast(carried), pid, "left")
    first_in_part = F.col("_pk_prev_key").isNull()
    same_key = F.col("_pk_last.k") == k
    prev = F.when(~first_in_part, F.when(F.col("_pk_prev_key") == k, F.col("_pk_prev"))).otherwise(
        F.when(same_key, F.col("_pk_last.v")))
    return joined.withColumn(out, prev).drop(pid, "_pk_prev_key", "_pk_prev", "_pk_last")


def previous_values_in_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], value: str, n: int, out: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the up to ``n`` previous values of the same key in ``order`` (oldest first).

    Rows are range-partitioned by key and order.  Within a partition a
    bounded window collects the previous values; rows near a partition's
    start complete their list from the last ``n`` rows of all earlier
    partitions (a table of ``partitions * n`` entries).  Range order keeps a
    key's rows contiguous, so those last rows hold the key's latest values.
    """
    key, order = list(key), list(order)
    spark = df.sparkSession
    parts = partitions or max(spark.sparkContext.defaultParallelism, 1)
    pid = "_pv_pid"
    ranged = df.repartitionByRange(parts, *key, *order).withColumn(pid, F.spark_partition_id()).checkpoint(eager=True)
    k = F.struct(*[F.col(c) for c in key])
    local_w = Window.partitionBy(pid, *key).orderBy(*order).rowsBetween(-n, -1)
    local = ranged.withColumn("_pv_local", F.collect_list(value).over(local_w))
    # The last n rows of each partition, in order, then the last n rows before each partition.
    rank_w = Window.partitionBy(pid).orderBy(*[F.col(c).desc() for c in key + order])
    tails = (
        ranged.withColumn("_pv_rank", F.row_number().over(rank_w)).where(F.col("_pv_rank") <= n)
        .groupBy(pid).agg(F.sort_array(F.collect_list(F.struct(
            F.struct(*[F.col(c) for c in key + order]).alias("o"), k.alias("k"), F.col(value).alias("v")))).alias("_pv_tail"))
    )
    # Each listed partition holds a row at least, so n of them are enough.
    before_w = Window.orderBy(pid).rowsBetween(-n, -1)
    carried = tails.select(pid, F.flatten(F.collect_list("_pv_tail").over(before_w)).alias("_pv_before"))
    carried = carried.select(pid, F.slice("_pv_before", F.greatest(F.size("_pv_before") - n + 1, F.lit(1)), n)
                             .alias("_pv_before"))
    joined = local.join(F.broadcast(carried), pid, "left")
    same_key = F.transform(F.filter(F.coalesce("_pv_before", F.array().cast(
        carried.schema["_pv_before"].dataType)), lambda e: e["k"] == k), lambda e: e["v"])
    missing = F.greatest(F.lit(n) - F.size("_pv_local"), F.lit(0))
    earlier = F.slice(same_key, F.greatest(F.size(same_key) - missing + 1, F.lit(1)), n)
    full = F.when(missing > 0, F.concat(F.when(missing > 0, earlier), F.col("_pv_local"))).otherwise(F.col("_pv_local"))
    return joined.withColumn(out, full).drop(pid, "_pv_local", "_pv_before")


def extract_marks(rows: DataFrame, cursor: str, initial, batch: str = "extract_id",
                  batch_time: str = "extracted_at") -> DataFrame:
    """One row per extract with its order and the marks around it.

    Extracts run in order of their earliest ``batch_time``, then id.  Columns:
    ``batch``, ``first_at``, ``rows``, ``null_cursor_rows``, ``batch_top`` (the
    extract's cursor maximum), ``mark_before`` and ``mark_after``.
    """
    per = rows.groupBy(batch).agg(
        F.min(batch_time).alias("first_at"),
        F.max(cursor).alias("batch_top"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col(cursor).isNull(), 1)).alias("null_cursor_rows"),
    )
    start = bound_literal(rows, cursor, initial)
    ordered = exclusive_running_max(per, ["first_at", batch], "batch_top", "_earlier")
    return ordered.select(
        batch, "first_at", "rows", "null_cursor_rows", "batch_top",
        F.greatest(start, F.col("_earlier")).alias("mark_before"),
        F.greatest(start, F.col("_earlier"), F.col("batch_top")).alias("mark_after"),
    )


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep one row per key: greatest by ``order``, then by the remaining columns in table order.

    Nulls sort lowest everywhere.  Written as a ``max`` over a struct, which
    Spark aggregates partially on the map side, so one key holding a large
    share of the rows costs no more than any other.  The result stays
    partitioned by key, so a join on it need not shuffle these rows again.
    """
    key = list(key)
    order = [c for c in order if c not in key]
    rest = [c for c in df.columns if c not in [*order, *key]]
    ranking = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order + rest)])
    if not order + rest:
        return df.distinct()
    best = df.groupBy(*key).agg(F.max(ranking).alias("_best"))
    by_name = {k: F.col(k) for k in key} | {c: F.col(f"_best._o{i}").alias(c) for i, c in enumerate(order + rest)}
    return best.select(*[by_name[c] for c in df.columns])


def replay_batches(
    rows: DataFrame, cursor: str, key: Sequence[str], initial,
    batch: str = "extract_id", batch_time: str = "extracted_at",
) -> DataFrame:
    """Every extract's merge batch as incremental loads would build it, all at once.

    Per extract: rows at or after its mark (null cursors dropped), minus rows
    whose key and cursor equal a row an earlier extract loaded at that mark,
    reduced to one row per key (highest cursor, then latest ``batch_time``,
    then the other columns).  Adds ``_first_at`` (the extract's order and
    as-of time) to each kept row.
    """
    key = list(key)
    # One row per extract, used by three joins below: stage it once instead of recomputing it.
    marks = extract_marks(rows, cursor, initial, batch, batch_time).checkpoint(eager=True)
    tagged = rows.join(marks.select(batch, F.col("first_at").alias("_first_at"), "mark_before"), batch)
    passing = tagged.where(F.col(cursor) >= F.col("mark_before"))
    # Rows sitting exactly on their extract's mark, and the earliest extract holding each such pair.
    boundary = passing.where(F.col(cursor) == F.col("mark_before")).select(*key, cursor, batch, "_first_at")
    pairs = boundary.select(*key, cursor).distinct()
    first_seen = (
        rows.select(*key, cursor, batch).join(pairs, key + [cursor], "left_semi")
        .join(marks.select(batch, F.struct("first_at", batch).alias("_ord")), batch)
        .groupBy(*key, cursor).agg(F.min("_ord").alias("_first_ord"))
    )
    dropped = (
        boundary.join(first_seen, key + [cursor])
        .where(F.col("_first_ord") < F.struct(F.col("_first_at").alias("first_at"), F.col(batch)))
        .select(*key, cursor, batch).distinct()
    )
    kept = passing.join(dropped, key + [cursor, batch], "left_anti").drop("mark_before")
    order = [cursor, batch_time]
    return latest_per_key(kept, key + [batch], order)


def replay_final(batches: DataFrame, key: Sequence[str], batch: str = "extract_id") -> DataFrame:
    """The destination after delete-insert merges of every batch in order: the last batch wins per key."""
    key = list(key)
    cols = [c for c in batches.columns if c not in key]
    rank = F.struct(F.col("_first_at"), F.col(batch))
    best = batches.groupBy(*key).agg(F.max_by(F.struct(*cols), rank).alias("_w"))
    return best.select(*key, *[F.col(f"_w.{c}").alias(c) for c in cols])


def split_bounds(df: DataFrame, cursor: str, splits: int = 16, accuracy: int = 100_000) -> DataFrame:
    """Cursor ranges that split a table into ``splits`` parallel reads of similar size.

    Cut points are approximate quantiles from one partially aggregated pass
    (``splits + 1`` scalars reach the driver); a second pass counts the rows
    of each range exactly.  Range ``i`` covers ``lower <= cursor < upper``;
    the last one also includes its upper bound.
    """
    vals = df.where(F.col(cursor).isNotNull()).select(F.col(cursor).alias("c"))
    probs = [i / splits for i in range(splits + 1)]
    q = vals.agg(F.percentile_approx("c", probs, accuracy).alias("q")).first()["q"]
    spark = df.sparkSession
    if not q:
        return spark.createDataFrame([], f"split int, lower {vals.schema['c'].dataType.simpleString()}, "
                                         f"upper {vals.schema['c'].dataType.simpleString()}, rows bigint")
    dtype = vals.schema["c"].dataType.simpleString()
    ranges = spark.createDataFrame(
        [(i, q[i], q[i + 1]) for i in range(splits)], f"split int, lower {dtype}, upper {dtype}"
    )
    which = F.lit(0)
    for i, cut in enumerate(q[1:splits]):
        which = F.when(F.col("c") >= F.lit(cut), F.lit(i + 1)).otherwise(which)
    counts = vals.groupBy(which.cast("int").alias("split")).agg(F.count(F.lit(1)).alias("rows"))
    return ranges.join(counts, "split", "left").select(
        "split", "lower", "upper", F.coalesce("rows", F.lit(0)).alias("rows")
    )
