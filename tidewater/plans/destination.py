"""Destination tables: datasets, write dispositions, lineage stamps and load records.

A destination is a root folder; each dataset is a sub-folder (and, when asked,
a catalog namespace) and each table a Parquet folder below it.  Writes by
disposition:

* ``append`` -- rows go to a folder of their load, so repeating a load replaces
  its own rows and never duplicates them;
* ``replace`` -- the batch becomes the whole table (its child tables are
  emptied too);
* ``skip`` -- nothing is read or written;
* ``merge`` -- the batch is merged by key (delete-insert, upsert or type 2
  history).

Whatever rewrites a table writes its new state beside the old one and swaps
them at the end (see :mod:`tidewater.plans.table_files`), so a failure at any point
leaves the old table readable.  A load can hold back the swaps of all its
tables until every one is written.

A stored column keeps its type: values of another type go to a column of their
own, named after both.  Row counts come from ``DataFrame.observe`` during the
write.  Bookkeeping tables (``_meta_loads``, ``_meta_cursors``, ``_meta_schemas``) are
small appends written after the data.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, field
from datetime import datetime, timezone
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.names import normalize_name
from tidewater.operators import merge as merges
from tidewater.operators.incremental import row_fingerprint
from tidewater.plans.table_files import TableFiles
from tidewater.session import COMPRESSION

LOAD_ID, ROW_ID = "_load_id", "_row_id"
PARENT_ID, ROOT_ID, LIST_IDX = "_parent_id", "_root_id", "_list_idx"
SYSTEM_COLUMNS = (LOAD_ID, ROW_ID, PARENT_ID, ROOT_ID, LIST_IDX, merges.VALID_FROM, merges.VALID_TO)
LOADS_TABLE, CURSORS_TABLE, SCHEMAS_TABLE = "_meta_loads", "_meta_cursors", "_meta_schemas"
SEEN_TABLE = "_meta_seen"
#: Identical rows numbered by one task.
COPIES_PER_TASK = 100_000
#: Column types that hold every value of another type.
WIDER = {"tinyint": ("smallint", "int", "bigint"), "smallint": ("int", "bigint"), "int": ("bigint",), "float": ("double",)}


def add_lineage(df: DataFrame, load_id: str, key: Sequence[str] | None = None,
                history: bool = False) -> DataFrame:
    """Stamp rows with ``_load_id`` and a deterministic text ``_row_id``.

    Keyed (merged) rows hash their key (plus ``_valid_from`` for history
    tables), so a row keeps its id across loads.  Other rows hash the load id,
    the whole row and its number among identical rows, so identical rows get
    distinct ids, and a rerun gives the same ids however the rows are
    partitioned.  ``df`` is read more than once then, and must not change.
    """
    data_cols = [c for c in df.columns if c not in (LOAD_ID, ROW_ID)]
    if ROW_ID in df.columns and not key and not history:
        # Rows that arrive with their own id (records, child rows) keep it.
        return df.select(*data_cols, F.lit(load_id).alias(LOAD_ID), ROW_ID)
    stamped = df.select(*data_cols).withColumn(LOAD_ID, F.lit(load_id))
    if key:
        if history:
            parts = [F.col(k).cast("string") for k in key] + [F.col(merges.VALID_FROM).cast("string")]
            return stamped.withColumn(ROW_ID, F.sha2(F.to_json(F.array(*parts)), 256))
        return stamped.withColumn(ROW_ID, keyed_row_id(stamped, key))
    rows = df.select(*data_cols)
    row_id = F.sha2(F.concat_ws("|", F.lit(load_id), "_print", F.col("_copy").cast("string")), 256)
    return _numbered(rows, data_cols).select(*data_cols, F.lit(load_id).alias(LOAD_ID), row_id.alias(ROW_ID))


def _numbered(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add each row's ``_print`` and its number ``_copy`` among identical rows.

    Only short hashes of all rows are shuffled.  Rows whose hash occurs once are
    number 1.  Of repeated rows one is kept with their count, and written out
    again that many times by several tasks.
    """
    short = F.xxhash64(row_fingerprint(rows, columns))
    repeated = rows.groupBy(short.alias("_short")).count().filter("count > 1").select("_short").checkpoint(eager=True)
    printed = rows.withColumn("_print", row_fingerprint(rows, columns))
    if repeated.isEmpty():
        return printed.withColumn("_copy", F.lit(1).cast("long"))
    marked = printed.withColumn("_short", F.xxhash64("_print"))
    once = marked.join(repeated, "_short", "left_anti").withColumn("_copy", F.lit(1).cast("long"))
    kept = marked.join(repeated, "_short", "left_semi").groupBy("_print").agg(
        F.any_value(F.struct(*columns)).alias("_row"), F.count("*").alias("_copies"))
    part = F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(_copies - 1) DIV {COPIES_PER_TASK}")))
    parts = kept.withColumn("_part", part).repartition("_print", "_part")
    first = F.col("_part") * COPIES_PER_TASK + 1
    copies = parts.withColumn("_copy", F.explode(F.sequence(first, F.least("_copies", first + COPIES_PER_TASK - 1))))
    names = [*columns, "_print", "_copy"]
    return once.select(*names).unionByName(copies.select("_row.*", "_print", "_copy"))


def _holds(kept: str, own: str) -> bool:
    """Whether a column type can take every value of another without change."""
    decimals = [re.fullmatch(r"decimal\((\d+),(\d+)\)", t) for t in (kept, own)]
    if all(decimals):
        (digits, scale), (own_digits, own_scale) = (map(int, d.groups()) for d in decimals)
        return scale >= own_scale and digits - scale >= own_digits - own_scale
    return own == "void" or kept in WIDER.get(own, ())


@dataclass
class WriteResult:
    table: str
    disposition: str
    rows: int
    max_value: object = None
    #: Steps that make the written rows the table's, left to the caller if it asked for that.
    publish: list[Callable[[], object]] = field(default_factory=list, repr=False)


def run_steps(steps: Sequence[Callable[[], object]]) -> None:
    """Publish written tables; a state written twice (emptied, then filled) takes over once."""
    for step in dict.fromkeys(steps):
        step()


def keyed_row_id(df: DataFrame, key: Sequence[str]) -> Column:
    """The row id of a merged row: a hash of its key."""
    return F.sha2(F.to_json(F.array(*[F.col(k).cast("string") for k in key])), 256)


class Destination:
    """Datasets of Parquet tables below ``root`` (optionally registered in the catalog)."""

    def __init__(self, spark: SparkSession, root: str, register: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.register = register
        # Schema versions and columns that this object recorded or read, so they are not read again.
        self._schemas: dict[tuple[str, str], tuple[int, dict[str, str]]] = {}

    # -- paths and reads -------------------------------------------------
    def files(self, dataset: str, table: str) -> TableFiles:
        return TableFiles(self.spark, f"{self.root}/{dataset}/{table}")

    def path(self, dataset: str, table: str) -> str:
        """The folder that holds the table's rows now."""
        return self.files(dataset, table).current()

    def exists(self, dataset: str, table: str) -> bool:
        return self.files(dataset, table).exist()

    def tables(self, dataset: str) -> list[str]:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{dataset}")
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()] if fs.exists(path) else []
        return sorted(name for name in names if self.exists(dataset, name))

    def read(self, dataset: str, table: str) -> DataFrame:
        """Read a table back, without the rows of loads that are still hidden.

        A table without data files reads as an empty DataFrame with the schema
        recorded when it was written.
        """
        files = self.files(dataset, table)
        if not files.data_files():
            recorded = self.recorded_schema(dataset, table)
            if recorded is not None:
                return self.spark.createDataFrame([], recorded)
        rows = self.spark.read.options(mergeSchema=True, recursiveFileLookup=True).parquet(files.current())
        hidden = files.hidden()
        return rows.filter(~F.col(LOAD_ID).isin(hidden)) if hidden else rows

    def _is_child(self, dataset: str, child: str, table: str) -> bool:
        """Whether ``child`` was written as a child table of ``table``, and does not just share its prefix."""
        return child.startswith(f"{table}__") and ROOT_ID in self.read(dataset, child).columns

    # -- writes ------------------------------------------------------------
    def _ensure_dataset(self, dataset: str) -> None:
        if self.register:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{dataset}` LOCATION '{self.root}/{dataset}'")

    def _register(self, dataset: str, table: str) -> None:
        if not self.register:
            return
        self.spark.sql(f"DROP TABLE IF EXISTS `{dataset}`.`{table}`")
        self.spark.catalog.createTable(f"{dataset}.{table}", path=self.path(dataset, table), source="parquet",
                                       recursiveFileLookup="true")

    def write(
        self,
        batch: DataFrame,
        dataset: str,
        table: str,
        disposition: str = "append",
        load_id: str | None = None,
        key: Sequence[str] | None = None,
        strategy: str | None = None,
        as_of=None,
        full_snapshot: bool = False,
        observe_max: Column | None = None,
        observe: bool = True,
        publish: bool = True,
    ) -> WriteResult:
        """Write one batch by disposition; return the rows staged (and a column's maximum).

        With ``publish=False`` the table stays as it was until the caller runs the result's steps.

        With ``observe=False`` (for callers that already know the count, such as
        streaming micro-batches) no metrics are collected and ``rows`` is -1.
        """
        if disposition == "skip":
            return WriteResult(table, disposition, 0)
        if disposition not in ("append", "replace", "merge"):
            raise ValueError(f"unknown write disposition {disposition!r}")
        self._ensure_dataset(dataset)
        load_id = load_id or datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        obs = Observation(f"rows_{dataset}_{table}_{load_id}".replace(".", "_"))
        metrics = [F.count(F.lit(1)).alias("rows")]
        if observe_max is not None:
            metrics.append(observe_max.alias("max_value"))
        if disposition != "replace":
            batch = self.with_stored_types(batch, dataset, table, key)
        files = self.files(dataset, table)
        steps: list[Callable[[], object]] = []
        if disposition == "merge":
            observed = batch.observe(obs, *metrics) if observe else batch
            merged = self._merged(observed, dataset, table, load_id, key, strategy or "delete-insert", as_of, full_snapshot)
            merged.write.mode("overwrite").parquet(files.spare(), compression=COMPRESSION)
            steps.append(files.next_state())
        else:
            stamped = add_lineage(batch, load_id)
            stamped = stamped.observe(obs, *metrics) if observe else stamped
            if disposition == "append":
                steps += self._append(stamped, files, load_id, publish)
            else:
                stamped.write.mode("overwrite").parquet(files.spare(), compression=COMPRESSION)
                steps += [files.next_state(), *self._emptied_children(dataset, table)]
        schema = self._written_schema(batch, disposition, key, strategy)
        steps += [lambda: self._register(dataset, table), lambda: self.record_schema(dataset, table, schema, load_id)]
        steps = self._run_or_keep(steps, publish)
        if not observe:
            return WriteResult(table, disposition, -1, None, steps)
        try:
            got = obs.get
        except Exception:
            # Some plans (an empty batch, for one) deliver no observed row; count directly.
            got = batch.agg(*metrics).first().asDict()
        return WriteResult(table, disposition, int(got.get("rows") or 0), got.get("max_value"), steps)

    @staticmethod
    def _run_or_keep(steps: list[Callable[[], object]], publish: bool) -> list[Callable[[], object]]:
        if not publish:
            return steps
        run_steps(steps)
        return []

    @staticmethod
    def _append(rows: DataFrame, files: TableFiles, load_id: str, publish: bool) -> list[Callable[[], object]]:
        if not publish:
            files.hide(load_id)
        rows.write.mode("overwrite").parquet(files.of_load(load_id), compression=COMPRESSION)
        return [] if publish else [lambda: files.show(load_id)]

    def _emptied_children(self, dataset: str, table: str) -> list[Callable[[], object]]:
        """Write an empty next state of each child table."""
        steps = []
        for child in self.tables(dataset):
            if self._is_child(dataset, child, table):
                files = self.files(dataset, child)
                self.read(dataset, child).limit(0).write.mode("overwrite").parquet(files.spare(), compression=COMPRESSION)
                steps.append(files.next_state())
        return steps

    def rewrite(self, rows: DataFrame, dataset: str, table: str) -> None:
        """Make ``rows``, stamps included, the table's whole content; they may be derived from it."""
        files = self.files(dataset, table)
        rows.write.mode("overwrite").parquet(files.spare(), compression=COMPRESSION)
        files.next_state()()
        self._register(dataset, table)

    def with_stored_types(self, batch: DataFrame, dataset: str, table: str, key: Sequence[str] | None = None) -> DataFrame:
        """Fit a batch to the table's recorded column types.

        Types that the stored one holds in full are widened.  Values of any
        other type keep it in a column named ``<column>__v_<type>``.
        """
        stored, out = self.recorded_types(dataset, table), []
        for f in batch.schema.fields:
            own, kept = f.dataType.simpleString(), stored.get(f.name, f.dataType.simpleString())
            if own == kept:
                out.append(F.col(f"`{f.name}`"))
            elif _holds(kept, own):
                out.append(F.col(f"`{f.name}`").cast(kept).alias(f.name))
            elif f.name in (key or ()):
                raise ValueError(f"key column {f.name} of {dataset}.{table} changed from {kept} to {own}")
            else:
                out.append(F.col(f"`{f.name}`").alias(f"{f.name}__v_{normalize_name(own)}"))
        return batch.select(*out)

    @staticmethod
    def _written_schema(batch: DataFrame, disposition: str, key, strategy) -> DataFrame:
        out = batch.drop(LOAD_ID, ROW_ID)
        if disposition == "merge" and strategy == "scd2":
            out = out.withColumn(merges.VALID_FROM, F.lit(None).cast("timestamp")).withColumn(
                merges.VALID_TO, F.lit(None).cast("timestamp"))
        return out.withColumn(LOAD_ID, F.lit("")).withColumn(ROW_ID, F.lit(""))

    def parent_ids(self, batch: DataFrame, key: Sequence[str] | None) -> DataFrame | None:
        """Row ids of a merged parent batch: their children are replaced by the batch's."""
        if not key:
            return None
        return batch.select(keyed_row_id(batch, key).alias(ROOT_ID)).distinct()

    def write_children(self, children: DataFrame, dataset: str, table: str, parent_disposition: str,
                       load_id: str, parent_ids: DataFrame | None = None, publish: bool = True) -> WriteResult:
        """Write a child table alongside its parent.

        For merged parents every child of a parent in the batch is removed --
        the ids come from the parent batch, so a parent whose array became
        empty loses its children -- and the batch's children are inserted.
        """
        obs = Observation(f"rows_{dataset}_{table}_{load_id}".replace(".", "_"))
        metric = F.count(F.lit(1)).alias("rows")
        children = self.with_stored_types(children, dataset, table) if parent_disposition != "replace" else children
        stamped = children.observe(obs, metric).withColumn(LOAD_ID, F.lit(load_id))
        files = self.files(dataset, table)
        if parent_disposition == "append":
            steps = self._append(stamped, files, load_id, publish)
        else:
            if parent_disposition == "merge" and files.exist():
                current = self.read(dataset, table)
                if parent_ids is not None:
                    current = current.join(parent_ids, ROOT_ID, "left_anti")
                stamped = current.unionByName(stamped, allowMissingColumns=True)
            stamped.write.mode("overwrite").parquet(files.spare(), compression=COMPRESSION)
            steps = [files.next_state()]
        schema = children.withColumn(LOAD_ID, F.lit(""))
        steps = self._run_or_keep([*steps, lambda: self.record_schema(dataset, table, schema, load_id)], publish)
        try:
            rows = int(obs.get.get("rows", 0))
        except Exception:
            rows = children.count()
        return WriteResult(table, parent_disposition, rows, None, steps)

    def _merged(self, batch: DataFrame, dataset: str, table: str, load_id: str,
                key: Sequence[str] | None, strategy: str, as_of, full_snapshot: bool) -> DataFrame:
        """The table as it is after the merge."""
        if not key:
            raise ValueError(f"merge into {dataset}.{table} needs a primary key")
        key = list(key)
        if strategy == "scd2":
            batch_rows = batch.drop(LOAD_ID, ROW_ID)
            if self.exists(dataset, table):
                history = self.read(dataset, table).drop(LOAD_ID, ROW_ID)
            else:
                history = self.spark.createDataFrame([], batch_rows.schema).withColumn(
                    merges.VALID_FROM, F.lit(None).cast("timestamp")).withColumn(
                    merges.VALID_TO, F.lit(None).cast("timestamp"))
            return add_lineage(merges.merge_scd2(history, batch_rows, key, as_of, full_snapshot), load_id, key, history=True)
        stamped = add_lineage(batch, load_id, key)
        if strategy not in ("upsert", "delete-insert"):
            raise ValueError(f"unknown merge strategy {strategy!r}")
        if not self.exists(dataset, table):
            return stamped
        merge = merges.merge_upsert if strategy == "upsert" else merges.merge_delete_insert
        return merge(self.read(dataset, table), stamped, key)

    # -- bookkeeping -------------------------------------------------------
    def _append_meta(self, dataset: str, table: str, rows: list[tuple], schema: str) -> None:
        self._ensure_dataset(dataset)
        types = [field.rsplit(" ", 1) for field in schema.split(", ")]
        # A few literals need no Python worker.
        values = F.array(*[F.struct(*[F.lit(v).cast(t).alias(n) for v, (n, t) in zip(row, types, strict=True)]) for row in rows])
        self.spark.range(1, numPartitions=1).select(F.inline(values)).write.mode("append").parquet(self.path(dataset, table), compression=COMPRESSION)

    def record_load(self, dataset: str, load_id: str, status: str, counts: dict[str, int],
                    started_at: datetime, completed_at: datetime) -> None:
        """One ``_meta_loads`` row per table written, after the data and marks."""
        rows = [(load_id, t, status, int(n), started_at, completed_at) for t, n in sorted(counts.items())]
        rows = rows or [(load_id, None, status, 0, started_at, completed_at)]
        self._append_meta(dataset, LOADS_TABLE, rows,
                          "load_id string, table_name string, status string, rows bigint, "
                          "started_at timestamp, completed_at timestamp")

    def load_succeeded(self, dataset: str, load_id: str) -> bool:
        if not self.exists(dataset, LOADS_TABLE):
            return False
        loads = self.read(dataset, LOADS_TABLE)
        return loads.where((F.col("load_id") == load_id) & (F.col("status") == "success")).limit(1).count() > 0

    def save_marks(self, dataset: str, marks: Sequence[tuple[str, str, object]], load_id: str) -> None:
        """Record cursor marks (table, cursor, value) as JSON text under a load id."""
        rows = [(table, cursor, self._mark_text(mark), load_id) for table, cursor, mark in marks]
        if rows:
            self._append_meta(dataset, CURSORS_TABLE, rows,
                              "table_name string, cursor_path string, mark string, load_id string")

    @staticmethod
    def _mark_text(mark) -> str:
        """Marks are stored as JSON text: canonical UTC text for times, numbers as numbers."""
        if isinstance(mark, datetime):
            if mark.tzinfo is not None:
                mark = mark.astimezone(timezone.utc).replace(tzinfo=None)
            mark = mark.isoformat(timespec="microseconds")
        if isinstance(mark, float) and mark.is_integer():
            mark = int(mark)
        return json.dumps(mark)

    def save_seen(self, dataset: str, table: str, cursor: str, mark, identities: DataFrame, load_id: str) -> None:
        """Record the identities of rows loaded at ``mark``; they grow by union while it stands."""
        out = identities.select(
            F.lit(table).alias("table_name"), F.lit(cursor).alias("cursor_path"),
            F.lit(self._mark_text(mark)).alias("mark"), F.col("_identity").alias("row_identity"),
            F.lit(load_id).alias("load_id"),
        )
        self._ensure_dataset(dataset)
        out.write.mode("append").parquet(self.path(dataset, SEEN_TABLE), compression=COMPRESSION)

    def seen_rows(self, dataset: str, table: str, cursor: str, mark) -> DataFrame:
        """Identities of rows already loaded at ``mark`` by successful loads (never collected)."""
        empty = self.spark.createDataFrame([], "_identity string")
        if not self.exists(dataset, SEEN_TABLE):
            return empty
        seen = self.read(dataset, SEEN_TABLE).where(
            (F.col("table_name") == table) & (F.col("cursor_path") == cursor)
            & (F.col("mark") == self._mark_text(mark)))
        if self.exists(dataset, LOADS_TABLE):
            ok = self.read(dataset, LOADS_TABLE).where(F.col("status") == "success").select("load_id").distinct()
            seen = seen.join(ok, "load_id", "left_semi")
        return seen.select(F.col("row_identity").alias("_identity")).distinct()

    def remembered_keys(self, dataset: str, table: str, cursor: str, mark) -> int:
        """How many distinct keys were loaded at ``mark`` so far; rows without a key do not count."""
        if mark is None:
            return 0
        no_key = F.sha2(F.to_json(F.array(F.lit(None).cast("string"))), 256)
        return self.seen_rows(dataset, table, cursor, mark).filter(F.col("_identity") != no_key).count()

    def last_mark(self, dataset: str, table: str, cursor: str):
        """The mark saved by the latest successful load, JSON-decoded (or None)."""
        if not self.exists(dataset, CURSORS_TABLE):
            return None
        marks = self.read(dataset, CURSORS_TABLE).where(
            (F.col("table_name") == table) & (F.col("cursor_path") == cursor))
        if not self.exists(dataset, LOADS_TABLE):
            return None
        ok = self.read(dataset, LOADS_TABLE).where(F.col("status") == "success").groupBy("load_id").agg(
            F.max("completed_at").alias("_done"))
        # A mark never moves back, so the latest successful load holds the greatest one.
        latest = marks.join(ok, "load_id").agg(F.max_by("mark", "_done").alias("mark")).first()
        return json.loads(latest["mark"]) if latest and latest["mark"] is not None else None

    def _recorded(self, dataset: str, table: str) -> tuple[int, dict[str, str]]:
        """Number and columns of the latest schema recorded for a table (0 and none for a new table)."""
        if (dataset, table) not in self._schemas:
            latest = None
            if not table.startswith("_meta_") and self.exists(dataset, SCHEMAS_TABLE):
                latest = self.read(dataset, SCHEMAS_TABLE).where(F.col("table_name") == table).agg(
                    F.max(F.struct("version", "columns")).alias("s")).first()["s"]
            self._schemas[dataset, table] = (latest["version"], dict(json.loads(latest["columns"]))) if latest else (0, {})
        return self._schemas[dataset, table]

    def recorded_schema(self, dataset: str, table: str) -> str | None:
        """The latest schema recorded for a table, as a DDL string."""
        return ", ".join(f"`{n}` {t}" for n, t in self.recorded_types(dataset, table).items()) or None

    def recorded_types(self, dataset: str, table: str) -> dict[str, str]:
        """Column name to type of the latest recorded schema (empty for a new table)."""
        return self._recorded(dataset, table)[1]

    def record_schema(self, dataset: str, table: str, df: DataFrame, load_id: str) -> bool:
        """Add a ``_meta_schemas`` row when a table's column set or types change."""
        version, known = self._recorded(dataset, table)
        # Stored columns that this batch lacks are still part of the table.
        columns = known | {f.name: f.dataType.simpleString() for f in df.schema.fields}
        if columns == known:
            return False
        self._append_meta(dataset, SCHEMAS_TABLE, [(table, version + 1, json.dumps([*columns.items()]), load_id)],
                          "table_name string, version int, columns string, load_id string")
        self._schemas[dataset, table] = version + 1, columns
        return True
