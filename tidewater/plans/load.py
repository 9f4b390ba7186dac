"""Running a load: every table of a definition, each with its own disposition.

A load has one id.  For each table it builds the batch (lazily; a ``skip``
table's source is never built), applies the cursor filter from the last
saved mark, drops rows already loaded at that mark, and stores what is left.
From then on the source is not read again: rows, marks and remembered rows all
come from the stored batch.  The tables change only when all of them are
written; then the marks are saved, and only then is the load recorded as
``success``.  A load that fails leaves every table as it was.  A load id already recorded as
``success`` is not run again, and rerunning an unfinished load id replaces
whatever it had written.  Failures are reported, never raised.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from datetime import datetime, timezone
from typing import Any, Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators import incremental as inc
from tidewater.operators import merge as merges
from tidewater.plans.destination import Destination, keyed_row_id, run_steps
from tidewater.session import StoredRows


@dataclass
class TableLoad:
    """One destination table of a load and how its batch is built and written."""

    name: str
    source: Callable[[], DataFrame]
    disposition: str = "append"
    key: Sequence[str] | None = None
    strategy: str | None = None
    cursor: str | None = None
    initial_value: Any = None
    # Instant from which a history load's versions hold (default: when the load starts).
    as_of: Any = None
    # Whether the batch is the whole source table, so that keys it lacks are closed in a history.
    full_snapshot: bool = False
    children: Callable[[DataFrame], dict[str, DataFrame]] | None = None
    prepare: Callable[[DataFrame, dict], DataFrame] | None = None
    identity: Callable[[DataFrame], Column] | None = None
    # When true, ``source`` takes the cursor bound in force, so it can narrow the read itself.
    bound_to_source: bool = False
    # Adds the cursor column of rows that hold it inside, given the bound; they are stored before, as it looks at all of them.
    with_cursor: Callable[[DataFrame, Any], DataFrame] | None = None
    # Keeps the latest row of each key, for rows whose key columns come only with ``prepare``.
    latest: Callable[[DataFrame], DataFrame] | None = None
    # Something the report should tell about this table.
    warning: str | None = None

    def row_identity(self, df: DataFrame) -> Column:
        """What makes two rows the same load of one record: the key, else the whole row."""
        if self.identity is not None:
            return self.identity(df)
        if self.key:
            return keyed_row_id(df, self.key)
        return inc.row_fingerprint(df)


@dataclass
class RunReport:
    """What a load reports back: the fields of a control-plane run report."""

    pipeline_id: str
    status: str
    started_at: str
    completed_at: str
    rows_loaded: int = 0
    error_message: str | None = None
    run_id: str | None = None
    load_id: str | None = None
    tables: dict[str, int] = field(default_factory=dict)
    warnings: list[str] = field(default_factory=list)


def _now() -> datetime:
    return datetime.now(timezone.utc)


# Credentials inside URL user-info and bearer tokens, masked in reported errors.
_URL_PASSWORD = re.compile(r"([A-Za-z][A-Za-z0-9+.\-]*://[^\s:/@]*):[^\s@]*@")
_BEARER = re.compile(r"Bearer \S+")


def redact(message: str, secrets: Sequence[str] = ()) -> str:
    """Mask known secret values (longest first), URL passwords and bearer tokens.

    JVM stack frames are dropped; the message lines are kept.
    """
    message = "\n".join(line for line in message.splitlines() if not line.lstrip().startswith("at "))
    for s in sorted({s for s in secrets if s and len(s) >= 6}, key=len, reverse=True):
        message = message.replace(s, "***")
    message = _URL_PASSWORD.sub(r"\1:***@", message)
    return _BEARER.sub("Bearer ***", message)


def error_text(exc: BaseException) -> str:
    """``Type: message`` of an exception; for JVM errors the Java exception's own line."""
    java = getattr(exc, "java_exception", None)
    if java is not None:
        try:
            return str(java.toString())
        except Exception:
            pass
    return f"{type(exc).__name__}: {exc}"


def load_tables(
    dest: Destination,
    dataset: str,
    load_id: str,
    tables: Sequence[TableLoad],
    pipeline_id: str = "",
    run_id: str | None = None,
    secrets: Sequence[str] = (),
) -> RunReport:
    """Load every table of one definition under ``load_id`` and report the outcome."""
    started = _now()
    counts: dict[str, int] = {}
    if dest.load_succeeded(dataset, load_id):
        return RunReport(pipeline_id, "success", started.isoformat(), _now().isoformat(), 0,
                         None, run_id, load_id, {})
    stored = StoredRows(dest.spark, "load")
    try:
        publish: list[Callable[[], object]] = []
        marks: list[tuple[TableLoad, Any, DataFrame]] = []
        for t in tables:
            if t.disposition == "skip":
                counts[t.name] = 0
                continue
            previous = dest.last_mark(dataset, t.name, t.cursor) if t.cursor else None
            bound = previous if previous is not None else t.initial_value
            raw = t.source(bound) if t.bound_to_source else t.source()
            if t.with_cursor is not None:
                raw = t.with_cursor(stored.keep(raw, f"{t.name}-source"), bound)
            if t.cursor:
                raw = inc.cursor_filter(raw, t.cursor, bound)
                if previous is not None:
                    seen = dest.seen_rows(dataset, t.name, t.cursor, previous)
                    at_mark = F.col(t.cursor) == inc.bound_literal(raw, t.cursor, previous)
                    raw = (
                        raw.withColumn("_identity", t.row_identity(raw))
                        .join(seen.withColumn("_seen", F.lit(True)), "_identity", "left")
                        .where(~(at_mark & F.col("_seen").isNotNull()))
                        .drop("_identity", "_seen")
                    )
            if t.latest is not None:
                raw = t.latest(raw)
            if t.with_cursor is None or t.latest is not None or t.cursor and bound is not None:
                # Otherwise these are the rows of the source, which are stored already.
                raw = stored.keep(raw, t.name)
            if t.prepare is not None:
                # Stored columns keep their types: normalisation sees what the table already holds.
                parent = t.prepare(raw, dest.recorded_types(dataset, t.name))
            elif t.disposition == "merge" and t.key:
                parent = merges.dedup_by_key(raw, t.key, [t.cursor] if t.cursor else [])
            else:
                parent = raw
            if t.key and any(k not in parent.columns for k in t.key):
                # No record carried the key: an empty batch loads nothing; keyless records fail the merge.
                if raw.limit(1).count() == 0:
                    counts[t.name] = 0
                    continue
                raise ValueError(f"records of {t.name} lack the key {list(t.key)}")
            result = dest.write(parent, dataset, t.name, t.disposition, load_id, t.key, t.strategy, t.as_of or started,
                                t.full_snapshot, publish=False)
            publish += result.publish
            counts[t.name] = result.rows
            if t.children is not None:
                parents = dest.parent_ids(parent, t.key) if t.disposition == "merge" else None
                for child_name, child_df in t.children(raw).items():
                    res = dest.write_children(child_df, dataset, child_name, t.disposition, load_id, parents,
                                              publish=False)
                    publish += res.publish
                    counts[child_name] = res.rows
            if t.cursor:
                top = raw.agg(inc.mark_of_max(raw, t.cursor)).first()[0]
                if top is not None:
                    new_mark = top if previous is None else max(top, previous)
                    marks.append((t, new_mark, raw))
        run_steps(publish)
        for t, mark, raw in marks:
            at_mark = raw.where(F.col(t.cursor) == inc.bound_literal(raw, t.cursor, mark))
            dest.save_seen(dataset, t.name, t.cursor, mark, at_mark.select(t.row_identity(at_mark).alias("_identity")).distinct(),
                           load_id)
        dest.save_marks(dataset, [(t.name, t.cursor, mark) for t, mark, _ in marks], load_id)
        completed = _now()
        dest.record_load(dataset, load_id, "success", counts, started, completed)
        return RunReport(pipeline_id, "success", started.isoformat(), completed.isoformat(),
                         sum(counts.values()), None, run_id, load_id, counts, [t.warning for t in tables if t.warning])
    except Exception as exc:
        completed = _now()
        text = redact(error_text(exc), secrets)
        return RunReport(pipeline_id, "failed", started.isoformat(), completed.isoformat(), 0,
                         text, run_id, load_id, {})
    finally:
        stored.remove()
