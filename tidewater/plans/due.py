"""Running every definition that is due, each into its own destination."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators.specs import due_specs
from tidewater.plans.destination import Destination
from tidewater.plans.load import RunReport
from tidewater.plans.run import run_definition

#: Definitions loaded side by side; each load is many short jobs that leave executors idle.
AT_ONCE = 4


def run_due(spark: SparkSession, specs: DataFrame, now: datetime, destination: Callable[[dict], Destination], sources: dict,
            report: Callable[[RunReport], object] = lambda r: None) -> list[RunReport]:
    """Run the definitions of ``specs`` that are due at ``now``; return one final report for each.

    ``destination`` gives the destination of a definition, and ``sources`` what
    definitions read (see :func:`tidewater.plans.run.run_definition`).  ``report``
    is called when a manually triggered run starts and when any run ends.  A
    definition that fails stops no other.
    """
    due = due_specs(specs, now).filter("due").select("spec_id")
    rows = [r.asDict() for r in specs.join(due, "spec_id", "left_semi").orderBy("spec_id").collect()]

    def run(row: dict) -> RunReport:
        run_id, load_id = row.get("pending_run_id") or None, f"{now:%Y%m%dT%H%M%S}"
        if run_id:
            report(RunReport(row["spec_id"], "running", now.isoformat(), "", run_id=run_id))
        done = run_definition(spark, row, destination(row), load_id, sources, run_id)
        report(done)
        return done

    with ThreadPoolExecutor(AT_ONCE) as pool:
        return list(pool.map(run, rows))
