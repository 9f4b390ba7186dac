"""Whole loads of definitions replayed from recorded API responses and listings.

These jobs run the real load path -- validate, read, cursor filter,
normalise, write by disposition, count, record -- against the recorded
responses in ``api_pages`` and the bucket listing in ``bucket_objects``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.jobs.control import SCHEDULE_CHECK_AT
from tidewater.operators.specs import due_specs
from tidewater.plans.destination import ROW_ID, Destination
from tidewater.plans.load import RunReport, TableLoad, load_tables
from tidewater.plans.run import rest_table_loads, run_definition
from tidewater.plans.spec import LoadSpec, resolve_auth
from tidewater.session import new_run_dir, read_table, use_utc
from tidewater.sources import exchanges
from tidewater.sources.rest import page_records
from tidewater.sources.rest_api import RecordedApi
from tidewater.sources.sql import SqlSource

SPLIT_AT = datetime(2025, 2, 15, tzinfo=timezone.utc)


def _definition(specs: DataFrame, name: str) -> dict:
    rows = specs.where(F.col("name") == name).collect()
    if not rows:
        raise ValueError(f"no definition named {name!r}")
    return rows[0].asDict()


def _require(report: RunReport) -> RunReport:
    if report.status != "success":
        raise RuntimeError(report.error_message)
    return report


def table_counts(dest: Destination, dataset: str, column: str = "rows") -> DataFrame:
    """Rows in every data table of a dataset (bookkeeping tables left out)."""
    out = None
    for name in dest.tables(dataset):
        if name.startswith("_meta_"):
            continue
        one = dest.read(dataset, name).agg(F.count(F.lit(1)).alias(column)).select(
            F.lit(name).alias("table_name"), column)
        out = one if out is None else out.unionByName(one)
    if out is None:
        return dest.spark.createDataFrame([], f"table_name string, {column} bigint")
    return out


def rest_api_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load helpdesk_tickets from its recorded pages: each resource its own key, cursor, disposition."""
    use_utc(spark)
    specs, pages = read_table(spark, tables_dir, "load_specs"), read_table(spark, tables_dir, "api_pages")
    row = _definition(specs, "helpdesk_tickets")
    spec = LoadSpec.from_row(row)
    resolve_auth(spec.source_credentials)
    api = RecordedApi(pages, spec.spec_id)
    dest = Destination(spark, new_run_dir(spark, "rest-load"))
    _require(run_definition(spark, row, dest, "L1", {"rest": lambda s, p, bound: api.records(
        p.table_name, p.cursor_path, bound)}))
    return table_counts(dest, spec.dataset_name)


def rest_incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two cursor loads of contacts_link: all records first, then those at or after the saved mark.

    The contacts pages of all definitions come from one endpoint, so together they are the API.
    """
    use_utc(spark)
    specs, pages = read_table(spark, tables_dir, "load_specs"), read_table(spark, tables_dir, "api_pages")
    row = _definition(specs, "contacts_link")
    spec = LoadSpec.from_row(row)
    dest = Destination(spark, new_run_dir(spark, "rest-incremental"))
    for load_id, as_of in (("R1", SPLIT_AT), ("R2", None)):
        api = RecordedApi(pages, None, as_of=as_of)
        # The saved mark travels with the request as parameter ``<cursor_path>``.
        read = (lambda s, p, bound, api=api: api.records(p.table_name, p.cursor_path, bound))
        _require(run_definition(spark, row, dest, load_id, {"rest": read}))
    contacts = dest.read(spec.dataset_name, "contacts") if dest.exists(spec.dataset_name, "contacts") else None
    if contacts is None:
        return spark.createDataFrame([], "run int, response_id bigint, idx int, contact_id bigint, modified bigint")
    return contacts.select(
        F.when(F.col("_load_id") == "R1", 1).otherwise(2).alias("run"),
        F.col("_response_id").alias("response_id"),
        F.col("_record_idx").alias("idx"),
        _column(contacts, "contact_id", "bigint"),
        _column(contacts, "modified", "bigint"),
    )


def rest_detected_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every resource of the recorded sessions, finding out how each API links its pages.

    Sessions whose next page was never received are loaded as far as they go
    and listed in the table ``missing_pages``.
    """
    use_utc(spark)
    pages = exchanges.session_pages(read_table(spark, tables_dir, "api_exchanges")).checkpoint(eager=True)
    record = F.parse_json("record")
    kinds = {"record_id": ("id", "bigint"), "label": ("label", "string"), "amount": ("amount", "double"),
             "updated": ("updated", "timestamp")}
    records = exchanges.page_records(pages).select(
        "session_id", "page", "idx", "exchange_id",
        *[F.try_variant_get(record, f"$.{field}", kind).alias(name) for name, (field, kind) in kinds.items()])
    dest = Destination(spark, new_run_dir(spark, "detected"))
    _require(load_tables(dest, "raw_detected", "L1", [
        TableLoad("records", lambda: records),
        TableLoad("missing_pages", lambda: pages.filter("missing IS NOT NULL").select("session_id", "resource", "page", "missing")),
    ]))
    return dest.read("raw_detected", "records").select(*records.columns)


def _column(df: DataFrame, name: str, dtype: str):
    """A column by name, or typed null when no loaded record had that key."""
    return (F.col(name) if name in df.columns else F.lit(None)).cast(dtype).alias(name)


def merge_child_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets merged in two loads; the tag child table after the second."""
    use_utc(spark)
    pages = read_table(spark, tables_dir, "api_pages")
    spec = LoadSpec("tickets", "tickets", "rest_api", {
        "base_url": "recorded",
        "resources": [{"name": "tickets", "endpoint": "tickets", "primary_key": "ticketId",
                       "write_disposition": "merge"}],
    }, {}, "raw_helpdesk", "merge", "delete-insert")
    dest = Destination(spark, new_run_dir(spark, "child-merge"))
    # Each distinct page once over all ticket pages; the loads split by the kept page's fetch time.
    records = page_records(pages.where(F.col("resource") == "tickets"), with_fetched_at=True).select(
        "response_id", "idx", "fetched_at", "record").checkpoint(eager=True)
    for load_id, early in (("L1", True), ("L2", False)):
        recs = records.where((F.col("fetched_at") < F.lit(SPLIT_AT)) == F.lit(early))
        loads = rest_table_loads(spec, lambda p, bound=None, recs=recs: recs, order_paths={"tickets": "updatedAt"})
        _require(load_tables(dest, spec.dataset_name, load_id, loads, spec.spec_id))
    if not dest.exists(spec.dataset_name, "tickets__tags"):
        return spark.createDataFrame([], "ticket_id bigint, list_idx int, value string")
    parents = dest.read(spec.dataset_name, "tickets").select(F.col(ROW_ID).alias("_root_id"), "ticket_id")
    tags = dest.read(spec.dataset_name, "tickets__tags")
    return tags.join(parents, "_root_id").select(
        "ticket_id", F.col("_list_idx").alias("list_idx"), "value")


def run_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every definition due at the schedule check: one run report each, never raising.

    REST definitions replay their recorded pages, filesystem definitions
    list the recorded bucket, and SQL definitions connect to their database
    (unreachable ones fail with the connection details masked).
    """
    use_utc(spark)
    specs = read_table(spark, tables_dir, "load_specs")
    pages = read_table(spark, tables_dir, "api_pages")
    objects = read_table(spark, tables_dir, "bucket_objects")
    due = due_specs(specs, SCHEDULE_CHECK_AT).where("due").select("spec_id")
    rows = [r.asDict() for r in specs.join(due, "spec_id", "left_semi").orderBy("spec_id").collect()]
    dest = Destination(spark, new_run_dir(spark, "run-load"))
    sources = {
        "rest": lambda s, p, bound: RecordedApi(pages, s.spec_id).records(p.table_name, p.cursor_path, bound),
        "files": objects,
        "sql": lambda conn: SqlSource.connect(spark, conn),
    }
    reports = [run_definition(spark, row, dest, f"due-{row['spec_id']}", sources) for row in rows]
    out = [(r.pipeline_id, r.status, int(r.rows_loaded), r.error_message, len(r.tables)) for r in reports]
    return spark.createDataFrame(
        out, "spec_id string, status string, rows_loaded bigint, error_message string, tables int")
