"""The systems that definitions name, read directly: databases, APIs and buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.spec import LoadSpec, TablePlan
from tidewater.sources.files import file_records, list_files
from tidewater.sources.rest_api import read_api
from tidewater.sources.sql import SqlSource


def live_sources(spark: SparkSession, transport: str = "http") -> dict:
    """What :func:`tidewater.plans.run.run_definition` reads from when it is given nothing else.

    ``transport`` is ``http``, or ``dir:<folder>`` for responses stored as files.
    """

    def resource(spec: LoadSpec, plan: TablePlan, bound=None) -> DataFrame:
        """Raw records of one resource; the cursor bound goes with the requests."""
        records = read_api(spark, spec.source_config["base_url"], [{"name": plan.table_name, **plan.options}],
                           spec.source_credentials, transport, since_param=plan.cursor_path, since=bound)
        # Pages have no id of their own: the URL and time of a fetch make one.
        return records.select(F.xxhash64("page_url", "page", "fetched_at").alias("response_id"), "idx", "fetched_at", "record")

    return {"sql": lambda connection: SqlSource.connect(spark, connection), "rest": resource}


def readable_url(url: str) -> str:
    """The URL under which Spark's readers find a bucket."""
    return f"s3a{url[2:]}" if url.startswith("s3:") else url


def listed_files(spark: SparkSession, spec: LoadSpec) -> DataFrame:
    config = spec.source_config
    return list_files(spark, readable_url(config["bucket_url"]), config.get("file_glob", "**/*"))


def rows_in_files(spark: SparkSession, spec: LoadSpec) -> DataFrame:
    """The rows inside the files that a definition with a ``file_format`` selects."""
    config = spec.source_config
    return file_records(spark, readable_url(config["bucket_url"]), config.get("file_glob", "**/*"), config["file_format"],
                        config.get("file_schema"), config.get("file_options"))
