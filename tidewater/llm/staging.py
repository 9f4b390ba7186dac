"""Intermediate tables of the corpus operators, kept on storage that all executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import new_run_dir

#: Spark then removes a query's shuffle files when it ends; nothing reads them again once its result is written.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Each Python worker, and the executor beside it, holds a whole batch; long texts would fill Spark's own limit of 64 MB.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "8m"

_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@contextmanager
def lean(spark: SparkSession) -> Iterator[None]:
    """Run queries with small Arrow batches, and without keeping their shuffle files."""
    before = {name: spark.conf.get(name) for name in (CLEAN_UP, BATCH_BYTES[0])}
    spark.conf.set(CLEAN_UP, "true")
    spark.conf.set(*BATCH_BYTES)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared run folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks that read the
    table, and ids or samples drawn once stay as they were.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, label)}/table"
    with lean(spark):
        df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _written[table] = path
    return table


def release(table: DataFrame) -> None:
    """Delete a staged table that nothing reads any more."""
    path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_written.pop(table))
    path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
