"""Session helpers: UTC clocks, table reads and per-run scratch folders."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Codec of the tables that loads write: row ids are hashes in hex, which it halves and Spark's default codec keeps as they are.
COMPRESSION = "zstd"


def use_utc(spark: SparkSession) -> SparkSession:
    """All jobs compute dates and parse local times in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one staged input table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Destination tables of ad-hoc jobs, load state and stream checkpoints live
    below it, so every executor can reach them and they survive executor
    loss.  When the session names no such folder, one is made below the
    warehouse directory (the catalog's shared storage) and set.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        root = f"{warehouse}/_tidewater_checkpoints"
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/tidewater-runs/{label}-{uuid.uuid4().hex[:12]}"


class StoredRows:
    """Copies of DataFrames on shared storage, for one piece of work that reads them several times."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.root = spark, new_run_dir(spark, label)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.parquet(path, compression=COMPRESSION)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        """Delete the copies."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.root)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
