"""Continuous loading of newly landed JSON Lines scan files with Structured Streaming.

Files are picked up by a file stream (binary file source, so every line keeps
its number) in batches bounded by their bytes, so that many small files make one
batch.  They are parsed and quarantined with the same functions as the batch
reader, and written per micro-batch in ``foreachBatch``.  Each batch's load id
is derived from the stream's query id and batch id, which a restart from the
same checkpoint keeps, so a batch replayed after a failure rewrites exactly
what it wrote before:

* ``append`` mode puts a batch's records in its own ``_load_id`` partition
  (dynamic overwrite) -- each record lands exactly once;
* ``latest`` mode merges by key, keeping the scan with the highest
  ``scanned_at`` (null lowest), then the latest file, then the highest line;
  merging the same batch twice changes nothing.

Row counts are recorded per batch in the load table.  Progress lives in the
checkpoint folder, so a stopped stream resumes where it left off.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.incremental import latest_per_key
from tidewater.plans.destination import LOAD_ID, Destination
from tidewater.session import StoredRows
from tidewater.sources.files import parse_jsonl_lines, scan_records

#: Bytes of files in one batch, at most about.
BATCH_BYTES = 1 << 30
#: Tasks that look up the files of a batch, at most. Spark otherwise starts one for every file.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def landed_lines(spark: SparkSession, landing: str, max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """A stream of ``object_url, modified_at, line_no, line`` from files landing in a folder."""
    files = (
        spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
        .option("maxBytesPerTrigger", str(max_bytes_per_trigger))
        .load(landing)
    )
    text = F.decode(F.col("content"), "UTF-8")
    lines = files.select(
        F.col("path").alias("object_url"), F.col("modificationTime").alias("modified_at"),
        F.posexplode(F.split(text, "\n")).alias("_pos", "line"),
    )
    return lines.select("object_url", "modified_at", (F.col("_pos") + 1).cast("bigint").alias("line_no"), "line")


class ScanSink:
    """``foreachBatch`` target writing scan records, quarantine and per-batch counts."""

    def __init__(self, dest: Destination, dataset: str, mode: str = "append", query_tag: str = ""):
        if mode not in ("append", "latest"):
            raise ValueError(f"unknown mode {mode!r}")
        self.dest, self.dataset, self.mode, self.query_tag = dest, dataset, mode, query_tag

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        started = datetime.now(timezone.utc)
        load_id = f"{self.query_tag}-{batch_id}"
        # Plans on a stream's own rows always use every shuffle partition; those on stored rows adapt to their size.
        stored = StoredRows(self.dest.spark, "scans")
        try:
            parsed = stored.keep(parse_jsonl_lines(batch, ["modified_at"]), "lines")
            records = scan_records(parsed, ["modified_at"])
            bad = parsed.where(F.col("_reason").isNotNull()).select(
                "object_url", "line_no", "line", F.col("_reason").alias("reason"))
            rows, rejected = parsed.agg(F.count_if(F.col("_reason").isNull()), F.count("_reason")).first()
            counts = {"scans": rows, "scans_quarantine": rejected}
            if self.mode == "append":
                self.dest.write(records.drop("modified_at"), self.dataset, "scans", "append", load_id, observe=False)
            else:
                self._merge_latest(records, load_id)
            self.dest.write(bad, self.dataset, "scans_quarantine", "append", load_id, observe=False)
            self.dest.record_load(self.dataset, load_id, "success", counts, started, datetime.now(timezone.utc))
        finally:
            stored.remove()

    def _merge_latest(self, records: DataFrame, load_id: str) -> None:
        cols = ["shipment_id", "status", "scanned_at", "hub", "object_url", "modified_at", "line_no"]
        batch = records.select(*cols)
        if self.dest.exists(self.dataset, "scans_latest"):
            batch = self.dest.read(self.dataset, "scans_latest").select(*cols).unionByName(batch)
        best = latest_per_key(batch, ["shipment_id"], ["scanned_at", "modified_at", "line_no"])
        self.dest.rewrite(best.withColumn(LOAD_ID, F.lit(load_id)), self.dataset, "scans_latest")


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The query id a checkpoint keeps across restarts (from its metadata file)."""
    import json

    text = spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0]
    return json.loads(text)["id"]


def run_available(spark: SparkSession, landing: str, checkpoint: str, dest: Destination, dataset: str,
                  mode: str = "append", max_bytes_per_trigger: int = BATCH_BYTES) -> None:
    """Process every file landed so far, then stop; rerun later to continue from the checkpoint."""
    lines = landed_lines(spark, landing, max_bytes_per_trigger)
    sinks: dict[str, ScanSink] = {}

    def sink(batch: DataFrame, batch_id: int) -> None:
        if "sink" not in sinks:
            sinks["sink"] = ScanSink(dest, dataset, mode, stream_id(spark, checkpoint))
        sinks["sink"](batch, batch_id)

    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(2 * spark.sparkContext.defaultParallelism))
    try:
        query = (
            lines.writeStream.option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .foreachBatch(sink)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
    finally:
        spark.conf.set(LISTING_TASKS, before)
