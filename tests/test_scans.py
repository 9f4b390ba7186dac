"""Streaming loads of landed scan files."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidewater.plans.destination import Destination
from tidewater.streaming.scans import LISTING_TASKS, run_available


def test_many_small_files_are_one_batch(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for n in range(120):
        (landing / f"f{n}.jsonl").write_text(f'{{"shipmentId": {n}, "status": "made up"}}\n\nno json\n')
    dest = Destination(spark, str(tmp_path / "dest"))
    for _ in range(2):  # The second run finds nothing new.
        run_available(spark, str(landing), str(tmp_path / "progress"), dest, "raw")
    loads = dest.read("raw", "_meta_loads").groupBy("table_name").agg(F.count("*"), F.sum("rows")).collect()
    assert sorted(map(tuple, loads)) == [("scans", 1, 120), ("scans_quarantine", 1, 120)]
    assert dest.read("raw", "scans").select("shipment_id").distinct().count() == 120
    assert {r.line_no for r in dest.read("raw", "scans_quarantine").collect()} == {3}


def test_latest_scans_merge_once_for_many_files(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for n in range(120):
        (landing / f"f{n}.jsonl").write_text(
            f'{{"shipmentId": {n % 7}, "status": "s{n}", "scannedAt": "2025-01-01T00:{n // 60:02}:{n % 60:02}Z"}}\n')
    dest = Destination(spark, str(tmp_path / "dest"))
    run_available(spark, str(landing), str(tmp_path / "progress"), dest, "raw", "latest")
    latest = dest.read("raw", "scans_latest")
    assert {r.status for r in latest.collect()} == {f"s{n}" for n in range(113, 120)}
    assert latest.select("_load_id").distinct().count() == 1
    assert dest.read("raw", "_meta_loads").select("load_id").distinct().count() == 1


def test_tasks_do_not_grow_with_the_number_of_files(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for n in range(300):
        (landing / f"f{n}.jsonl").write_text(f'{{"shipmentId": {n}, "status": "made up"}}\n')
    dest = Destination(spark, str(tmp_path / "dest"))
    tracker = spark.sparkContext.statusTracker()
    before, first = spark.conf.get(LISTING_TASKS), _next_stage(spark)
    run_available(spark, str(landing), str(tmp_path / "progress"), dest, "raw", "latest")
    stages = [tracker.getStageInfo(n) for n in range(first, _next_stage(spark))]
    assert max(stage.numTasks for stage in stages if stage) < 100
    assert spark.conf.get(LISTING_TASKS) == before
    assert dest.read("raw", "scans_latest").count() == 300
    # The merge adapts to the few rows of the batch.
    assert len(dest.files("raw", "scans_latest").data_files()) == 1


def _next_stage(spark) -> int:
    """A stage number above all earlier ones."""
    spark.sparkContext.setJobGroup("probe", "find the latest stage")
    spark.sparkContext.parallelize([1], 1).count()
    tracker = spark.sparkContext.statusTracker()
    latest = max(n for job in tracker.getJobIdsForGroup("probe") for n in tracker.getJobInfo(job).stageIds)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return latest + 1
