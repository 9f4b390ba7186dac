"""File sources: listings, CSV and JSON Lines parsing, and the quarantine law."""

from __future__ import annotations

import os
import re

import pandas as pd
from pyspark.sql import functions as F
from tidewater.sources import files


def test_json_lines_split_weight_by_kind(spark):
    # Made-up scan lines for the test, including a truncated one and a non-object.
    rows = [("f", 1, '{"shipmentId": 1, "weightKg": 2.5, "scan": {"hub": "H", "seq": 3}}'),
            ("f", 2, '{"shipmentId": 2, "weightKg": "0.19"}'), ("f", 3, '{"shipmentId": 3'),
            ("f", 4, "[1, 2]"), ("f", 5, "")]
    lines = spark.createDataFrame(rows, "object_url string, line_no long, line string")
    parsed = files.parse_jsonl_lines(lines)
    recs = {r["shipment_id"]: r for r in files.scan_records(parsed).collect()}
    assert recs[1]["weight_kg"] == 2.5 and recs[1]["hub"] == "H" and recs[1]["seq"] == 3
    assert recs[2]["weight_kg"] is None and recs[2]["weight_kg__v_string"] == "0.19"
    bad = {r["line_no"] for r in parsed.where(F.col("_reason").isNotNull()).collect()}
    assert bad == {3, 4}


def test_file_records_read_csv_json_lines_and_parquet_with_lineage(spark):
    import tempfile

    root = tempfile.mkdtemp(prefix="bucket-")
    os.makedirs(os.path.join(root, "in", "deep"))
    # Made-up files for the test.
    with open(os.path.join(root, "in", "a.csv"), "w") as fh:
        fh.write('id,note\n1,"x, y"\n2,\n')
    with open(os.path.join(root, "in", "deep", "b.csv"), "w") as fh:
        fh.write("id,note\n3,z\n")
    with open(os.path.join(root, "in", "c.jsonl"), "w") as fh:
        fh.write('{"id": 4, "tags": ["a"]}\n{"id": 5}\n')
    spark.createDataFrame([(6, "p")], "id long, note string").write.parquet(os.path.join(root, "pq"))
    csv = files.file_records(spark, "file://" + root, "**/*.csv", "csv", schema="id long, note string").collect()
    assert sorted((r["id"], r["note"]) for r in csv) == [(1, "x, y"), (2, None), (3, "z")]
    assert {r["_file_url"].rsplit("/", 1)[-1] for r in csv} == {"a.csv", "b.csv"}
    js = files.file_records(spark, "file://" + root, "in/*.jsonl", "jsonl").collect()
    assert sorted(r["id"] for r in js) == [4, 5]
    pq = files.file_records(spark, "file://" + root, "pq/*.parquet", "parquet").collect()
    assert [r["id"] for r in pq] == [6]
