from __future__ import annotations

from pyspark.sql import functions as F

from tidewater.operators import normalize


def test_first_day_and_its_kinds_come_from_one_pass(spark):
    # Made-up records.
    records = spark.createDataFrame([
        ("r", 2, '{"a": 1, "b": null}'), ("r", 1, '{"A": "x"}'), ("r", 1, '{"a": 2.5}'), ("r", 3, '{"a": true, "b": 1}')],
        "resource string, day int, record string")
    found = normalize.schema_drift(normalize.leaf_values(records, ["resource", "day"]), F.col("day"))
    assert sorted(map(tuple, found.collect())) == [("r", "a", 1, ["double", "string"]), ("r", "b", 3, ["bigint"])]
    assert "Join" not in found._jdf.queryExecution().toString()
