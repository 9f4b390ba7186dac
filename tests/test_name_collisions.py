from __future__ import annotations

from tidewater.operators import normalize


def test_keys_collide_within_one_object_only(spark):
    # Made-up records: the objects below `A` and `a` share a path, but neither holds both spellings of `x`.
    records = spark.createDataFrame([
        ("r", '{"A": {"x": 1}, "a": {"X": 1}}'), ("s", '{"list": [{"y": 1, "Y": null}, 3]}'), ("s", '{"list": []}')],
        "resource string, record string")
    found = normalize.name_collisions(normalize.object_key_sets(records, ["resource"])).collect()
    assert sorted(map(tuple, found)) == [
        ("r", "r", "a", ["A", "a"], True), ("r", "r.a", "x", ["X", "x"], False), ("s", "s.list[]", "y", ["Y", "y"], True)]
