"""Loads that fail, repeat, change their columns or run in any number of partitions."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidewater.jobs import accounts
from tidewater.plans import destination
from tidewater.plans.destination import LOAD_ID, ROW_ID, Destination, add_lineage
from tidewater.plans.load import TableLoad, load_tables

#: Disposition, merge strategy, and rows after 0-59 and then 40-99 with another value were loaded.
WAYS = [("append", None, 120), ("replace", None, 60), ("merge", "delete-insert", 100), ("merge", "upsert", 100),
        ("merge", "scd2", 120)]


@pytest.fixture()
def dest(spark, tmp_path):
    return Destination(spark, str(tmp_path / "lake"))


def failing(df):
    """Delivers some rows and then fails."""
    return df.filter(F.when(F.col("id") == 90, F.raise_error(F.lit("connection lost")).cast("string")).isNull())


def rows_of(df):
    return Counter(map(str, df.select(*sorted(df.columns)).collect()))


@pytest.mark.parametrize(("disposition", "strategy", "rows"), WAYS)
def test_a_failing_source_leaves_every_table_as_it_was(spark, dest, disposition, strategy, rows):
    old, new = spark.range(60).withColumn("v", F.lit(1)), spark.range(40, 100).withColumn("v", F.lit(2))

    def load(load_id, items, orders):
        return load_tables(dest, "raw", load_id, [
            TableLoad(name, lambda df=df: df, disposition, ["id"] if strategy else None, strategy)
            for name, df in (("items", items), ("orders", orders))]).status

    assert load("L1", old, old) == "success"
    before = {name: rows_of(dest.read("raw", name)) for name in ("items", "orders")}
    # The first table is written in full before the source of the second fails.
    assert load("L2", new, failing(new)) == "failed"
    assert {name: rows_of(dest.read("raw", name)) for name in before} == before
    assert load("L2", new, new) == "success"
    assert [dest.read("raw", name).count() for name in before] == [rows, rows]


def test_marks_move_only_with_a_successful_load(spark, dest):
    def load(load_id, df):
        return load_tables(dest, "raw", load_id, [TableLoad("orders", lambda: df, "append", cursor="id")]).status

    assert load("L1", spark.range(60)) == "success"
    assert load("L2", failing(spark.range(100))) == "failed"
    assert dest.last_mark("raw", "orders", "id") == 59
    assert load("L2", spark.range(100)) == "success"
    assert (dest.last_mark("raw", "orders", "id"), dest.read("raw", "orders").count()) == (99, 100)


def test_rows_that_arrive_during_a_load_come_with_the_next(spark, dest, tmp_path):
    source = str(tmp_path / "source")
    spark.createDataFrame([(1, 10), (2, 20)], "id long, at long").write.parquet(source)
    late = spark.createDataFrame([(3, 20)], "id long, at long")
    loads = [TableLoad("orders", lambda: spark.read.parquet(source), "append", cursor="at")]
    publish = destination.run_steps

    def arrive(steps):
        late.write.mode("append").parquet(source)
        publish(steps)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("tidewater.plans.load.run_steps", arrive)
        assert load_tables(dest, "raw", "L1", loads).status == "success"
    assert load_tables(dest, "raw", "L2", loads).status == "success"
    assert sorted(r.id for r in dest.read("raw", "orders").collect()) == [1, 2, 3]


def test_appending_to_a_merged_table_keeps_its_rows(spark, dest):
    dest.write(spark.range(5), "raw", "orders", "merge", "L1", ["id"])
    dest.write(spark.range(3), "raw", "orders", "append", "L2")
    dest.write(spark.range(4, 6), "raw", "orders", "merge", "L3", ["id"])
    assert sorted(r.id for r in dest.read("raw", "orders").collect()) == [0, 0, 1, 1, 2, 2, 3, 4, 5]


def test_columns_that_change_their_type_lose_no_value(spark, dest):
    for n, value in enumerate((F.lit(7).cast("bigint"), F.lit(8), F.lit(1.5), F.lit("x"))):
        dest.write(spark.range(1).select(F.lit(n).alias("n"), value.alias("fee")), "raw", "fees", "append", f"L{n}")
    stored = dest.read("raw", "fees").orderBy("n")
    assert [tuple(r) for r in stored.select("fee", "fee__v_double", "fee__v_string").collect()] == [
        (7, None, None), (8, None, None), (None, 1.5, None), (None, None, "x")]
    assert dest.recorded_types("raw", "fees")["fee"] == "bigint"
    dest.write(spark.range(1), "raw", "keyed", "merge", "L1", ["id"])
    with pytest.raises(ValueError, match="key column id"):
        dest.write(spark.createDataFrame([("1",)], "id string"), "raw", "keyed", "merge", "L2", ["id"])


def test_row_ids_do_not_depend_on_partitions(spark, monkeypatch):
    monkeypatch.setattr(destination, "COPIES_PER_TASK", 7)
    rows = spark.range(100).select((F.col("id") % 60).alias("a"), F.lit(None).cast("string").alias("b"), F.array(F.lit(1)).alias("c"))
    rows = rows.unionByName(rows.filter("a = 5").crossJoin(spark.range(20)).drop("id"))
    ids = [{r[ROW_ID] for r in add_lineage(rows.repartition(n), "L1").collect()} for n in (2, 3, 7)]
    assert ids[0] == ids[1] == ids[2] and len(ids[0]) == rows.count()
    stamped = add_lineage(rows.repartition(3), "L1")
    assert rows_of(stamped.drop(LOAD_ID, ROW_ID)) == rows_of(rows)
    assert "Arrow" not in stamped._jdf.queryExecution().executedPlan().toString()


def test_history_by_loads_equals_history_in_one_pass(spark, small_dir):
    rows = accounts.merge_upsert_history(spark, small_dir).collect()
    assert rows and all(r.same for r in rows)
