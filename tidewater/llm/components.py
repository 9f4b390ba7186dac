"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.staging import release, stage


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that edges (``a``, ``b``) connect it with, for all nodes with an edge.

    Each turn replaces every node by its smallest neighbour and drops edges that
    have become loops, so stars vanish at once and long chains shrink quickly.
    """
    edges = stage(edges.select("a", "b").filter("a <> b").distinct(), "edges")
    steps = []
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = stage(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("next"))
                     .withColumn("next", F.least("node", "next")), "smallest-neighbours")
        steps.append(step)
        left, right = step.toDF("a", "new_a"), step.toDF("b", "new_b")
        done, edges = edges, stage(edges.join(left, "a").join(right, "b").filter("new_a <> new_b").select(
            F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct(), "edges")
        release(done)
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = steps[0].toDF("node", "root")
    for step in steps[1:]:
        roots = roots.join(step.toDF("root", "next"), "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return roots
