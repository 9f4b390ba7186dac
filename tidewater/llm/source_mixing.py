"""Mixing sources to target weights by Poisson replication.

A source's target weight and its share of the corpus give the mean number of
times each of its documents should appear.  Every document draws its own
number from the Poisson distribution with that mean, by inverting it at a
uniform number that a hash of the document and a seed gives.  Expected shares
then meet the targets, no document waits for another, and the same seed gives
the same sample again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.staging import stage

#: Poisson numbers with larger means are sums of several with means up to this one.
LARGEST_MEAN = 16
#: The distribution is summed up to here; beyond it, less than 1e-40 is left for the largest mean.
LARGEST_DRAW = 100
SEED = 17


def tempered_weights(docs: DataFrame, power: float = 0.7, source_col: str = "source") -> DataFrame:
    """Target weights that lift small sources: a source's number of rows to the power ``power``."""
    return docs.groupBy(F.col(source_col).alias("source")).agg(F.pow(F.count("*"), F.lit(power)).alias("weight"))


def repetition_rates(docs: DataFrame, weights: DataFrame, source_col: str = "source",
                     total_rows: int | None = None) -> DataFrame:
    """Mean repetitions per source: ``source``, ``rows``, ``rate``.

    ``weights`` holds ``source`` and ``weight``; weights need not sum to one, and
    a source without a positive weight gets rate 0.  ``total_rows`` is the
    expected size of the mix, by default that of the input.
    """
    counts = docs.groupBy(F.col(source_col).alias("source")).agg(F.count("*").alias("rows"))
    weights = weights.groupBy(F.col("source").alias("target")).agg(F.sum("weight").alias("weight"))
    known = counts.join(weights, F.col("source").eqNullSafe(F.col("target")), "left").select(
        "source", "rows", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight"))
    sums = known.agg(F.sum("weight").alias("all_weights"), F.sum("rows").alias("all_rows"))
    size = F.lit(total_rows) if total_rows is not None else F.col("all_rows")
    return known.join(F.broadcast(sums)).select(
        "source", "rows",
        F.when(F.col("weight") > 0, F.col("weight") / F.col("all_weights") * size / F.col("rows"))
        .otherwise(0.0).alias("rate"))


def _uniform(*parts: Column) -> Column:
    """A number from 0 up to 1 made of the upper 53 bits of a hash."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) * F.lit(2.0**-53)


def _cumulative(mean: Column) -> Column:
    """P(X <= k) of the Poisson distribution, for k from 0 to LARGEST_DRAW."""
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(LARGEST_DRAW)), start,
        lambda a, k: F.struct(
            (a["p"] * mean / k).alias("p"),
            F.concat(a["sums"], F.array(F.element_at(a["sums"], -1) + a["p"] * mean / k)).alias("sums")),
    )["sums"]


def mix_sources(docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                total_rows: int | None = None, seed: int = SEED) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights, in random order.

    Returns the input's columns and ``copy`` (1, 2, ... for the repetitions of a
    row; an input column of that name is replaced).  A null source is a source
    like others and needs a weight under null.  Rows with the same id draw the
    same number.  Null or empty texts are mixed like others; an empty table
    gives an empty result.
    """
    rates = repetition_rates(docs, weights, source_col, total_rows).filter("rate > 0")
    draws = F.greatest(F.ceil(F.col("rate") / LARGEST_MEAN), F.lit(1)).cast("int")
    table = stage(
        rates.select(F.col("source").alias("mix source"), draws.alias("mix draws"),
                     _cumulative(F.col("rate") / draws).alias("mix sums")),
        "repetition-rates")
    number = F.aggregate(
        F.sequence(F.lit(1), F.col("mix draws")), F.lit(0),
        lambda sum_, k: sum_ + F.size(F.filter(
            "mix sums", lambda p: p <= _uniform(F.lit(seed), k, F.col(id_col)))))
    place = F.xxhash64(F.lit(seed), F.lit("order"), F.col(id_col), F.col("copy"))
    return (
        docs.drop("copy")
        .join(table, F.col(source_col).eqNullSafe(F.col("mix source")))
        .withColumn("mix number", number)
        .filter(F.col("mix number") > 0)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("mix number"))))
        .drop("mix source", "mix draws", "mix sums", "mix number")
        .withColumn("mix place", place)
        .repartition("mix place")
        .sortWithinPartitions("mix place")
        .drop("mix place")
    )
