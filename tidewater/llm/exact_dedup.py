"""Exact duplicates by deterministic block naming.

Each normalised text is cut into blocks of a fixed number of bytes.  The
distinct blocks are sorted and numbered, so equal blocks, and only they, share
an integer name.  Neighbouring names are then paired and the distinct pairs
sorted and numbered in turn, until each document is down to one name.  Two
documents with as many blocks and the same last name have the same text; no
fingerprint is trusted for that.

Block contents move through one shuffle only, and repeated blocks are merged
before it.  Occurrences find the name of their block by a 64-bit hash, after a
check that no two different blocks share one; if some do, another seed is taken.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.staging import stage

BLOCK_BYTES = 8192
#: White space other than a single plain space, which would be replaced by itself.
UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), UNEVEN_SPACE, " ")


def seeded_hash(seed: int, block: Column) -> Column:
    return F.xxhash64(F.lit(seed), block)


def _blocks(text: Column, size: int) -> Column:
    starts = F.sequence(F.lit(0), F.greatest(F.octet_length(text) - 1, F.lit(0)), F.lit(size))
    return F.transform(starts, lambda at: F.substring(text.cast("binary"), at + 1, F.lit(size)))


def _numbered(distinct: DataFrame, by: list[str]) -> DataFrame:
    """Sort distinct rows and number them."""
    return distinct.sortWithinPartitions(*by).withColumn("name", F.monotonically_increasing_id())


def identities(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES,
               block_hash: Callable[[int, Column], Column] = seeded_hash) -> DataFrame:
    """One row per input row: ``row``, ``id``, ``text_sha256`` and its identity (``blocks``, ``name``)."""
    texts = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("text"))
    blocks = texts.select(F.explode(_blocks(F.col("text"), block_bytes)).alias("block")).distinct()
    for seed in count():
        names = stage(_numbered(blocks, ["block"]).select(block_hash(seed, F.col("block")).alias("hash"), "name"),
                      "block-names")
        if names.groupBy("hash").count().filter("count > 1").isEmpty():
            break
    rows = stage(
        texts.select(
            F.monotonically_increasing_id().alias("row"), "id", F.sha2("text", 256).alias("text_sha256"),
            F.transform(_blocks(F.col("text"), block_bytes), lambda b: block_hash(seed, b)).alias("hashes")),
        "block-hashes").withColumn("blocks", F.size("hashes"))
    named = rows.select("row", F.col("blocks").alias("left"), F.posexplode("hashes").alias("place", "hash")).join(
        names, "hash").drop("hash")
    most, final = rows.agg(F.max("blocks")).first()[0] or 1, []
    while most > 1:
        named = stage(named, "names")
        final.append(named.filter("left = 1"))
        pairs = stage(
            named.filter("left > 1").groupBy("row", "left", F.expr("place div 2").alias("place")).agg(
                F.max(F.expr("if(place % 2 = 0, name, null)")).alias("first"),
                F.coalesce(F.max(F.expr("if(place % 2 = 1, name, null)")), F.lit(-1)).alias("second")),
            "name-pairs")
        names = stage(_numbered(pairs.select("first", "second").distinct(), ["first", "second"]), "pair-names")
        named = pairs.join(names, ["first", "second"]).select(
            "row", F.expr("(left + 1) div 2").alias("left"), "place", "name")
        most = (most + 1) // 2
    final.append(named)
    return rows.drop("hashes").join(reduce(DataFrame.unionByName, final).select("row", "name"), "row")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Which row of each group of equal texts stays.

    Texts are equal when they are the same after each run of ASCII white space
    is made one space; a null text counts as empty.  Returns one row per input
    row: the id, ``keep_id`` (smallest id of the group, nulls last),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.  Of
    repeated rows with the smallest id one is kept.  Other columns are ignored;
    an empty table gives an empty result.
    """
    named = stage(identities(docs, id_col, text_col, **options), "identities")
    first = F.min(F.struct(F.col("id").isNull().alias("last"), "id", "row")).alias("first")
    groups = named.groupBy("blocks", "name").agg(first, F.count("*").alias("group_size"))
    return named.join(groups, ["blocks", "name"]).select(
        F.col("id").alias(id_col), F.col("first.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256")


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay when only the first of equal texts is kept, with all their columns."""
    mark = "kept text sha256"
    kept = exact_copies(docs, id_col, text_col).filter("kept").select(
        F.col(id_col).alias("kept id"), F.col("text_sha256").alias(mark))
    again = docs.groupBy(id_col).count().filter("count > 1").select(F.col(id_col).alias("repeated id"))
    rows = docs.join(kept, F.col(id_col).eqNullSafe(F.col("kept id")) & (
        F.sha2(normalised(F.col(text_col)), 256) == F.col(mark)), "left_semi")
    same = F.col(id_col).eqNullSafe(F.col("repeated id"))
    if again.isEmpty():
        return rows
    repeated = rows.join(again, same, "left_semi").withColumn(mark, F.sha2(normalised(F.col(text_col)), 256))
    return rows.join(again, same, "left_anti").unionByName(repeated.dropDuplicates([id_col, mark]).drop(mark))
