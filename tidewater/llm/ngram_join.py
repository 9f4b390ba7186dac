"""Jaccard self-join of documents as sets of word n-grams, down to connected groups.

The join is exact and uses how sets relate to each other.

1. Equal sets are handled once.
2. An index finds families of similar sets.  All sets are put in the same order,
   and only n-grams at their first positions are indexed; the rest is skipped.
   Two linked sets have several of these in common.  So each set can leave out
   those that most other sets have too, such as passages that many documents
   quote, and linked sets still meet at one of the others.
3. Within a family each set is kept as its difference from one leading set.
   Whether a set is linked with the leader follows from the size of its
   difference, and so does the answer for most others.  Only sets that are not
   linked with the leader are still compared, through an index over
   differences that skips what lies beyond the positions where two linked sets
   must have met.
4. Links become groups through connected components.

N-grams are told apart by 64-bit hashes.  Pairs within a group of copies are
never listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import smallest_reachable
from tidewater.llm.staging import release, stage
from tidewater.llm.text_arrays import Run, mixed, runs, windows

WORDS = 3
SIMILARITY = 90
FILTER_BITS = 1 << 26
COUNT_SLOTS = 1 << 18


def shingles(run: Run, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each text of a run, and their texts. A shorter text is one n-gram."""
    found = run.words()
    codes = found.hashes()
    hashed, at = windows(codes, found.first, words)
    parts, texts = [hashed], [found.texts()[at]]
    for size in range(1, words):
        short = np.flatnonzero(found.counts() == size)
        code = np.zeros(len(short), np.uint64)
        for k in range(size):
            code = mixed(code * np.uint64(0x9E3779B97F4A7C15) + codes[found.first[short] + k])
        parts.append(mixed(code + np.uint64(size)))
        texts.append(short)
    gram, text = np.concatenate(parts), np.concatenate(texts)
    _, first = np.unique(gram ^ mixed(text.astype(np.uint64) + np.uint64(1)), return_index=True)
    return gram[first], text[first]


def openings(gram: np.ndarray, text: np.ndarray, sizes: np.ndarray, similarity: int) -> tuple[np.ndarray, np.ndarray]:
    """Lowest n-grams of each text's set, twice as many as two linked sets need to meet at one, and their texts."""
    order = np.lexsort((gram, text))
    gram, text = gram[order], text[order]
    position = np.arange(len(text)) - (np.cumsum(sizes) - sizes)[text]
    apart = 100 - similarity
    length = sizes * apart // 100 + 1 - sizes * apart // -100
    kept = position < length[text]
    return gram[kept], text[kept]


def _lists(values: np.ndarray, texts: np.ndarray, n: int) -> pa.ListArray:
    order = np.argsort(texts, kind="stable")
    return pa.ListArray.from_arrays(
        np.searchsorted(texts[order], np.arange(n + 1)).astype(np.int32), pa.array(values[order].view(np.int64)))


def _signatures(gram: np.ndarray, text: np.ndarray, n: int) -> list[np.ndarray]:
    sums = [np.zeros(n, np.uint64), np.zeros(n, np.uint64)]
    for k, total in enumerate(sums):
        np.add.at(total, text, mixed(gram + np.uint64(11 + k)))
    return [s.view(np.int64) for s in sums]


def _indexed(docs: DataFrame, words: int, similarity: int, kind: str) -> DataFrame:
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch.column(1)):
                n = run.last - run.first
                gram, text = shingles(run, words)
                sizes = np.bincount(text, minlength=n)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(run.first, n), pa.array(sizes, pa.int64()),
                     *map(pa.array, _signatures(gram, text, n)),
                     _lists(*openings(gram, text, sizes, similarity), n)],
                    ["id", "size", "s1", "s2", "opening"])

    return docs.select("id", "text").mapInArrow(index, f"id {kind}, size long, s1 long, s2 long, opening array<long>")


def _index_lists(indexed: DataFrame) -> DataFrame:
    return indexed.select(F.col("row").alias("set"), "size", F.explode("opening").alias("gram"))


def _shared(indexed: DataFrame) -> DataFrame:
    """Indexed n-grams of several sets, with their number and the first of them. Most n-grams have one set."""
    return _index_lists(indexed).groupBy("gram").agg(F.min("set").alias("first"), F.count("*").alias("n")).filter("n > 1")


def _meeting(indexed: DataFrame, shared: DataFrame, similarity: int) -> DataFrame:
    """Where each ``set`` meets others: the ``first`` set of an index list, and in how many lists (``n``).

    The opening of a set with s n-grams is longer than needed by (1 - similarity) * s.
    Two linked sets therefore share more n-grams there than either leaves out
    here, similarity * (1 - similarity) * s of the most frequent ones, and the
    rarest of those they share stays in both.
    """
    left_out = F.floor(F.max("size") * similarity * (100 - similarity) / 10000)
    met = _index_lists(indexed).join(shared, "gram").groupBy("set").agg(
        F.array_sort(F.collect_list(F.struct("n", "gram", "first"))).alias("met"), left_out.cast("int").alias("left_out"))
    rare = met.filter(F.size("met") > F.col("left_out")).select(
        "set", F.explode(F.slice("met", F.lit(1), F.size("met") - F.col("left_out"))["first"]).alias("first"))
    return rare.groupBy("set", "first").agg(F.count("*").alias("n"))


def _grams_of(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """N-grams of the texts whose set is wanted: a filter of fixed size lets these and few others pass."""
    def bits(s1):
        return [F.pmod(s1, F.lit(FILTER_BITS)), F.pmod(F.shiftright(s1, 30), F.lit(FILTER_BITS))]

    marks = wanted.select(F.explode(F.array(*bits(F.col("s1")))).alias("bit")).select(
        F.expr("bit div 8").cast("int").alias("byte"), F.expr("shiftleft(1, cast(bit % 8 as int))").alias("bit"))
    marks = marks.groupBy("byte").agg(F.bit_or("bit").alias("bits")).toPandas()
    table = np.zeros(FILTER_BITS // 8, np.uint8)
    table[marks["byte"]] = marks["bits"]
    sent = docs.sparkSession.sparkContext.broadcast(table)

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passing = sent.value
        for batch in batches:
            for run in runs(batch.column(0)):
                n = run.last - run.first
                gram, text = shingles(run, words)
                s1, s2 = _signatures(gram, text, n)
                kept = np.bincount(text, minlength=n) > 0
                for bit in (s1 % FILTER_BITS, (s1 >> 30) % FILTER_BITS):
                    kept &= (passing[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
                inside, place = kept[text], np.cumsum(kept) - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(s1[kept]), pa.array(s2[kept]), _lists(gram[inside], place[text[inside]], int(kept.sum()))],
                    ["s1", "s2", "grams"])

    return docs.select("text").mapInArrow(grams, "s1 long, s2 long, grams array<long>")


def _rare_first(family: DataFrame) -> DataFrame:
    """Sort each difference by how often its n-grams occur in all differences, so that few sets meet at one.

    Counts are kept in a table of fixed size.  Where n-grams share an entry the
    order is less apt, but it is the same for all sets, and results do not depend on it.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNT_SLOTS, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy() % COUNT_SLOTS, minlength=COUNT_SLOTS)
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total[slots])], ["slot", "n"])

    counts = family.select("difference").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    table = np.zeros(COUNT_SLOTS, np.int64)
    counts = counts.toPandas()
    table[counts["slot"]] = counts["n"]
    sent = family.sparkSession.sparkContext.broadcast(table)
    at = family.columns.index("difference")

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(at)
            grams, sizes = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
            order = np.lexsort((grams, sent.value[grams % COUNT_SLOTS], np.repeat(np.arange(len(sizes)), sizes)))
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            columns = list(batch.columns)
            columns[at] = pa.ListArray.from_arrays(ends, pa.array(grams[order]))
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return family.mapInArrow(sort, family.schema)


def _first_tries(probes: DataFrame, index: DataFrame, similarity: int) -> DataFrame:
    """For each set ``a`` at most two others (``b``) to try first.

    Two sets stand for an index list: the one that has the n-gram nearest its
    start, and the one with the smallest number.  N-grams of a set's own come
    first, so the former has the fewest of them and is close to the text that its
    near copies derive from.  A set tries those that it meets in most lists, so
    members of a large group find the same few, and their pairs need not be listed.
    """
    ends = index.groupBy("leader", "gram").agg(
        F.min(F.struct("at_b", "b", "size_b")).alias("central"), F.min(F.struct("b", "size_b")).alias("first"))
    met = probes.join(ends, ["leader", "gram"]).select(
        "a", "size_a", F.posexplode(F.array(F.struct("central.b", "central.size_b"), "first")).alias("end", "other")).select(
        "a", "size_a", "end", "other.b", "other.size_b")
    near = F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * similarity
    met = met.filter(near & (F.col("a") != F.col("b"))).groupBy("a", "end", "b").agg(F.count("*").alias("n"))
    return met.groupBy("a", "end").agg(F.max(F.struct("n", "b")).alias("best")).select("a", "best.b").distinct()


def _links(family: DataFrame, similarity: int) -> DataFrame:
    """Links within families, enough of them to connect all linked sets: pairs (``a``, ``b``).

    ``family`` holds for each set its ``leader``, both sizes and ``difference``,
    the n-grams that only one of set and leader has, rare ones first.  Two sets
    are linked when their difference is at most ``(size + size) * share``.  If x
    is not linked with the leader and is linked with y, their differences from
    the leader have n-grams in common, and more than about half of y's.
    """
    apart, whole = 100 - similarity, 100 + similarity
    family = family.withColumn("far", F.size("difference"))
    linked = F.col("far") * whole <= (F.col("size") + F.col("leader_size")) * apart
    direct = family.filter(linked).select(F.col("set").alias("a"), F.col("leader").alias("b"))
    others = family.filter(~linked)
    if others.isEmpty():
        return direct
    within = F.floor((F.col("size") + F.floor(F.col("size") * 100 / similarity)) * apart / whole)
    probe = F.least(F.col("far"), within + 1)
    larger = F.greatest(F.col("size") - F.col("leader_size"), F.lit(0))
    shared = F.greatest(F.floor((F.col("far") * whole - larger * apart) / (2 * whole)), F.lit(0))
    indexed = F.when(linked, F.col("far") - shared).otherwise(F.least(F.col("far") - shared, probe))

    def postings(rows: DataFrame, name: str, prefix: Column, *more: str) -> DataFrame:
        return rows.select(
            "leader", F.col("set").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in ("size", "far", *more)),
            F.posexplode(F.slice("difference", 1, prefix.cast("int"))).alias(f"at_{name}", "gram"))

    sides = [family.select(F.col("set").alias(s), F.col("size").alias(f"size_{s}"), F.col("difference").alias(f"d_{s}"))
             for s in "ab"]

    def verified(pairs: DataFrame) -> DataFrame:
        both = pairs.join(sides[0], "a").join(sides[1], "b")
        differ = F.size("d_a") + F.size("d_b") - 2 * F.size(F.array_intersect("d_a", "d_b"))
        return both.filter(differ * whole <= (F.col("size_a") + F.col("size_b")) * apart).select("a", "b")

    probes, index = postings(family.filter(~linked), "a", probe), postings(family, "b", indexed)
    stars = direct.unionByName(verified(_first_tries(probes, index, similarity)))
    groups = stage(smallest_reachable(stars), "first-groups")
    grouped = stage(family.join(groups, family["set"] == groups["node"], "left").select(
        *family.columns, linked.alias("linked"), F.coalesce("root", "set").alias("group")), "grouped-differences")
    needed = (F.col("far_a") + F.col("far_b") - (F.col("size_a") + F.col("size_b")) * apart / whole) / 2
    # From their first common n-gram on, both differences must be long enough for all that the two sets need.
    reachable = F.least(F.col("far_a") - F.col("at_a"), F.col("far_b") - F.col("at_b")) >= needed - 1e-6
    reachable &= F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * similarity
    once = (F.col("a") < F.col("b")) | F.col("linked_b")
    # Sets that are connected already need no further links, so lists within one group are skipped.
    probes = postings(grouped.filter(~linked), "a", probe, "group")
    index = postings(grouped, "b", indexed, "group", "linked")
    several = index.groupBy("leader", "gram").agg(F.min("group_b").alias("low"), F.max("group_b").alias("high"))
    met = probes.join(several, ["leader", "gram"]).filter("low <> group_a or high <> group_a").drop("low", "high").join(
        index, ["leader", "gram"]).filter("group_a <> group_b").filter(reachable & once)
    # What lies behind the last common n-gram of a pair is all that it can still have in common.
    pairs = met.groupBy("a", "b", needed.alias("needed"), "far_a", "far_b").agg(
        F.count("*").alias("n"), F.max("at_a").alias("at_a"), F.max("at_b").alias("at_b")).filter(
        F.col("n") + F.least(F.col("far_a") - F.col("at_a"), F.col("far_b") - F.col("at_b")) - 1 >= F.col("needed") - 1e-6
    ).select("a", "b")
    return groups.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(verified(pairs))


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS,
                   similarity: int = SIMILARITY) -> DataFrame:
    """Connected groups of documents whose n-gram sets have a Jaccard similarity of ``similarity`` percent or more.

    Returns one row per input row: the id, ``n_shingles`` (size of its set) and
    ``component_id`` (smallest id that links lead to, its own included).  A text
    with fewer words than an n-gram has is one n-gram; a null text or one
    without words has an empty set, which is linked with nothing.  Rows with the
    same text are linked.  A null id takes part, and is smallest only where all are null.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    indexed = stage(_indexed(texts, words, similarity, kind).withColumn("row", F.monotonically_increasing_id()), "index")
    rows = stage(indexed.drop("opening"), "sets")
    sets = stage(
        rows.filter("size > 0").groupBy("s1", "s2", "size").agg(F.min("id").alias("least"), F.min("row").alias("set")),
        "distinct-sets")
    once = indexed.join(sets.select(F.col("set").alias("row")), "row", "left_semi")
    # Written on its own, so that the shuffle behind it is gone before the next one.
    shared = stage(_shared(once), "shared-ngrams")
    meeting = stage(_meeting(once, shared, similarity), "meeting-sets")
    release(indexed)
    release(shared)
    families = smallest_reachable(meeting.select(F.col("set").alias("a"), F.col("first").alias("b")))
    # The set that meets others at most of its n-grams leads: it has the fewest of its own.
    members = families.join(sets, families["node"] == sets["set"]).join(
        meeting.groupBy("set").agg(F.sum("n").alias("n")), "set").drop("node", "least")
    leaders = members.groupBy("root").agg(F.max(F.struct(F.col("n") / F.col("size"), -F.col("set"))).alias("best"))
    members = stage(members.join(leaders, "root").select(
        "set", (-F.col("best.col2")).alias("leader"), "size", "s1", "s2"), "families")

    grams = _grams_of(texts, members, words).join(members, ["s1", "s2"]).select("set", "leader", "size", "grams")
    grams = stage(grams.dropDuplicates(["set"]), "family-sets")
    leaders = grams.filter("set = leader").select(
        "leader", F.col("size").alias("leader_size"), F.col("grams").alias("leader_grams"))
    family = stage(
        grams.join(leaders, "leader").select(
            "set", "leader", "size", "leader_size", F.concat(
                F.array_except("grams", "leader_grams"), F.array_except("leader_grams", "grams")).alias("difference")),
        "family-differences")
    release(grams)
    unsorted, family = family, stage(_rare_first(family), "ordered-differences")
    release(unsorted)
    groups = smallest_reachable(_links(family, similarity))
    placed = stage(sets.join(groups, sets["set"] == groups["node"], "left").select(
        "s1", "s2", "least", F.coalesce("root", "set").alias("group")), "groups")
    smallest = placed.groupBy("group").agg(F.min("least").alias("component_id"))
    answers = placed.join(smallest, "group").select("s1", "s2", "component_id")
    return rows.join(answers, ["s1", "s2"], "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
