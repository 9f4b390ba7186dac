"""The documents that best match each text of a query set, by their shared terms.

The terms of all queries are numbered by document frequency, most frequent
first, and every document keeps only those terms, in that order.  Sorted
documents then form a prefix tree: neighbours share the path of their frequent
terms.  Each subtree knows the largest count of every term and the smallest
length factor inside it, and so the highest score that any of its documents can
reach.  The search goes depth-first and leaves out subtrees that cannot reach
a query's ten best; what it returns is exact.

Every task builds trees over batches of its own rows, so memory does not
depend on the size of the corpus, and only the best matches leave a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm import text_arrays
from tidewater.llm.staging import stage

#: Queries searched in one pass over the documents.
QUERIES_PER_PASS = 1000
#: Documents below which a subtree is not divided further.
LEAF = 32
#: Weight of a document's length in its score: a text of average length has the factor 100.
LENGTH_PERCENT = 90

TERM_BYTES = np.zeros(256, bool)
TERM_BYTES[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
NO_ID = np.iinfo(np.int64).max


@dataclass
class Queries:
    """Distinct terms of each query: ``terms[first[k]:first[k + 1]]``, as positions in ``hashes``."""

    ids: pa.Array
    hashes: np.ndarray
    terms: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, ids: pa.Array, texts: pa.Array) -> Queries:
        found = [(run.first + words.texts(), words.hashes()) for run in text_arrays.runs(texts)
                 for words in [run.words(TERM_BYTES)]]
        query, hashed = (np.concatenate(x) if found else np.zeros(0, np.uint64) for x in (list(zip(*found)) or [(), ()]))
        hashes, codes = np.unique(hashed, return_inverse=True)
        keys = np.unique(query.astype(np.int64) * max(len(hashes), 1) + codes)
        query, terms = np.divmod(keys, max(len(hashes), 1))
        used, first = np.unique(query, return_index=True)
        return cls(ids.take(pa.array(used)), hashes, terms, np.append(first, len(terms)))

    def by_frequency(self, frequency: np.ndarray) -> tuple[Queries, np.ndarray]:
        """The same queries with terms numbered from the most frequent, and each old number's new one."""
        order = np.argsort(-frequency, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        return Queries(self.ids, self.hashes[order], rank[self.terms], self.first), rank


def _term_counts(queries: Queries, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's number of words, and how often it holds the queries' terms."""
    width = len(queries.hashes)
    for batch in batches:
        for run in text_arrays.runs(batch.column(1)):
            words = run.words(TERM_BYTES)
            hashed = words.hashes()
            at = np.minimum(np.searchsorted(queries.hashes, hashed), width - 1)
            known = queries.hashes[at] == hashed
            keys, times = np.unique(words.texts()[known] * width + at[known], return_counts=True)
            docs, terms = np.divmod(keys, width)
            offsets = pa.array(np.searchsorted(docs, np.arange(run.last - run.first + 1)).astype(np.int32))
            yield pa.record_batch({
                "doc_id": batch.column(0).slice(run.first, run.last - run.first),
                "n_words": pa.array(words.counts(), pa.int64()),
                "terms": pa.ListArray.from_arrays(offsets, pa.array(terms.astype(np.int32))),
                "times": pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int64))),
            })


@dataclass
class Tree:
    """Subtrees in depth-first order: documents ``start`` to ``end``, and the subtree after all parts of this one.

    ``parts`` tells whether a subtree is divided; ``bounds`` has the highest possible score of each query.
    """

    start: list[int]
    end: list[int]
    after: list[int]
    parts: list[bool]
    bounds: np.ndarray


class Search:
    """The best matches of every query among the documents seen so far."""

    def __init__(self, queries: Queries, weights: np.ndarray, best: int):
        self.queries, self.weights, self.best = queries, weights, best
        self.scores = np.zeros((len(queries.ids), best), np.int64)
        self.ids = np.full((len(queries.ids), best), NO_ID)
        self.flat_weights = weights[queries.terms]

    def add(self, ids: np.ndarray, factors: np.ndarray, docs: np.ndarray, terms: np.ndarray, times: np.ndarray) -> None:
        """Search documents given as entries (``docs``, ``terms``, ``times``), sorted by document and term."""
        first = np.searchsorted(docs, np.arange(len(ids) + 1))
        paths = [terms[i:j] for i, j in zip(first[:-1], first[1:])]
        keys = [p.astype(">u4").tobytes() for p in paths]
        order = sorted(range(len(ids)), key=keys.__getitem__)
        entries = [(paths[k], times[first[k] : first[k + 1]]) for k in order]
        ids, factors = ids[order], factors[order]
        tree = self._tree(entries, factors)
        counts = np.zeros((LEAF, len(self.weights)), np.int64)
        node = 0
        while node < len(tree.start):
            open_queries = np.flatnonzero(tree.bounds[node] >= np.maximum(self.scores[:, -1], 1))
            if not len(open_queries) or not tree.parts[node]:
                if len(open_queries):
                    part = slice(tree.start[node], tree.end[node])
                    self._score(open_queries, ids[part], factors[part], entries[part], counts)
                node = tree.after[node]
            else:
                node += 1

    def _tree(self, entries: list[tuple[np.ndarray, np.ndarray]], factors: np.ndarray) -> Tree:
        shared = np.array([0, *(_shared(a[0], b[0]) for a, b in zip(entries, entries[1:]))])
        start, end, parent, parts = [], [], [], []
        waiting = [(0, len(entries), -1)] if entries else []
        while waiting:
            i, j, above = waiting.pop()
            here = len(start)
            start.append(i), end.append(j), parent.append(above), parts.append(j - i > LEAF)
            if j - i > LEAF:
                inner = shared[i + 1 : j]
                cuts = [i, *(np.flatnonzero(inner == inner.min()) + i + 1).tolist(), j]
                # The largest part comes last in the list of subtrees, so few sums of maxima are open at once.
                waiting += sorted(((a, b, here) for a, b in _joined(cuts)), key=lambda x: x[0] - x[1])
        after = [*range(1, len(start) + 1)]
        bounds = np.zeros((len(start), len(self.queries.ids)), np.int64)
        maxima: dict[int, tuple[np.ndarray, int]] = {}
        for node in reversed(range(len(start))):
            if parts[node]:
                most, least = maxima.pop(node)
            else:
                most, least = np.zeros(len(self.weights), np.int64), int(factors[start[node] : end[node]].min())
                for terms, times in entries[start[node] : end[node]]:
                    most[terms] = np.maximum(most[terms], times)
            bounds[node] = np.add.reduceat(self._values(most[self.queries.terms], least, self.flat_weights),
                                           self.queries.first[:-1])
            above = parent[node]
            if above >= 0:
                after[above] = max(after[above], after[node])
                if above in maxima:
                    most, least = np.maximum(most, maxima[above][0]), min(least, maxima[above][1])
                maxima[above] = most, least
        return Tree(start, end, after, parts, bounds)

    @staticmethod
    def _values(times: np.ndarray, factor: int | np.ndarray, weights: np.ndarray) -> np.ndarray:
        """What terms found so many times add to a score; this rises with ``times`` and falls with ``factor``."""
        return weights * ((1_000_000_000 * times) // (1000 * times + 8 * factor))

    def _score(self, queries: np.ndarray, ids: np.ndarray, factors: np.ndarray,
               entries: list[tuple[np.ndarray, np.ndarray]], counts: np.ndarray) -> None:
        begin, many = self.queries.first[queries], np.diff(self.queries.first)[queries]
        first = np.cumsum(many) - many
        at = np.arange(many.sum()) + np.repeat(begin - first, many)
        for row, (terms, times) in zip(counts, entries):
            row[terms] = times
        values = self._values(counts[: len(ids), self.queries.terms[at]], factors[:, None], self.flat_weights[at])
        for row, (terms, _) in zip(counts, entries):
            row[terms] = 0
        scores = np.add.reduceat(values, first, axis=1)
        for k in np.flatnonzero((scores >= np.maximum(self.scores[queries, -1], 1)).any(0)):
            query = queries[k]
            all_scores, all_ids = np.append(self.scores[query], scores[:, k]), np.append(self.ids[query], ids)
            order = np.lexsort((all_ids, -all_scores))[: self.best]
            self.scores[query], self.ids[query] = all_scores[order], all_ids[order]


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the common path of two documents."""
    n = min(len(a), len(b))
    differ = a[:n] != b[:n]
    return int(differ.argmax()) if differ.any() else n


def _joined(cuts: list[int]) -> list[tuple[int, int]]:
    """Ranges between cuts, small neighbours taken together up to ``LEAF`` documents."""
    out = [(cuts[0], cuts[1])]
    for a, b in zip(cuts[1:], cuts[2:]):
        if b - out[-1][0] <= LEAF:
            out[-1] = out[-1][0], b
        else:
            out.append((a, b))
    return out


def search_documents(docs: DataFrame, items: DataFrame, best: int = 10) -> DataFrame:
    """The ``best`` documents for each item, by the terms they share.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.  Terms
    are runs of letters, digits and non-ASCII characters, with A-Z lower-cased.
    Rare terms weigh more, repetition counts less and less, and long documents
    need more of it.  Columns: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    Equal scores are ordered by ``doc_id``, null ids last; documents and items
    without a common term give no row.  Repeated documents are ranked one by one,
    repeated items once.  Null and empty texts have no terms, empty tables give
    no rows, and other columns are ignored, whatever their names.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = items.select("item_id", F.col("text").cast("string")).filter("text <> ''").distinct()
    kind = items.schema["item_id"].dataType
    passes = math.ceil(items.count() / QUERIES_PER_PASS)
    found = None
    for k in range(passes):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).toArrow()
        queries = Queries.of(part["item_id"].combine_chunks(), part["text"].combine_chunks())
        if len(queries.ids):
            one = _search(docs, queries, kind, best)
            found = one if found is None else found.unionByName(one)
    if found is None:
        return docs.sparkSession.createDataFrame([], _result(kind))
    return found


def _result(kind: T.DataType) -> T.StructType:
    return T.StructType([T.StructField("item_id", kind), T.StructField("rank", T.IntegerType()),
                         T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])


def _search(docs: DataFrame, queries: Queries, kind: T.DataType, best: int) -> DataFrame:
    counts = stage(docs.mapInArrow(lambda batches: _term_counts(queries, batches),
                                   "doc_id long, n_words long, terms array<int>, times array<long>"), "term-counts")
    texts, words = counts.filter("n_words > 0").agg(F.count("*"), F.sum("n_words")).first()
    frequency = np.zeros(len(queries.hashes), np.int64)
    for term, n in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[term] = n
    ranked, rank = queries.by_frequency(frequency)
    weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * n + 1))) for n in frequency], np.int64)
    weights = weights[np.argsort(rank)]

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(ranked, weights, best)
        for batch in batches:
            lists = batch.column(2)
            docs_of = np.repeat(np.arange(len(batch)), np.diff(lists.offsets.to_numpy()))
            terms, times = rank[lists.flatten().to_numpy()], batch.column(3).flatten().to_numpy()
            order = np.lexsort((terms, docs_of))
            factors = 100 - LENGTH_PERCENT + LENGTH_PERCENT * batch.column(1).to_numpy() * texts // words
            search.add(batch.column(0).fill_null(NO_ID).to_numpy(), factors, docs_of[order], terms[order], times[order])
        query, place = np.nonzero(search.scores)
        ids = search.ids[query, place]
        yield pa.record_batch({"item_id": ranked.ids.take(pa.array(query)), "doc_id": pa.array(ids, mask=ids == NO_ID),
                               "score": pa.array(search.scores[query, place])})

    per_task = counts.filter("size(terms) > 0").select("doc_id", "n_words", "terms", "times").mapInArrow(
        matches, T.StructType([f for f in _result(kind) if f.name != "rank"]))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return per_task.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best).select(
        "item_id", "rank", "doc_id", "score")
