"""Groups of near-duplicate embeddings: all pairs with at least a given cosine.

Unit vectors are rotated to their principal axes and cut into blocks of a few
axes each.  Two vectors at squared distance R share it out over the blocks, so
in at least one block they are no further apart than that block's part of R (in
proportion to its variance).  Each block is joined by itself: its leading axis
is cut into slabs of about equal size, and a vector meets the vectors of its own
slab and of lower slabs within reach.  Pairs within the block's part are
candidates, and the whole vectors decide.  No pair is lost, and a pair found
in several blocks counts in the first.

Pairs never leave the task that finds them: it returns the number of links of
each vector and the few links that hold its groups together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import smallest_reachable
from tidewater.llm.staging import stage

#: Axes in a block.
BLOCK_AXES = 16
#: Vectors of a slab, and the least number of slabs of a block.
SLAB_ROWS, LEAST_SLABS = 65_536, 4
#: Vectors from which axes and slabs are derived; every vector is rotated and placed.
SAMPLE = 20_000
#: Distances compared at a time, and candidates checked at a time.
COMPARED, CHECKED = 1 << 24, 1 << 16
#: Room for rounding: in single-precision distances, and in places along an axis.
ROUNDING, NUDGE = 1e-5, 1e-7

_PLACED = "cell int, home boolean, id long, copies long, size int, vector array<double>"
_FOUND = "a long, b long, links long"


def unit_vectors(lists: pa.ListArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of length 1, filled up with zeros to ``width``, and their own sizes."""
    sizes = np.diff(lists.offsets.to_numpy())
    rows = np.zeros((len(sizes), width))
    rows[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None], sizes


@dataclass
class Blocks:
    """A rotation with the axes of each block side by side, each block's part of the distance, and its slabs."""

    rotation: np.ndarray
    first: np.ndarray
    parts: np.ndarray
    edges: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, distance: float, slabs: int) -> Blocks:
        width = sample.shape[1]
        variance, axes = np.linalg.eigh(np.atleast_2d(np.cov(sample, rowvar=False, ddof=0)))
        strongest = np.argsort(-variance)
        many = math.ceil(width / BLOCK_AXES)
        dealt = [strongest[k::many] for k in range(many)]
        first = np.cumsum([0, *map(len, dealt)])[:-1]
        rotation = axes[:, np.concatenate(dealt)]
        shares = np.array([np.maximum(variance[d], 0).sum() for d in dealt])
        shares = shares / shares.sum() if shares.sum() > 0 else np.full(many, 1 / many)
        edges = np.quantile((sample @ rotation)[:, first], np.arange(1, slabs) / slabs, axis=0).T
        return cls(rotation, first, distance * shares + 1e-9, edges)

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows for each slab that a vector meets: its own (``home``) and lower ones within reach."""
        slabs = self.edges.shape[1] + 1
        for batch in batches:
            units, sizes = unit_vectors(batch.column(2), len(self.rotation))
            rotated = units @ self.rotation
            # A nudge by id parts vectors that share their place on the axis.
            nudge = NUDGE * (batch.column(0).to_numpy() * 0.6180339887498949 % 1)
            for block, (axis, edges, part) in enumerate(zip(self.first, self.edges, self.parts, strict=True)):
                at = rotated[:, axis] + nudge
                own = np.searchsorted(edges, at, "right")
                lowest = np.searchsorted(edges, at - math.sqrt(part) - 2 * NUDGE, "right")
                many = own - lowest + 1
                row = np.repeat(np.arange(len(batch)), many)
                slab = np.arange(len(row)) - np.repeat(np.cumsum(many) - many - lowest, many)
                for begin in range(0, len(row), 10_000):
                    part_of = slice(begin, begin + 10_000)
                    rows = row[part_of]
                    yield pa.record_batch({
                        "cell": pa.array((block * slabs + slab[part_of]).astype(np.int32)),
                        "home": pa.array(slab[part_of] == own[rows]), "id": batch.column(0).take(pa.array(rows)),
                        "copies": batch.column(1).take(pa.array(rows)), "size": pa.array(sizes[rows].astype(np.int32)),
                        "vector": _lists(rotated[rows])})


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.ravel()))


@dataclass
class Rows:
    """Some placed vectors."""

    ids: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    vectors: np.ndarray

    def __getitem__(self, part) -> Rows:
        return Rows(self.ids[part], self.copies[part], self.sizes[part], self.vectors[part])

    def joined(self, more: Rows) -> Rows:
        return Rows(*(np.concatenate(x) for x in zip(vars(self).values(), vars(more).values(), strict=True)))


class Cell:
    """One slab of one block: its own vectors so far, their links and their groups."""

    def __init__(self, blocks: Blocks, number: int, least_cosine: float):
        self.number, self.blocks, self.least_cosine = number, blocks, least_cosine
        self.block = number // (blocks.edges.shape[1] + 1)
        begin = blocks.first[self.block]
        self.axes = slice(begin, begin + np.diff([*blocks.first, len(blocks.rotation)])[self.block])
        self.rows = Rows(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, len(blocks.rotation))))
        self.links, self.group = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.near = np.zeros((0, self.axes.stop - self.axes.start + 2), np.float32)

    def _near(self, rows: Rows, mine: bool) -> np.ndarray:
        """The block's axes, extended so that a product of own and other rows gives squared distances."""
        x = rows.vectors[:, self.axes]
        squares, ones = np.einsum("ij,ij->i", x, x)[:, None], np.ones((len(x), 1))
        return np.hstack([x, squares, ones] if mine else [-2 * x, ones, squares]).astype(np.float32)

    def add(self, rows: Rows, home: bool) -> Iterator[pa.RecordBatch]:
        """Compare rows with the slab's own so far, and with one another if they belong to it too."""
        before = len(self.rows.ids)
        if home:
            self.rows = self.rows.joined(rows)
            self.near = np.vstack([self.near, self._near(rows, True)])
            self.links = np.append(self.links, np.zeros(len(rows.ids), np.int64))
            self.group = np.append(self.group, np.arange(before, len(self.rows.ids)))
        if not len(self.near):
            return
        links, edges = np.zeros(len(rows.ids), np.int64), []
        step = max(1, COMPARED // len(self.near))
        for begin in range(0, len(rows.ids), step):
            other = self._near(rows[begin : begin + step], False)
            near = self.near @ other.T <= self.blocks.parts[self.block] + ROUNDING
            if home:
                # Of two rows of this slab, the later one meets the earlier.
                near &= np.arange(len(self.near))[:, None] < np.arange(before + begin, before + begin + len(other))
            mine, theirs = np.nonzero(near)
            for k in range(0, len(mine), CHECKED):
                i, j = self._linked(mine[k : k + CHECKED], theirs[k : k + CHECKED] + begin, rows)
                np.add.at(self.links, i, rows.copies[j])
                np.add.at(links, j, self.rows.copies[i])
                edges += self._joined(i, j, rows, before if home else None)
        if home:
            self.links[before:] += links
        else:
            yield _found(rows.ids[links > 0], links=links[links > 0])
        if edges:
            yield _found(*np.concatenate(edges, 1))

    def _linked(self, i: np.ndarray, j: np.ndarray, rows: Rows) -> tuple[np.ndarray, np.ndarray]:
        """Candidates that are near as whole vectors and in no earlier block."""
        mine, theirs = self.rows.vectors[i], rows.vectors[j]
        apart = np.add.reduceat((mine - theirs) ** 2, self.blocks.first, axis=1)
        kept = ((apart <= self.blocks.parts).argmax(1) == self.block) & (apart[:, self.block] <= self.blocks.parts[self.block])
        kept &= (np.einsum("ij,ij->i", mine, theirs) >= self.least_cosine) & (self.rows.sizes[i] == rows.sizes[j])
        return i[kept], j[kept]

    def _joined(self, i: np.ndarray, j: np.ndarray, rows: Rows, before: int | None) -> list[np.ndarray]:
        """Links that connect what was apart: one for each other vector, and those that unite groups of the slab."""
        others, at = np.unique(j, return_index=True)
        first = np.zeros(len(rows.ids), np.int64)
        first[others] = i[at]
        edges = []
        if before is None:
            edges.append(np.stack([rows.ids[others], self.rows.ids[i[at]]]))
            pairs = [(i, first[j])]
        else:
            pairs = [(others + before, i[at]), (i, j + before)]
        for a, b in pairs:
            apart = self.group[a] != self.group[b]
            for x, y in np.unique(np.stack([a[apart], b[apart]], 1), axis=0) if apart.any() else ():
                old, new = self.group[x], self.group[y]
                if old != new:
                    self.group[self.group == old] = new
                    edges.append(self.rows.ids[[x, y]][:, None])
        return edges

    def end(self) -> pa.RecordBatch:
        return _found(self.rows.ids[self.links > 0], links=self.links[self.links > 0])


def _found(a: np.ndarray, b: np.ndarray | None = None, links: np.ndarray | None = None) -> pa.RecordBatch:
    return pa.record_batch({name: pa.nulls(len(a), pa.int64()) if x is None else pa.array(x, pa.int64())
                            for name, x in (("a", a), ("b", b), ("links", links))})


def _compare(blocks: Blocks, least_cosine: float, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    cell = None
    for batch in batches:
        number, home = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
        rows = Rows(*(batch.column(k).to_numpy() for k in (2, 3, 4)), batch.column(5).flatten().to_numpy().reshape(len(batch), -1))
        cuts = np.flatnonzero(np.diff(number * 2 + home, prepend=-1, append=-1)) if len(batch) else []
        for begin, end in zip(cuts[:-1], cuts[1:]):
            if cell is None or cell.number != number[begin]:
                if cell is not None:
                    yield cell.end()
                cell = Cell(blocks, int(number[begin]), least_cosine)
            yield from cell.add(rows[begin:end], bool(home[begin]))
    if cell is not None:
        yield cell.end()


def _comparable() -> Column:
    """Vectors with a direction: finite components only, not all zero."""
    return F.col("vec_id").isNotNull() & F.coalesce(F.expr(
        "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity')) AND exists(embedding, x -> x <> 0)"), F.lit(False))


def near_duplicates(vectors: DataFrame, least_cosine: float = 0.95) -> DataFrame:
    """Links between the rows of ``vectors`` (``vec_id``, ``embedding``) with a cosine of ``least_cosine`` or more.

    One row per input row: ``n_links`` (other rows linked directly),
    ``component_id`` (smallest ``vec_id`` reachable by links, its own included) and
    ``kept`` (whether the two ids are equal).  ``least_cosine`` is above 0.

    Vectors that are null, empty or zero, hold null or non-finite components, or have
    no id link with nothing, and vectors of different sizes never link.  Equal vectors, repeated rows
    included, link with each other; different vectors under one id share their links.
    An empty table gives no rows; other columns are ignored, whatever their names.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding")
    key = [F.when(_comparable(), F.xxhash64(*salt, "embedding")).alias(name) for name, salt in (("k1", []), ("k2", [F.lit(1)]))]
    distinct = stage(vectors.filter(_comparable()).groupBy("embedding").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    rows, width = distinct.agg(F.count("*"), F.max(F.size("embedding"))).first()
    ids = distinct.select("id", "copies", F.xxhash64("embedding").alias("k1"), F.xxhash64(F.lit(1), "embedding").alias("k2"))
    if rows:
        slabs = max(LEAST_SLABS, math.ceil(rows / SLAB_ROWS))
        sample = distinct.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < math.ceil(SAMPLE / rows * (1 << 30)))
        lists = sample.select(F.col("embedding").cast("array<double>")).toArrow()[0].combine_chunks()
        blocks = Blocks.fit(unit_vectors(lists, width)[0], 2 - 2 * least_cosine, slabs)
        cells = slabs * len(blocks.parts)
        placed = distinct.select("id", "copies", F.col("embedding").cast("array<double>")).mapInArrow(blocks.place, _PLACED)
        found = stage(placed.repartition(cells, "cell").sortWithinPartitions("cell", F.desc("home")).mapInArrow(
            lambda batches: _compare(blocks, least_cosine, batches), _FOUND), "vector-links")
        links = found.filter("b IS NULL").groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
        roots = smallest_reachable(found.filter("b IS NOT NULL")).withColumnRenamed("node", "id")
        ids = ids.join(links, "id", "left").join(roots, "id", "left")
    else:
        ids = ids.withColumns({"links": F.lit(None).cast("long"), "root": F.lit(None).cast("long")})
    component = F.coalesce("root", "id", "vec_id")
    return vectors.select("vec_id", *key).join(ids, ["k1", "k2"], "left").select(
        "vec_id", F.coalesce(F.col("links") + F.col("copies") - 1, F.col("copies") - 1, F.lit(0)).alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
