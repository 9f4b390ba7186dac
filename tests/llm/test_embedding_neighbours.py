"""Groups of near-duplicate embeddings against a comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tidewater.llm import embedding_neighbours

SCHEMA = "vec_id long, embedding array<float>, links int"


def plain(rows, least=0.95):
    usable = [(k, np.array(v, np.float64)) for k, (i, v) in enumerate(rows)
              if i is not None and v and None not in v and np.isfinite(v).all() and np.any(v)]
    near = {k: [] for k in range(len(rows))}
    for k, x in usable:
        for m, y in usable:
            if k != m and len(x) == len(y) and x @ y / math.sqrt((x @ x) * (y @ y)) >= least:
                near[k].append(m)
    out = []
    for k, (i, _) in enumerate(rows):
        seen, waiting = {k}, [k]
        while waiting:
            new = set(near[waiting.pop()]) - seen
            seen |= new
            waiting += new
        root = min((rows[m][0] for m in seen if rows[m][0] is not None), default=None)
        out.append((i, len(near[k]), root, root == i))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: chains, tight groups, copies, scaled copies and odd ones."""
    rng = np.random.default_rng(4)
    far = rng.normal(size=(150, 24))
    tight = far[0] + rng.normal(scale=0.05, size=(120, 24))
    chain = [far[1]]
    for _ in range(40):
        chain.append(chain[-1] + rng.normal(scale=0.2, size=24))
    vectors = [*far, *tight, *chain, *far[:20], *(far[20:30] * 7), *(far[30:33] * -1)]
    vectors = [[float(np.float32(x)) for x in v] for v in vectors]
    odd = [None, [], [0.0] * 24, [math.nan] + [1.0] * 23, [math.inf] + [1.0] * 23, [None] + [1.0] * 23,
           vectors[3][:12], vectors[3][:12], vectors[3][:12] + [0.0] * 12]
    order = rng.permutation(len(vectors) + len(odd)).tolist()
    return [*zip(order, [*vectors, *odd]), (None, vectors[0])]


def near(spark, rows, **options):
    vectors = spark.createDataFrame([(i, v, 1) for i, v in rows], SCHEMA)
    return sorted(map(tuple, embedding_neighbours.near_duplicates(vectors, **options).collect()), key=str)


@pytest.mark.parametrize("least", [0.95, 0.8])
def test_equals_all_pairs(spark, rows, least):
    assert near(spark, rows, least_cosine=least) == plain(rows, least)


def test_many_slabs_and_blocks(spark, rows, monkeypatch):
    for name, value in (("SLAB_ROWS", 20), ("BLOCK_AXES", 5), ("SAMPLE", 60)):
        monkeypatch.setattr(embedding_neighbours, name, value)
    assert near(spark, rows) == plain(rows)


def test_vectors_in_one_place_of_an_axis(spark):
    rows = [(k, [float(k % 3 == j) for j in range(3)]) for k in range(30)] + [(k + 30, [1.0, 0.0, k * 1e-3]) for k in range(30)]
    assert near(spark, rows) == plain(rows)


def test_repeated_rows_and_empty_table(spark):
    assert near(spark, [(5, [1.0, 2.0]), (5, [1.0, 2.0]), (2, [1.0, 2.0])]) == [(2, 2, 2, True), (5, 2, 2, False), (5, 2, 2, False)]
    assert near(spark, []) == []
    assert near(spark, [(1, None)]) == [(1, 0, 1, True)]
