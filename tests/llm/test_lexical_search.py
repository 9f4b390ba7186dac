"""Ranked search against a plain version that scores every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tidewater.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def plain(docs, items, best=10):
    counts = [(doc, Counter(terms(text))) for doc, text in docs]
    texts, words = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    found_in = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            factor = 100 - 90 + 90 * c.total() * texts // max(words, 1)
            score = sum(math.floor(1000 * math.log((2 * texts + 2) / (2 * found_in[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * factor)) for t in set(terms(text)) if t in c)
            if score > 0:
                scores.append((-score, math.inf if doc is None else doc))
        out += [(item, rank, None if doc == math.inf else doc, -score)
                for rank, (score, doc) in enumerate(sorted(scores)[:best], 1)]
    return sorted(out, key=lambda r: r[:2])


@pytest.fixture(scope="module")
def docs():
    """Made-up documents with shared passages, copies, ties and odd texts."""
    rng = random.Random(5)
    vocabulary = [a + b for a in "bdklmnrst" for b in ("a", "e", "i", "o", "ó", "an", "9")]
    weights = [1 / (k + 1) for k in range(len(vocabulary))]
    texts = [" ".join(rng.choices(vocabulary, weights, k=rng.randint(1, 60))) for _ in range(300)]
    texts += texts[:40] + [texts[0]] * 60
    texts += [None, "", " -- ", "BA ba Ba", "ba_bé/ba", "É é", "ba " * 30_000, "x" * 20_000]
    return [*enumerate(texts), (3, texts[3]), (None, "ba bé")]


def search(spark, docs, items):
    docs = spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id long, text string, score int")
    items = spark.createDataFrame(items, "item_id long, text string")
    return sorted(map(tuple, lexical_search.search_documents(docs, items).collect()), key=lambda r: r[:2])


def test_equals_plain_version(spark, docs):
    items = [(k, docs[5 * k][1]) for k in range(50)] + [(90, "BA é nowhere"), (91, "nowhere"), (92, "x" * 20_000)]
    assert search(spark, docs, [*items, (93, None), (94, " . "), items[0]]) == plain(docs, items)


def test_several_passes(spark, docs, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERIES_PER_PASS", 4)
    items = [(k, docs[7 * k][1]) for k in range(10)]
    assert search(spark, docs, items) == plain(docs, items)


def test_empty_tables(spark, docs):
    assert search(spark, [], [(1, "ba")]) == []
    assert search(spark, docs, []) == []


def test_staged_documents(spark, tables_dir):
    docs, items = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    expected = plain([tuple(r) for r in docs.select("doc_id", "text").collect()], [tuple(r) for r in items.collect()])
    got = lexical_search.search_documents(docs, items).collect()
    assert sorted(map(tuple, got), key=lambda r: r[:2]) == expected
