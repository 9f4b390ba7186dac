"""Memory that language identification and the search for near copies take for a batch of texts."""

from __future__ import annotations

import random
import tracemalloc
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa

from tidewater.llm import language_id, ngram_join
from tidewater.llm.text_arrays import runs


def _models(text: str) -> language_id.LanguageModels:
    codes, first = language_id.letters(next(runs(pa.array([text]))))
    chars, back = language_id.distinct_grams(codes, first)
    columns = {f"c{k}": chars[k] for k in range(language_id.ORDER)}
    return language_id.LanguageModels.fit(pd.DataFrame({"lang": "xx", **columns, "n": np.bincount(back)}))


def test_memory_stays_small_for_a_large_batch():
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=300)) for _ in range(4000)]
    found = SimpleNamespace(select=lambda *_: found, mapInArrow=lambda run, _: run, schema={"text": None}, columns=["text"])
    keep = language_id.keep_known(found, _models(texts[0]))
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], ["text"])
    tracemalloc.start()
    try:
        kept = sum(part.num_rows for part in keep(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert kept == len(texts)
    assert peak < 130e6, f"{peak / 1e6:.0f} MB"


def test_word_ngrams_of_a_large_batch_take_little_memory():
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(3000)]
    texts = pa.array([" ".join(rng.choices(words, k=300)) for _ in range(4000)])
    tracemalloc.start()
    try:
        found = sum(len(ngram_join.shingles(run, 5)[0]) for run in runs(texts))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == 4000 * 296
    assert peak < 60e6, f"{peak / 1e6:.0f} MB"
