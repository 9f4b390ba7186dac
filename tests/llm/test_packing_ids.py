"""Packed pieces against whole texts encoded by the tokenizer itself."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidewater.llm import packing


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of letters and marks that tokenizers treat in their own ways."""
    rng = random.Random(1)
    marks = "aAbBzZéÉßİıŁſʼ'’sSt09.,-_ \n\t\x1cñÑǅʰªº́中ﬁΣς🙂"
    return [None, "", " ", "one two " * 3000, *("".join(rng.choices(marks, k=rng.randint(1, 200))) for _ in range(800))]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_every_column_follows_from_the_tokenizer(spark, texts, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(path)
    expected, size = set(), 128
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), size)):
            part = np.array(ids[start : start + size], "<u4")
            expected.add((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    rows = packing.pack_documents(docs, path, size).collect()
    assert {tuple(r)[:5] for r in rows} == expected and len(rows) == len(expected)
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for pieces in places.values():
        ends = [0, *np.cumsum([length for _, length in sorted(pieces)])]
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= size
