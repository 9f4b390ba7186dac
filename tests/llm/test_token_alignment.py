"""Aligned tokens of two tokenizers against a plain version that encodes whole texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidewater.llm import token_alignment

# Made-up texts: runs of blanks, blanks that are not U+0020, marks of either tokenizer, and joined scripts.
TEXTS = [
    None, "", " ", "   ", "one", " one", "one ", "one  two", "one \n two", "don't 'stop' the_test", "a  b  c",
    "<|endoftext|> and <s> are text", "a ▁ b", "naïve café 東京 🙂🙂 x", "x" * 5000, "1234 56,78.90", "tab\there \t", "\x00 zero",
    "the cat and the dog and the cat " * 40, "the cat", "the cat", "A　 B", "é ​ end",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain(texts, files):
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    alphabet = token_alignment.byte_alphabet()
    found, documents = [], Counter()
    for text in texts:
        sides = []
        if text:
            ids = a.encode(f" {text}", add_special_tokens=False).ids
            sides.append([(i, bytes(alphabet[c] for c in a.id_to_token(i))) for i in ids])
            sides.append([(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                           else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)])
        if not text or any(b"".join(t for _, t in side) != f" {text}".encode() for side in sides):
            found.append(None)
            continue
        ends = []
        for side in sides:
            at, places = 0, []
            for i, t in side:
                at += len(t)
                places.append((at, i))
            ends.append(places)
        shared = sorted({e for e, _ in ends[0]} & {e for e, _ in ends[1]})
        groups = [[[i for e, i in side if begin < e <= end] for side in ends] for begin, end in zip([0, *shared], shared)]
        links = [(x, y) for left, right in groups for x in left for y in right]
        documents.update(set(links))
        found.append((len(sides[0]), len(sides[1]), groups, links))
    highest = defaultdict(int)
    for (x, _), n in documents.items():
        highest[x] = max(highest[x], n)
    for one in found:
        if one is None:
            yield 0, 0, 0, 0, 0, 0, ""
            continue
        n_a, n_b, groups, links = one
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        yield (n_a, n_b, len(groups), len(links), sum(documents[link] == highest[link[0]] for link in links),
               sum(documents[link] for link in links), hashlib.sha256(text.encode()).hexdigest())


def test_equals_plain_version(spark, files):
    rows = [(k, "other", t) for k, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, run string, text string")
    got = {r.doc_id: tuple(r)[1:] for r in token_alignment.align_tokens(docs, *files).collect()}
    assert got == dict(enumerate(plain(TEXTS, files)))


def test_runs_cover_all_documents(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(token_alignment, "RUN_BYTES", 50)
    texts = pa.array(TEXTS)
    ranges = list(token_alignment._slices(texts))
    assert [k for first, last in ranges for k in range(first, last)] == list(range(len(TEXTS)))
    assert len(ranges) > 5


def test_staged_documents(spark, small_dir, files):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    rows = docs.collect()
    got = {r.doc_id: tuple(r)[1:] for r in token_alignment.align_tokens(docs, *files).collect()}
    assert got == dict(zip([r.doc_id for r in rows], plain([r.text for r in rows], files)))


def test_repeated_rows_and_empty_table(spark, files):
    docs = spark.createDataFrame([(None, "one two"), (7, "one two"), (7, "one two")], "doc_id long, text string")
    rows = token_alignment.align_tokens(docs, *files).collect()
    assert sorted(r.doc_id or -1 for r in rows) == [-1, 7, 7]
    assert all(r.count_sum == 3 * r.n_links for r in rows)
    assert token_alignment.align_tokens(docs.limit(0), *files).collect() == []
