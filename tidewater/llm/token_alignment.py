"""Which tokens of two tokenizers belong together, and how widely each pair is used.

Both tokenizers encode every text.  Byte offsets at which a token of each ends
cut a text into groups; tokens of one group are linked.  A pair of token ids
counts the documents that link it, and a link is *best* if no other pair of its
first id is found in more documents.

Texts are cut at single spaces between other characters, where both
tokenizers start a new token, so each distinct piece is encoded once.  A
tokenizer for which that does not hold gets whole texts.

Counting works like an external sort.  Every task keeps the (pair, document)
records of some megabytes of text as one compressed run, sorted by pair, and
hands on only how many documents of the run hold each pair.  Spark merges
these counts over all runs, finds the highest per first id, and sends each run
the figures of its own pairs, from which the documents' sums follow.  No task
holds more than one run, however frequent a pair is.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.staging import stage

#: Text in one run of records, in bytes; a longer document is a run of its own.
RUN_BYTES = 6 << 20
#: Pieces encoded by one call; the results of a call take much more memory than the ids.
ENCODED = 10_000

SINGLE_SPACE = re.compile(r" (?=\S)(?<=\S )")
_RUNS = "run long, doc_id array<long>, figures binary, records binary, pairs array<long>, documents array<int>"
_RESULT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
           "groups_sha256 string")


@dataclass
class Pieces:
    """Aligned tokens of some pieces of text: a row of ``counts`` and a text of groups for each.

    ``counts`` holds tokens of A and B, groups and links.  ``pairs`` lists the linked
    ids of all pieces in order, A's shifted left by 32.
    """

    counts: np.ndarray
    groups: list[str]
    pairs: np.ndarray


class Aligner:
    """A byte-level BPE tokenizer file (A) and a SentencePiece model (B), side by side."""

    def __init__(self, bytes_file: str, pieces_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.a = Tokenizer.from_file(bytes_file)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=pieces_file)
        alphabet = byte_alphabet()
        tokens = {i: token for token, i in self.a.get_vocab(with_added_tokens=False).items()}
        names = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.a_vocabulary = _Vocabulary([bytes(map(alphabet.get, tokens.get(i, ""))) for i in range(max(tokens) + 1)], "|")
        self.b_vocabulary = _Vocabulary([bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                                         for i, p in enumerate(names)], ";")
        # Pieces can be encoded apart if no token reaches over the space between two words.
        self.separable = self.a.normalizer is None and isinstance(self.a.pre_tokenizer, ByteLevel) and not any(
            re.search("[^▁]▁", p) for p in names) and not any(
            re.search(r"\S ", t.decode(errors="replace")) for t in self.a_vocabulary.bytes)

    def split(self, text: str | None) -> list[str]:
        if not text:
            return []
        return SINGLE_SPACE.split(text) if self.separable else [text]

    def align(self, pieces: list[str]) -> tuple[Pieces, np.ndarray]:
        """Tokens of each piece with a space before it, and which pieces both tokenizers give back byte by byte.

        The others have no tokens.
        """
        spaced = [f" {p}" for p in pieces]
        a = [e.ids for k in range(0, len(spaced), ENCODED)
             for e in self.a.encode_batch_fast(spaced[k : k + ENCODED], add_special_tokens=False)]
        b = self.b.encode(pieces, num_threads=1)
        data = "".join(spaced).encode()
        good = np.ones(len(pieces), bool)
        if self.a_vocabulary.text(chain.from_iterable(a)) != data or self.b_vocabulary.text(chain.from_iterable(b)) != data:
            good = np.array([self.a_vocabulary.text(x) == self.b_vocabulary.text(y) == t.encode()
                             for x, y, t in zip(a, b, spaced, strict=True)], bool)
            a, b = ([x if ok else [] for x, ok in zip(ids, good, strict=True)] for ids in (a, b))
        return _aligned(a, b, self.a_vocabulary, self.b_vocabulary), good


class _Vocabulary:
    """Bytes of each id, and its decimal text with the mark that follows it inside and at the end of a group."""

    def __init__(self, tokens: list[bytes], last: str):
        self.bytes = tokens
        self.lengths = np.array([len(t) for t in tokens])
        self.inside = np.array([f"{i}," for i in range(len(tokens))], object)
        self.last = np.array([f"{i}{last}" for i in range(len(tokens))], object)

    def text(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.bytes.__getitem__, ids))


def _aligned(a: list[list[int]], b: list[list[int]], a_vocabulary: _Vocabulary, b_vocabulary: _Vocabulary) -> Pieces:
    """Group the tokens of many pieces at once; each piece has equal bytes in ``a`` and ``b``."""
    sides, ends = [], []
    for lists, vocabulary in ((a, a_vocabulary), (b, b_vocabulary)):
        many = np.fromiter(map(len, lists), np.int64, len(lists))
        ids = np.fromiter(chain.from_iterable(lists), np.int64, many.sum())
        sides.append((ids, many))
        ends.append(np.cumsum(vocabulary.lengths[ids]))
    (a_ids, n_a), (b_ids, n_b) = sides
    marks = np.zeros((2, int(ends[0][-1]) + 1 if len(a_ids) else 1), bool)
    marks[0, ends[0]] = marks[1, ends[1]] = True
    a_last, b_last = marks[1, ends[0]], marks[0, ends[1]]
    a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
    groups = int(a_last.sum())
    a_end, b_many = np.cumsum(np.bincount(a_group, minlength=groups)), np.bincount(b_group, minlength=groups)
    b_first = np.cumsum(b_many) - b_many
    links = b_many[a_group]
    partner = np.arange(links.sum()) - np.repeat(np.cumsum(links) - links - b_first[a_group], links)
    # A group's text has its A ids before its B ids.
    words = np.empty(len(a_ids) + len(b_ids), object)
    words[np.arange(len(a_ids)) + b_first[a_group]] = np.where(a_last, a_vocabulary.last[a_ids], a_vocabulary.inside[a_ids])
    words[np.arange(len(b_ids)) + a_end[b_group]] = np.where(b_last, b_vocabulary.last[b_ids], b_vocabulary.inside[b_ids])
    piece = np.repeat(np.arange(len(a)), n_a)
    counts = np.stack([n_a, n_b, np.bincount(piece[a_last], minlength=len(a)),
                       np.bincount(piece, links, len(a)).astype(np.int64)], 1)
    words, bounds = words.tolist(), [0, *np.cumsum(n_a + n_b).tolist()]
    return Pieces(counts, ["".join(words[i:j]) for i, j in pairwise(bounds)],
                  np.repeat(a_ids << 32, links) | b_ids[partner])


def byte_alphabet() -> dict[str, int]:
    """The printable characters that stand for bytes in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


@lru_cache(1)
def _aligner(bytes_file: str, pieces_file: str) -> Aligner:
    return Aligner(bytes_file, pieces_file)


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``RUN_BYTES`` of text."""
    ends = np.cumsum(pa.compute.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(ends):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + RUN_BYTES, "right")))
        yield first, last
        first = last


def _summed(keys: np.ndarray, amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their amounts."""
    if not len(keys):
        return keys, amounts
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(amounts[order], first)


def _run(aligner: Aligner, texts: list[str | None]) -> tuple[dict, dict, np.ndarray, np.ndarray]:
    """Figures per document, records sorted by pair, the pairs, and the number of documents with each."""
    size = len(texts)
    split = [aligner.split(t) for t in texts]
    first = np.cumsum([0, *map(len, split)])
    codes, distinct = pd.factorize(np.array([*chain.from_iterable(split)], object))
    del split
    found, good = aligner.align([*distinct])
    docs = np.repeat(np.arange(size), np.diff(first))
    whole = np.diff(first) > 0
    whole[docs[~good[codes]]] = False
    groups, listed = found.groups, codes.tolist()
    hashes = [hashlib.sha256("".join([groups[c] for c in listed[i:j]])[:-1].encode()).hexdigest() if ok else ""
              for (i, j), ok in zip(pairwise(first.tolist()), whole, strict=True)]
    del listed, groups
    kept = whole[docs]
    docs, codes = docs[kept], codes[kept]
    # Words repeat within a document: count each once, then turn words into pairs.
    keys, times = _summed(docs * max(len(distinct), 1) + codes, np.ones(len(docs), np.int64))
    docs, codes = np.divmod(keys, max(len(distinct), 1))
    figures = {"groups_sha256": hashes}
    for name, values in zip(("n_a", "n_b", "n_groups", "n_links"), found.counts.T, strict=True):
        figures[name] = np.zeros(size, np.int64)
        np.add.at(figures[name], docs, values[codes] * times)
    pair_of, pairs = pd.factorize(found.pairs, sort=True)
    begins, many = np.cumsum(found.counts[:, 3]) - found.counts[:, 3], found.counts[codes, 3]
    at = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many - begins[codes], many)
    keys, times = _summed(pair_of[at] * size + np.repeat(docs, many), np.repeat(times, many))
    records = {"document": (keys % size).astype(np.int32), "times": times.astype(np.int32)}
    return figures, records, pairs, np.bincount(keys // size, minlength=len(pairs)).astype(np.int32)


def _packed(columns: dict) -> bytes:
    table = pa.table(columns)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpacked(data: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(data.as_buffer()).read_all()


def align_tokens(docs: DataFrame, bytes_file: str, pieces_file: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document of ``docs`` (columns ``doc_id`` and ``text``).

    ``bytes_file`` is a byte-level BPE ``tokenizer.json`` (A) and ``pieces_file`` a
    SentencePiece model (B).  One row per input row: tokens (``n_a``, ``n_b``),
    groups, links, links whose pair is the most widespread of its A id
    (``n_best``, ties included), the sum of the links' document counts, and a
    hash of the groups.  Null and empty texts, and texts that a tokenizer does
    not give back byte by byte, have zeros and an empty hash.  Repeated rows
    count as documents of their own; an empty table gives no rows; other
    columns are ignored, whatever their names.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = _aligner(bytes_file, pieces_file), TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, last in _slices(batch.column(1)):
                part = batch.slice(first, last - first)
                figures, records, pairs, documents = _run(aligner, part.column(1).to_pylist())
                yield pa.record_batch({
                    "run": pa.array([number], pa.int64()),
                    "doc_id": pa.array([part.column(0).to_pylist()], pa.list_(pa.int64())),
                    "figures": pa.array([_packed(figures)]), "records": pa.array([_packed(records)]),
                    "pairs": pa.ListArray.from_arrays(pa.array([0, len(pairs)], pa.int32()), pa.array(pairs, pa.int64())),
                    "documents": pa.ListArray.from_arrays(pa.array([0, len(pairs)], pa.int32()), pa.array(documents)),
                })
                number += 1

    def sums(run: pa.Table, merged: pa.Table) -> pa.Table:
        figures, records = _unpacked(run["figures"][0]), _unpacked(run["records"][0])
        order = np.argsort(merged["position"].to_numpy())
        counts, best = merged["total"].to_numpy()[order], merged["best"].to_numpy()[order]
        document, times = records["document"].to_numpy(), records["times"].to_numpy().astype(np.int64)
        documents = run["documents"].combine_chunks().flatten().to_numpy()
        pair = np.repeat(np.arange(len(documents)), documents)
        out = {"count_sum": np.zeros(len(figures), np.int64), "n_best": np.zeros(len(figures), np.int64)}
        np.add.at(out["count_sum"], document, times * counts[pair])
        np.add.at(out["n_best"], document, times * best[pair])
        ids = run["doc_id"].combine_chunks().flatten()
        columns = {name: figures[name] for name in figures.column_names} | out | {"doc_id": ids}
        return pa.table({name: columns[name] for name in _names(_RESULT)})

    found = stage(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(runs, _RUNS), "token-runs")
    parts = found.select(F.col("run").alias("merged_run"), F.posexplode(F.arrays_zip("pairs", "documents")).alias("position", "x")).select(
        "merged_run", "position", F.col("x.pairs").alias("pair"), F.col("x.documents").alias("documents"))
    totals = parts.groupBy("pair").agg(F.sum("documents").alias("total"))
    highest = F.max("total").over(Window.partitionBy(F.shiftright("pair", 32)))
    totals = totals.withColumn("best", (F.col("total") == highest).cast("long"))
    merged = parts.join(totals, "pair").select("merged_run", "position", "total", "best")
    kept = found.select("run", "doc_id", "figures", "records", "documents")
    return kept.groupBy("run").cogroup(merged.groupBy("merged_run")).applyInArrow(sums, _RESULT)


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]
