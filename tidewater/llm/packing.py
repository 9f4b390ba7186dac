"""Packing tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full pieces and a rest.  Full
pieces are sequences of their own; all others are dealt at random into groups
of bounded size that are packed side by side.  Within a group, best fit in
falling order of length gives a first packing, and a local search then
improves it: documents of the emptiest sequence move into others, or are
exchanged one for one or two for one against a shorter load, so that the sum
of squared fills rises until sequences run empty.  The search ends when the
free space left is less than one sequence, as no packing can then be shorter,
or when no exchange helps.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.staging import stage
from tidewater.llm.token_alignment import byte_alphabet

SEQUENCE_TOKENS = 2048
GROUP_PIECES = 100_000
#: Words whose ids a worker keeps, twice over at most.
CACHED_WORDS = 300_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


#: Pre-tokenizer pattern and normalisers with which a text's ids are those of its white-space separated words in a row.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_NORMALISERS = ["NFC", "Replace", "Lowercase"]
#: Letters before this one have no combining marks and one lower-case form.
LAST_LATIN = "\u0250"


def _is_latin(text: str) -> bool:
    return text.isalpha() and (text.isascii() or max(text) < LAST_LATIN)


class WordIds(dict):
    """Token ids of white-space separated words, as bytes, kept for the words met last.

    Tokenizers that do not treat words one by one get whole texts.
    """

    def __init__(self, path: str, size: int = CACHED_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        super().__init__()
        self.path, self.size, self.older = path, size, {}
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = {byte: char for char, byte in byte_alphabet().items()}
        settings = json.loads(self.tokenizer.to_str())
        normalisers = (settings["normalizer"] or {}).get("normalizers", [])
        splits = (settings["pre_tokenizer"] or {}).get("pretokenizers", [])
        self.by_words = [n["type"] for n in normalisers] == WORD_NORMALISERS and [s["type"] for s in splits] == [
            "Split", "ByteLevel"] and splits[0]["pattern"] == {"Regex": WORD_PATTERN}

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            stem, last, low = word[:-1], word[-1], word.lower()
            if last.isascii() and not last.isalnum() and _is_latin(stem.lower()):
                ids = self[stem] + self[last]
            elif _is_latin(low):
                # One run of letters is one piece for the vocabulary, spelled in its alphabet of bytes.
                ids = self[low] if low != word else array("I", [t.id for t in self.model.tokenize(
                    word if word.isascii() else "".join(map(self.letters.__getitem__, word.encode())))]).tobytes()
            else:
                ids = self.encode(word)
        if len(word) <= 40:
            if len(self) >= self.size:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def text(self, text: str) -> bytes:
        # split() takes these for white space, the tokenizer doesn't.
        if not self.by_words or any(c in text for c in "\x1c\x1d\x1e\x1f"):
            return self.encode(text)
        return b"".join(map(self.__getitem__, text.split()))


_loaded: dict[str, WordIds] = {}


def _word_ids(path: str) -> WordIds:
    if path not in _loaded:
        _loaded[path] = WordIds(path)
    return _loaded[path]


def tokenised_pieces(docs: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut each document's ids, closed by id 0, into pieces of at most ``sequence_tokens``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, width = _word_ids(tokenizer_path), 4 * sequence_tokens
        for batch in batches:
            out: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = words.text(text.as_py() or "") + b"\0\0\0\0"
                for piece, at in enumerate(range(0, len(ids), width)):
                    part = ids[at : at + width]
                    out.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*out, strict=True)) or [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(cut, PIECES)


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Pack in falling order of length, each item into the fullest bin that has room."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some bin has exactly r free
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms &= ~(1 << room)
        else:
            room, at = capacity, len(bins)
            bins.append([])
        bins[at].append(item)
        with_room[room - length].append(at)
        rooms |= 1 << (room - length)
    return bins


def improve(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Empty underfull bins by moves and by one-for-one and two-for-one exchanges.

    Every step puts more into a bin that is fuller than the one it takes from,
    so the sum of squared fills rises and the search ends.
    """
    full, loose = [], []
    for b in bins:
        (full if sum(lengths[b]) == capacity else loose).append(b)
    items = np.array([i for b in loose for i in b], np.int64)
    home = np.repeat(np.arange(len(loose)), [len(b) for b in loose])
    size = lengths[items] if len(items) else np.zeros(0, np.int64)
    fill = np.bincount(home, size, len(loose)).astype(np.int64)
    stuck = np.zeros(len(loose), bool)
    while (capacity - fill[fill > 0]).sum() >= capacity:
        open_ = np.flatnonzero((fill > 0) & ~stuck)
        if not len(open_):
            break
        donor = open_[np.argmin(fill[open_])]
        own = np.flatnonzero(home == donor)
        own = own[np.argsort(-size[own])]
        others = (fill >= fill[donor]) & (np.arange(len(fill)) != donor)
        room = np.where(others, capacity - fill, -1)
        moved = False
        for give in [own[k : k + 1] for k in range(len(own))] + [own[k : k + 2] for k in range(len(own) - 1)]:
            load = size[give].sum()
            if len(give) == 1 and (fits := np.flatnonzero(room >= load)).size:
                to, back = fits[np.argmin(room[fits])], None
                gain = load
            else:
                gains = load - size
                gains = np.where((gains > 0) & (gains <= room[home]), gains, 0)
                back = int(np.argmax(gains)) if len(gains) else 0
                gain, to = int(gains[back]), home[back]
                if gain <= 0:
                    continue
            home[give] = to
            if back is not None:
                home[back] = donor
            fill[to] += gain
            fill[donor] -= gain
            stuck[:] = False
            moved = True
            break
        stuck[donor] = not moved
    order = np.argsort(home, kind="stable")
    kept = np.split(items[order], np.flatnonzero(np.diff(home[order])) + 1) if len(items) else []
    return full + [k.tolist() for k in kept]


def pack_group(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Give each piece of a group the number of its sequence within the group, and its place there."""
    pieces = pieces.sort_values("row", ignore_index=True)
    lengths = pieces["length"].to_numpy(np.int64)
    bins = improve(best_fit(lengths, capacity), lengths, capacity)
    order = np.concatenate([np.array(b, np.int64) for b in bins])
    number = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
    ends = np.cumsum(lengths[order])
    first = np.flatnonzero(np.diff(number, prepend=-1))
    begins = (ends - lengths[order])[first]
    out = pieces.iloc[order].copy()
    out["sequence_id"] = pieces["group"].iloc[0] * (1 << 32) + number
    out["offset"] = ends - lengths[order] - begins[number]
    return out.drop(columns=["row", "group"])


def pack_documents(docs: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS,
                   id_col: str = "doc_id", text_col: str = "text", group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Pack all documents into as few sequences as the search finds.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``.  A null or empty text is a
    document of one token, the closing id.  Repeated rows are packed as often
    as they occur.  Other columns are ignored; an empty table gives no pieces.
    """
    pieces = stage(
        tokenised_pieces(docs, tokenizer_path, sequence_tokens, id_col, text_col)
        .withColumn("row", F.monotonically_increasing_id()),
        "pieces")
    full, rest = F.col("length") == sequence_tokens, F.col("length") < sequence_tokens
    groups = max(1, -(-pieces.filter(rest).count() // group_pieces))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    alone = pieces.filter(full).select("*", (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    packed = (
        pieces.filter(rest)
        .withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)))
        .groupBy("group")
        .applyInPandas(lambda g: pack_group(g, sequence_tokens), PIECES + ", sequence_id long, offset long")
    )
    return packed.select(columns).unionByName(alone.select(columns))
