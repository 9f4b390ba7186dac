"""License scans by diagonal voting and alignment.

Every pair of neighbouring words is hashed, in the texts and in known notices.
Equal pairs are hits, and hits of one notice whose positions differ by the same
offset lie on one diagonal.  Votes are counted over neighbouring diagonals,
which an inserted or missing word sets apart.  Places with as many votes as a
slightly changed notice must leave are candidates only: each is aligned with the notice word
by word, and counts when most of the notice's words stand there in order, its
names among them, with few others in between.  Where notices overlap, the one
that fits best stays.  Besides, places of short fixed phrases are counted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidewater.llm.license_notices import NOTICES
from tidewater.llm.text_arrays import Run, Words, runs, windows

GRAM_WORDS = 2
#: Diagonals at most this far apart are merged.
DRIFT = 3
#: A notice may lack one word in four, and have one more word for every four.
CHANGED = 4
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Digits, lower-case letters and everything beyond ASCII.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _words(text: str) -> tuple[Run, Words]:
    run = next(runs(pa.array([text])))
    return run, run.words(WORD_BYTES)


@dataclass
class Notice:
    """Words of a notice as hashes, and the places of the names that must not change."""

    label: str
    words: list[int]
    names: set[int]

    @classmethod
    def of(cls, label: str, text: str) -> Notice:
        _, words = _words(text)
        marked = [m.span() for m in re.finditer(r"\*[^*]+\*", text)]
        names = {k for k, at in enumerate(words.starts.tolist()) if any(a < at < b for a, b in marked)}
        return cls(label, words.hashes().tolist(), names)

    @property
    def slack(self) -> int:
        return len(self.words) // CHANGED

    @property
    def least_votes(self) -> int:
        """Pairs that stay whole: a missing word breaks two of them, one put in between breaks one."""
        return max(1, len(self.words) - 1 - 3 * self.slack)

    def align(self, text: list[int]) -> list[tuple[int, int]]:
        """Places in the notice and in ``text`` of the words that the best local alignment matches."""
        best, end, before = 0, None, [(0, None)] * (len(text) + 1)
        for i, word in enumerate(self.words):
            row = [(0, None)]
            for j, other in enumerate(text):
                cell = max(before[j + 1], row[j], key=lambda c: c[0])
                cell = (cell[0] - 1, cell[1]) if cell[0] > 1 else (0, None)
                if word == other and before[j][0] + 4 > cell[0]:
                    cell = (before[j][0] + 4, (i, j, before[j][1]))
                if cell[0] > best:
                    best, end = cell
                row.append(cell)
            before = row
        matched = []
        while end:
            matched.append(end[:2])
            end = end[2]
        return matched[::-1]


class NoticeIndex:
    """Word pairs of all notices, sorted by hash."""

    def __init__(self, notices: dict[str, list[str]]) -> None:
        self.notices = [Notice.of(label, text) for label, texts in notices.items() for text in texts]
        parts = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for k, notice in enumerate(self.notices):
            codes = np.array(notice.words, np.uint64)
            hashed, at = windows(codes, np.array([0, len(codes)]), GRAM_WORDS)
            parts.append((hashed, np.full(len(at), k), at))
        hashed, notice, at = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.argsort(hashed)
        self.grams, self.notice, self.at = hashed[order], notice[order], at[order]

    def candidates(self, codes: np.ndarray, first: np.ndarray, texts: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Text, notice, and least and greatest offset of merged diagonals with enough votes."""
        if not len(self.grams):
            return
        hashed, place = windows(codes, first, GRAM_WORDS)
        left = np.searchsorted(self.grams, hashed)
        hit = np.flatnonzero(self.grams[np.minimum(left, len(self.grams) - 1)] == hashed)
        left, place = left[hit], place[hit]
        times = np.searchsorted(self.grams, hashed[hit], "right") - left
        entry = np.repeat(left - np.cumsum(times) + times, times) + np.arange(times.sum())
        place = np.repeat(place, times)
        text, notice, offset = texts[place], self.notice[entry], place - self.at[entry]
        order = np.lexsort((offset, notice, text))
        text, notice, offset = text[order], notice[order], offset[order]
        apart = (np.diff(text) != 0) | (np.diff(notice) != 0) | (np.diff(offset) > DRIFT)
        begin = np.flatnonzero(np.concatenate([[len(text) > 0], apart]))
        end = np.append(begin[1:], len(text))
        least = np.array([n.least_votes for n in self.notices])
        enough = end - begin >= least[notice[begin]]
        begin, end = begin[enough], end[enough] - 1
        yield from zip(text[begin].tolist(), notice[begin].tolist(), offset[begin].tolist(), offset[end].tolist(), strict=True)

    def find(self, words: Words, codes: np.ndarray, texts: np.ndarray) -> tuple[dict[int, float], dict[int, list]]:
        """By text: the best share of a notice's words found in order, and label, first and last word of each notice."""
        shares: dict[int, float] = {}
        found: dict[int, list] = {}
        for text, number, low, high in self.candidates(codes, words.first, texts):
            notice = self.notices[number]
            size, first = len(notice.words), int(words.first[text])
            start = max(first, low - notice.slack)
            matched = notice.align(codes[start : min(high + size + notice.slack, int(words.first[text + 1]))].tolist())
            share, begin, end = len(matched) / size, matched[0][1], matched[-1][1]
            shares[text] = max(shares.get(text, 0.0), share)
            length = end - begin + 1
            if (size - len(matched) <= notice.slack and length - len(matched) <= 2 * notice.slack
                    and notice.names <= {i for i, _ in matched}):
                fit = len(matched) / (size + length - len(matched))
                found.setdefault(text, []).append((-fit, -size, notice.label, start - first + begin, start - first + end))
        for text, spans in found.items():
            kept: list[tuple[str, int, int]] = []
            for _, _, label, begin, end in sorted(spans):
                if all(end < b or begin > e for _, b, e in kept):
                    kept.append((label, begin, end))
            found[text] = sorted(kept)
        return shares, found


def _phrase_places(codes: np.ndarray, texts: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Words at which the phrase begins within one text."""
    n = len(codes) - len(phrase) + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    found = texts[:n] == texts[len(phrase) - 1 :]
    for k, word in enumerate(phrase):
        found &= codes[k : k + n] == word
    return np.flatnonzero(found)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: dict[str, str] = PHRASES, notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """Find license phrases and notices in each whole text.

    Returns one row per input row: the id, ``n_words``, ``n_base`` (places of a
    phrase), ``first_word`` and ``last_word`` (first and last such place, or
    null), ``base_labels``, ``labels`` (of phrases and notices, sorted, joined by
    commas), ``score`` (1 with a phrase, else the best share of a notice's words
    that stand in order at a candidate place) and ``spans`` (label, first and
    last word of each notice found).  A null or empty text has no words and empty
    labels.
    """
    wanted = [(_words(p)[1].hashes(), label) for p, label in phrases.items()]
    index = NoticeIndex(notices)
    span = pa.struct([("label", pa.string()), ("begin", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch.column(1)):
                words = run.words(WORD_BYTES)
                codes, texts, n = words.hashes(), words.texts(), run.last - run.first
                places, labels = [np.zeros(0, np.int64)], [set() for _ in range(n)]
                for phrase, label in wanted:
                    at = _phrase_places(codes, texts, phrase)
                    places.append(at)
                    for text in np.unique(texts[at]):
                        labels[text].add(label)
                at = np.sort(np.concatenate(places))
                of, inside = texts[at], at - words.first[texts[at]]
                times = np.bincount(of, minlength=n)
                first, last = np.zeros(n, np.int64), np.zeros(n, np.int64)
                last[of] = inside
                first[of[::-1]] = inside[::-1]
                shares, found = index.find(words, codes, texts)
                spans = [found.get(k, []) for k in range(n)]
                every = [",".join(sorted(base | {s[0] for s in more})) for base, more in zip(labels, spans, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(run.first, n), pa.array(words.counts(), pa.int64()),
                     pa.array(times, pa.int64()), pa.array(first, pa.int64(), mask=times == 0),
                     pa.array(last, pa.int64(), mask=times == 0), pa.array([",".join(sorted(x)) for x in labels], pa.string()),
                     pa.array(every, pa.string()),
                     pa.array([1.0 if times[k] else shares.get(k, 0.0) for k in range(n)], pa.float64()),
                     pa.array([[dict(zip(("label", "begin", "end"), s, strict=True)) for s in x] for x in spans], pa.list_(span))],
                    [id_col, "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        scan, f"`{id_col}` {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, "
        "labels string, score double, spans array<struct<label: string, begin: long, end: long>>")
