"""Counts that describe each whole text: words, symbols, repeated lines and passages."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.text_arrays import Run, mixed, runs, windows

COUNTS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_chars", "n_lines", "n_distinct_words", "n_upper", "n_digits", "n_punctuation", "longest_word",
]
REPEAT_WINDOW = 5


def _marks(characters: str) -> np.ndarray:
    marks = np.zeros(256, bool)
    marks[list(characters.encode())] = True
    return marks


SYMBOLS = _marks("#*$%&|<>")
PUNCTUATION = _marks(".,;:!?'\"()-")
UPPER = _marks("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
DIGITS = _marks("0123456789")


def _repeated_lines(data: bytes) -> int:
    """Lines with a word that are equal to an earlier line."""
    seen, repeated = set(), 0
    for line in data.split(b"\n"):
        if line in seen:
            repeated += 1
        elif line.strip(b" \t\r\v\f"):
            seen.add(line)
    return repeated


def count_run(run: Run) -> dict[str, np.ndarray]:
    """All counts for each text of a run."""
    words = run.words(lower=False)
    codes, texts, n = words.hashes(), words.texts(), run.last - run.first
    in_text = mixed(texts.astype(np.uint64) + np.uint64(1))
    begins = (run.data & 0xC0) != 0x80  # the first byte of each character
    chars = np.concatenate([[0], np.cumsum(begins, dtype=np.int64)])

    hashed, at = windows(codes, words.first, REPEAT_WINDOW)
    _, back, times = np.unique(hashed ^ in_text[at], return_inverse=True, return_counts=True)
    repeated = at[times[back] > 1]
    steps = np.zeros(len(codes) + 1, np.int64)
    np.add.at(steps, repeated, 1)
    np.add.at(steps, repeated + REPEAT_WINDOW, -1)
    covered = np.cumsum(steps[:-1]) > 0

    _, first_use = np.unique(codes ^ in_text, return_index=True)
    lengths = chars[words.ends] - chars[words.starts]
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, texts, lengths)
    lines = run.data == 10
    n_lines = run.per_text(lines)
    return {
        "n_words": words.counts(),
        "word_chars": np.bincount(texts, lengths, n).astype(np.int64),
        "n_symbols": run.per_text(SYMBOLS[run.data]),
        "n_dup_lines": np.array([
            _repeated_lines(run.data[a:b].tobytes()) if more else 0
            for a, b, more in zip(run.bounds[:-1], run.bounds[1:], n_lines, strict=True)], np.int64),
        "n_repeat_words": np.bincount(texts[covered], minlength=n),
        "n_chars": run.per_text(begins),
        "n_lines": n_lines + 1,
        "n_distinct_words": np.bincount(texts[first_use], minlength=n),
        "n_upper": run.per_text(UPPER[run.data]),
        "n_digits": run.per_text(DIGITS[run.data]),
        "n_punctuation": run.per_text(PUNCTUATION[run.data]),
        "longest_word": longest,
    }


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id and all of ``COUNTS``. A null text is empty."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch.column(1)):
                counts = count_run(run)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(run.first, run.last - run.first)]
                    + [pa.array(counts[c], pa.int64()) for c in COUNTS],
                    [id_col, *COUNTS])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.col(text_col)).mapInArrow(
        count, f"`{id_col}` {kind}, " + ", ".join(f"{c} long" for c in COUNTS))
