"""Language identification with Kneser-Ney character models.

Each language has an interpolated Kneser-Ney model over the letters of
lower-cased text, with everything between letters as one space.  The models
of all languages share sorted arrays of n-gram hashes, so one binary search
gives the figures of every language.  A text gets the language with the lowest
cross-entropy per character.  Documents set aside while training calibrate the
score and the cross-entropy above which a text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.staging import stage
from tidewater.llm.text_arrays import BASE, Run, mixed, runs

ORDER = 5
#: Expected number of documents per language that train its model; they are drawn by a hash of their id.
TRAINING_DOCS = 1500
#: One in so many of them is set aside for calibration.
SET_ASIDE = 5
ALPHABET = 200
NO_LANGUAGE = "und"

_is_letter = np.full(0x110000, -1, np.int8)


def letters(run: Run) -> tuple[np.ndarray, np.ndarray]:
    """Code points of a run's texts with 0 between words, and where each text begins."""
    data = run.data.tobytes()
    texts = [data[a:b].decode("utf-8", "replace").lower() for a, b in zip(run.bounds[:-1], run.bounds[1:], strict=True)]
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    first = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    seen = np.zeros(len(_is_letter), bool)
    seen[codes] = True
    new = np.flatnonzero(seen & (_is_letter < 0))
    _is_letter[new] = [chr(c).isalpha() for c in new]
    codes[_is_letter[codes] == 0] = 0
    kept = codes > 0
    kept[1:] |= codes[:-1] > 0
    starts = first[:-1][first[:-1] < first[1:]]
    kept[starts] = codes[starts] > 0
    return codes[kept], np.concatenate([[0], np.cumsum(kept)])[first]


def distinct_grams(codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams, and for each character the number of the one it ends.

    An n-gram is a column: a character and the ORDER - 1 before it in its text (0 before the first).
    """
    place = np.arange(len(codes), dtype=np.int32) - np.repeat(first[:-1], np.diff(first)).astype(np.int32)
    key = np.zeros(len(codes), np.uint64)
    for lag in range(ORDER):
        key *= np.uint64(BASE)
        key[lag:] += np.where(place[lag:] >= lag, codes[: len(codes) - lag], 0).astype(np.uint64)
    _, at, back = np.unique(mixed(key), return_index=True, return_inverse=True)
    return np.stack([np.where(place[at] >= lag, codes[at - lag], 0) for lag in range(ORDER)]), back


def _key(chars: np.ndarray) -> np.ndarray:
    key = np.full(chars.shape[1], len(chars), np.uint64)
    for row in chars:
        key = mixed(key * np.uint64(BASE) + row.astype(np.uint64))
    return key


@dataclass
class Table:
    """Sorted hashes, and a row of one figure per language for each."""

    keys: np.ndarray
    values: np.ndarray
    missing: float

    def find(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.full((len(keys), self.values.shape[1]), self.missing)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys)[:, None], self.values[at], self.missing)


@dataclass
class LanguageModels:
    """Models of all languages: shares of seen n-grams, and weights of the next shorter context."""

    languages: list[str]
    seen: list[Table]
    shorter: list[Table]
    sharpness: float = 1.0
    limits: np.ndarray = field(default_factory=lambda: np.zeros((2, 0)))

    @classmethod
    def fit(cls, counts: pd.DataFrame) -> LanguageModels:
        """``counts``: ``lang``, the characters ``c0`` (last) to ``c4`` of an n-gram, and ``n``."""
        languages = sorted(counts["lang"].unique())
        seen, shorter = [], []
        for size in range(1, ORDER + 1):
            parts, contexts = [], []
            for number, lang in enumerate(languages):
                own = counts[counts["lang"] == lang]
                columns = [f"c{k}" for k in range(size)]
                if size == ORDER:
                    table = own.groupby(columns, sort=False)["n"].sum().reset_index()
                else:  # a shorter n-gram counts once for each character seen before it
                    table = own[[*columns, f"c{size}"]].drop_duplicates().groupby(columns, sort=False).size()
                    table = table.rename("n").reset_index()
                once, twice = (table["n"] == 1).sum(), (table["n"] == 2).sum()
                discount = min(0.95, max(0.1, once / max(1, once + 2 * twice)))
                chars = table[columns].to_numpy(np.int64).T
                table["context"] = _key(chars[1:])
                sums = table.groupby("context")["n"].agg(["sum", "size"])
                total = sums["sum"].reindex(table["context"]).to_numpy()
                parts.append((_key(chars), number, (table["n"].to_numpy() - discount) / total))
                contexts.append((sums.index.to_numpy(np.uint64), number, discount * (sums["size"] / sums["sum"]).to_numpy()))
            seen.append(_joined(parts, len(languages), 0.0))
            shorter.append(_joined(contexts, len(languages), 1.0))
        return cls(languages, seen, shorter, limits=np.full((2, len(languages)), np.inf))

    def bits(self, chars: np.ndarray) -> np.ndarray:
        """Minus log2 of each n-gram's last character given the others; one column per language."""
        p = np.full((chars.shape[1], len(self.languages)), 1 / ALPHABET)
        for size, (seen, shorter) in enumerate(zip(self.seen, self.shorter, strict=True), 1):
            p = seen.find(_key(chars[:size])) + shorter.find(_key(chars[1:size])) * p
        return -np.log2(p)

    def entropies(self, run: Run) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character of each text under each language, and its number of characters."""
        codes, first = letters(run)
        n = np.diff(first)
        sums = np.zeros((len(n), len(self.languages)))
        if len(codes):
            chars, back = distinct_grams(codes, first)
            bits, texts = self.bits(chars), np.repeat(np.arange(len(n)), n)
            for k in range(len(self.languages)):
                sums[:, k] = np.bincount(texts, bits[back, k], len(n))
        return sums / np.maximum(n, 1)[:, None], n

    def shares(self, entropy: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Calibrated probability of each language."""
        x = -self.sharpness * n[:, None] * (entropy - entropy.min(1, keepdims=True))
        e = np.exp(np.maximum(x, -700))
        return e / e.sum(1, keepdims=True)

    def calibrate(self, entropy: np.ndarray, n: np.ndarray, truth: np.ndarray) -> None:
        """Choose the sharpness of scores, and each language's highest accepted entropy."""
        rows = np.arange(len(truth))

        def loss(sharpness: float) -> float:
            self.sharpness = sharpness
            return -np.log(np.maximum(self.shares(entropy, n)[rows, truth], 1e-12)).mean()

        self.sharpness = min(2.0 ** np.arange(-10, 1), key=loss) if len(truth) else 1.0
        self.limits = np.full((2, len(self.languages)), np.inf)
        for k in range(len(self.languages)):
            own = truth == k
            if own.sum() >= 20:
                right = entropy[own, k]
                spread = np.std((right - right.mean()) * np.sqrt(n[own]))
                self.limits[:, k] = np.quantile(right, 0.995) + 0.5, 6 * spread

    def accepts(self, entropy: np.ndarray, n: np.ndarray, best: np.ndarray) -> np.ndarray:
        flat, by_length = self.limits[:, best]
        return entropy[np.arange(len(best)), best] <= flat + by_length / np.sqrt(np.maximum(n, 1))


def _joined(parts: list[tuple], languages: int, missing: float) -> Table:
    keys = np.unique(np.concatenate([p[0] for p in parts]))
    values = np.full((len(keys), languages), missing)
    for own, number, figures in parts:
        values[np.searchsorted(keys, own), number] = figures
    return Table(keys, values, missing)


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          docs_per_language: int = TRAINING_DOCS) -> LanguageModels | None:
    """Fit and calibrate models on a drawn sample of ``labelled``; None if no row has a language and text."""
    labelled = labelled.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().collect()}
    if not sizes:
        return None
    share = F.lit(0.0)
    for lang, rows in sizes.items():
        share = F.when(F.col(lang_col) == lang, docs_per_language / rows).otherwise(share)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit("draw"), id_col), 11) * F.lit(2.0**-53)
    aside = F.pmod(F.xxhash64(F.lit("aside"), id_col), F.lit(SET_ASIDE)) == 0
    sample = stage(
        labelled.filter(draw < share).select(
            F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), aside.alias("aside")), "language-sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            for k, lang in enumerate(langs.dictionary.to_pylist()):
                own = batch.column(1).filter(pc.equal(langs.indices, k))
                for run in runs(own):
                    codes, first = letters(run)
                    if len(codes):
                        chars, back = distinct_grams(codes, first)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([lang] * chars.shape[1]), *map(pa.array, chars), pa.array(np.bincount(back))],
                            ["lang", *[f"c{j}" for j in range(ORDER)], "n"])

    chars = [f"c{j}" for j in range(ORDER)]
    counts = (
        sample.filter("not aside").select("lang", "text")
        .mapInArrow(count, "lang string, " + ", ".join(f"{c} long" for c in chars) + ", n long")
        .groupBy("lang", *chars).agg(F.sum("n").alias("n")).toPandas())
    if counts.empty:
        return None
    models = LanguageModels.fit(counts)
    tested = _scored(sample.filter("aside"), models, "lang", "string").toPandas()
    tested = tested[tested["id"].isin(models.languages) & (tested["n"] > 0)]
    models.calibrate(
        np.array(tested["entropy"].tolist()).reshape(-1, len(models.languages)), tested["n"].to_numpy(),
        np.searchsorted(models.languages, tested["id"].to_numpy(str)))
    return models


def _scored(docs: DataFrame, models: LanguageModels, id_col: str, kind: str) -> DataFrame:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch.column(1)):
                entropy, n = models.entropies(run)
                best = entropy.argmin(1)
                shares = models.shares(entropy, n)[np.arange(len(best)), best]
                names = pa.array(np.where(n > 0, np.array(models.languages, object)[best], NO_LANGUAGE), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(run.first, run.last - run.first), names,
                     pa.array(np.where(n > 0, shares, 0.0)), pa.array((n > 0) & models.accepts(entropy, n, best)),
                     pa.array(n, pa.int64()), pa.ListArray.from_arrays(np.arange(len(n) + 1, dtype=np.int32) * entropy.shape[1], entropy.ravel())],
                    ["id", "lang_pred", "score", "accepted", "n", "entropy"])

    return docs.select(F.col(id_col).alias("id"), "text").mapInArrow(
        score, f"id {kind}, lang_pred string, score double, accepted boolean, n long, entropy array<double>")


def identify_languages(docs: DataFrame, models: LanguageModels | None, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Language of each whole text: the id, ``lang_pred``, ``score`` and ``accepted``.

    A null text or one without a letter is ``und`` with score 0 and not
    accepted; so is every text if there are no models.  ``accepted`` is false
    where even the best model finds the text far less likely than it found
    texts of its language that were set aside.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    if models is None:
        return docs.select(id_col, F.lit(NO_LANGUAGE).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(False).alias("accepted"))
    texts = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    return _scored(texts, models, id_col, kind).select(F.col("id").alias(id_col), "lang_pred", "score", "accepted")


def keep_known(docs: DataFrame, models: LanguageModels | None, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text a model accepts, with all their columns."""
    if models is None:
        return docs.limit(0)
    position = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch.column(position)):
                entropy, n = models.entropies(run)
                accepted = (n > 0) & models.accepts(entropy, n, entropy.argmin(1))
                yield batch.slice(run.first, run.last - run.first).filter(pa.array(accepted))

    return docs.mapInArrow(keep, docs.schema)


def learned_rows(id_col: str = "doc_id") -> Column:
    """Rows that may be learned from: two thirds, by a checksum of the id; the others are held out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 != 1, F.lit(True))
