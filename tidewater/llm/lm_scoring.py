"""Language-model scoring of whole texts by logistic context mixing.

A text is the lower-cased words it holds, each closed by a space, and an end
mark.  The model gives every bit a probability.  Several predictors look up how
often the bit was 0 or 1 in their own hashed context: the last one, two or
four bytes, or all bytes of the word so far.  Weights chosen by a gate (the
place of the bit, and how much two of the contexts have seen) combine them in
the logistic domain, and a map corrects what is left.  Weights and map are
fitted to all training words, as often as each occurs, with its own occurrence
taken out of the counts.  A pass over the distinct words adds up a few sums per
gate and cell of the map, so the fit does not depend on how words are dealt out.

This probability is worked out once per distinct word of the corpus, next to
the word's count, and every occurrence in a text then refers to it: the most
frequent words through a table of bounded size sent to all tasks, the others
through a join.

It is the prior of the word after its predecessor, as strong as ``PRIOR``
occurrences, to which the counts of the word pair in training texts are added:
``(pairs + PRIOR * p) / (predecessors + PRIOR)``.  The logarithm is a sum of the
word's own figure, one of its predecessor, and a gain that only pairs seen in
training have.  Pairs are dealt out by hash, many in one row, and each part
counts its pairs.  The gains go back the same way, many in one row, to be added
up for every text.  Pairs of two very common words are counted beforehand
instead, so that no part grows with one pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.staging import lean, release, stage
from tidewater.llm.text_arrays import BASE, Words, mixed, runs

SLOTS = 1 << 18
CONTEXTS = 4
BLOCK = 1 << 13
#: Passes that improve the mixing weights; one more fills the map.
WEIGHT_PASSES = 2
#: Weight of a cell's first value in the map against the bits that fall into it.
MAP_PRIOR = 20.0
#: Words whose figures are sent to all tasks, at most.
FREQUENT_WORDS = 500_000
#: Weight of a word's own probability against the words seen after its predecessor.
PRIOR = 500.0
#: A word is common with more than this share of all words.
COMMON = 1 / 1000
#: Pairs that one part counts, about.
PART_PAIRS = 1_000_000
#: Bytes of text whose pairs are dealt out together. Less would make more and smaller rows.
RUN_BYTES = 2 << 20
#: Texts whose pairs are dealt out together, at most: their numbers take two bytes.
RUN_TEXTS = 1 << 16
#: Words spelled out at once, as every byte of them takes some 200 bytes of memory.
SPELLED_WORDS = 10_000
#: Stands for the end of a text and, as a predecessor, for its beginning.
BOUNDARY = np.uint64(BASE)
LEVELS = 4
MAP_STEPS = 33
END = b"\n"


def _spelled(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The last byte of each beginning of a word, and the hash of each predictor's context there.

    Neighbouring words share their common beginnings, most if the words are
    sorted.  Two more arrays give, for every byte of all words, the number of
    the beginning it ends and of its word.
    """
    coded = [w if w == END else w + b" " for w in words]
    data = np.frombuffer(b"".join(coded), np.uint8)
    lengths = np.fromiter(map(len, coded), np.int64, len(coded))
    word = np.repeat(np.arange(len(coded)), lengths)
    place = np.arange(len(data)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    before = np.zeros((5, len(data)), np.uint64)
    for lag in range(1, 5):
        before[lag, lag:] = np.where(place[lag:] >= lag, data[: len(data) - lag] + 1, 0)
    contexts = np.zeros((CONTEXTS, len(data)), np.uint64)
    contexts[0] = before[1]
    contexts[1] = before[1] * np.uint64(257) + before[2]
    contexts[2] = ((contexts[1] * np.uint64(257) + before[3]) * np.uint64(257)) + before[4]
    power = np.multiply.accumulate(np.full(int(place.max(initial=0)) + 1, BASE, np.uint64))
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[place])])
    starts = np.repeat(np.cumsum(lengths) - lengths, lengths)
    contexts[3] = sums[:-1] - sums[starts]
    for k in range(CONTEXTS):
        contexts[k] = mixed(contexts[k] + np.uint64((k + 1) * BASE % 2**64))
    order = np.argsort(place, kind="stable")
    begins = (contexts[3] + data * np.uint64(BASE))[order]
    new = np.append(True, begins[1:] != begins[:-1])[: len(begins)] | (np.diff(place[order], prepend=-1) > 0)
    at = order[new]
    return data[at], contexts[:, at], np.cumsum(new) - 1, word[order]


def _bits(data: np.ndarray, contexts: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each of a byte's eight bits: its place, its values, and the slot of each predictor."""
    node = np.ones(len(data), np.uint64)
    for place in range(8):
        bit = ((data >> np.uint8(7 - place)) & 1).astype(np.int64)
        yield place, bit, ((contexts + node * np.uint64(0x9E3779B1)) & np.uint64(SLOTS - 1)).view(np.int64)
        node = np.uint64(2) * node + bit.astype(np.uint64)


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -12, 12)))


@dataclass
class MixingModel:
    """Counts of 0 and 1 per predictor and slot, mixing weights per gate, and the correcting map."""

    counts: np.ndarray
    weights: np.ndarray
    map: np.ndarray
    _known: dict = field(default_factory=dict, repr=False)

    @classmethod
    def untrained(cls, counts: np.ndarray) -> MixingModel:
        steps = _squash(np.linspace(-8, 8, MAP_STEPS))
        return cls(counts, np.full((8 * LEVELS * LEVELS, CONTEXTS), 0.3), np.tile(steps, (8 * LEVELS, 1)))

    def _tables(self, own: bool) -> tuple[np.ndarray, np.ndarray]:
        """Each slot's input, and how much the two longest contexts have seen there.

        With ``own``, once without an occurrence of 0, then once without one of 1.
        """
        if own not in self._known:
            zeros, ones = self.counts[:, 0], self.counts[:, 1]
            if own:
                zeros = np.concatenate([np.maximum(zeros - 1, 0), zeros], axis=1)
                ones = np.concatenate([ones, np.maximum(ones - 1, 0)], axis=1)
            seen = zeros[2:] + ones[2:]
            levels = (seen > 0).astype(np.int8) + (seen > 3) + (seen > 30)
            self._known[own] = np.log((ones + np.float32(0.05)) / (zeros + np.float32(0.05))), levels
        return self._known[own]

    def _mix(self, place: int, slots: np.ndarray, own: np.ndarray | None = None) -> tuple:
        """Inputs, mixed value, gate and cell of the map. ``own``: bits whose own occurrence is taken out of the counts."""
        table, seen = self._tables(own is not None)
        slots = slots if own is None else slots + own * SLOTS
        inputs = [table[k].take(slots[k]) for k in range(CONTEXTS)]
        far = seen[1].take(slots[3])
        gate = seen[0].take(slots[2]) * np.int8(LEVELS) + far
        weights = self.weights[place * LEVELS**2 : (place + 1) * LEVELS**2].astype(np.float32)
        x = np.clip(sum(weights[:, k].take(gate) * inputs[k] for k in range(CONTEXTS)), -11, 11)
        step = np.clip(np.rint((x + 8) * 2), 0, MAP_STEPS - 1).astype(np.int64)
        return inputs, x, gate, (far.astype(np.int64) + place * LEVELS) * MAP_STEPS + step

    def sums(self, words: list[bytes], times: np.ndarray, last: bool) -> np.ndarray:
        """What ``learn`` needs of words that occur ``times``, in one array: sums per gate or, the last time, per cell."""
        data, contexts, of, word = _spelled(words)
        times = np.bincount(of, np.asarray(times, float)[word], len(data))
        slopes, cells = np.zeros((len(self.weights), CONTEXTS, CONTEXTS + 1)), np.zeros((2, self.map.size))
        for place, bit, slots in _bits(data, contexts):
            inputs, x, gate, cell = self._mix(place, slots, bit)
            if last:
                cells += [np.bincount(cell, w, self.map.size) for w in (times, times * bit)]
                continue
            p = _squash(x)
            error, curve = times * (bit - p), times * p * (1 - p)
            for number in range(LEVELS**2):
                at = np.flatnonzero(gate == number)
                if len(at):
                    rows = np.stack([i.take(at) for i in inputs]).astype(float)
                    slopes[place * LEVELS**2 + number] += rows @ np.vstack([rows * curve.take(at), error.take(at)]).T
        return (cells if last else slopes).ravel()

    def learn(self, sums: np.ndarray, last: bool) -> None:
        """Improve the weights by one Newton step or, the last time, fill the map."""
        if last:
            seen, ones = sums.reshape(2, -1)
            self.map = ((ones + MAP_PRIOR * self.map.ravel()) / (seen + MAP_PRIOR)).reshape(self.map.shape)
            return
        slopes = sums.reshape(-1, CONTEXTS, CONTEXTS + 1)
        self.weights = self.weights + np.linalg.solve(slopes[..., :-1] + np.eye(CONTEXTS), slopes[..., -1:])[..., 0]

    def log10(self, words: list[bytes]) -> np.ndarray:
        """Log10 of each word's probability."""
        if len(words) > SPELLED_WORDS:
            return np.concatenate([self.log10(words[k : k + SPELLED_WORDS]) for k in range(0, len(words), SPELLED_WORDS)])
        data, contexts, of, word = _spelled(words)
        total = np.zeros(len(data))
        for place, bit, slots in _bits(data, contexts):
            _, x, _, cell = self._mix(place, slots)
            p = np.clip((_squash(x) + self.map.ravel().take(cell)) / 2, 1e-5, 1 - 1e-5)
            total += np.log10(np.where(bit == 1, p, 1 - p))
        return np.bincount(word, total[of], len(words))


def _word_counts(docs: DataFrame) -> DataFrame:
    """``word``, ``trained`` and ``used``: each word's occurrences in training texts and in all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            training = batch.column(1).to_numpy(zero_copy_only=False)
            for run in runs(batch.column(0), RUN_BYTES):
                words = run.words()
                _, at, back, used = np.unique(words.hashes(), return_index=True, return_inverse=True, return_counts=True)
                trained = np.bincount(back, training[run.first : run.last][words.texts()], len(at))
                data = words.data.tobytes()
                spelled = [data[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(spelled, pa.binary()), pa.array(trained.astype(np.int64)), pa.array(used, pa.int64())],
                    ["word", "trained", "used"])

    return docs.select("text", "training").mapInArrow(count, "word binary, trained long, used long").groupBy(
        "word").agg(F.sum("trained").alias("trained"), F.sum("used").alias("used"))


def _bit_counts(words: DataFrame) -> np.ndarray:
    """Counts of all predictors over the training words. The result has a fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(CONTEXTS * 2 * SLOTS, np.float32)
        for batch in batches:
            data, contexts, of, word = _spelled(batch.column(0).to_pylist())
            times = np.bincount(of, batch.column(1).to_numpy()[word], len(data)).astype(np.float32)
            for _, bit, slots in _bits(data, contexts):
                for k in range(CONTEXTS):
                    np.add.at(table, (2 * k + bit) * SLOTS + slots[k], times)
        for k, part in enumerate(table.reshape(-1, BLOCK)):
            if part.any():
                yield pa.RecordBatch.from_pydict({"block": [k], "counts": [part.tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, total = None, np.zeros(BLOCK)
        for batch in batches:
            block = batch.column("block")[0]
            for part in batch.column("counts"):
                total += np.frombuffer(part.as_buffer(), np.float32)
        yield pa.RecordBatch.from_pydict({"block": [block.as_py()], "counts": [total.astype(np.float32).tobytes()]})

    schema = "block long, counts binary"
    table = np.zeros((CONTEXTS * 2 * SLOTS // BLOCK, BLOCK), np.float32)
    for row in words.select("word", "trained").mapInArrow(count, schema).groupBy("block").applyInArrow(add, schema).collect():
        table[row["block"]] = np.frombuffer(row["counts"], np.float32)
    return table.reshape(CONTEXTS, 2, SLOTS)


def _fit(model: MixingModel, words: DataFrame, ends: int) -> None:
    """Fit weights and map to all training words and ``ends`` end marks. Each pass returns a fixed number of sums."""
    counts = words.sparkSession.sparkContext.broadcast(model.counts)
    for number in range(WEIGHT_PASSES + 1):
        state, last = (model.weights, model.map), number == WEIGHT_PASSES

        def add(batches: Iterator[pa.RecordBatch], state=state, last=last) -> Iterator[pa.RecordBatch]:
            present, total = MixingModel(counts.value, *state), 0
            for batch in batches:
                total = total + present.sums(batch.column(0).to_pylist(), batch.column(1).to_numpy(), last)
            if np.ndim(total):
                at = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["place", "value"])

        sums = model.sums([END], np.array([ends]), last)
        found = words.select("word", "trained").mapInArrow(add, "place long, value double").groupBy("place").agg(
            F.sum("value").alias("value")).toArrow()
        sums[found["place"].to_numpy()] += found["value"].to_numpy()
        model.learn(sums, last)
    counts.unpersist()


def _pairs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words and ends of all texts, the hash of each with its predecessor, and its text."""
    codes = np.insert(words.hashes(), words.first[1:], BOUNDARY)
    return codes, mixed(np.roll(codes, 1) * np.uint64(BASE) + codes), np.repeat(np.arange(len(words.first) - 1), words.counts() + 1)


def _both_in(common: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether a word and its predecessor are common, and the word's place among those."""
    at = np.minimum(np.searchsorted(common, codes), len(common) - 1)
    found = common[at] == codes
    return found & np.roll(found, 1), at


def _gain(times: np.ndarray, model: np.ndarray) -> np.ndarray:
    return np.log10(1 + times / PRIOR * 10.0 ** -np.asarray(model, np.float64))


def _common_pairs(texts: DataFrame, common: np.ndarray, model: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes and gains of the pairs of common words; at most the square of their bounded number."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch.column(0), RUN_BYTES):
                codes, pairs, _ = _pairs(run.words())
                both, at = _both_in(common, codes)
                found, first, times = np.unique(pairs[both], return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(at[both][first]), pa.array(times)], ["pair", "word", "times"])

    counted = texts.filter("not held_out").select("text").mapInArrow(count, "pair long, word long, times long").groupBy(
        "pair").agg(F.first("word").alias("word"), F.sum("times").alias("times"))
    with lean(texts.sparkSession):
        table = counted.toArrow()
    pairs = table["pair"].to_numpy().view(np.uint64)
    order = np.argsort(pairs)
    return pairs[order], _gain(table["times"].to_numpy(), model[table["word"].to_numpy()])[order]


def _weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the pairs of a part. Each row that came in goes back as one, with the gains of its texts."""
    blocks = pa.Table.from_batches(batches)
    pairs, figures, texts = (
        np.frombuffer(b"".join(blocks[name].to_pylist()), kind)
        for name, kind in (("pairs", np.uint64), ("figures", np.float32), ("texts", np.uint16)))
    sizes, training = pc.binary_length(blocks["pairs"]).to_numpy() // 8, blocks["training"].to_numpy()
    starts = np.cumsum(sizes) - sizes
    learned = np.arange(len(pairs)) < np.repeat(starts + training, sizes)
    _, back = np.unique(pairs, return_inverse=True)
    gains = _gain(np.bincount(back, learned)[back], figures)
    new = np.append(True, texts[1:] != texts[:-1])
    new[starts] = True
    new = np.flatnonzero(new)
    bounds = np.append(np.searchsorted(new, starts), len(new)).tolist()
    columns = [texts[new], np.add.reduceat(gains, new)]
    yield pa.RecordBatch.from_arrays(
        [blocks["run"].combine_chunks(), *[pa.array([c[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())
                                           for c in columns], blocks["keys"].combine_chunks()],
        ["run", "texts", "gains", "keys"])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the gains that all parts sent back for the texts of a run."""
    blocks = pa.Table.from_batches(batches)
    keys = np.frombuffer(blocks["keys"].drop_null()[0].as_buffer(), np.int64)
    texts, gains = (np.frombuffer(b"".join(blocks[name].to_pylist()), kind) for name, kind in (("texts", np.uint16), ("gains", float)))
    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.bincount(texts, gains, len(keys)))], ["text_hash", "gain"])


def _pair_gains(texts: DataFrame, parts: int, common: np.ndarray, model, frequent) -> DataFrame:
    """``text_hash`` and ``gain``: what all other pairs add to each text, on average over its copies."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, _, by_model = frequent.value
        mixing = MixingModel(*model.value)
        end = mixing.log10([END])[0]
        number = TaskContext.get().partitionId() << 33
        for batch in (b.slice(k, RUN_TEXTS) for b in batches for k in range(0, b.num_rows, RUN_TEXTS)):
            keys, training = (batch.column(k).to_numpy(zero_copy_only=False) for k in (1, 2))
            for run in runs(batch.column(0), RUN_BYTES):
                words = run.words()
                own = words.hashes().view(np.int64)
                at = np.minimum(np.searchsorted(hashes, own), max(len(hashes) - 1, 0))
                found = hashes[at] == own if len(hashes) else np.zeros(len(own), bool)
                figure = np.zeros(len(own))
                figure[found] = by_model[at[found]]
                _, first, back = np.unique(own[~found], return_index=True, return_inverse=True)
                if len(first):
                    rare, data = np.flatnonzero(~found)[first], words.data.tobytes()
                    figure[~found] = mixing.log10(
                        [data[a:b] for a, b in zip(words.starts[rare].tolist(), words.ends[rare].tolist(), strict=True)])[back]
                figure = np.insert(figure, words.first[1:], end).astype(np.float32)
                codes, pairs, text = _pairs(words)
                rest = np.flatnonzero(~_both_in(common, codes)[0])
                if not len(rest):
                    continue
                # Within a part, the pairs of training texts come first.
                part = pairs[rest] % np.uint64(parts) * np.uint64(2) + ~training[run.first : run.last][text[rest]]
                order = np.argsort(part.astype(np.min_scalar_type(2 * parts)), kind="stable")
                rest, part = rest[order], part[order]
                bounds = np.flatnonzero(np.diff(part >> np.uint64(1), prepend=np.uint64(parts), append=np.uint64(parts)))
                learned = np.concatenate([[0], np.cumsum(part % np.uint64(2) == 0)])[bounds]
                blocks = [[c[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                          for c in (pairs[rest], figure[rest], text[rest].astype(np.uint16))]
                number += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array((part[bounds[:-1]] >> np.uint64(1)).astype(np.int64)), pa.array([number] * (len(bounds) - 1)),
                     *[pa.array(b, pa.binary()) for b in blocks], pa.array(np.diff(learned)),
                     pa.array([keys[run.first : run.last].tobytes()] + [None] * (len(bounds) - 2), pa.binary())],
                    ["part", "run", "pairs", "figures", "texts", "training", "keys"])

    copies = texts.groupBy("text_hash").agg(F.count("*").alias("copies"))
    gains = texts.select("text", "text_hash", (~F.col("held_out")).alias("training")).mapInArrow(
        deal, "part long, run long, pairs binary, figures binary, texts binary, training long, keys binary").groupBy(
        "part").applyInArrow(_weigh, "run long, texts binary, gains binary, keys binary").groupBy(
        "run").applyInArrow(_add_up, "text_hash long, gain double").groupBy("text_hash").agg(F.sum("gain").alias("gain"))
    return gains.join(copies, "text_hash").select("text_hash", (F.col("gain") / F.col("copies")).alias("gain"))


def _figures_by_hash(known: DataFrame) -> tuple[np.ndarray, ...]:
    """Hashes, training counts and log10 probabilities of words, gathered as plain arrays: as rows they would take many times the memory."""
    table = known.select("hash", F.col("trained").cast("double"), "model").toArrow().sort_by("hash")
    return tuple(table[c].to_numpy() for c in table.column_names)


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """Score each whole text by a model learned from all texts outside ``held_out``.

    Returns one row per input row: the id, ``held_out``, ``n_tokens`` (words and
    one end), ``n_known`` (those seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under smoothed word frequencies), ``score``
    (under the mixing model) and ``bits_per_byte``.  A null or empty text is just
    its end.  Words are told apart by 64-bit hashes once they are counted.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("text_hash"))
    counted = stage(_word_counts(texts.select("text", (~F.col("held_out")).alias("training"))).sortWithinPartitions("word"), "word-counts")
    ends = texts.filter("not held_out").count()
    words, distinct = counted.filter("trained > 0").agg(F.sum("trained"), F.count("*")).first()
    tokens, distinct = (words or 0) + ends, distinct + (ends > 0)
    training = counted.filter("trained > 0")
    counts = _bit_counts(training)
    data, contexts, *_ = _spelled([END])
    for _, bit, slots in _bits(data, contexts):
        for k in range(CONTEXTS):
            counts[k, int(bit[0]), slots[k][0]] += ends
    model = MixingModel.untrained(counts)
    _fit(model, training, ends)
    sent = docs.sparkSession.sparkContext.broadcast((model.counts, model.weights, model.map))

    def figures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained_model = MixingModel(*sent.value)
        for batch in batches:
            spelled = pa.array(batch.column(0), pa.binary())
            run = next(runs(pa.array([b" ".join(spelled.to_pylist()).decode("utf-8", "replace")])), None)
            yield pa.RecordBatch.from_arrays(
                [pa.array(run.words(lower=False).hashes().view(np.int64)), batch.column(1), batch.column(2),
                 pa.array(trained_model.log10(spelled.to_pylist()))],
                ["hash", "trained", "used", "model"])

    known = stage(counted.mapInArrow(figures, "hash long, trained long, used long, model double"), "word-figures")
    release(counted)
    by_use = known.groupBy(F.floor(F.log2("used") * 8).alias("class")).agg(
        F.count("*").alias("n"), F.min("used").alias("least")).orderBy(F.desc("class")).collect()
    least, room = math.inf, frequent_words
    for row in by_use:
        room -= row["n"]
        if room < 0:
            break
        least = row["least"]
    often = F.col("used") >= least if least < math.inf else F.lit(False)
    frequent = docs.sparkSession.sparkContext.broadcast(_figures_by_hash(known.filter(often)))
    end_model = float(model.log10([END])[0])
    scale = math.log10(tokens + distinct + 1)
    used = known.agg(F.sum("used")).first()[0] or 0
    top = known.filter(F.col("used") > used * COMMON).select("hash", "model").toArrow()
    common = np.append(top["hash"].to_numpy().view(np.uint64), BOUNDARY)
    order = np.argsort(common)
    common = common[order]
    common_pairs = docs.sparkSession.sparkContext.broadcast(
        _common_pairs(texts, common, np.append(top["model"].to_numpy(), end_model)[order]))
    # Written on their own, so that the shuffle of all pairs is gone before anything else is written.
    pair_gains = stage(_pair_gains(texts, used // PART_PAIRS + 1, common, sent, frequent), "pair-gains")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, trained, by_model = frequent.value
        log_count = np.log10(trained + 1)
        by_model = by_model - np.log10(trained / PRIOR + 1)
        known_pairs, gains = common_pairs.value
        for batch in batches:
            for run in runs(batch.column(1), RUN_BYTES):
                words, n = run.words(), run.last - run.first
                codes, of = words.hashes().view(np.int64), words.texts()
                at = np.minimum(np.searchsorted(hashes, codes), max(len(hashes) - 1, 0))
                found = hashes[at] == codes if len(hashes) else np.zeros(len(codes), bool)
                at, hit = at[found], of[found]
                followed, pairs, pair_text = _pairs(words)
                both = _both_in(common, followed)[0]
                pairs, pair_text = pairs[both], pair_text[both]
                place = np.minimum(np.searchsorted(known_pairs, pairs), max(len(known_pairs) - 1, 0))
                seen = known_pairs[place] == pairs if len(known_pairs) else np.zeros(len(pairs), bool)
                gain = np.bincount(pair_text[seen], gains[place[seen]], n)
                order = np.lexsort((codes[~found], of[~found]))
                code, text = codes[~found][order], of[~found][order]
                new = np.flatnonzero(np.diff(code, prepend=0) | np.diff(text, prepend=-1))
                rest = pa.StructArray.from_arrays(
                    [pa.array(code[new]), pa.array(np.diff(np.append(new, len(code))), pa.int64())], ["hash", "times"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words.counts() + 1, pa.int64()), pa.array(np.bincount(hit, trained[at] > 0, n).astype(np.int64)),
                     pa.array(np.bincount(hit, log_count[at], n).astype(float)), pa.array((np.bincount(hit, by_model[at], n) + gain).astype(float)),
                     pa.array(np.diff(run.bounds), pa.int64()), batch.column(0).slice(run.first, n),
                     batch.column(2).slice(run.first, n), batch.column(3).slice(run.first, n),
                     pa.ListArray.from_arrays(np.searchsorted(text[new], np.arange(n + 1)).astype(np.int32), rest)],
                    ["n_tokens", "n_known", "base", "model", "bytes", "id", "held_out", "text_hash", "rest"])

    kind = docs.schema[id_col].dataType.simpleString()
    scored = stage(
        texts.select("id", "text", "held_out", "text_hash").mapInArrow(
            score, f"n_tokens long, n_known long, base double, model double, bytes long, id {kind}, held_out boolean, "
            "text_hash long, "
            "rest array<struct<hash long, times long>>").withColumn("row", F.monotonically_increasing_id()), "text-scores")
    rare = (
        scored.select("row", F.explode("rest").alias("word")).select("row", "word.hash", "word.times")
        .join(known.filter(~often).select("hash", "trained", F.col("model").alias("by_model")), "hash")
        .groupBy("row").agg(
            F.sum(F.when(F.col("trained") > 0, F.col("times")).otherwise(0)).alias("more_known"),
            F.sum(F.col("times") * F.log10(F.col("trained") + 1)).alias("more_base"),
            F.sum(F.col("times") * (F.col("by_model") - F.log10(F.col("trained") / PRIOR + 1))).alias("more_model")))
    total = F.col("model") + F.coalesce("more_model", F.lit(0.0)) + F.coalesce("gain", F.lit(0.0)) + (
        end_model - math.log10(ends / PRIOR + 1))
    return scored.drop("rest").join(rare, "row", "left").join(pair_gains, "text_hash", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0)) + (1 if ends else 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0)) + math.log10(ends + 1) - F.col("n_tokens") * scale).alias("base_score"),
        total.alias("score"), (-total / math.log10(2) / F.greatest("bytes", F.lit(1))).alias("bits_per_byte"))
