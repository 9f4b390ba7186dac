"""Corpus operators against plain Python versions, on small made-up documents and the staged tables."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidewater.llm import (
    exact_dedup,
    jobs,
    language_id,
    license_scan,
    lm_scoring,
    ngram_join,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    source_mixing,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARY = [a + b for a in ("ba", "ri", "to", "ne", "su") for b in ("la", "mo", "ke", "vi", "do", "n")]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents: copies, near copies, identifiers, odd texts and repeated rows."""
    rng = random.Random(3)
    prose = [" ".join(rng.choices(VOCABULARY, k=rng.randint(12, 400))) for _ in range(60)]
    texts = [*prose, *prose[:10], *[p.replace(" ", "\n ", 3) for p in prose[:5]]]
    for p in prose[:8]:
        for _ in range(6):
            words = p.split()
            words[rng.randrange(len(words))] = "changed%d" % rng.randrange(3)
            texts.append(" ".join(words))
    texts += [None, "", " \n\t", "one", "Two Words", "two words", "é" * 3000, "🙂 " * 50, "x" * 30_000,
              "mail me@site.example.org or 10.0.0.1, +1 (555) 010-9999; 4111 1111 1111 1111",
              "Released under the MIT License. Licensed under CC BY-NC 4.0"]
    made = [(k, t, "aa" if k % 2 else "bb", f"s{k % 3}" if k % 7 else None, len(t or "")) for k, t in enumerate(texts)]
    return [*made, made[0], made[-1], (None, prose[0], None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _key(row):
    return tuple((x is not None, x) for x in row)


def _lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def test_exact_copies_match_grouping_by_text(docs, rows):
    groups = defaultdict(list)
    for r in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "")].append(r[0])
    want = [(i, min(x for x in ids if x is not None), len(ids), hashlib.sha256(t.encode()).hexdigest())
            for t, ids in groups.items() for i in ids]

    def weak_at_first(seed, block):
        return F.octet_length(block).cast("long") if seed == 0 else exact_dedup.seeded_hash(seed, block)

    for options in ({}, {"block_bytes": 64}, {"block_bytes": 64, "block_hash": weak_at_first}):
        found = exact_dedup.exact_copies(docs, **options).collect()
        assert sorted(map(_key, (r[:3] + r[4:] for r in found))) == sorted(map(_key, want))
        assert sum(r["kept"] for r in found) == len(groups)
    assert exact_dedup.without_copies(docs).count() == len(groups)


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_similar_groups_match_all_pairs(docs, rows, words, percent):
    sets = []
    for r in rows:
        w = WORD.findall(_lower(r[1]))
        sets.append({tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = defaultdict(list)
    for r, g in zip(rows, group):
        least[g] += [r[0]] if r[0] is not None else []
    want = [(r[0], len(s), min(least[g], default=None) if s else r[0]) for r, s, g in zip(rows, sets, group)]
    assert sorted(map(_key, ngram_join.similar_groups(docs, words=words, similarity=percent).collect())) == sorted(map(_key, want))


def test_packing_keeps_every_token_and_wastes_none(docs, rows):
    path = jobs.default_tokenizer()
    pieces = packing.pack_documents(docs, path, sequence_tokens=128, group_pieces=50).collect()
    encode = packing.WordIds(path).tokenizer.encode
    lengths = Counter()
    for r in pieces:
        lengths[r["doc_id"]] += r["length"]
    want = Counter()
    for r in rows:
        want[r[0]] += len(encode(r[1] or "", add_special_tokens=False).ids) + 1
    assert lengths == want
    places = defaultdict(list)
    for r in pieces:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in places.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 128
    assert len(places) <= math.ceil(sum(want.values()) / 128) + 5


def test_local_search_empties_bins():
    lengths = np.array([6, 6, 4, 4, 5, 5])
    packed = packing.improve([[0], [1], [2, 3], [4], [5]], lengths, 10)
    assert len(packed) == 3 and sorted(i for b in packed for i in b) == list(range(6))
    assert all(lengths[b].sum() <= 10 for b in packed)


def test_personal_data_of_each_kind_is_located(spark):
    # Made-up identifiers for this test.
    texts = ["a@b.co_x@y.org z@q", "1.2.3.4.5.6.7.8 256.1.1.1", "🙂 4111-1111-1111-1111, 4111111111111112", "+1 (555) 010-9999 +12", None]
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [found[k]["spans"] for k in range(5)] == [
        "email:0:6,email:6:14", "ip:0:7,ip:8:15", "card:2:21", "phone:0:17", ""]
    assert found[4]["base_sha256"] == hashlib.sha256(b"").hexdigest()


def test_contexts_lead_to_identifiers_without_a_fixed_form(spark):
    # Made-up card numbers: the last one has a wrong check digit and is found by its context alone.
    good = [f"411111111111{k}" for k in range(1000, 9999)]
    good = [g for g in good if sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(g[::-1])) % 10 == 0]
    texts = [f"please note card number: {g} thanks" for g in good[:12]] + ["please note card number: 4111111111111112 thanks"]
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert found.filter("doc_id = 12").first()["spans"] == "card:25:41"


def test_contexts_lead_to_identifiers_of_several_groups(spark):
    # Made-up phone and card numbers: the last of each is too short or has a wrong check digit.
    phones = [f"call Ann 24 at +1 (555) 010-{k}, thanks" for k in range(1000, 1008)] + ["call Ann 24 at +1 (55) 01-99, thanks"]
    cards = [f"4111 1111 {k} {n}" for k in range(1000, 1010) for n in range(1000, 1010)]
    good = [c for c in cards if sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10))
                                    for i, d in enumerate(c.replace(" ", "")[::-1])) % 10 == 0]
    texts = [*phones, *[f"charged to card:{c}." for c in good], "10.0.0.1 was charged to card:4111 1111 1111 1112."]
    found = personal_data.find_personal_data(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert found[8]["spans"] == "phone:15:28"
    assert found[-1]["spans"] == "ip:0:8,card:29:48"
    assert [r["n_phone"] + r["n_card"] for r in found] == [1] * 8 + [0] + [1] * len(good) + [0]


def test_languages_are_told_apart(spark, tables_dir):
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    found = jobs.languages(spark, tables_dir).filter("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    right, total = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 100 and right > 0.97


def test_mix_meets_target_weights(spark):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.expr("if(id % 10 = 0, 'small', 'large')").alias("source"))
    weights = spark.createDataFrame([("small", 1.0), ("large", 1.0), ("other", 0.0)], "source string, weight double")
    counts = dict(source_mixing.mix_sources(docs, weights).groupBy("source").count().collect())
    assert abs(counts["small"] - 15_000) < 700 and abs(counts["large"] - 15_000) < 700


def test_base_counts_of_language_model_scores(docs, rows):
    held = F.coalesce(F.col("doc_id") % 5 == 0, F.lit(False))
    tokens = [(r[0], WORD.findall(_lower(r[1])) + [None]) for r in rows]
    counts = Counter(w for i, ws in tokens if i is None or i % 5 for w in ws)
    n, v = sum(counts.values()), len(counts)
    want = [(i, len(ws), sum(counts[w] > 0 for w in ws), round(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in ws), 3))
            for i, ws in tokens]
    for frequent in (10, 10_000):
        found = lm_scoring.score_texts(docs, held, frequent_words=frequent).collect()
        got = [(r["doc_id"], r["n_tokens"], r["n_known"], round(r["base_score"], 3)) for r in found]
        assert sorted(map(_key, got)) == sorted(map(_key, want))
        assert all(r["score"] < 0 for r in found)


def test_language_model_scores_follow_word_order(spark):
    # Made-up texts; the last three are held out.
    rng = random.Random(5)
    texts = [" ".join(rng.choices(VOCABULARY, k=20)) for _ in range(300)] + ["bala rimo toke nevi"] * 100
    texts += ["bala rimo toke nevi", "toke bala nevi rimo", "bala rimo toke nevi"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for frequent in (0, 10_000):
        found = {r["doc_id"]: r["score"] for r in lm_scoring.score_texts(docs, F.col("doc_id") >= 400, frequent_words=frequent).collect()}
        assert found[400] > found[401] + 0.1
        assert found[400] == pytest.approx(found[402]) == pytest.approx(found[300])


def test_mixing_weights_are_fitted_to_every_training_word(spark):
    # Made-up words; as many of them as there are in a larger corpus.
    rng = random.Random(3)
    times = {"".join(rng.choices("abcdefg", k=rng.randint(1, 6))).encode(): rng.choice([1, 2, 900]) for _ in range(800)}
    words = spark.createDataFrame(sorted(times.items()), "word binary, trained long")
    counts = lm_scoring._bit_counts(words)
    fitted = []
    single = F.explode(F.expr("array_repeat(1L, int(trained))")).alias("trained")
    for dealt in (words.coalesce(1), words.repartition(7), words.select("word", single)):
        model = lm_scoring.MixingModel.untrained(counts)
        before = model.log10(list(times)) @ np.array(list(times.values()))
        lm_scoring._fit(model, dealt, 10)
        assert model.log10(list(times)) @ np.array(list(times.values())) > before
        fitted.append((model.weights, model.map))
    for weights, table in fitted[1:]:
        assert np.allclose(weights, fitted[0][0], atol=1e-3) and np.allclose(table, fitted[0][1], atol=1e-3)


def test_frequent_words_are_gathered_in_little_memory(spark):
    # Made-up hashes and figures of words.
    known = spark.range(200_000).select(F.xxhash64("id").alias("hash"), F.col("id").alias("trained"), (-F.col("id") / 7).alias("model"))
    tracemalloc.start()
    try:
        hashes, trained, model = lm_scoring._figures_by_hash(known)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (np.diff(hashes) > 0).all() and np.array_equal(np.sort(trained), np.arange(200_000)) and np.allclose(model, -trained / 7)
    assert peak < 15e6, f"{peak / 1e6:.0f} MB"


def test_pairs_of_many_texts_go_back_in_one_row():
    pairs, texts = np.array([7, 7, 8, 7], np.uint64), np.array([0, 0, 300, 9], np.uint16)
    block = pa.RecordBatch.from_pydict({
        "run": [5], "pairs": [pairs.tobytes()], "figures": [np.full(4, -2, np.float32).tobytes()], "texts": [texts.tobytes()],
        "training": [3], "keys": [np.arange(400).tobytes()]})
    sent = list(lm_scoring._weigh(iter([block, block])))
    assert sum(b.num_rows for b in sent) == 2
    found = pa.Table.from_batches(lm_scoring._add_up(iter(sent))).to_pandas().set_index("text_hash")["gain"]
    # In training texts pair 7 occurs four times and pair 8 twice.
    often, twice = (math.log10(1 + n / lm_scoring.PRIOR * 100) for n in (4, 2))
    assert found[[0, 9, 300]].tolist() == pytest.approx([4 * often, 2 * often, 2 * twice]) and len(found) == 400


def test_words_are_spelled_in_little_memory():
    model = lm_scoring.MixingModel.untrained(np.ones((lm_scoring.CONTEXTS, 2, lm_scoring.SLOTS), np.float32))
    words = [b"%08d" % k for k in range(100_000)]
    expected = model.log10(words[-5:])
    tracemalloc.start()
    try:
        found = model.log10(words)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found[-5:] == pytest.approx(expected)
    assert peak < 60e6, f"{peak / 1e6:.0f} MB"


def test_licenses_and_phrases(docs, rows):
    found = license_scan.scan_licenses(docs).filter(F.col("labels") != "").collect()
    assert {(r["base_labels"], r["labels"], r["n_base"], r["first_word"]) for r in found} == {("mit", "cc-by-nc,mit", 1, 3)}


def test_changed_notices_keep_their_label(spark):
    # Made-up notices for this test.
    cases = {
        "text Licensed under CC BY-SA 3.0 text": "cc-by-sa",
        "Licensed under CC BY 2.5": "cc-by",
        "licensed under a Creative Commons Attribution-NonCommercial 3.0 Unported Licence": "cc-by-nc",
        "This code is licensed under the new BSD license": "bsd",
        "Distributed under the MIT licence": "mit",
        "Licensed under the Acme License": "",
        "Permission is hereby given, free of any charge, to each person obtaining a copy of this software": "mit",
        "Redistribution and use in source or binary form, with or without modification, is permitted provided "
        "that the following conditions are met": "bsd",
        "Licensed under the ISC License. Licensed under CC BY 4.0": "cc-by,isc",
    }
    found = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")).collect()
    assert {list(cases)[r["doc_id"]]: r["labels"] for r in found} == cases
    assert [tuple(s) for s in found[0]["spans"]] == [("cc-by-sa", 1, 7)]


def test_accepted_cutoffs_respect_the_bound():
    assert quality_rules.accepted_cutoff([500, 0, 0, 0], 0.02, 0.01) == 1
    assert quality_rules.accepted_cutoff([50, 0, 0, 0], 0.02, 0.01) == 4
    assert quality_rules.accepted_cutoff([900, 0, 100, 0], 0.02, 0.01) == 3


def test_quality_trees_rank_held_out_documents(spark, tables_dir):
    labels = spark.read.parquet(os.path.join(tables_dir, "labels.parquet"))
    scored = jobs.quality_scores(spark, tables_dir).filter("held_out").join(labels, "doc_id").toPandas()
    good, bad = (scored["score"][scored["quality"] == k].to_numpy() for k in (1, 0))
    assert (good[:, None] > bad[None, :]).mean() > 0.95


def test_empty_tables_give_empty_results(spark, empty):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    results = [
        exact_dedup.exact_copies(empty), ngram_join.similar_groups(empty), personal_data.find_personal_data(empty),
        packing.pack_documents(empty, jobs.default_tokenizer()), license_scan.scan_licenses(empty),
        source_mixing.mix_sources(empty, source_mixing.tempered_weights(empty)),
        language_id.identify_languages(empty, language_id.train(empty)), lm_scoring.score_texts(empty, F.lit(False)),
        quality_rules.judge_quality(empty, labels), quality_classifier.score_quality(empty, labels, F.lit(False)),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_pipeline_stages_keep_columns(spark, docs):
    kept = docs
    for name, apply in corpus_pipeline.STAGES[:-1]:
        kept = apply(spark, kept, "")
        assert kept.columns == docs.columns, name


def test_rows_of_one_id_are_judged_by_their_texts(spark, rows):
    """Made-up rows: equal texts in two spellings, and a clean text under the id of a near copy."""
    text = rows[0][1]
    docs = spark.createDataFrame([(1, text, "aa", "s", 1), (1, text.replace(" ", "  "), "aa", "s", 1), (2, f"{text} more", "aa", "s", 1),
                                  (2, rows[1][1], "aa", "s", 1)], SCHEMA)
    kept = corpus_pipeline.first_copies(spark, docs, "")
    assert kept.count() == 3
    kept = corpus_pipeline.one_per_group(spark, kept, "").collect()
    assert len(kept) == 2 and rows[1][1] in [r.text for r in kept]
