"""Corpus jobs: each applies one operator to the whole ``documents`` table below ``tables_dir``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (
    embedding_neighbours,
    exact_dedup,
    language_id,
    lexical_search,
    license_scan,
    lm_scoring,
    ngram_join,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    source_mixing,
    token_alignment,
)
from tidewater.session import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def default_tokenizer() -> str:
    return _tokenizer("word_bpe_49k.json")


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token sequences of 2048 for training: where each piece of each document goes."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), default_tokenizer())


def _remainder(divisor: int) -> Column:
    """Splits documents for learning and testing by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the documents hold e-mail and IP addresses, card and phone numbers."""
    return personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, by models that learned from two thirds of them."""
    docs = read_table(spark, tables_dir, "documents")
    models = language_id.train(docs.filter(language_id.learned_rows()))
    return language_id.identify_languages(docs, models).withColumn("held_out", F.coalesce(_remainder(3) == 1, F.lit(False)))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with equal text, and the one of each group that stays."""
    return exact_dedup.exact_copies(read_table(spark, tables_dir, "documents"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus with small sources lifted: repeated or left out documents, in random order."""
    docs = read_table(spark, tables_dir, "documents")
    return source_mixing.mix_sources(docs, source_mixing.tempered_weights(docs))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs with one another, directly or in steps."""
    return ngram_join.similar_groups(read_table(spark, tables_dir, "documents"))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents judged by quality rules whose cutoffs spare good documents."""
    return quality_rules.judge_quality(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's probability under a language model of the other six sevenths of the corpus."""
    return lm_scoring.score_texts(read_table(spark, tables_dir, "documents"), _remainder(7) == 2)


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses that the documents name."""
    return license_scan.scan_licenses(read_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's probability of being labelled good."""
    return quality_classifier.score_quality(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), _remainder(5) == 0)


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer divide each document, and how common their links are."""
    return token_alignment.align_tokens(
        read_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings that point almost the same way."""
    return embedding_neighbours.near_duplicates(read_table(spark, tables_dir, "embeddings"))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents most like each benchmark item, to find leaked test texts."""
    return lexical_search.search_documents(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
