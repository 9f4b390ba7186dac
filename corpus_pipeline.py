"""Prepare a text corpus for training: ``run`` applies all stages to ``documents``.

Each stage takes the Spark session, the documents its predecessor kept and the
folder of the input tables.  All stages but the last return the columns of
``documents``; the last says where each piece of a document goes in the
training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import exact_dedup, language_id, ngram_join, packing, source_mixing
from tidewater.llm.jobs import default_tokenizer
from tidewater.llm.staging import stage
from tidewater.session import read_table


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that read like one of the languages of the corpus."""
    models = language_id.train(docs.filter(language_id.learned_rows()))
    return language_id.keep_known(docs, models)


def first_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.without_copies(docs)


def one_per_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies.

    Rows are told apart by id and text, so a row that shares its id with a near copy stays.
    """
    key = F.xxhash64("doc_id", "text")
    groups = ngram_join.similar_groups(docs.select(key.alias("key"), "text"), "key", words=5, similarity=80)
    others = groups.filter("component_id <> key").select(F.col("key").alias("other"))
    return docs.join(others, key == others["other"], "left_anti")


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that small sources weigh more."""
    return source_mixing.mix_sources(docs, source_mixing.tempered_weights(docs)).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("language identification", known_languages),
    ("exact copies", first_copies),
    ("near copies", one_per_group),
    ("source mixing", mixed_sources),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages in order, each to the written result of the one before."""
    docs = read_table(spark, tables_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
