"""Prepare a document table for training: from raw texts to pieces, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame. Between stages the documents are
written as Parquet and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.exact_copies import without_copies
from starledger.llm.languages import with_language
from starledger.llm.mixing import mixed
from starledger.llm.piece_dropout import encode_documents
from starledger.llm.shared import documents, written
from starledger.llm.shingle_join import one_of_each_group


def tell_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with any letter, and a language where none was given."""
    return with_language(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of identical texts."""
    return without_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar texts (five-word shingles, 0.8)."""
    return one_of_each_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's weight asks for."""
    return mixed(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as pieces of a BPE vocabulary."""
    return encode_documents(docs)


STAGES = [
    ("language_id", tell_languages),
    ("exact_dedup", drop_copies),
    ("ngram_jaccard_join", drop_similar),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
