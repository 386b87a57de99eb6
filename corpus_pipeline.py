"""Turns a table of documents into packed training sequences.

Each stage gets what the one before kept: texts whose language can't be told
go, copies go, one document of each group of near copies stays, the rest is
sampled to target shares of sources, languages and topics, and what stays is
packed into sequences. Between stages the documents are a Parquet table in the
shared work folder, so a lost executor never costs more than one stage.

Defined results for odd rows: texts that are null, empty or without a letter go in
the first stage; of repeated rows one stays, whatever their ids; without any labelled
text no language is judged and the first stage keeps the rest; columns beyond those
of the documents are carried along until packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendscope.llm import exact_dedup, jaccard_join, language_id, mixing, packing
from spendscope.llm.common import read_table, written


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops texts without a letter and those whose language stays unclear."""
    return language_id.drop_unidentified(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one of all documents whose texts differ in white space at most."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group that shares four fifths of its shingles."""
    return jaccard_join.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Samples documents to the target shares of sources, languages and topics."""
    return mixing.sample_mixture(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the documents that are left into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; returns the sequences."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, data_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, data_dir)
