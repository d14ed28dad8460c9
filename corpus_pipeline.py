"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and returns what
goes on; the last returns the sequences. Stages are written as Parquet and read
again, so a lost executor costs at most a part of the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm.exact_copies import drop_copies
from marquee.llm.language import with_language
from marquee.llm.mixing import mixed_documents
from marquee.llm.near_copies import drop_near_copies
from marquee.llm.packing import packed
from marquee.session import WorkTables
from marquee.sources.catalogue import Catalogue


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language: without letters, or with n-grams that hardly occur in any."""
    return with_language(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, white space aside."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by an overlap of 80 percent of five-word shingles."""
    return drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents as often as their source's share of the mixture asks for."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into sequences of at most 4096 tokens."""
    return packed(docs)


STAGES = [
    ("language identification", identify_language),
    ("exact deduplication", remove_exact_copies),
    ("near deduplication", remove_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    work = WorkTables(spark)
    docs = Catalogue(spark, sf_dir).raw("documents")
    for _, stage in STAGES:
        docs = work.save(stage(spark, docs, sf_dir))
    return docs
