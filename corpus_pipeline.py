"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes all documents that the one before it kept and returns those it
keeps, with the columns of the input; the last one returns token ids. run()
writes every stage's result to the shared folder and reads it back, so a failure
costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podium.llm import bpe, jaccard, lines, mixing, quality
from podium.llm.text import stage


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules or come from a failing host."""
    return quality.keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages that stand earlier in the collection, and documents of which nothing is left."""
    return lines.drop_repeats(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return jaccard.one_of_each(docs)


def draw_mixture(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draws documents so that sources, languages and topics get their target weights."""
    return mixing.sample_to_weights(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, in place of its text."""
    return bpe.tokenize(docs, bpe.read_ranks(spark, bpe.rank_file()))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("mixing", draw_mixture),
    ("byte-level BPE", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
