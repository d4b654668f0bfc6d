"""From raw documents to packed training sequences, one stage after the other.

Good texts only, one of each exact copy, one of each group of near copies, the
sources mixed to their weights, then everything packed into sequences. Each
stage is written before the next one reads it, so a lost executor costs a read
of that table and not the stages before. A run that ends early is started anew.

Null texts count as empty ones, rows that repeat a ``doc_id`` are told apart by
their texts, and ties are settled as each stage's operator says. Without labels
all texts count as good. An empty table of documents gives no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.exact import drop_exact_duplicates
from sluice.llm.mixing import mixed_documents
from sluice.llm.packing import pack_documents
from sluice.llm.quality import keep_good_documents
from sluice.llm.shared import prepare, staged
from sluice.llm.simhash import drop_near_duplicates
from sluice.session import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    return keep_good_documents(docs, read_table(prepare(spark), sf_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every text."""
    prepare(spark)
    return drop_exact_duplicates(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    prepare(spark)
    return drop_near_duplicates(docs)


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's weight asks for."""
    prepare(spark)
    mixed = mixed_documents(docs)
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else mixed


def packed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of all documents, in pieces with their places in training sequences."""
    prepare(spark)
    return pack_documents(docs)


STAGES = [
    ("quality", good_documents),
    ("exact duplicates", distinct_documents),
    ("near duplicates", dissimilar_documents),
    ("source mix", mixed_by_source),
    ("packing", packed_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents."""
    docs = read_table(prepare(spark), sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
