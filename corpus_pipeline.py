"""Turns raw documents into packed training sequences, stage by stage.

Each stage reads what the one before wrote, so a run that is interrupted loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm.exact_dedup import exact_duplicates
from aerolith.llm.mixing import mix_sources
from aerolith.llm.near_dup import near_duplicates
from aerolith.llm.packing import default_tokenizer, pack_documents
from aerolith.llm.quality import good_documents, trusted_documents
from aerolith.llm.storage import documents, only, stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return good_documents(docs, trusted_documents(spark, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return only(docs, exact_duplicates(docs).where("kept"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of documents that share at least four fifths of their shingles."""
    return only(docs, near_duplicates(docs, min_percent=80).where("kept"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents by the sources' target weights; a document has a row for each epoch that draws it."""
    drawn = mix_sources(docs).select(F.col("doc_id").alias("_drawn_id"), "epoch").distinct()
    return docs.join(drawn, docs["doc_id"].eqNullSafe(drawn["_drawn_id"])).select(docs["*"])


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens into training sequences."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns where each piece of a document is packed."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
