"""A training corpus from raw documents: quality, exact and near duplicates, source mix, packed sequences.

``run(spark, folder)`` applies the stages to the folder's ``documents`` table. Each stage reads what its
predecessor kept, from a Parquet table in the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.llm.common import stored
from evenhand.llm.exact_dedup import drop_exact_duplicates
from evenhand.llm.jobs import quality_model, tokenizer_file
from evenhand.llm.order_minhash import drop_near_duplicates
from evenhand.llm.quality_gam import score_quality
from evenhand.llm.retrieval_packing import pack_documents
from evenhand.llm.source_mix import emit_copies, mix_sources


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model does not reject."""
    return score_quality(docs, quality_model(docs, sf_dir)).where(F.col("score") >= 0.5).select("row.*")


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each exact text."""
    return drop_exact_duplicates(docs)


def distinct_versions(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return emit_copies(mix_sources(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [("quality", good_quality), ("exact duplicates", distinct_texts), ("near duplicates", distinct_versions),
          ("source mix", mixed_sources), ("packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed training sequences of the folder's documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
