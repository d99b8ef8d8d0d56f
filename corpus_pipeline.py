"""Prepares a corpus of documents for training, from raw texts to packed sequences.

Each stage takes the session, the documents its predecessor kept, as read from
Parquet files, and the data folder. All but the last return documents with their original columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm import exact_dedup, jobs, mixing, quality_rules, simhash
from wardlens.llm.common import one_of_each, read, with_row_keys
from wardlens.session import scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.apply_rules(docs).filter("kept").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The row with the largest id of each group with equal texts."""
    keyed = with_row_keys(docs)
    found = exact_dedup.find_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text")).filter("group_size > 1")
    groups = found.select(F.col("doc_id").alias("row_key"), F.col("keep_id").alias("group"))
    return one_of_each(keyed, groups, F.max_by("row_key", F.struct("doc_id", "row_key")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The row with the smallest id of each component of near duplicates."""
    keyed = with_row_keys(docs)
    found = simhash.near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text"), shingle_words=3, distance=2)
    groups = found.select(F.col("doc_id").alias("row_key"), F.col("component_id").alias("group"))
    return one_of_each(keyed, groups, F.min_by("row_key", F.struct(F.isnull("doc_id"), "doc_id", "row_key")))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A sample of the documents that approaches the target mixture."""
    return mixing.mix(docs).filter("kept").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token pieces with their places in training sequences."""
    return jobs.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder. Each result is written
    to shared storage and read again by the next stage."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
