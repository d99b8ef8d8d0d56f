"""Exact duplicates by content, safe for very large groups of copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import ascii_lower

SALTS = 16


def content_digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def duplicate_groups(documents: DataFrame, digest=content_digest, salts: int = SALTS) -> DataFrame:
    """Distinct contents: ``digest``, ``check``, ``keep_id`` and ``group_size``.

    Texts are grouped in three steps. Each task first merges the equal texts it
    reads; their digest groups are then merged in ``salts`` parts, so that not
    even a text that fills a third of the table meets in one task; last, the
    parts' winners are combined. Every step groups by the text itself beside
    its digest, so two texts that only share a digest are never merged.
    ``check`` is a second, independent hash with which documents find their
    group again; were two different texts ever equal in both, the job stops
    with an error instead of giving one of them the other's group.
    """
    text = ascii_lower(F.coalesce("text", F.lit("")))
    rows = documents.select("doc_id", text.alias("content")).select(
        "doc_id", "content", digest(F.col("content")).alias("digest"), F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt")
    )
    parts = rows.groupBy("digest", "salt", "content").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("size"))
    contents = (
        parts.repartition("digest")
        .groupBy("digest", "content")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("size").alias("size"))
    )
    same = F.count("*") > 1
    return (
        contents.groupBy("digest", F.xxhash64("content").alias("check"))
        .agg(
            F.when(same, F.raise_error(F.lit("different texts share both hashes")).cast("bigint"))
            .otherwise(F.max("keep_id"))
            .alias("keep_id"),
            F.max("size").alias("group_size"),
        )
    )


def find_duplicates(documents: DataFrame, digest=content_digest, salts: int = SALTS) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``
    and ``text_sha256``.

    Texts are equal when identical after lower-casing A-Z only; a NULL text
    counts as empty. Of equal texts the row with the largest ``doc_id`` stays.
    Rows without a ``doc_id`` count in their group but stay only if the group
    has no other row (``keep_id`` is then NULL); rows that repeat a kept
    ``doc_id`` are kept with it. Other columns are ignored. An empty table
    gives an empty result.
    """
    groups = duplicate_groups(documents, digest, salts).filter((F.col("group_size") > 1) | F.col("keep_id").isNull())
    content = ascii_lower(F.coalesce("text", F.lit("")))
    rows = documents.select("doc_id", content.alias("content")).select(
        "doc_id",
        digest(F.col("content")).alias("digest"),
        F.xxhash64("content").alias("check"),
        F.sha2("content", 256).alias("text_sha256"),
    )
    alone = F.col("group_size").isNull()
    keep_id = F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id"))
    return rows.join(groups, ["digest", "check"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )
