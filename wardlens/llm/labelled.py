"""Samples of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled documents a model is fitted on at most. The sample is drawn by a hash
# of the id, so it is spread over the table and the same on every run.
SAMPLE_DOCUMENTS = 20_000


def fold(parts: int) -> Column:
    """The document's part for cross-validation: crc32 of its id's text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def labelled_sample(documents: DataFrame, labels: DataFrame, target: str, training: Column, rows: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """The ``documents`` of at most ``rows`` labelled ids for which ``training``
    holds, with their 0/1 ``target``.

    Rows without id or label are left out; of repeated labels the largest
    counts. Only the bounded sample of ids is broadcast to the documents.
    """
    known = labels.filter(training & F.col("doc_id").isNotNull() & F.col(target).isNotNull())
    chosen = known.groupBy("doc_id").agg(F.max(target).cast("int").alias("_label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    plain = documents.drop(target) if target in documents.columns else documents
    return plain.join(F.broadcast(chosen), "doc_id").withColumnRenamed("_label", target)
