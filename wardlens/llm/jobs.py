"""The corpus operators applied to the tables of a data folder.

Each job takes the session and the folder and returns its result for the whole
table. Tokenizer files are looked up in the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from . import (
    alignment,
    exact_dedup,
    html_text,
    mixing,
    packing,
    quality_model,
    quality_rules,
    simhash,
    token_counts,
    token_files,
    toxicity,
    whitening,
)
from .common import read
from .labelled import fold
from .tokens import read_tokenizer

SEQUENCE_TOKENS = 4096


def tokenizer_file(name: str) -> str:
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


def _judged(scores: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    documents, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    held_out = fold(5) == 0
    return _judged(toxicity.score(documents, toxicity.train(documents, labels, "toxic", ~held_out)), held_out, 0.5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from three quarters of the labels."""
    documents, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    held_out = fold(4) == 2
    return _judged(quality_model.score(documents, quality_model.train(documents, labels, "quality", ~held_out)), held_out, 0.7)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    return html_text.extract_text(read(spark, data_dir, "pages"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts, base verdict and final verdict of every document."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return quality_rules.apply_rules(read(spark, data_dir, "documents")).select("doc_id", *names)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts that every document belongs to."""
    return exact_dedup.find_duplicates(read(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of near duplicates that every document belongs to."""
    return simhash.near_duplicates(read(spark, data_dir, "documents"), shingle_words=3, distance=2)


def mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, probability and draw of every document for the target mixture."""
    return mixing.mix(read(spark, data_dir, "documents")).drop("text")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces with their places in training sequences."""
    return pack_documents(read(spark, data_dir, "documents"))


def pack_documents(documents: DataFrame) -> DataFrame:
    pieces = packing.token_pieces(documents, tokenizer_file("word_bpe_49k.json"), end_id=1, capacity=SEQUENCE_TOKENS)
    return packing.pack(pieces, SEQUENCE_TOKENS)


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts, positions and checksums, read back from token shard files."""
    folder = scratch_path(spark, "tokens")
    documents = read(spark, data_dir, "documents")
    manifest = token_files.write_token_files(documents, folder, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return token_files.read_token_files(manifest)


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1,024 tokens."""
    return token_counts.count_tokens(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), limit=1024)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding in its eight widest principal components, whitened."""
    whitened = whitening.whiten(read(spark, data_dir, "embeddings"), components=8)
    return whitened.withColumn("deviation", F.col("deviation").try_cast("bigint"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        pieces = f.read()
    return alignment.align_tokens(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), pieces)
