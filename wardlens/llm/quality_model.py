"""Document quality scored by a factorisation machine."""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .labelled import labelled_sample

WORD_SLOTS = 2**16
STATISTICS = 10
BUCKETS = 16
SIZE = WORD_SLOTS + STATISTICS * BUCKETS
FACTORS = 8
SAMPLE_DOCUMENTS = 8_000
SYMBOLS = re.compile(r"[#*$%&|<>]")
CAPITALS = re.compile(r"[A-ZÀ-Þ]")


def features(text: str | None, n_chars: float | None, seen: dict[str, int]) -> np.ndarray:
    """Active features of a document: the slots of its distinct words, then one
    bucket for each structure statistic and for the table's character count.

    ``seen`` remembers the slots of words between calls.
    """
    text = text or ""
    words = text.split()
    distinct = set(words)
    for w in distinct.difference(seen):
        seen[w] = zlib.crc32(w.lower().encode("utf-8", "replace")) % WORD_SLOTS
    slots = list(map(seen.__getitem__, distinct))
    n, chars = max(len(words), 1), max(len(text), 1)
    lines = text.split("\n")
    stutter = sum(map(str.__eq__, words, words[1:]))
    statistics = (
        math.log2(n),
        math.log2(chars / n) * 3,
        len(SYMBOLS.findall(text)) / n * 12,
        len(CAPITALS.findall(text)) / chars * 30,
        len(distinct) / n * 15,
        stutter / n * 30,
        (1 - len(set(lines)) / len(lines)) * 15,
        text.count("!") / n * 12,
        math.log2(chars / len(lines)),
        0 if n_chars is None or n_chars != n_chars else math.log2(max(n_chars, 1)),
    )
    buckets = [WORD_SLOTS + i * BUCKETS + min(max(int(s), 0), BUCKETS - 1) for i, s in enumerate(statistics)]
    return np.array(slots + buckets, np.int32)


@dataclass
class FactorisationMachine:
    """Bias, linear weights and low-rank factors of the features."""

    bias: float
    linear: np.ndarray
    factors: np.ndarray

    @staticmethod
    def values(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows laid end to end with their starts; a document's words share a
        total weight of 1, each statistic has its own."""
        flat = np.concatenate(rows)
        sizes = np.array([len(r) for r in rows])
        words = np.repeat(np.maximum(sizes - STATISTICS, 1), sizes)
        values = np.where(flat < WORD_SLOTS, 1.0 / np.sqrt(words), 1.0).astype(np.float32)
        return flat, np.concatenate([[0], np.cumsum(sizes)[:-1]]), values

    def margins(self, rows: list[np.ndarray]) -> np.ndarray:
        """Log-odds of label 1.

        All pairwise interactions of a row cost one pass over its features: for
        each factor they are half of the squared sum less the sum of squares.
        """
        flat, starts, x = self.values(rows)
        vx = self.factors[flat] * x[:, None]
        sums = np.add.reduceat(vx, starts)
        pairs = 0.5 * (sums**2 - np.add.reduceat(vx**2, starts)).sum(axis=1)
        return self.bias + np.add.reduceat(self.linear[flat] * x, starts) + pairs


def fit(rows: list[np.ndarray], labels: np.ndarray, epochs: int = 6, rate: float = 0.05, decay: float = 1e-4) -> FactorisationMachine:
    """Trains on log-loss by mini-batches with per-weight step sizes.

    With one label only, or no rows, the model is that label's smoothed rate.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    rng = np.random.default_rng(0)
    table = np.zeros((SIZE, FACTORS + 1), np.float32)
    table[:, 1:] = rng.normal(0, 0.02, (SIZE, FACTORS))
    steps = np.full_like(table, 1e-3)
    model = FactorisationMachine(math.log(share / (1 - share)), table[:, 0], table[:, 1:])
    if len(set(labels.tolist())) < 2:
        return model
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(rows), 64):
            part = order[at : at + 64]
            batch = [rows[i] for i in part]
            flat, starts, x = model.values(batch)
            error = 1 / (1 + np.exp(-model.margins(batch))) - labels[part]
            sizes = np.diff(np.append(starts, len(flat)))
            vx = model.factors[flat] * x[:, None]
            sums = np.repeat(np.add.reduceat(vx, starts), sizes, axis=0)
            slope = (np.repeat(error, sizes) * x)[:, None]
            used, where = np.unique(flat, return_inverse=True)
            step = np.hstack([slope, slope * (sums - vx)])
            total = np.stack([np.bincount(where, step[:, i], len(used)) for i in range(FACTORS + 1)], axis=1)
            total = total + decay * len(part) * table[used]
            steps[used] += total**2
            table[used] -= rate * total / np.sqrt(steps[used])
            model.bias -= rate * float(error.mean())
    return model


def train(documents: DataFrame, labels: DataFrame, target: str, training: Column, rows: int = SAMPLE_DOCUMENTS) -> FactorisationMachine:
    """Fits the machine on at most ``rows`` labelled documents.

    Executors turn the sampled texts into features; only these are collected.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, int] = {}
        for batch in batches:
            rows = [features(t, n, seen).tobytes() for t, n in zip(batch["text"], batch["n_chars"])]
            yield pd.DataFrame({"features": rows, "label": batch[target]})

    sample = labelled_sample(_columns(documents), labels, target, training, rows)
    found = sample.mapInPandas(encode, "features binary, label int").toPandas()
    return fit([np.frombuffer(f, np.int32) for f in found["features"]], found["label"].to_numpy(np.float64))


def _columns(documents: DataFrame) -> DataFrame:
    """Id, text and character count; a table without the count has NULL."""
    chars = F.col("n_chars") if "n_chars" in documents.columns else F.lit(None)
    return documents.select(F.col("doc_id").cast("bigint"), "text", chars.cast("double").alias("n_chars"))


def score(documents: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``doc_id`` and ``score``, the probability of label 1, for every document.

    Whole texts count; NULL and empty ones are scored by their statistics.
    """
    shared = documents.sparkSession.sparkContext.broadcast((model.bias, model.linear.copy(), model.factors.copy()))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        machine, seen = FactorisationMachine(*shared.value), {}
        for batch in batches:
            scores = []
            for at in range(0, len(batch), 256):
                part = batch.iloc[at : at + 256]
                rows = [features(t, n, seen) for t, n in zip(part["text"], part["n_chars"])]
                scores.append(1 / (1 + np.exp(-machine.margins(rows).astype(np.float64))))
                if len(seen) > 500_000:
                    seen.clear()
            if scores:
                yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": np.concatenate(scores)})

    return _columns(documents).mapInPandas(run, "doc_id bigint, score double")
