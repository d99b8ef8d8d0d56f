"""Links between the tokens that two tokenizers give for the same texts.

Tokens and bytes form a sparse matrix per tokenizer, with a one where a token
covers a byte. The product of one matrix with the transpose of the other links the
tokens that share bytes. Places where tokens of both end cut a text into groups.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ..session import scratch_path
from .common import sized
from .tokens import WHITE, byte_characters

COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_group_links"]

# Texts are encoded in chunks that start at a space or line break after another
# character; both tokenizers always separate there.
JOINING = WHITE.replace(r"\n", "").replace(" ", "", 1)
CHUNKS = re.compile(f"[{WHITE}]*[^{WHITE}]*(?:[{JOINING}][{WHITE}]*[^{WHITE}]*)*")


# How byte-level BPE separates words before it merges bytes.
WORDS = r"'(?:[stmd]|re|ve|ll)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class SparseRows(NamedTuple):
    """A sparse matrix of ones in compressed rows: row i has the columns
    ``columns[starts[i] : starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray

    @classmethod
    def spans(cls, ends: np.ndarray) -> SparseRows:
        """Row i covers the columns from the end of row i - 1 to ``ends[i]``."""
        return cls(np.concatenate([[0], ends]), np.arange(ends[-1] if len(ends) else 0))

    @classmethod
    def single(cls, columns: np.ndarray) -> SparseRows:
        """One column per row."""
        return cls(np.arange(len(columns) + 1), columns)

    def transposed(self, n_columns: int) -> SparseRows:
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        counts = np.bincount(self.columns, minlength=n_columns)
        return SparseRows(np.concatenate([[0], np.cumsum(counts)]), rows[np.argsort(self.columns, kind="stable")])

    def product_terms(self, other: SparseRows) -> np.ndarray:
        """How many terms each row of the product with ``other`` adds up."""
        terms = np.concatenate([[0], np.cumsum(np.diff(other.starts)[self.columns])])
        return terms[self.starts[1:]] - terms[self.starts[:-1]]

    def product(self, other: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows, columns and values of the entries of the product with ``other``.

        Gustavson's method: row i is the sum of the rows of ``other`` that row i
        of this matrix names. The rows are laid out one after the other, and
        terms for the same entry are then added up.
        """
        if not len(self.columns):
            return (np.zeros(0, np.int64),) * 3
        lengths = np.diff(other.starts)[self.columns]
        rows = np.repeat(np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts)), lengths)
        first = np.repeat(other.starts[self.columns] - np.cumsum(lengths) + lengths, lengths)
        columns = other.columns[first + np.arange(len(first))]
        width = int(columns.max(initial=0)) + 1
        entries, values = np.unique(rows * width + columns, return_counts=True)
        return entries // width, entries % width, values


class Spelling:
    """The bytes of a vocabulary's tokens."""

    def __init__(self, tokens: Iterable[bytes]):
        tokens = list(tokens)
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def ends(self, ids: np.ndarray) -> np.ndarray:
        return np.cumsum(self.lengths[ids])

    def spell(self, ids: np.ndarray) -> np.ndarray:
        lengths = self.lengths[ids]
        first = np.repeat(self.starts[ids] - np.cumsum(lengths) + lengths, lengths)
        return self.bytes[first + np.arange(len(first))]


def byte_level_tokens(tokenizer: str) -> list[bytes]:
    """The bytes of every token of a byte-level BPE file, by id. The ids must be in the
    order of the merges, so that they can serve as ranks."""
    model = json.loads(tokenizer)["model"]
    byte_of = {chr(c): b for b, c in byte_characters().items()}
    names = sorted(model["vocab"], key=model["vocab"].get)
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    if names[256:] != merged or len(names) != model["vocab"][names[-1]] + 1:
        raise ValueError("the tokenizer's ids must be in the order of its merges")
    return [bytes(byte_of[c] for c in name) for name in names]


class Aligner:
    """Aligns texts chunk by chunk and remembers the result for each chunk."""

    def __init__(self, byte_level: str, pieces: bytes, remembered: int = 600_000):
        tokens = byte_level_tokens(byte_level)
        self.a = tiktoken.Encoding("a", pat_str=WORDS, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=pieces)
        names = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        if any(re.search(r"[^▁]▁|\n", name) for name in names):
            raise ValueError("pieces must not go on after a space or hold a line break")
        self.spelling_a = Spelling(tokens)
        self.spelling_b = Spelling(
            bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)
        )
        self.n_a, self.n_b = len(tokens), len(names)
        self.remembered = remembered
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str | None] = []  # NULL where the bytes do not match
        self.counts = np.zeros((0, len(COUNTS)), np.int64)
        self.link_starts, self.links = np.zeros(1, np.int64), np.zeros(0, np.int64)

    def _piece_ids(self, chunks: list[str]) -> list[list[int]]:
        """Ids of chunks; the library puts a space before each text it is given."""
        ids = self.b.encode([c[1:] if c[0] == " " else c for c in chunks], num_threads=1)
        # A chunk that is one space is no text to the library, which adds nothing to it.
        space = self.b.piece_to_id("▁")
        return [[space] if c == " " else i if c[0] == " " else i[1:] for c, i in zip(chunks, ids)]

    def _learn(self, chunks: list[str]) -> None:
        ids_a, ids_b = list(map(self.a.encode_ordinary, chunks)), self._piece_ids(chunks)
        match = [True] * len(chunks)
        a, b = _flat(ids_a), _flat(ids_b)
        text = np.frombuffer("".join(chunks).encode(), np.uint8)
        if not (np.array_equal(self.spelling_a.spell(a), text) and np.array_equal(self.spelling_b.spell(b), text)):
            for i, chunk in enumerate(chunks):
                spelled = [s.spell(np.array(ids, np.int64)).tobytes() for s, ids in ((self.spelling_a, ids_a[i]), (self.spelling_b, ids_b[i]))]
                if spelled != [chunk.encode()] * 2:
                    match[i], ids_a[i], ids_b[i] = False, [], []
            a, b = _flat(ids_a), _flat(ids_b)
        ends_a, ends_b = self.spelling_a.ends(a), self.spelling_b.ends(b)
        size = int(ends_a[-1]) if len(a) else 0
        rows, columns, _ = SparseRows.spans(ends_a).product(SparseRows.spans(ends_b).transposed(size))

        common = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
        shared = SparseRows.single(group_a).product_terms(SparseRows.single(group_b).transposed(len(common)))
        names_a, names_b = (_joined(ids, groups, len(common)) for ids, groups in ((a, group_a), (b, group_b)))
        names = [f"{x}|{y}" for x, y in zip(names_a, names_b)]

        # Everything is in chunk order, so each chunk has a range of every list.
        def ranges(owners: np.ndarray) -> np.ndarray:
            return np.searchsorted(owners, np.arange(len(chunks) + 1))

        chunk_a = np.repeat(np.arange(len(chunks)), list(map(len, ids_a)))
        chunk_b = np.repeat(np.arange(len(chunks)), list(map(len, ids_b)))
        groups = ranges(chunk_a[np.searchsorted(ends_a, common)])
        links = ranges(chunk_a[rows])
        shared = np.concatenate([[0], np.cumsum(shared)])[ranges(chunk_a)]
        counts = np.column_stack([np.diff(x) for x in (ranges(chunk_a), ranges(chunk_b), groups, links, shared)])
        self.known.update(zip(chunks, range(len(self.known), len(self.known) + len(chunks))))
        self.groups += [";".join(names[i:j]) if m else None for i, j, m in zip(groups, groups[1:], match)]
        self.counts = np.concatenate([self.counts, counts])
        self.link_starts = np.concatenate([self.link_starts, self.link_starts[-1] + links[1:]])
        self.links = np.concatenate([self.links, a[rows] * self.n_b + b[columns]])

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """For each text its counts and the hash of its groups; and for all distinct
        linked id pairs of each text the text's position, the pair and its links."""
        if len(self.known) > self.remembered:
            self._forget()
        chunks = [[c for c in CHUNKS.findall(" " + t) if c] if t else [] for t in texts]
        new = list({c for text in chunks for c in text if c not in self.known})
        if new:
            self._learn(new)
        numbers, hashes, lengths = [], [], []
        for text in chunks:
            found = list(map(self.known.__getitem__, text))
            groups = [self.groups[i] for i in found]
            if None in groups:
                found, groups = [], []
            numbers += found
            lengths.append(len(found))
            hashes.append(hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        numbers, lengths = np.array(numbers, np.int64), np.array(lengths, np.int64)
        totals = np.zeros((len(numbers) + 1, len(COUNTS)), np.int64)
        np.cumsum(self.counts[numbers], axis=0, out=totals[1:])
        ends = np.cumsum(lengths)
        counts = totals[ends] - totals[ends - lengths]
        rows = SparseRows(self.link_starts, self.links)
        n_links = np.diff(rows.starts)[numbers]
        first = np.repeat(rows.starts[numbers] - np.cumsum(n_links) + n_links, n_links)
        pairs = rows.columns[first + np.arange(len(first))]
        owners = np.repeat(np.repeat(np.arange(len(texts)), lengths), n_links)
        width = self.n_a * self.n_b
        keys, times = np.unique(owners * width + pairs, return_counts=True)
        return counts, hashes, keys // width, keys % width, times


def _flat(lists: list[list[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(lists), np.int64)


def _joined(ids: np.ndarray, groups: np.ndarray, n_groups: int) -> list[str]:
    """The ids of each group, joined by commas."""
    edges = np.searchsorted(groups, np.arange(n_groups + 1)).tolist()
    names = list(map(str, ids.tolist()))
    return [names[i] if j == i + 1 else ",".join(names[i:j]) for i, j in zip(edges, edges[1:])]


@lru_cache(maxsize=1)
def _aligner(byte_level: str, pieces: bytes) -> Aligner:
    """One aligner per worker process, so tasks share what it remembers."""
    return Aligner(byte_level, pieces)


def align_tokens(documents: DataFrame, byte_level: str, pieces: bytes, block_characters: int = 4_000_000) -> DataFrame:
    """How the tokens A of a byte-level BPE file and B of a sentencepiece model
    match in every text of ``documents``, each with a space before it.

    ``byte_level`` and ``pieces`` are the contents of the tokenizer files. A result
    row has ``doc_id``; ``n_a`` and ``n_b`` tokens; ``n_groups``, the parts between
    places where tokens of both end; ``n_links``, the pairs of tokens that share
    bytes; ``n_group_links``, the pairs in the same group; ``groups_sha256``, the hash of the
    groups' ids (``a1,a2|b1;a3|b2``); ``count_sum``, for all links the number of links
    in the whole table between the same two ids; and ``n_best``, the links whose
    number is the highest of their B id.

    NULL and empty texts have no tokens, and so have texts that a tokenizer
    does not give back byte by byte: their numbers are 0 and their hash is empty. NULL and
    repeated ids stay as they are; other columns are ignored.

    Texts are read once. Each text's distinct links are written to the shared
    folder, as both the totals and the sums need them. The table of totals is
    broadcast if it is small; else the links are shuffled to it.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level, pieces)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            blocks = np.cumsum([len(t) for t in texts]) // block_characters
            edges = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(texts)]
            for i, j in zip(edges, edges[1:]):
                if i == j:
                    continue
                counts, hashes, owners, pairs, times = aligner.align(texts[i:j])
                starts = pa.array(np.searchsorted(owners, np.arange(j - i + 1)), pa.int32())
                links = pa.StructArray.from_arrays([pa.array(pairs), pa.array(times)], ["pair", "links"])
                columns = [pa.array(c) for c in counts.T]
                yield pa.record_batch(
                    [*batch.slice(i, j - i).columns[:2], *columns, pa.array(hashes, pa.string()), pa.ListArray.from_arrays(starts, links)],
                    ["row", "doc_id", *COUNTS, "groups_sha256", "pairs"],
                )

    spark = documents.sparkSession
    text = F.coalesce("text", F.lit("")).alias("text")
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"), text)
    counts = ", ".join(f"{c} bigint" for c in COUNTS)
    schema = f"row bigint, doc_id bigint, {counts}, groups_sha256 string, pairs array<struct<pair: bigint, links: bigint>>"
    path = scratch_path(spark, "token-links")
    rows.mapInArrow(align, schema).write.parquet(path)
    aligned = spark.read.schema(schema).parquet(path)

    links = aligned.select("row", F.inline("pairs"))
    n_pieces = SentencePieceProcessor(model_proto=pieces).vocab_size()
    totals = links.groupBy("pair").agg(F.sum("links").alias("total")).withColumn("_b", F.col("pair") % n_pieces)
    totals_path = scratch_path(spark, "token-link-totals")
    totals.write.parquet(totals_path)
    totals = spark.read.parquet(totals_path)
    highest = totals.groupBy("_b").agg(F.max("total").alias("_highest"))
    best = totals.join(highest, "_b").select("pair", "total", (F.col("total") == F.col("_highest")).alias("best"))
    sums = links.join(sized(best), "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
        F.sum(F.col("links") * F.col("total")).alias("count_sum"),
    )
    whole = aligned.drop("pairs").join(sums, "row", "left").drop("row")
    return whole.fillna(0, ["n_best", "count_sum"])
