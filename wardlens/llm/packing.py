"""Best-fit packing of tokenized documents into sequences of one length."""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import stored
from .tokens import text_encoder

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"

# Rows of one length are numbered in groups of about this many.
GROUP_ROWS = 100_000


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Each document's ids, closed by ``end_id``, as pieces of at most
    ``capacity`` ids: ``doc_id, piece, start, length, ids_crc32``.

    Only longer documents are cut. NULL and empty texts give one piece that
    holds ``end_id`` alone.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = text_encoder(tokenizer), end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].array, batch["text"]):
                ids = encoder.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(cut, PIECES)


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit in falling length over whole classes of equal pieces.

    ``counts`` has the number of pieces of each length. All pieces of one
    length are placed together: they go to the smallest gap that holds them (its
    successor among the gap sizes), piece by rank; gaps are updated and the
    search repeats until none fits, and the rest open new sequences. The
    outcome equals placing piece after piece. Returns rows ``(length,
    first_rank, end_rank, first_sequence, per_sequence, offset)``: the ranks
    from ``first_rank`` fill the sequences from ``first_sequence`` on, with
    ``per_sequence`` pieces each, starting at ``offset``.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # size -> (first sequence, number)
    sizes: list[int] = []
    placed, sequences = [], 0

    def leave(size: int, first: int, number: int) -> None:
        if size and number:
            if size not in gaps:
                gaps[size] = []
                insort(sizes, size)
            gaps[size].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        while rank < total:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                size = sizes[at]
                first, number = gaps[size].pop()
                if not gaps[size]:
                    del gaps[size], sizes[at]
            else:
                size, first = capacity, sequences
                number = -(-(total - rank) // (capacity // length))
                sequences += number
            each = size // length
            full, rest = divmod(min(total - rank, number * each), each)
            placed.append((length, rank, rank + full * each + rest, first, each, capacity - size))
            rank += full * each + rest
            leave(size - each * length, first, full)
            if rest:
                leave(size - rest * length, first + full, 1)
            used = full + (rest > 0)
            leave(size, first + used, number - used)
    return placed


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to
    ``capacity``, using few sequences.

    The pieces are ranked within their length and matched with gaps by
    :func:`best_fit`. Equal lengths are interchangeable, so the matching needs
    only the number of pieces of each length: at most ``capacity`` rows,
    whatever the size of the table. Ranks are formed in bounded groups, so a
    length that a third of all pieces share is spread over tasks. An empty
    table gives an empty result; a length outside the range is an error.
    """
    spark = pieces.sparkSession
    pieces = stored(pieces)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    if any(n is None or not 0 < n <= capacity for n in counts):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    groups = max(1, -(-sum(counts.values()) // GROUP_ROWS))
    keys = [c for c in ("doc_id", "piece", "ids_crc32") if c in pieces.columns]
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64(*keys), F.lit(groups)))
    before = (
        grouped.groupBy("length", "_group")
        .count()
        .withColumn("_before", F.sum("count").over(Window.partitionBy("length").orderBy("_group")) - F.col("count"))
        .drop("count")
    )
    order = Window.partitionBy("length", "_group").orderBy(*keys)
    ranked = grouped.withColumn("_rank", F.row_number().over(order) - 1).join(before, ["length", "_group"])
    names = ["length", "_from", "_to", "_first", "_each", "_offset"]
    columns = list(zip(*best_fit(counts, capacity))) or [[]] * len(names)
    plan = spark.createDataFrame(pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, columns)}))
    rank = F.col("_rank") + F.col("_before")
    fits = (F.col("p.length") == F.col("g.length")) & (rank >= F.col("_from")) & (rank < F.col("_to"))
    place = rank - F.col("_from")
    return ranked.alias("p").join(F.broadcast(plan).alias("g"), fits).select(
        *[F.col(f"p.{c}") for c in pieces.columns],
        (F.col("_first") + F.floor(place / F.col("_each"))).cast("bigint").alias("sequence_id"),
        (F.col("_offset") + place % F.col("_each") * F.col("p.length")).cast("bigint").alias("offset"),
    )
