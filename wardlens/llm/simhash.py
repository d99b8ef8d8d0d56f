"""Near duplicates by SimHash and covering locality-sensitive hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored
from .components import connected_components

BITS = 64
SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text: a bit is 1 if it is set in over half of the hashes of
    the text's word shingles, repeats included.

    A-Z are lower-cased. A text with fewer words than a shingle is one shingle;
    without words the fingerprint is zero.
    """
    # Bytes split at ASCII white space and lower-case A-Z, and nothing else.
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8")
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 2**15):
        bits = np.unpackbits(hashes[at : at + 2**15].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed bigint."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.array([fingerprint(t, shingle_words) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "bits": bits.view(np.int64)})

    rows = documents.select(F.col("doc_id").cast("bigint"), "text")
    return rows.mapInPandas(score, "doc_id bigint, bits bigint")


def covering_masks(distance: int) -> list[int]:
    """Bit masks such that any ``distance`` bits lie outside one of them.

    Bit i gets a non-zero vector over GF(2) of ``distance + 1`` digits. Mask v
    keeps the bits whose vector has an odd product with v. ``distance`` vectors
    never span the whole space, so some v is orthogonal to all of them.
    """
    vectors = 2 ** (distance + 1) - 1
    return [
        sum(1 << i for i in range(BITS) if ((1 + i % vectors) & v).bit_count() % 2) for v in range(1, vectors + 1)
    ]


def _signed(bits: int) -> int:
    return bits - 2**BITS if bits >= 2 ** (BITS - 1) else bits


def links(distinct: DataFrame, distance: int) -> DataFrame:
    """Edges ``a, b`` that connect all fingerprints within ``distance`` bits.

    The covering masks put every such pair into a common bucket of some table,
    so a fingerprint that is alone in all its buckets has no link. The others
    are not compared pair by pair: each one lists the values up to half the
    distance away, changing only bits outside the masks of its shared buckets.
    Two fingerprints list a common value exactly if they are within the
    distance, and each value links those that list it to the smallest one. So
    work grows with the number of fingerprints, however many share a bucket.
    """
    if distance not in (2, 4):
        raise ValueError("the distance must be 2 or 4 bits")
    masks = covering_masks(distance)
    keys = F.array(*[F.struct(F.lit(i).alias("t"), F.col("bits").bitwiseAND(F.lit(_signed(m))).alias("k")) for i, m in enumerate(masks)])
    buckets = distinct.select("bits", F.explode(keys).alias("key")).select("bits", "key.t", "key.k")
    shared = buckets.groupBy("t", "k").agg(F.count("*").alias("n"), F.min("bits").alias("only")).filter("n > 1").select("t", "k")
    outside = F.element_at(F.array(*[F.lit(_signed(~m % 2**BITS)) for m in masks]), F.col("t") + 1)
    joined = buckets.join(shared, ["t", "k"]).groupBy("bits").agg(F.bit_or(outside).alias("free"))
    flips = [0] + [sum(1 << i for i in c) for n in range(1, distance // 2 + 1) for c in combinations(range(BITS), n)]
    flip = F.explode(F.array(*[F.lit(_signed(f)) for f in flips])).alias("flip")
    near = joined.select("bits", "free", flip).filter(F.col("flip").bitwiseAND(F.col("free")) == F.col("flip"))
    near = near.select("bits", F.col("bits").bitwiseXOR(F.col("flip")).alias("value"))
    # At most as many fingerprints list a value as there are flips.
    listed = near.groupBy("value").agg(F.collect_set("bits").alias("all")).filter(F.size("all") > 1)
    return listed.select(F.explode("all").alias("a"), F.array_min("all").alias("b")).filter("a <> b")


def near_duplicates(documents: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest ``doc_id`` that links reach, itself included.

    Fingerprints that differ in at most ``distance`` bits are linked. NULL and
    empty texts have fingerprint zero and are linked like any other. Rows without
    a ``doc_id`` take part but name no component, unless they are alone, when
    it is NULL. Repeated rows stay; other columns are ignored.
    """
    found = stored(fingerprints(documents, shingle_words))
    distinct = stored(found.groupBy("bits").agg(F.min("doc_id").alias("first")))
    components = connected_components(links(distinct, distance))
    rooted = distinct.join(components, distinct["bits"] == components["node"], "left").select(
        "bits", "first", F.coalesce("root", "bits").alias("root")
    )
    first = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.select("bits", "root").join(first, "root").select("bits", "component_id")
    return found.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
