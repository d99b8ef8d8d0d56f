"""Token ids in binary shard files with constant-time access by document key.

A shard file holds the documents of one range of keys, in key order: the magic
``WLTOKENS``, the length of a JSON header (4 bytes), the header, which lists the
arrays that follow with their types and sizes, and the arrays themselves,
little-endian. ``ids`` has all token ids, ``ends`` the end of each document in
it, and the rest is the :class:`KeyIndex`.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import stored
from .tokens import text_encoder

MAGIC = b"WLTOKENS"
MANIFEST = "part int, shard int, file string, n_documents bigint, n_tokens bigint"
SHARD_TOKENS = 4_000_000


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A well-mixed 64-bit hash of integer keys (the splitmix64 finaliser)."""
    x = keys.astype(np.int64).view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class KeyIndex:
    """A minimal perfect hash from distinct keys to positions.

    Level by level, keys that hash to a place of their own set that place's
    bit; the others try again on the next level. The number of set bits before
    a key's bit is its slot, so n keys fill exactly n slots. A slot stores a
    32-bit fingerprint of its key, which turns away foreign keys, and the
    position the key stands for.
    """

    def __init__(self, levels: np.ndarray, bits: np.ndarray, fingerprints: np.ndarray, positions: np.ndarray):
        self.levels, self.bits, self.fingerprints, self.positions = levels, bits, fingerprints, positions
        self.set = np.unpackbits(bits, count=int(levels.sum())).astype(bool)
        self.slots = np.cumsum(self.set) - 1

    @classmethod
    def build(cls, keys: np.ndarray, positions: np.ndarray) -> KeyIndex:
        left, levels, bits = keys, [], []
        while len(left):
            size = 2 * len(left) + 1
            at = (_mix(left, len(levels)) % np.uint64(size)).astype(np.int64)
            taken = np.bincount(at, minlength=size) == 1
            levels.append(size)
            bits.append(taken)
            left = left[~taken[at]]
        packed = np.packbits(np.concatenate(bits)) if bits else np.zeros(0, np.uint8)
        empty = np.zeros(len(keys), "<u4")
        index = cls(np.array(levels, "<i8"), packed, empty, empty.copy())
        slots = index._slots(keys)
        index.fingerprints[slots] = _mix(keys, -2).astype(np.uint32)
        index.positions[slots] = positions
        return index

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots, base = np.full(len(keys), -1, np.int64), 0
        for level, size in enumerate(self.levels.tolist()):
            open_ = np.flatnonzero(slots < 0)
            at = base + (_mix(keys[open_], level) % np.uint64(size)).astype(np.int64)
            slots[open_] = np.where(self.set[at], self.slots[at], -1)
            base += size
        return slots

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The keys' positions; -1 for keys that are not in the index."""
        slots = self._slots(keys)
        if not len(self.positions):
            return slots
        known = (slots >= 0) & (self.fingerprints[slots] == _mix(keys, -2).astype(np.uint32))
        return np.where(known, self.positions[slots].astype(np.int64), -1)


class Shard:
    """One shard file in memory."""

    def __init__(self, content: bytes):
        if content[:8] != MAGIC:
            raise ValueError("not a token shard file")
        start = 12 + int.from_bytes(content[8:12], "little")
        a = {}
        for name, kind, size in json.loads(content[12:start]):
            a[name] = np.frombuffer(content, kind, size, start)
            start += a[name].nbytes
        self.keys, self.ids, self.ends = a["keys"], a["ids"], a["ends"]
        self.index = KeyIndex(a["levels"], a["bits"], a["fingerprints"], a["positions"])

    @staticmethod
    def encode(keys: list[int | None], documents: list[bytes], id_type: str) -> bytes:
        """File content for documents in key order, NULL keys first.

        Documents without a key are stored but not indexed; of documents with
        the same key the index finds the first.
        """
        known = np.array([k for k in keys if k is not None], "<i8")
        distinct, first = np.unique(known, return_index=True)
        index = KeyIndex.build(distinct, first + (len(keys) - len(known)))
        arrays = {
            "keys": known,
            "ends": np.cumsum([len(d) // 4 for d in documents]).astype("<i8"),
            "levels": index.levels,
            "bits": index.bits,
            "fingerprints": index.fingerprints,
            "positions": index.positions,
            "ids": np.frombuffer(b"".join(documents), "<u4").astype(id_type),
        }
        header = json.dumps([(n, a.dtype.str, len(a)) for n, a in arrays.items()]).encode()
        return b"".join([MAGIC, len(header).to_bytes(4, "little"), header, *[a.tobytes() for a in arrays.values()]])

    def tokens(self, position: int) -> np.ndarray:
        return self.ids[self.ends[position - 1] if position else 0 : self.ends[position]]

    def find(self, keys: np.ndarray) -> np.ndarray:
        return self.index.find(keys)


def write_token_files(
    documents: DataFrame, folder: str, tokenizer: str, end_id: int, shard_tokens: int = SHARD_TOKENS
) -> DataFrame:
    """Writes the ids of every document to shard files below ``folder``, in
    ascending ``doc_id`` order, and returns the files' stored manifest.

    ``folder`` is a new folder on storage that all executors reach. Documents
    are range-partitioned by key; each task writes its own files, under a
    temporary name first, so a repeated task replaces them by equal ones. NULL
    texts count as empty. An empty table writes no file.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = text_encoder(tokenizer), end_id.to_bytes(4, "little")
        id_type = "<u2" if encoder.tokenizer.get_vocab_size() <= 2**16 and end_id < 2**16 else "<u4"
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        task = TaskContext.get()
        keys, ids, size, shards = [], [], 0, 0

        def flush() -> pd.DataFrame:
            nonlocal keys, ids, size, shards
            name = f"{task.partitionId():06d}-{shards:05d}.tokens"
            with system.open_output_stream(f"{root}/{name}.{task.taskAttemptId()}.part") as out:
                out.write(Shard.encode(keys, ids, id_type))
            system.move(f"{root}/{name}.{task.taskAttemptId()}.part", f"{root}/{name}")
            row = pd.DataFrame([(task.partitionId(), shards, f"{folder}/{name}", len(keys), size)])
            keys, ids, size, shards = [], [], 0, shards + 1
            return row

        for batch in batches:
            for key, text in zip(batch["doc_id"].array, batch["text"]):
                ids.append(encoder.encode(text) + end)
                keys.append(None if pd.isna(key) else int(key))
                size += len(ids[-1]) // 4
                if size >= shard_tokens:
                    yield flush()
        if keys:
            yield flush()

    rows = documents.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id")
    return stored(rows.sortWithinPartitions("doc_id").mapInPandas(write, MANIFEST))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document in the files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it over all files. Each
    document with a key is looked up through its shard's index. The running
    total is taken over the manifest, one row per file.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, base in zip(batch["file"], batch["base"]):
                system, path = fs.FileSystem.from_uri(file)
                with system.open_input_stream(path) as f:
                    shard = Shard(f.read())
                nameless = len(shard.ends) - len(shard.keys)
                at = shard.find(shard.keys)
                if (at < 0).any():
                    raise ValueError(f"{file}: a stored key is missing from the index")
                repeated = np.flatnonzero(shard.keys[1:] == shard.keys[:-1]) + 1
                at[repeated] = repeated + nameless
                at = np.concatenate([np.arange(nameless), at])
                keys = pd.array([None] * nameless + shard.keys.tolist(), "Int64")
                ends = shard.ends[at]
                starts = np.concatenate([[0], shard.ends])[at]
                sums = [zlib.crc32(shard.tokens(i).astype("<u4").tobytes()) for i in at.tolist()]
                yield pd.DataFrame({"doc_id": keys, "start": base + starts, "n_tokens": ends - starts, "ids_crc32": sums})

    order = Window.orderBy("part", "shard")
    files = manifest.select("file", (F.sum("n_tokens").over(order) - F.col("n_tokens")).alias("base"))
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return files.repartition("file").mapInPandas(read, schema)
