"""Token ids of whole texts with a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import re
import struct
import unicodedata
from functools import lru_cache
from itertools import islice

from tokenizers import Tokenizer

# Unicode white space, as the tokenizers' split patterns see it.
WHITE = r"\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNKS = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
TAIL = re.compile(r"[.,!?|#$%&*;:]+$")


def read_tokenizer(path: str) -> str:
    """The text of a tokenizer file; it is a few MB and travels with the tasks,
    so executors need no copy of the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def byte_characters() -> dict[int, int]:
    """Byte-level vocabularies write a byte as one character: printable ones as
    themselves, the others as the code points from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}


class TextEncoder:
    """Encodes texts chunk by chunk and remembers each distinct chunk.

    Chunks end only where the tokenizer itself always separates, so a text's
    ids are exactly those of encoding it whole; texts that hold one of the
    tokenizer's own control strings are encoded whole. ``remembered`` bounds
    the memory.
    """

    def __init__(self, tokenizer: str, remembered: int = 400_000):
        spec = json.loads(tokenizer)
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model
        self.controls = [t["content"] for t in spec["added_tokens"]]
        self.normalizes = spec["normalizer"] is not None
        self.characters = byte_characters()
        self.remembered = remembered
        self.known: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _letters(self, chunk: str) -> bytes | None:
        """Ids of a chunk of letters only, which needs no further splitting."""
        if not chunk.lstrip(" ").isalpha():
            return None
        if self.normalizes:
            if not chunk.isascii() and ("Σ" in chunk or not unicodedata.is_normalized("NFC", chunk)):
                return None
            chunk = chunk.strip(" ").lower()
            if not chunk.isalpha():
                return None
        spelled = chunk.encode("utf-8", "replace").decode("latin-1").translate(self.characters)
        ids = [t.id for t in self.model.tokenize(spelled)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _chunk(self, chunk: str) -> bytes:
        ids = self.known.get(chunk)
        if ids is None:
            tail = TAIL.search(chunk)
            cut = tail.start() if tail else 0
            # Normalising can end a letter such as İ in a mark, which joins the signs after it.
            if cut and chunk[cut - 1].isalnum() and unicodedata.normalize("NFC", chunk[cut - 1]).lower()[-1].isalnum():
                ids = self._chunk(chunk[:cut]) + self._chunk(chunk[cut:])
            else:
                ids = self._letters(chunk) or self._whole(chunk)
            self.known[chunk] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers; NULL is empty."""
        text = text or ""
        if any(c in text for c in self.controls):
            return self._whole(text)
        if len(self.known) > self.remembered:  # the older half goes
            for chunk in list(islice(self.known, self.remembered // 2)):
                del self.known[chunk]
        chunks = text.replace("\n", " ").split(" ") if self.normalizes else CHUNKS.findall(text)
        known = self.known
        try:
            return b"".join(map(known.__getitem__, chunks))
        except KeyError:
            for c in set(chunks).difference(known):
                self._chunk(c)
            return b"".join(map(known.__getitem__, chunks))


@lru_cache(maxsize=2)
def text_encoder(tokenizer: str) -> TextEncoder:
    """One encoder per worker process, so tasks share the chunks it remembers."""
    return TextEncoder(tokenizer)
