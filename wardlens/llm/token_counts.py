"""Token counts of whole texts by finite-state transducers compiled from a tokenizer file.

Two machines do the work of a byte-level BPE tokenizer. The :class:`Splitter`
finds where its words start; the :class:`WordCounter` reads a word byte by byte,
and each of its transitions says by how much the number of tokens changes.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .tokens import byte_characters

# What a character can be to the splitter.
LETTER, S, R, E, L, NUMBER, SPACE, WHITE, QUOTE, OTHER, END = range(11)

# What the splitter has just read: nothing of the text, a run of letters, numbers
# or other signs, white space (one or more characters, the last a space or not), or
# part of a contraction such as 's or 're that starts at a quote.
START, LETTERS, NUMBERS, SIGNS, SPACE1, WHITE1, SPACES, WHITES, QUOTED, WAIT_E, WAIT_L, CONTRACTED = range(12)

# A word may start at the character just read, or at the one before it, which
# shows only now.
HERE, BEFORE = 1, 2

# Letters lie in the first four planes of Unicode.
PLANES_END = 0x40000

# The end of a text in a row of joined texts; no text can hold half a surrogate pair.
TEXT_END = "\ud800"


def _start_word(kind: int) -> int:
    """The state after the first character of a word."""
    if kind in (LETTER, S, R, E, L):
        return LETTERS
    return {NUMBER: NUMBERS, SPACE: SPACE1, WHITE: WHITE1, QUOTE: QUOTED, OTHER: SIGNS, END: START}[kind]


def _move(state: int, kind: int) -> tuple[int, int]:
    """The next state, and where it shows that a word starts."""
    white, first = kind in (SPACE, WHITE), _start_word(kind)
    run = SIGNS if kind == QUOTE else first  # a quote inside or after a space starts no contraction
    if state in (SPACE1, WHITE1, SPACES, WHITES):
        if white:
            return (SPACES if kind == SPACE else WHITES), 0
        if kind == END or state == WHITE1:
            return first, HERE
        if state == WHITES:
            return first, HERE | BEFORE
        return run, BEFORE if state == SPACES else 0
    if state == QUOTED:
        if kind in (S, R, L):
            return {S: CONTRACTED, R: WAIT_E, L: WAIT_L}[kind], 0
        state = SIGNS
    late = 0
    if state in (WAIT_E, WAIT_L):
        if kind == (E if state == WAIT_E else L):
            return CONTRACTED, 0
        state, late = LETTERS, BEFORE  # no contraction: the letter began a word
    if state in (LETTERS, NUMBERS, SIGNS) and run == state:
        return state, late
    return first, HERE | late


def character_kinds(tokenizer: Tokenizer, block: int = 128) -> np.ndarray:
    """The kind of every code point below ``PLANES_END``, as the tokenizer itself
    splits it from a letter, a number or a sign.

    Python's character database gives a first guess for a block of characters.
    Only if the tokenizer separates what was guessed to be alike, or the block has
    white space, is each of its characters tried.
    """
    kinds = np.full(PLANES_END, WHITE, np.uint8)
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    probes = {LETTER: "a", NUMBER: "1", OTHER: "!"}
    for first in range(0, PLANES_END, block):
        if 0xD800 <= first < 0xE000:  # halves of surrogate pairs, not characters
            continue
        characters = list(map(chr, range(first, first + block)))
        guess = np.array([{"L": LETTER, "N": NUMBER}.get(unicodedata.category(c)[0], OTHER) for c in characters])
        alike = ["".join([probe, *[c for c, g in zip(characters, guess) if g == kind]]) for kind, probe in probes.items()]
        if not any(map(str.isspace, characters)) and all(len(split(a)) == 1 for a in alike):
            kinds[first : first + block] = guess
            continue
        for kind, probe in probes.items():
            pieces = split("".join(f"{probe}{c}\n" for c in characters))
            joined = [at // 3 for _, (at, end) in pieces if end - at == 2 and at % 3 == 0]
            kinds[first : first + block][joined] = kind
    for text, kind in (("stmd", S), ("rv", R), ("e", E), ("l", L), (" ", SPACE), ("'", QUOTE)):
        kinds[[ord(c) for c in text]] = kind
    return kinds


class Splitter:
    """Finds the word starts of texts with a deterministic automaton.

    A text is cut into chunks that are read side by side. As the state in which
    a chunk starts is not known yet, each chunk first yields its state map:
    the state after it for every state before it. Only a few hundred maps can
    arise, so they are numbered, and joining two maps is one look into a table.
    A parallel prefix scan joins the maps of all chunks before each chunk, which
    gives the state to start it in.
    """

    def __init__(self, kinds: np.ndarray, chunk: int = 512, window: int = 1 << 20):
        self.kinds, self.chunk, self.window = kinds, chunk, window
        moves = np.array([[_move(s, k) for k in range(END + 1)] for s in range(CONTRACTED + 1)])
        self.next, self.starts = moves[..., 0].astype(np.uint8), moves[..., 1].astype(np.uint8)
        same = tuple(range(CONTRACTED + 1))
        numbers, maps = {same: 0}, [same]
        letters = [tuple(self.next[:, k].tolist()) for k in range(END + 1)]
        table = []
        for known in maps:  # grows while it is read
            row = []
            for letter in letters:
                joined = tuple(letter[s] for s in known)
                if joined not in numbers:
                    numbers[joined] = len(maps)
                    maps.append(joined)
                row.append(numbers[joined])
            table.append(row)
        self.read = np.array(table, np.uint16)  # map, kind -> map
        self.maps = np.array(maps, np.uint8)  # map, state -> state
        self.join = np.array([[numbers[tuple(b[s] for s in a)] for b in maps] for a in maps], np.uint16)

    def _entry_states(self, kinds: np.ndarray, state: int) -> np.ndarray:
        """The state before each chunk (column), and last the one after all."""
        at = np.zeros(kinds.shape[1], np.uint16)
        for row in kinds:
            at = self.read[at, row]
        step = 1
        while step < len(at):  # prefix scan: each map takes in all maps before it
            at[step:] = self.join[at[:-step], at[step:]]
            step *= 2
        return np.concatenate([[state], self.maps[at, state]]).astype(np.uint8)

    def word_starts(self, text: str) -> np.ndarray:
        """Positions in ``text`` where words start, text ends included."""
        found = np.zeros(len(text) + 1, np.uint8)
        state = START
        for at in range(0, len(text), self.window):
            codes = np.frombuffer(text[at : at + self.window].encode("utf-32-le", "surrogatepass"), "<u4")
            kinds = np.where(codes < PLANES_END, self.kinds[np.minimum(codes, PLANES_END - 1)], OTHER).astype(np.uint8)
            kinds[codes == ord(TEXT_END)] = END
            whole = len(kinds) // self.chunk * self.chunk
            for part in (kinds[:whole].reshape(-1, self.chunk).T, kinds[whole:].reshape(-1, 1)):
                if not part.size:
                    continue
                part = np.ascontiguousarray(part)
                entry = self._entry_states(part, state) if part.shape[1] > 1 else np.array([state, 0], np.uint8)
                now, starts = entry[:-1], np.empty_like(part)
                for i, row in enumerate(part):
                    starts[i] = self.starts[now, row]
                    now = self.next[now, row]
                state = now[-1]
                starts = starts.T.ravel()
                found[at : at + len(starts)] |= starts & HERE
                late = np.flatnonzero(starts & BEFORE) + at - 1
                found[late] = HERE
                at += len(starts)
        return np.flatnonzero(found)


class WordCounter:
    """Counts the tokens of a word with a deterministic transducer over bytes.

    A word's tokens can be found by a non-deterministic machine that guesses
    where each token ends: the words of the vocabulary are its paths, and a
    token may follow another if the tokenizer, given both, keeps them apart.
    Exactly one run reads a word to its end. Here the runs are followed together:
    a state is the set of live runs, each with its last whole token, its place in
    the next one and its number of tokens compared with the run that ends here.
    States and transitions are compiled when a word first needs them and kept;
    ``size`` bounds the number of transitions and that of remembered words.
    """

    def __init__(self, tokenizer: Tokenizer, size: int = 600_000):
        self.size, self.tokenize = size, tokenizer.model.tokenize
        self.characters = byte_characters()
        byte_of = {chr(c): b for b, c in self.characters.items()}
        self.names = {i: name for name, i in tokenizer.get_vocab(with_added_tokens=False).items()}
        self.child: dict[int, int] = {}  # place in the vocabulary's tree << 8 | byte -> place
        self.token, self.inner = [-1], [True]
        for token, name in self.names.items():
            place = 0
            for b in map(byte_of.__getitem__, name):
                self.inner[place] = True
                key = place << 8 | b
                if key not in self.child:
                    self.child[key] = len(self.token)
                    self.token.append(-1)
                    self.inner.append(False)
                place = self.child[key]
            self.token[place] = token
        self.apart: dict[tuple[int, int], bool] = {}
        self._forget()

    def _forget(self) -> None:
        """Starts anew with a machine of one state."""
        self.known: dict[str, int] = {TEXT_END: 0}
        self.states = [((-1, 0, 0),)]
        self.numbers = {self.states[0]: 0}
        self.moves: dict[int, int] = {}  # state << 8 | byte -> next state << 9 | change + 256
        self.apart.clear()

    def _may_follow(self, last: int, token: int) -> bool:
        if last < 0:
            return True
        known = self.apart.get((last, token))
        if known is None:
            both = self.tokenize(self.names[last] + self.names[token])
            known = self.apart[last, token] = len(both) == 2 and both[0].id == last
        return known

    def _compile(self, state: int, byte: int) -> int:
        """The transition of ``state`` on ``byte``."""
        runs, ended = [], None
        for last, place, count in self.states[state]:
            place = self.child.get(place << 8 | byte)
            if place is None:
                continue
            token = self.token[place]
            if ended is None and token >= 0 and self._may_follow(last, token):
                ended = token, count + 1
            if self.inner[place]:
                runs.append((last, place, count))
        token, change = ended
        key = ((token, 0, 0), *[(last, place, count - change) for last, place, count in runs])
        number = self.numbers.setdefault(key, len(self.states))
        if number == len(self.states):
            self.states.append(key)
        move = self.moves[state << 8 | byte] = number << 9 | change + 256
        return move

    def count(self, word: str) -> int:
        known = self.known.get(word)
        if known is not None:
            return known
        if len(self.moves) > self.size:
            self._forget()
        elif len(self.known) > self.size:
            self.known = {TEXT_END: 0}
        state = tokens = 0
        for byte in word.encode():
            move = self.moves.get(state << 8 | byte) or self._compile(state, byte)
            state = move >> 9
            tokens += (move & 511) - 256
        self.known[word] = tokens
        return tokens


class TokenCounter:
    """Counts the tokens that a byte-level BPE tokenizer gives for whole texts."""

    def __init__(self, tokenizer: str, kinds: np.ndarray):
        spec = json.loads(tokenizer)
        loaded = Tokenizer.from_str(tokenizer)
        self.controls = [t["content"] for t in spec["added_tokens"]]
        self.control = re.compile("|".join(map(re.escape, sorted(self.controls, key=len, reverse=True))) or "(?!)")
        self.splitter, self.words = Splitter(kinds), WordCounter(loaded)

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text; a control string inside a text is one token."""
        parts = [self.control.split(t) for t in texts]
        joined = "".join(p + TEXT_END for text in parts for p in text)
        starts = self.splitter.word_starts(joined)
        edges = [*starts.tolist(), len(joined)]
        words = [joined[a:b] for a, b in pairwise(edges)]
        counts = list(map(self.words.known.get, words))
        if None in counts:
            counts = [self.words.count(w) if n is None else n for w, n in zip(words, counts)]
        total = np.concatenate([[0], np.cumsum(np.array(counts, np.int64))])
        closed = np.cumsum([sum(len(p) + 1 for p in text) for text in parts])
        sums = total[np.searchsorted(starts, closed)]
        return np.diff(sums, prepend=0) + [len(p) - 1 for p in parts]


@lru_cache(maxsize=2)
def _counter(tokenizer: str, kinds: bytes) -> TokenCounter:
    """One counter per worker process, so tasks share what it has compiled."""
    return TokenCounter(tokenizer, np.frombuffer(kinds, np.uint8))


def check_supported(tokenizer: str) -> None:
    """Raises ``ValueError`` unless the file is a plain byte-level BPE tokenizer."""
    spec = json.loads(tokenizer)
    split, model = spec["pre_tokenizer"] or {}, spec["model"]
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
    changed = any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
    loose = any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"])
    if not plain or spec["normalizer"] or model["type"] != "BPE" or changed or loose:
        raise ValueError("token counts need a byte-level BPE tokenizer without normalisation")


def count_tokens(documents: DataFrame, tokenizer: str, limit: int, block_characters: int = 4_000_000) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``documents``.

    ``tokenizer`` is the text of a byte-level BPE file; the counts are those of
    the library that reads it, without added special tokens and without a
    maximum length. ``over_limit`` marks texts of more than ``limit`` tokens. NULL
    texts count as empty and have no tokens; NULL and repeated ids stay as they
    are; other columns are ignored. Rows never meet, so nothing is shuffled, and
    texts are read in blocks of about ``block_characters``.
    """
    check_supported(tokenizer)
    kinds = character_kinds(Tokenizer.from_str(tokenizer)).tobytes()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = _counter(tokenizer, kinds)
        for batch in batches:
            texts = batch["text"].tolist()
            blocks = np.cumsum([len(t) for t in texts]) // block_characters
            edges = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(texts)]
            counts = [counter.count(texts[a:b]) for a, b in zip(edges, edges[1:]) if b > a]
            batch["n_tokens"] = np.concatenate(counts or [np.zeros(0, np.int64)])
            yield batch[["doc_id", "n_bytes", "n_tokens"]].astype({"doc_id": "Int64"})

    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select(F.col("doc_id").cast("bigint"), F.octet_length(text).cast("bigint").alias("n_bytes"), text.alias("text"))
    counted = rows.mapInPandas(count, "doc_id bigint, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
