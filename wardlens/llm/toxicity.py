"""Toxicity scores that see through disguised spelling.

Disguised words are treated as a clean word sent through a noisy channel, which
swaps letters for look-alikes, repeats letters and puts separators between
them. A Viterbi search over each word's lattice of possible letters finds the
reading that a character model of the corpus makes likeliest.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import stored
from .labelled import SAMPLE_DOCUMENTS, labelled_sample

LETTERS = "abcdefghijklmnopqrstuvwxyz"
BASE = len(LETTERS) + 1  # 0 stands for a word's edge
LOOK_ALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i",
    "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "*": LETTERS, "#": LETTERS,
}
SWAP, MASK, REPEAT, SEPARATE, DROP_MARK, DROP_DIGIT = 0.5, 2.0, 0.7, 0.5, 4.0, 20.0

EDGES = " \t\n\r\x0b\x0c.,;:!?\"'()[]{}<>|-_*#$%&+=/\\~`"
SENTENCE = " \t\n\r\x0b\x0c.,;:?\"'"
# Four or more single letters or look-alikes with separators between them.
SPACED = re.compile(r"(?<!\S)(?:[^\W_]|[@$!|+(€£])(?:[\s.\-_*]+(?:[^\W_]|[@$!|+(€£])){3,}(?![^\s.,!?])")
BETWEEN = re.compile(r"[\s.\-_*]+")
REPEATED = re.compile(r"(.)\1\1")
HALF = re.compile(r"[^\W\d_]")

PREFIXES = (4, 5, 6)
CLEAN_TEXTS = 1
CLEAN_SHARE = 0.02
# Texts that a term or a known word must occur in, and the share of chance finds
# that may be among the terms.
LEAST_TEXTS = 3
CHANCE = 0.01
# Counts the texts themselves among the terms.
ANY = ("", 0)
# Kind of the words that are too short to be terms.
SHORT = 2
# Score of a document without any sign of toxicity.
FLOOR = 0.02


def _codes() -> np.ndarray:
    """Letter numbers of all Latin-1 characters; accents are dropped."""
    import unicodedata

    plain = [unicodedata.normalize("NFD", chr(i))[0].lower() for i in range(256)]
    return np.array([LETTERS.find(c) + 1 for c in plain], np.int64)


def count_characters(documents: DataFrame) -> np.ndarray:
    """Counts of all letter triples over every whole text, word edges included.

    Each task sends the counts of its own texts; there are at most 27^3 triples.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes, total = _codes(), np.zeros(BASE**3, np.int64)
        for batch in batches:
            for text in batch["text"]:
                raw = f"  {text or ''}  ".encode("latin-1", "replace")
                c = codes[np.frombuffer(raw, np.uint8)]
                total += np.bincount((c[:-2] * BASE + c[1:-1]) * BASE + c[2:], minlength=BASE**3)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"triple": used, "n": total[used]})

    rows = documents.select("text").mapInPandas(count, "triple int, n bigint").groupBy("triple").agg(F.sum("n").alias("n"))
    counts = np.zeros(BASE**3)
    for triple, n in rows.collect():
        counts[triple] = n
    return counts


def character_costs(counts: np.ndarray) -> np.ndarray:
    """Negative log-probability of a letter after two others, smoothed by the
    probability after one."""
    triples = counts.reshape(BASE, BASE, BASE)
    pairs = triples.sum(axis=0) + 0.1
    pairs = pairs / pairs.sum(axis=1, keepdims=True)
    return -np.log((triples + 5 * pairs) / (triples.sum(axis=2, keepdims=True) + 5))


def readings(word: str, costs: np.ndarray, table: list, repeats: bool = True, drops: bool = True) -> str:
    """The likeliest clean spelling of a disguised word.

    Every character offers letters at a price: itself, its look-alikes, or
    nothing if it repeats the letter before it or separates. The states of the
    search are the last two letters, at most 27^2, and all of them are kept.
    ``table`` is ``costs`` as lists. Without ``repeats`` no letter is a repetition;
    without ``drops`` every look-alike stands for a letter.
    """
    # The letters read so far are links to the letters before them.
    best: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    for c in word:
        reached: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        letter = LETTERS.find(c) + 1
        masked = len(LOOK_ALIKES.get(c, "")) > 2
        options = [(letter, 0.0)] if letter else [(LETTERS.find(x) + 1, SWAP) for x in LOOK_ALIKES.get(c, "")]
        dropped = SEPARATE if not options else math.inf if not drops else DROP_DIGIT if c.isdigit() else DROP_MARK
        if masked:
            options = []
            before = np.full((BASE, BASE), np.inf)
            for state, (cost, _) in best.items():
                before[state] = cost
            after = before[:, :, None] + costs
            origin, least = after.argmin(axis=0).tolist(), after.min(axis=0).tolist()
            for b in {b for _, b in best}:
                for o in range(1, BASE):
                    reached[b, o] = (least[b][o] + MASK, (best[origin[b][o], b][1], o))
        for (a, b), (cost, read) in best.items():
            steps = [((b, o), cost + price + table[a][b][o], (read, o)) for o, price in options]
            if not letter:
                steps.append(((a, b), cost + dropped, read))
            elif letter == b and repeats:
                steps.append(((a, b), cost + REPEAT, read))
            for state, price, said in steps:
                if state not in reached or price < reached[state][0]:
                    reached[state] = (price, said)
        best = reached
    _, read = min(((cost + table[a][b][0], read) for (a, b), (cost, read) in best.items()), key=lambda x: x[0])
    letters = []
    while read:
        read, o = read
        letters.append(LETTERS[o - 1])
    return "".join(reversed(letters))


class Reader:
    """Words of texts as they were meant. ``words`` counts the known ones."""

    def __init__(self, costs: np.ndarray, words: dict[str, int] | None = None):
        self.costs, self.table = costs, costs.tolist()
        self.new_word = math.log(sum((words or {}).values()) + 1)
        self.words = {w: self.new_word - math.log(n) for w, n in (words or {}).items()}
        self.longest = max(map(len, self.words), default=0)

    def split(self, run: str) -> list[str]:
        """The likeliest words of a run of single characters.

        Each gap is either nothing or a word's edge. A known word costs what its
        count says; a new one costs more than any known word, and its letters.
        """
        if not run.isalpha():
            run = readings(run, self.costs, self.table, repeats=False)
        # Up to each letter: the least cost if a word ends there, and if a new
        # word goes on there, each with the place where its last word starts.
        ends, a, b = [(0.0, 0)], 0, 0
        new = (math.inf, 0)
        for i, c in enumerate(run):
            o = LETTERS.find(c) + 1
            new = min(new, (ends[i][0] + self.new_word, i))
            new = (new[0] + self.table[a][b][o], new[1])
            a, b = b, o
            known = [(ends[j][0] + self.words[w], j) for j in range(max(0, i + 1 - self.longest), i + 1) if (w := run[j : i + 1]) in self.words]
            ends.append(min([new, *known]))
        found, end = [], len(run)
        while end:
            start = ends[end][1]
            found.append(run[start:end])
            end = start
        return found[::-1]

    def forms(self, token: str) -> tuple[str, ...]:
        """A token without marks at its ends and, if its spelling looks
        disguised, its likeliest readings with and without idle marks."""
        plain = token.strip(EDGES)
        bare = token.strip(SENTENCE)
        # One or two marks at an end may be letters; longer runs are decoration.
        lettered = bare != plain and len(bare) - len(plain) < 3 and ("$" in bare or "@" in bare or bare[0] in "!|")
        if plain.isalpha() and not lettered and not REPEATED.search(plain):
            return (plain,)
        if not HALF.search(bare) or "@" in plain and "." in plain:
            return (plain,)
        spelled = {bare if lettered else plain, plain}
        return (plain, *{readings(x, self.costs, self.table, drops=d) for x in spelled for d in (True, False)})

    def tokens(self, text: str | None) -> set[str]:
        """Distinct tokens, with the words of spelled-out runs put together."""
        text = (text or "").lower()
        found = set(text.split())
        for run in SPACED.findall(text):
            found.update(self.split(BETWEEN.sub("", run)))
        return found


def terms(form: str) -> Iterator[tuple[str, int]]:
    """What a word can be recognised by: itself (0) and its first letters (1)."""
    if len(form) > 2:
        yield form, 0
        for n in PREFIXES:
            if len(form) > n:
                yield form[:n], 1


@dataclass
class ToxicityModel:
    """Character costs, the probability that a document with a term is toxic, and
    the number of sample texts with each word."""

    costs: np.ndarray
    lexicon: dict[tuple[str, int], float]
    words: dict[str, int]


def least_shingle(text: Column) -> Column:
    """The smallest hash of a text's three-word shingles. Two texts agree in it
    with a probability equal to the share of shingles they have in common, so
    most near copies do, and different texts hardly ever."""

    def least(words: Column) -> Column:
        return F.array_min(F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))))

    return F.transform(F.array(F.split(text, r"\s+")), least)[0]


def least_evidence(counts: dict[float, int]) -> float:
    """The evidence from which on at most a share of ``CHANCE`` of all terms are
    expected to be there by chance.

    ``counts`` has the number of terms tried by their evidence e, which a
    term without any meaning reaches with a probability of at most exp(-e).
    """
    tried, found, least = sum(counts.values()), 0, math.inf
    for e in sorted(counts, reverse=True):
        found += counts[e]
        if tried * math.exp(-e) <= CHANCE * found:
            least = e
    return least


def train(documents: DataFrame, labels: DataFrame, target: str, training: Column, rows: int = SAMPLE_DOCUMENTS) -> ToxicityModel:
    """Character counts from all ``documents``, and terms that mark toxic ones
    from at most ``rows`` labelled documents.

    A term counts once for near copies that :func:`least_shingle` groups. It is kept if at most one of its
    texts, and one more in fifty, is clean, and if so many toxic ones are
    unlikely by chance, given the number of terms tried. Neither test depends on how
    common other toxic terms are, so small languages keep theirs.
    """
    costs = character_costs(count_characters(documents))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader, seen = Reader(costs), Counter()

        def flush() -> pd.DataFrame:
            out = pd.DataFrame([(*t, y, n) for (t, y), n in seen.items()], columns=["term", "prefix", "label", "n"])
            seen.clear()
            return out

        for batch in batches:
            for text, label in zip(batch["text"], batch[target]):
                forms = {form for token in reader.tokens(text) for form in reader.forms(token)}
                found = {t for form in forms for t in terms(form)} | {(form, SHORT) for form in forms if 0 < len(form) < 3} | {ANY}
                seen.update((t, int(label > 0)) for t in found)
                if len(seen) > 500_000:
                    yield flush()
        if seen:
            yield flush()

    plain = documents.select(F.col("doc_id").cast("bigint"), "text")
    sample = labelled_sample(plain, labels, target, training, rows).select("text", target).dropDuplicates()
    sample = sample.groupBy(least_shingle(F.coalesce("text", F.lit(""))).alias("_group"), target).agg(F.min("text").alias("text"))
    counted = sample.select("text", target).mapInPandas(count, "term string, prefix int, label int, n bigint")
    bad, all_ = F.sum(F.col("n") * F.col("label")), F.sum("n")
    counted = stored(counted.groupBy("term", "prefix").agg(bad.alias("bad"), all_.alias("n")))
    known = counted.filter("prefix <> 1 and term rlike '^[a-z]+$'").filter(F.col("n") >= LEAST_TEXTS)
    words = {r["term"]: r["n"] for r in known.collect()}
    total = counted.filter("term = ''").first()
    if not total or not 0 < total["bad"] < total["n"]:
        return ToxicityModel(costs, {}, words)
    usual, share = total["bad"] / total["n"], F.col("bad") / F.col("n")
    clean = F.when(share < 1, (1 - share) * F.ln((1 - share) / (1 - usual))).otherwise(0.0)
    evidence = F.when(share > usual, F.col("n") * (share * F.ln(share / usual) + clean)).otherwise(0.0)
    tried = counted.filter((F.col("prefix") != SHORT) & (F.col("term") != "") & (F.col("n") >= LEAST_TEXTS))
    tried = tried.withColumn("evidence", F.floor(evidence * 10) / 10)
    least = least_evidence({float(e): n for e, n in tried.groupBy("evidence").count().collect()})
    marks = (F.col("n") - F.col("bad") <= CLEAN_TEXTS + CLEAN_SHARE * F.col("n")) & (F.col("evidence") >= F.lit(least))
    strong = tried.filter(marks).collect()
    return ToxicityModel(costs, {(r["term"], r["prefix"]): (r["bad"] + 0.1) / (r["n"] + 1) for r in strong}, words)


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every document, from its whole text.

    The terms found count as independent signs of toxicity. Documents without
    any, empty and NULL texts among them, get a low constant score.
    """
    shared = documents.sparkSession.sparkContext.broadcast((model.costs, model.lexicon, model.words))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        costs, lexicon, words = shared.value
        whole = {t: p for (t, prefix), p in lexicon.items() if not prefix}
        starts = {t: p for (t, prefix), p in lexicon.items() if prefix}
        reader, known = Reader(costs, words), {}

        def evidence(token: str) -> float:
            best = 0.0
            for form in reader.forms(token):
                best = max(best, whole.get(form, 0.0), *[starts.get(form[:n], 0.0) if len(form) > n else 0.0 for n in PREFIXES])
            return best

        for batch in batches:
            scores = []
            for text in batch["text"]:
                clean = 1.0 - FLOOR
                for token in reader.tokens(text):
                    p = known.get(token)
                    if p is None:
                        p = known[token] = evidence(token)
                    if p:
                        clean *= 1.0 - p
                scores.append(1.0 - clean)
                if len(known) > 500_000:
                    known.clear()
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": np.array(scores, float)})

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(run, "doc_id bigint, score double")
