"""Quality rules applied as a short-circuit cascade, written in DataFrame functions."""

from __future__ import annotations

import time
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# Rows on which the rules' costs and selectivities are estimated, how often each
# row is judged per timing, and timings per rule, of which the fastest counts.
# They decide only the order of the rules, never a verdict.
SAMPLE_ROWS = 1000
COPIES = 8
TIMINGS = 3


@dataclass(frozen=True)
class Rule:
    """A named reason to reject a document, with its estimates from a sample:
    the time it takes, and the share it rejects of what earlier rules leave."""

    name: str
    rejects: Column
    seconds: float = 0.0
    share: float = 0.0


def default_rules() -> list[Rule]:
    """Rules for junk that the base counts do not reject.

    They read ``text`` and the counts of :func:`with_counts`.
    """
    text = F.coalesce("text", F.lit(""))
    return [
        Rule("symbols", F.col("n_symbols") * 4 > F.col("n_words")),
        Rule("word length", ~(F.col("word_chars") / F.col("n_words")).between(2, 20)),
        Rule("capitals", _count_of(r"\p{Lu}", text) * 2 > F.col("word_chars")),
        Rule("marked words", F.regexp_count(text, F.lit(r"([*#$%&!?=~])\1\1(?:\s|$)")) * 4 > F.col("n_words")),
        Rule("table cells", F.regexp_count(text, F.lit(r"[|\t]")) * 4 > F.col("n_words")),
        Rule("shouting marks", _count_of("!?", text) * 2 > F.col("n_words")),
        Rule("digits", _count_of("0-9", text) * 2 > F.col("word_chars")),
    ]


def _count_of(characters: str, text: Column) -> Column:
    return F.length(F.regexp_replace(text, f"[^{characters}]+", ""))


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Words covered by five-word windows that occur twice or more.

    Windows are compared by 64-bit hash. Sorted by hash, equal windows are
    neighbours; the covered words are then counted along the start positions of
    the repeated ones, each start adding five words or those up to the next.
    """

    def covered(starts: Column) -> Column:
        def step(done: Column, start: Column) -> Column:
            new = start + WINDOW - F.greatest(start, done["end"])
            return F.struct((done["sum"] + new).alias("sum"), (start + WINDOW).alias("end"))

        first = F.struct(F.lit(0).alias("sum"), F.lit(0).alias("end"))
        return F.aggregate(starts, first, step, lambda done: done["sum"])

    def repeated(windows: Column) -> Column:
        def twin(w: Column, i: Column) -> Column:
            before = (i > 0) & (F.get(windows, i - 1)["h"] == w["h"])
            return before | F.coalesce(F.get(windows, i + 1)["h"] == w["h"], F.lit(False))

        return covered(F.array_sort(F.transform(F.filter(windows, twin), lambda w: w["at"])))

    def from_hashes(h: Column) -> Column:
        pairs = F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at")))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(_let(F.sort_array(pairs), repeated))

    # A window's hash joins those of its first and its last three words.
    def threes(one: Column) -> Column:
        return F.transform(one, lambda x, i: F.xxhash64(x, F.get(one, i + 1), F.get(one, i + 2)))

    def fives(three: Column) -> Column:
        starts = F.slice(three, F.lit(1), F.size(three) - WINDOW + 1)
        return F.transform(starts, lambda x, i: F.xxhash64(x, F.get(three, i + 2)))

    hashes = _let(_let(F.transform(words, lambda w: F.xxhash64(w)), threes), fives)
    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(_let(hashes, from_hashes))


def with_counts(documents: DataFrame) -> DataFrame:
    """Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` (all bigint) over the whole text; NULL text has none.

    Columns of these names that the input already has are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def from_words(words: Column) -> Column:
        return F.struct(
            F.size(words).alias("n_words"),
            F.length(F.array_join(words, "")).alias("word_chars"),
            repeated_words(words).alias("n_repeat_words"),
        )

    counted = documents.withColumn("_words", _let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), from_words))
    counts = {
        "n_words": F.col("_words.n_words"),
        "word_chars": F.col("_words.word_chars"),
        "n_symbols": _count_of(SYMBOLS, text),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_repeat_words": F.col("_words.n_repeat_words"),
    }
    return counted.withColumns({name: value.cast("bigint") for name, value in counts.items()}).drop("_words")


def base_failed() -> Column:
    """Too few words, or too many of them inside repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT)


def by_rejection_per_cost(rules: list[Rule], verdicts: list[tuple[bool, ...]]) -> list[Rule]:
    """The rules in the order in which a cascade should apply them.

    ``verdicts`` has a row per sample document that tells which rules reject it. The
    next rule is always the one that rejects most of the documents still left
    per second, so a rule that only repeats an earlier one's verdicts comes late.
    """
    found, left, waiting = [], verdicts, dict(enumerate(rules))
    while waiting:
        rejected = {i: sum(v[i] for v in left) for i in waiting}
        i = min(waiting, key=lambda i: (-rejected[i] / waiting[i].seconds, waiting[i].seconds))
        found.append(replace(waiting.pop(i), share=rejected[i] / max(len(left), 1)))
        left = [v for v in left if not v[i]]
    return found


def ordered(documents: DataFrame, rules: list[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by falling rejection per cost, as estimated on a sample.

    The sample is about ``sample_rows`` rows drawn from the whole table, less
    those that the base rules reject. Each rule's cost is its time over the
    sample, less that of a rule that does nothing.
    """
    spark = documents.sparkSession
    share = min(1.0, sample_rows / max(documents.count(), 1))
    drawn = with_counts(documents.select("text").sample(share, seed=1))
    rows = drawn.filter(~base_failed()).collect()
    if not rows:
        return rules
    sample = spark.createDataFrame(pa.Table.from_pylist([r.asDict() for r in rows])).coalesce(1).cache()
    copies = sample.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(COPIES))))

    def seconds(rejects: Column) -> float:
        job, times = copies.select(F.count_if(rejects)), []
        for _ in range(TIMINGS):
            start = time.perf_counter()
            job.collect()
            times.append(time.perf_counter() - start)
        return min(times)

    try:
        verdicts = [tuple(v) for v in sample.select(*[F.coalesce(x.rejects, F.lit(False)).alias(x.name) for x in rules]).collect()]
        idle = seconds(F.col("n_words") < 0)
        timed = [replace(x, seconds=max(seconds(x.rejects) - idle, 1e-3)) for x in rules]
    finally:
        sample.unpersist()
    return by_rejection_per_cost(timed, verdicts)


def apply_rules(documents: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """``documents`` with its counts, ``base_failed`` and ``kept``.

    A document that fails the base rules is not kept; the others pass through
    the rules in the order of :func:`ordered`, where the first that rejects
    ends the cascade. The order changes only the cost, not the verdict. NULL
    and empty texts have no words and fail. All columns and rows of the input
    stay, repeated rows too; an empty table stays empty.
    """
    rules = ordered(documents, default_rules() if rules is None else rules)
    verdict = F.when(F.col("base_failed"), False)
    for rule in rules:
        verdict = verdict.when(rule.rejects, False)
    return with_counts(documents).withColumn("base_failed", base_failed()).withColumn("kept", verdict.otherwise(True))
