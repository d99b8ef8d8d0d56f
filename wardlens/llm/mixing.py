"""Mixing a corpus to target shares by iterative proportional fitting."""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import sized, stored

log = logging.getLogger(__name__)

OTHER = "other"

# Topics by what a text contains; the first pattern that occurs decides.
TOPICS = {
    "licence": r"(?i)licen[sc]e|copyright",
    "contact": r"@[a-z0-9.-]+\.[a-z]",
    "listing": r" \| ",
}
LANGUAGE_SHARES = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.1, OTHER: 0.05}
TOPIC_SHARES = {"licence": 0.05, "contact": 0.05, "listing": 0.02, OTHER: 0.88}


def topic_of(text: Column, topics: dict[str, str]) -> Column:
    name = F.when(F.lit(False), "")
    for topic, pattern in topics.items():
        name = name.when(text.rlike(pattern), topic)
    return name.otherwise(OTHER)


def _described(documents: DataFrame, languages: list[str], topics: dict[str, str]) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    known = F.when(F.col("lang").isin(languages), F.col("lang")).otherwise(OTHER)
    return documents.withColumns(
        {
            "_source": F.coalesce(F.col("source"), F.lit("")),
            "_lang": known,
            "_topic": topic_of(text, topics),
            "_tokens": F.regexp_count(text, F.lit(r"\S+")).cast("bigint"),
        }
    )


def fit_weights(
    cells: DataFrame, languages: dict[str, float], topics: dict[str, float], power: float, rounds: int, tolerance: float
) -> tuple[DataFrame, np.ndarray]:
    """Source factors (stored ``_source, scale``) and the factor of each pair of
    language and topic, such that weighted token shares meet all marginals.

    ``cells`` has the tokens of each source, language and topic. A source's
    target is its token count to the ``power``, as a share. Sources may be many:
    they stay in Spark, one row each with the tokens of its pairs. A round rakes
    the sources to their targets, adds up the pairs and then rakes these few sums
    to the language and topic shares. Values without any tokens are left out of
    the targets. Shares that contradict each other, such as a source whose only
    language has a share of zero, can't all be met; a warning then tells how far off they are.
    """
    pairs = [(a, b) for a in languages for b in topics]
    index = F.create_map(*[F.lit(x) for i, (a, b) in enumerate(pairs) for x in (f"{a}\n{b}", i)])
    cell = F.struct(index[F.concat_ws("\n", "_lang", "_topic")].alias("pair"), F.col("tokens").cast("double").alias("tokens"))
    by_source = cells.filter("tokens > 0").groupBy("_source").agg(F.collect_list(cell).alias("pairs"), F.sum("tokens").alias("sum"))
    by_source = stored(by_source.withColumn("target", F.pow("sum", F.lit(power))))
    total = by_source.agg(F.sum("target")).collect()[0][0] or 1.0
    factors = np.ones((len(languages), len(topics)))

    def scaled() -> DataFrame:
        factor = F.array(*[F.lit(float(f)) for f in factors.ravel()])
        mass = F.aggregate("pairs", F.lit(0.0), lambda s, c: s + c["tokens"] * F.get(factor, c["pair"]))
        # A source whose pairs all have a share of zero is left out.
        return by_source.withColumn("mass", mass).withColumn("scale", F.when(F.col("mass") > 0, F.col("target") / total / F.col("mass")).otherwise(0.0))

    for _ in range(rounds):
        each = scaled().select("scale", F.explode("pairs").alias("c"))
        sums = np.zeros(factors.size)
        for pair, mass in each.groupBy("c.pair").agg(F.sum(F.col("scale") * F.col("c.tokens"))).collect():
            sums[pair] = mass
        mass = sums.reshape(factors.shape) * factors
        error = 0.0
        for axis, shares in ((1, languages), (0, topics)):
            have = mass.sum(axis=axis)
            want = np.where(have > 0, list(shares.values()), 0.0)
            want = want / (want.sum() or 1.0)
            ratio = np.divide(want, have, out=np.ones_like(have), where=have > 0)
            error = max(error, np.abs(have - want).max())
            ratio = ratio[:, None] if axis else ratio[None, :]
            mass, factors = mass * ratio, factors * ratio
        if error < tolerance:
            break
    else:
        log.warning("weights miss a language or topic share by %.4f after %d rounds", error, rounds)
    return stored(scaled().select("_source", "scale")), factors


def calibrate(cells: DataFrame, weight: Column, share: float) -> float:
    """The multiplier c for which keeping each token with probability
    min(1, c * weight) keeps ``share`` of all tokens in expectation.

    Each pass tries a grid of multipliers at once over the cells.
    """
    cells = stored(cells.select("tokens", weight.alias("w")))
    top, total = cells.agg(F.max(F.when(F.col("w") > 0, 1.0 / F.col("w"))), F.sum("tokens")).collect()[0]
    if not total or not top:
        return 1.0
    low, high = 0.0, top
    for _ in range(6):
        grid = np.linspace(low, high, 17)
        kept = cells.agg(*[F.sum(F.col("tokens") * F.least(F.lit(1.0), F.col("w") * float(c))) for c in grid]).collect()[0]
        at = int(np.searchsorted(np.array(kept, float), share * total))
        low, high = grid[max(at - 1, 0)], grid[min(at, 16)]
    return float(high)


def mix(
    documents: DataFrame,
    share: float = 0.5,
    languages: dict[str, float] | None = None,
    topics: dict[str, str] | None = None,
    topic_shares: dict[str, float] | None = None,
    power: float = 0.5,
    seed: int = 7,
    rounds: int = 50,
    tolerance: float = 1e-4,
) -> DataFrame:
    """``documents`` with ``topic``, ``n_tokens``, ``weight``, ``probability``
    and ``kept``, a sample whose token shares approach the targets.

    Token weights are raked to three marginals: sources to their tokens to the
    ``power``, languages and topics to the given shares, which also have an entry
    ``other`` for all further values and NULL. Each document is then kept with
    probability min(1, c * weight), with c set so that ``share`` of all tokens
    remains; a group whose probability reaches 1 stays whole and may fall short
    of its target; :func:`shares` tells by how much. A share of 0 drops all that
    it names. The draw is a seeded hash of ``doc_id``, so equal ids share their
    fate and a repeated run agrees. Rows without an id are drawn one by one, by
    their place in the input. Documents without words have weight 1. Input columns with the names of new ones are replaced.
    """
    languages, topic_shares = languages or LANGUAGE_SHARES, topic_shares or TOPIC_SHARES
    topics = TOPICS if topics is None else topics
    rows = _described(documents, [x for x in languages if x != OTHER], topics)
    cells = stored(rows.groupBy("_source", "_lang", "_topic").agg(F.sum("_tokens").alias("tokens")))
    sources, factors = fit_weights(cells, languages, topic_shares, power, rounds, tolerance)
    total = cells.agg(F.sum("tokens")).collect()[0][0] or 1
    names = [f"{a}\n{b}" for a in languages for b in topic_shares]
    factor = F.create_map(*[F.lit(x) for n, f in zip(names, factors.ravel()) for x in (n, float(f))])
    weight = F.coalesce(F.col("scale") * factor[F.concat_ws("\n", "_lang", "_topic")] * F.lit(float(total)), F.lit(1.0))
    sources = sized(sources)
    c = calibrate(cells.filter("tokens > 0").join(sources, "_source", "left"), weight, share)
    hashed = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(2**53)) / F.lit(float(2**53))
    rows = rows.withColumn("_draw", F.when(F.col("doc_id").isNull(), F.rand(seed)).otherwise(hashed))
    new = ["topic", "n_tokens", "weight", "probability", "kept"]
    plain = [x for x in documents.columns if x not in new]
    weighted = rows.join(sources, "_source", "left").select(
        *plain, F.col("_topic").alias("topic"), F.col("_tokens").alias("n_tokens"), weight.alias("weight"), "_draw"
    )
    weighted = weighted.withColumn("probability", F.least(F.lit(1.0), F.col("weight") * c))
    return weighted.withColumn("kept", F.col("_draw") < F.col("probability")).drop("_draw")


def shares(mixed: DataFrame) -> DataFrame:
    """How the result of :func:`mix` is made up: for each ``value`` of each
    ``marginal`` (source, lang, topic) its share of all tokens, of the weighted
    ones, which is its target unless the targets contradict each other, and of
    those expected in the sample and found there."""
    tokens, weighted = F.col("n_tokens").cast("double"), F.col("n_tokens") * F.col("weight")
    sums = {"before": tokens, "target": weighted, "expected": tokens * F.col("probability"), "sampled": F.when(F.col("kept"), tokens).otherwise(0.0)}
    names = ["source", "lang", "topic"]
    counted = stored(mixed.groupBy(*names).agg(*[F.sum(x).alias(n) for n, x in sums.items()]))
    total = counted.agg(*[F.sum(n).alias(n) for n in sums]).first()
    value = F.explode(F.array(*[F.struct(F.lit(n).alias("marginal"), F.col(n).alias("value")) for n in names])).alias("m")
    by_value = counted.select(value, *sums).groupBy("m.marginal", "m.value").agg(*[F.sum(n).alias(n) for n in sums])
    return by_value.select("marginal", "value", *[F.try_divide(n, F.lit(total[n])).alias(n) for n in sums])
