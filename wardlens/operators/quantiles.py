"""Exact order statistics per group without gathering a group in one task.

``percentile_disc`` keeps every distinct value of a group in one aggregation
buffer, which fails when one group holds a third of a very large table. Here a
rank is found by histogram refinement instead: each pass is an ordinary grouped
aggregate of ``(group, bucket)`` counts with partial aggregation, and narrows
each interval to the one bucket that holds the wanted rank. The interval ends
are actual values and always fall into different buckets, so every pass
shrinks the interval; a table of bills finishes in two or three passes.

The intervals are a table themselves, one row per group and rank. The driver
never holds more than a fixed number of them.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import shared_dir

BUCKETS = 4096
# Interval tables up to this many rows are kept as local rows and broadcast to
# the scan; larger ones are stored in the checkpoint folder and may shuffle.
LOCAL_ROWS = 20_000


def _settled(df: DataFrame) -> DataFrame:
    """``df`` computed once, as local rows if it is small."""
    rows = df.limit(LOCAL_ROWS + 1).toArrow()
    return df.sparkSession.createDataFrame(rows, df.schema) if rows.num_rows <= LOCAL_ROWS else df.checkpoint()


def exact_rank_values(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    fractions: Mapping[str, float | int],
    also: Mapping[str, Column] | None = None,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Per group of ``keys`` and entry ``name: fraction``: the smallest non-NULL
    ``value`` v such that at least ``fraction`` of the group's values are <= v.

    0.5 gives the lower median (for 1, 2, 3, 10 it is 2). An int instead of a
    fraction is the wanted rank itself, from 1 to the number of values. Whole numbers stay
    exact; other values are read as doubles, where NaN is the largest. Groups
    without a value are absent, unless ``also`` is given: then every group is
    returned, together with the aggregates in ``also``, which may use any column
    of ``df`` and the value as ``_x``, and come from the same first pass.
    """
    shared_dir(df.sparkSession)
    keys, also = list(keys), dict(also or {})
    whole = isinstance(df.schema[value].dataType, T.IntegralType)
    rows = df.withColumn("_x", F.col(value).cast("bigint" if whole else "double"))
    x, lo, hi = F.col("_x"), F.col("_lo"), F.col("_hi")
    # NaN and the infinities have no place in a histogram. They sort after and
    # before all other values, so counting them settles their ranks.
    finite = x if whole else F.when(~F.isnan(x) & (F.abs(x) < math.inf), x)
    groups = _settled(
        rows.groupBy(*keys)
        .agg(
            F.count("_x").alias("_n"),
            F.count(finite).alias("_finite"),
            F.count_if(x == -math.inf).alias("_lowest"),
            F.count_if(x == math.inf).alias("_highest"),
            F.min(finite).alias("_lo"),
            F.max(finite).alias("_hi"),
            F.struct(F.lit(0), *[aggregate.alias(name) for name, aggregate in also.items()]).alias("_also"),
        )
    )

    def rank(fraction: float | int) -> Column:
        if isinstance(fraction, int):
            return F.lit(fraction).cast("bigint")
        return F.greatest(F.ceil(F.col("_n") * F.lit(Decimal(str(fraction)))).cast("bigint"), F.lit(1))

    wanted = [F.struct(F.lit(name).alias("_name"), (rank(f) - F.col("_lowest")).alias("_rank")) for name, f in fractions.items()]
    ranks = groups.filter("_n > 0").withColumn("_wanted", F.explode(F.array(*wanted))).select("*", "_wanted.*")
    if not whole:
        place, last = F.col("_rank"), F.col("_finite")
        outside = (
            F.when(place < 1, -math.inf)
            .when(place > last + F.col("_highest"), math.nan)
            .when(place > last, math.inf)
        )
        ranks = ranks.withColumns({"_lo": F.coalesce(outside, lo), "_hi": F.coalesce(outside, hi)})
    columns = [*keys, "_name", "_rank", "_lo", "_hi"]
    found = ranks.select(*columns)

    data = rows.filter(finite.isNotNull()).select(*keys, "_x")
    while open_rows := found.filter(lo < hi).count():
        renamed = found.filter(lo < hi).withColumnsRenamed({k: f"_s_{k}" for k in keys})
        inside = (x >= lo) & (x <= hi)
        for k in keys:
            inside = inside & data[k].eqNullSafe(F.col(f"_s_{k}"))
        joined = data.join(F.broadcast(renamed) if open_rows <= LOCAL_ROWS else renamed, inside)
        # Halves keep the width finite even for the widest range.
        width = hi * 0.5 - lo * 0.5
        spread = F.least(F.floor((x * 0.5 - lo * 0.5) / width * buckets).cast("int"), F.lit(buckets - 1))
        # Ends too close for a width still fall into two buckets.
        bucket = F.when(width > 0, spread).otherwise((x > lo).cast("int"))
        counts = joined.groupBy(*keys, "_name", "_rank", bucket.alias("_bucket")).agg(
            F.count("*").alias("_count"), F.min("_x").alias("_lo"), F.max("_x").alias("_hi")
        )
        before = F.expr(
            f"sum(_count) OVER (PARTITION BY {', '.join(f'`{k}`' for k in [*keys, '_name'])} ORDER BY _bucket) - _count"
        )
        narrowed = (
            counts.withColumn("_before", before)
            .filter("_rank > _before AND _rank <= _before + _count")
            .withColumn("_rank", F.col("_rank") - F.col("_before"))
        )
        found = _settled(found.filter(~(lo < hi)).union(narrowed.select(*columns)))

    values = [F.max(F.when(F.col("_name") == name, lo)).alias(name) for name in fractions]
    if not also:
        return found.groupBy(*keys).agg(*values, F.count("*").alias("_n")).filter("_n > 0").drop("_n")
    both = found.select(*keys, "_name", "_lo").unionByName(groups.select(*keys, "_also"), allowMissingColumns=True)
    merged = both.groupBy(*keys).agg(*values, F.first("_also", ignorenulls=True).alias("_also"))
    return merged.select(*keys, *fractions, *[F.col("_also")[name].alias(name) for name in also])


def exact_rank_value(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    fraction: float = 0.5,
    name: str = "median",
    also: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One order statistic per group; see :func:`exact_rank_values`."""
    return exact_rank_values(df, keys, value, {name: fraction}, also)
