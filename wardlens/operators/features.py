"""Feature engineering for the cost models: category codes, vectors, scaling, splits.

Fitting reads only aggregates (category counts, per-position means and
deviations, bucket counts) back to the driver; every per-row step is a Spark
expression or a join with a small code table.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import lookup
from ..session import shared_dir

WIDE_CATEGORIES = ("gender", "blood_type", "medical_condition", "insurance_provider", "admission_type")
WIDE_NUMERIC = ("age", "room_number", "length_of_stay")
NARROW_CATEGORIES = ("gender", "medical_condition", "admission_type")
SPLIT_COLUMNS = ("age", "gender", "medical_condition", "admission_type", "billing_amount", "length_of_stay")


def category_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per (column_name, label) over the given columns, NULL labels included."""
    stacked = df.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("label")) for c in cols]))
    )
    return stacked.groupBy("column_name", "label").agg(F.count(F.lit(1)).alias("rows"))


# Labels that one task ranks at most; more are ranked in ranges, side by side.
LABELS_PER_TASK = 1_000_000


def category_codes(df: DataFrame, cols: Sequence[str], order: str = "frequency", labels_per_task: int = LABELS_PER_TASK) -> DataFrame:
    """Code table ``column_name, label, code, rows`` for categorical columns.

    ``frequency``: codes from 0 by descending row count, ties by label in
    code-point order. ``alphabet``: codes from 0 in code-point order. Each
    column also gets a NULL label whose code is its number of distinct values,
    used for NULL and unseen values.

    The labels are counted once and kept in the shared folder. Up to
    ``labels_per_task`` of them are numbered column by column; more are sorted into
    ranges of about that size, which are numbered side by side and moved up by the
    number of labels in the ranges before them.
    """
    keys = {"frequency": [F.col("rows").desc(), F.col("label")], "alphabet": [F.col("label")]}
    if order not in keys:
        raise ValueError(f"unknown order {order!r}")
    spark = df.sparkSession
    shared_dir(spark)
    counts = category_counts(df, cols).filter(F.col("label").isNotNull()).checkpoint()
    sizes = {r["column_name"]: r["count"] for r in counts.groupBy("column_name").count().collect()}
    ranges = math.ceil(sum(sizes.values()) / labels_per_task)
    if ranges > 1:
        sort = ["column_name", *keys[order]]
        counts = counts.repartitionByRange(ranges, *sort).withColumn("_range", F.spark_partition_id()).checkpoint()
        held = counts.groupBy("column_name", "_range").count()  # one row per range, or two where columns meet
        before = F.sum("count").over(Window.partitionBy("column_name").orderBy("_range")) - F.col("count")
        counts = counts.join(F.broadcast(held.select("column_name", "_range", before.alias("_before"))), ["column_name", "_range"])
    else:
        counts = counts.withColumns({"_range": F.lit(0), "_before": F.lit(0)})
    rank = Window.partitionBy("column_name", "_range").orderBy(*keys[order])
    code = (F.col("_before") + F.row_number().over(rank) - 1).cast("int").alias("code")
    extra = spark.createDataFrame([(c, None, sizes.get(c, 0), 0) for c in cols], "column_name string, label string, code int, rows bigint")
    return counts.select("column_name", "label", code, "rows").unionByName(extra)


# The most frequent labels of a column are looked up in a literal map; those beyond
# this number are found by a join.
MAP_LOOKUP_LABELS = 20_000


def encode(df: DataFrame, codes: DataFrame, cols: Sequence[str], suffix: str = "_code", map_labels: int = MAP_LOOKUP_LABELS) -> DataFrame:
    """Add ``<col><suffix>`` codes from a code table; NULL and unseen values get
    the column's extra code.

    At most ``map_labels`` labels per column reach the driver: the most frequent
    ones, which become a map lookup inside the projection. A column with more
    labels is joined with the others, by broadcast or shuffle as Spark finds their
    size. Rows whose label is in the map are spread evenly over that join, so
    no task gets all rows of a frequent label.
    """
    named = codes.filter(F.col("column_name").isin(list(cols))).select("column_name", "label", "code")
    most = len(cols) * (map_labels + 1)
    table, wide = named.limit(most + 1).collect(), []
    if len(table) > most:
        table = named.filter(F.col("label").isNull()).collect()
        wide = [r["column_name"] for r in table if r["code"] > map_labels]
        table += named.filter(F.col("label").isNotNull() & ~F.col("column_name").isin(wide)).collect()
        for c in wide:
            labels = codes.filter((F.col("column_name") == c) & F.col("label").isNotNull())
            table += labels.orderBy(F.col("rows").desc(), "label").limit(map_labels).select(*named.columns).collect()
    sizes = {r["column_name"]: r["code"] for r in table if r["label"] is None}
    known: dict[str, dict[str, int]] = {c: {} for c in cols}
    for r in table:
        if r["label"] is not None:
            known[r["column_name"]][r["label"]] = r["code"]
    out = df
    for c in cols:
        value, extra = F.col(c).cast("string"), F.lit(sizes.get(c, 0))
        code = lookup(value, known[c]) if known[c] else F.lit(None).cast("int")
        if c not in wide:
            out = out.withColumn(f"{c}{suffix}", F.coalesce(code, extra).cast("int"))
            continue
        mapped = code.isNotNull() | value.isNull()
        spread = F.when(mapped, 1 + F.pmod(F.xxhash64(*out.columns), F.lit(1 << 20))).otherwise(0)
        keyed = out.select(F.struct("*").alias("row"), F.coalesce(value, F.lit("")).alias("label"), spread.alias("spread"), code.alias("known"))
        rare = codes.filter((F.col("column_name") == c) & F.col("label").isNotNull())
        rare = rare.select("label", F.lit(0).cast("bigint").alias("spread"), F.col("code").alias("rare"))
        coded = F.coalesce("known", "rare", extra).cast("int")
        out = keyed.join(rare, ["label", "spread"], "left").select("row.*", coded.alias(f"{c}{suffix}"))
    return out


def feature_array(cols: Sequence[str]) -> Column:
    """The given columns as one array of doubles, in order."""
    return F.array(*[F.col(c).cast("double") for c in cols])


def fit_standardizer(df: DataFrame, col: str, size: int, ddof: int = 1) -> tuple[list[float], list[float]]:
    """Per-position mean and standard deviation (divisor n - ddof) of an array column."""
    std = F.stddev_samp if ddof == 1 else F.stddev_pop
    row = df.agg(
        *[F.avg(F.col(col)[i]).alias(f"m{i}") for i in range(size)],
        *[std(F.col(col)[i]).alias(f"s{i}") for i in range(size)],
    ).first()
    means = [row[f"m{i}"] or 0.0 for i in range(size)]
    stds = [row[f"s{i}"] or 0.0 for i in range(size)]
    return means, [0.0 if (s is None or math.isnan(s)) else s for s in stds]


def standardize(df: DataFrame, col: str, means: Sequence[float], stds: Sequence[float], out: str) -> DataFrame:
    """``(x - mean) / std`` per position; a position with zero deviation gives 0."""
    scaled = [
        (F.col(col)[i] - F.lit(m)) / F.lit(s) if s > 0 else F.lit(0.0) for i, (m, s) in enumerate(zip(means, stds))
    ]
    return df.withColumn(out, F.array(*scaled))


def seeded_unit(seed: int, cols: Sequence[str]) -> Column:
    """A number in [0, 1) from a seeded hash of the row's values."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


# Leading bits of a row's hash that are counted over the whole table, and further
# bits that are counted only around the ends of the parts.
COARSE_BITS, FINE_BITS = 12, 16

# Equal rows that make up at least this share of a table are split by their number.
FREQUENT_ROWS = 0.001


def split_random(df: DataFrame, test: float = 0.2, seed: int = 42, name: str = "part", frequent: float = FREQUENT_ROWS) -> DataFrame:
    """Tag rows ``train`` or ``test`` by a seeded hash of their values.

    Rows are tagged where they are, without a shuffle; equal rows get equal tags.
    Only rows whose copies make up at least the share ``frequent`` of the table are
    counted first: of m such copies, ``test`` m go to the test part, rounded up or
    down by the hash. So the parts keep their shares whatever the copies, and the
    tags depend only on the rows and the seed, not on partitioning or row order.
    """
    cols = df.columns
    unit, key = seeded_unit(seed, cols), F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])
    # A frequent row makes the bucket of its hash large, so only large buckets are counted row by row.
    bucket = F.shiftrightunsigned(key, 64 - COARSE_BITS)
    buckets = df.groupBy(bucket).count().collect()
    least = frequent * sum(rows for _, rows in buckets)
    large = [b for b, rows in buckets if rows > least]
    hot = []
    if large:
        counts = df.filter(bucket.isin(large)).groupBy(key.alias("h")).count()
        hot = sorted(r["h"] for r in counts.filter(F.col("count") > least).collect())  # under 1 / frequent
    tag = F.when(unit < test, "test").otherwise("train")
    if not hot:
        return df.select("*", tag.alias(name))
    tagged = df.filter(~key.isin(hot)).select("*", tag.alias(name))
    tested = F.least(F.floor(F.col("_m") * test + unit), F.col("_m"))
    parts = [("test", tested), ("train", F.col("_m") - tested)]
    pieces = F.array(*[F.struct(F.lit(part).alias("_p"), count.alias("_c")) for part, count in parts])
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_rows = df.filter(key.isin(hot)).groupBy(*cols).agg(F.count(F.lit(1)).alias("_m")).select(*cols, F.inline(pieces))
    return tagged.unionByName(_expanded(hot_rows, cols, name, tasks))


# Rows per expansion chunk.
ROWS_PER_CHUNK = 10_000


def _expanded(pieces: DataFrame, cols: Sequence[str], name: str, tasks: int) -> DataFrame:
    """``_c`` rows for each piece, tagged with its part ``_p``.

    Pieces are cut into chunks of bounded size first, which are spread over
    ``tasks`` tasks; adaptive coalescing would pack the few chunks together.
    """
    chunk = F.lit(ROWS_PER_CHUNK)
    last = ((F.col("_c") - 1) / chunk).cast("long")
    chunks = pieces.filter(F.col("_c") > 0).select(*cols, "_p", "_c", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("_k"))
    chunks = chunks.withColumn("_size", F.least(chunk, F.col("_c") - F.col("_k") * chunk)).repartition(tasks)
    rows = chunks.select(F.col("_p").alias(name), *cols, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_size"))).alias("_i"))
    return rows.drop("_i")


def split_exact(df: DataFrame, sizes, seed: int = 42, name: str = "part", coarse_bits: int = COARSE_BITS, fine_bits: int = FINE_BITS) -> DataFrame:
    """Tag rows with parts of exact sizes, in a seeded shuffled order.

    ``sizes(n)`` returns ``[(part, rows), ...]`` summing to at most n; rows
    beyond the listed parts take the last part's name. The order is that of a
    seeded hash of the row's values, so the tags of distinct rows do not depend on
    partitioning.

    A histogram of the hashes' first bits shows in which buckets the parts end. Only
    the rows of those buckets are looked at more closely: they are counted by
    further bits, and the few distinct rows in the bucket of an end are ranked. All
    other rows are tagged by their hash where they are, without a shuffle. Equal rows
    are counted, not ranked one by one, so a part may end inside a large group of copies.
    """
    shared_dir(df.sparkSession)
    cols = df.columns
    hashed = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])
    coarse = F.shiftrightunsigned(hashed, 64 - coarse_bits)
    fine = F.shiftrightunsigned(hashed, 64 - coarse_bits - fine_bits)

    buckets = sorted(df.groupBy(coarse).count().collect())  # at most 2 ** coarse_bits
    n = sum(rows for _, rows in buckets)
    plan = sizes(n)
    ends = list(accumulate(rows for _, rows in plan[:-1]))
    starts = dict(zip([b for b, _ in buckets], accumulate([rows for _, rows in buckets], initial=0)))
    cut = {b: starts[b] for b, rows in buckets if any(starts[b] < end < starts[b] + rows for end in ends)}

    # A row outside the cut buckets lies behind an end if its bucket starts there or later.
    behind = [min((b for b, start in starts.items() if start >= end), default=1 << coarse_bits) for end in ends]
    part = F.lit(plan[0][0])
    for bucket, (following, _) in zip(behind, plan[1:]):
        part = F.when(coarse >= bucket, following).otherwise(part)
    if not cut:
        return df.select(part.alias(name), *cols)
    whole = df.filter(~coarse.isin(list(cut))).select(part.alias(name), *cols)

    near = df.filter(coarse.isin(list(cut))).groupBy(*cols).agg(F.count(F.lit(1)).alias("_m"))
    near = near.select("*", coarse.alias("_coarse"), fine.alias("_fine"), hashed.alias("_h")).checkpoint()
    held = near.groupBy("_coarse", "_fine").agg(F.sum("_m").alias("_rows"))  # at most 2 ** fine_bits per end
    before = lookup("_coarse", cut) + F.sum("_rows").over(Window.partitionBy("_coarse").orderBy("_fine")) - F.col("_rows")
    ranked = near.join(F.broadcast(held.select("_fine", before.alias("_before"))), "_fine")
    unsigned = F.col("_h").bitwiseXOR(F.lit(-(1 << 63)))
    order = Window.partitionBy("_fine").orderBy(unsigned, *cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = ranked.withColumn("_start", F.col("_before") + F.sum("_m").over(order) - F.col("_m"))

    # Overlap of [start, start + m) with each part's positions.
    pieces = []
    for (tag, _), low, high in zip(plan, [0, *ends], [*ends, n]):
        overlap = F.least(F.col("_start") + F.col("_m"), F.lit(high)) - F.greatest(F.col("_start"), F.lit(low))
        pieces.append(F.struct(F.lit(tag).alias("_p"), F.greatest(overlap, F.lit(0)).alias("_c")))
    tasks = df.sparkSession.sparkContext.defaultParallelism
    return whole.unionByName(_expanded(ranked.select(*cols, F.inline(F.array(*pieces))), cols, name, tasks))


def mlp_split_sizes(test: float = 0.2, validation: float = 0.1):
    """Sizes of test, validation and train as the neural jobs hold them out:
    ``ceil(test n)`` test rows, then ``r - floor((1 - validation) r)`` of the
    remaining ``r`` for validation."""

    def sizes(n: int):
        t = math.ceil(test * n)
        r = n - t
        v = r - math.floor((1.0 - validation) * r)
        return [("test", t), ("validation", v), ("train", r - v)]

    return sizes


def age_terms(df: DataFrame, degree: int = 2) -> DataFrame:
    """``age_terms``: [age, age^2, ...] as doubles, with no constant term."""
    a = F.col("age").cast("double")
    return df.withColumn("age_terms", F.array(*[F.pow(a, F.lit(float(k))) for k in range(1, degree + 1)]))


def schema_of(cols: Sequence[str], df: DataFrame) -> T.StructType:
    return T.StructType([df.schema[c] for c in cols])
