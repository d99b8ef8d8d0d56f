"""Category codes, vectors, scaling and splits."""

import math

import pytest
from pyspark.sql import functions as F

from wardlens.operators import features as feat
from wardlens.plans import training
from .conftest import data_dir

CODE_QUERIES = ["frequency_codes", "alphabet_codes", "category_vocabulary", "age_expansion"]


def test_code_rules_on_small_rows(spark):
    df = spark.createDataFrame([("b",), ("b",), ("a",), ("c",), (None,)], "x string")
    freq = {r.label: r.code for r in feat.category_codes(df, ["x"], "frequency").collect()}
    alpha = {r.label: r.code for r in feat.category_codes(df, ["x"], "alphabet").collect()}
    assert freq == {"b": 0, "a": 1, "c": 2, None: 3}
    assert alpha == {"a": 0, "b": 1, "c": 2, None: 3}
    unseen = spark.createDataFrame([("z",), (None,), ("a",)], "x string")
    codes = feat.category_codes(df, ["x"], "frequency")
    assert [r.x_code for r in feat.encode(unseen, codes, ["x"]).orderBy("x_code").collect()] == [1, 3, 3]


@pytest.mark.parametrize("order", ["frequency", "alphabet"])
def test_many_labels_are_coded_as_few(spark, order):
    # Made-up labels: one holds a third of the rows, the others occur once to five times.
    rare = F.concat(F.lit("label "), F.pmod(F.xxhash64("id"), F.lit(700)))
    rows = spark.range(3000).select("id", F.when(F.col("id") % 3 > 0, rare).otherwise("hot").alias("x"))
    rows = rows.withColumn("y", F.when(F.col("id") % 10 > 0, F.col("id") % 4)).withColumn("_label", F.lit("kept"))
    whole = feat.category_codes(rows, ["x", "y"], order)
    ranged = feat.category_codes(rows, ["x", "y"], order, labels_per_task=50)
    assert sorted(map(repr, ranged.collect())) == sorted(map(repr, whole.collect()))
    unseen = spark.createDataFrame([(-1, None, None, "kept"), (-2, "new", 9, "kept"), (-3, "", 1, "kept")], rows.schema)
    rows = rows.union(unseen)
    few, many = (feat.encode(rows, codes, ["x", "y"], map_labels=n) for codes, n in ((whole, 20_000), (ranged, 10)))
    assert few.columns == many.columns
    assert sorted(map(repr, many.collect())) == sorted(map(repr, few.collect()))
    codes = {(r["column_name"], r["label"]): r["code"] for r in whole.collect()}
    for r in few.filter("id < 50").collect():
        y = None if r["y"] is None else str(r["y"])
        assert r["x_code"] == codes.get(("x", r["x"]), codes["x", None])
        assert r["y_code"] == codes.get(("y", y), codes["y", None])


@pytest.mark.parametrize("ddof,expected", [(1, [-1.0, 0.0, 1.0]), (0, [-1.2247, 0.0, 1.2247])])
def test_standardize_small(spark, ddof, expected):
    df = spark.createDataFrame([([1.0, 5.0],), ([2.0, 5.0],), ([3.0, 5.0],)], "f array<double>")
    means, stds = feat.fit_standardizer(df, "f", 2, ddof=ddof)
    out = feat.standardize(df, "f", means, stds, "s").orderBy(F.col("f")[0]).collect()
    assert [round(r.s[0], 4) for r in out] == expected
    assert [r.s[1] for r in out] == [0.0, 0.0, 0.0]


@pytest.mark.parametrize("name,ddof", [("standardized_features_sample", 1), ("standardized_features_population", 0)])
def test_standardized_positions_have_unit_deviation(spark, sf001, name, ddof):
    df = getattr(training, name)(spark, sf001)
    std = F.stddev_samp if ddof == 1 else F.stddev_pop
    row = df.agg(*[F.avg(F.col("features_scaled")[i]) for i in range(8)], *[std(F.col("features_scaled")[i]) for i in range(8)]).first()
    for i in range(8):
        assert abs(row[i]) < 1e-9
        assert abs(row[8 + i] - 1.0) < 1e-9 or row[8 + i] == 0.0


def test_random_split_is_seeded_and_partition_free(spark, sf001):
    clean = training._clean(spark, sf001)
    a = feat.split_random(clean, 0.2, 42)
    b = feat.split_random(clean.repartition(3).orderBy(F.rand(1)), 0.2, 42)
    c = feat.split_random(clean, 0.2, 7)
    key = [F.col(x) for x in clean.columns]
    sa = sorted(tuple(r) for r in a.collect())
    assert sa == sorted(tuple(r) for r in b.collect())
    assert sa != sorted(tuple(r) for r in c.collect())
    n = len(sa)
    test = sum(1 for r in sa if r[-1] == "test")
    assert abs(test - 0.2 * n) <= 3 * math.sqrt(n * 0.2 * 0.8)
    assert key


def test_exact_split_sizes_and_stability(spark, sf001):
    clean = training._clean(spark, sf001)
    n = clean.count()
    split = feat.split_exact(clean, feat.mlp_split_sizes(0.2, 0.1), 42)
    counts = {r.part: r.n for r in split.groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect()}
    t = math.ceil(0.2 * n)
    r = n - t
    assert counts == {"test": t, "validation": r - math.floor(0.9 * r), "train": math.floor(0.9 * r)}
    # Every input row appears exactly once.
    assert split.drop("part").exceptAll(clean).count() == 0 and clean.exceptAll(split.drop("part")).count() == 0
    # Tags do not depend on partitioning, and other buckets rank the same way.
    again = feat.split_exact(clean.repartition(5), feat.mlp_split_sizes(0.2, 0.1), 42, coarse_bits=3, fine_bits=2)
    assert split.exceptAll(again).count() == 0


def test_exact_split_spreads_a_hot_copy_group(spark):
    # Made-up rows: one value repeated many times next to a few unique ones.
    rows = [("hot",)] * 5000 + [(f"u{i}",) for i in range(20)]
    df = spark.createDataFrame(rows, "v string")
    split = feat.split_exact(df, feat.mlp_split_sizes(0.2, 0.1), 42)
    counts = {r.part: r.n for r in split.groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = len(rows)
    assert sum(counts.values()) == n and counts["test"] == math.ceil(0.2 * n)
    assert split.filter(F.col("v") == "hot").count() == 5000


@pytest.mark.parametrize("bits", [1, 12])
@pytest.mark.parametrize("n", [0, 1, 2, 7, 100])
def test_exact_split_of_few_rows_follows_the_hash_order(spark, n, bits):
    df = spark.range(n).select((F.col("id") % 60).alias("v"))
    sizes = feat.mlp_split_sizes(0.2, 0.1)
    split = feat.split_exact(df, sizes, 42, coarse_bits=bits)
    ordered = sorted((r[0] % 2**64, r[1]) for r in df.select(F.xxhash64(F.lit(42), "v"), "v").collect())
    parts = [part for part, rows in sizes(n) for _ in range(rows)]
    assert sorted(map(tuple, split.select("part", "v").collect())) == sorted((p, v) for p, (_, v) in zip(parts, ordered))
