"""Exact order statistics by histogram refinement against a brute-force answer."""

import math
import random

import pytest

from wardlens.operators.quantiles import exact_rank_value


def brute(values, fraction):
    vals = sorted(v for v in values if v is not None)
    if not vals:
        return None
    return vals[max(1, math.ceil(fraction * len(vals))) - 1]


@pytest.mark.parametrize("fraction", [0.5, 0.1, 0.9, 1.0])
def test_matches_brute_force(spark, fraction):
    rng = random.Random(7)
    rows = []
    for g in ["a", "b", None, "hot"]:
        size = 3000 if g == "hot" else rng.randint(1, 40)
        for _ in range(size):
            choice = rng.random()
            if choice < 0.05:
                v = None
            elif choice < 0.3:
                v = 42.0  # many copies of one value
            elif choice < 0.35:
                v = rng.choice([1e300, -1e300, 5e-324, -0.0])
            else:
                v = round(rng.uniform(-2500, 100000), rng.choice([0, 2, 8]))
            rows.append((g, v))
    rows.append(("nulls_only", None))
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: r.median for r in exact_rank_value(df, ["g"], "x", fraction).collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    want = {g: brute(vs, fraction) for g, vs in groups.items() if brute(vs, fraction) is not None}
    assert got == want


def test_lower_median_of_small_set(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    assert exact_rank_value(df, [], "x").first().median == 2.0
