"""Streams over folder tables, odd JSON and numbers, and splits with many copies.

All rows here are made up for the tests.
"""

import math
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from wardlens.functions.columns import iso_date
from wardlens.operators import features, pricing, quantiles, reports
from wardlens.operators.events import parse_events, parse_requests
from wardlens.plans import streams
from wardlens.sources.tables import read_table


def test_streams_read_a_table_stored_as_a_folder(spark, sf001, tmp_path):
    for table in ("event_messages", "estimate_requests", "stats_snapshots"):
        read_table(spark, sf001, table).repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    for job in (streams.stream_condition_stats, streams.estimate_costs_stream):
        single, folder = (sorted(map(str, job(spark, d).select("*").collect())) for d in (sf001, str(tmp_path)))
        assert len(folder) > 0
        assert [r[:40] for r in folder] == [r[:40] for r in single]


@pytest.mark.parametrize(
    "text, bill",
    [
        ('{"Actual Billing": 5.5}', 5.5),
        (' {"Actual Billing": 5.5}\n', 5.5),
        ('{"Actual Billing": "NaN"}', None),
        ('{"Actual Billing": "Infinity"}', None),
        ('{"Actual Billing": 5}{"Actual Billing": 6}', None),
        ('{"Actual Billing": 5},{"Actual Billing": 6}', None),
        ('{"Actual Billing": 5} x', None),
        ("[5]", None),
        ("", None),
        (None, None),
    ],
)
def test_only_one_whole_json_object_counts(spark, text, bill):
    rows = spark.createDataFrame([(text,)], "value string")
    assert parse_events(rows, keep=()).first()["actual_billing"] == bill


def test_a_request_of_two_objects_has_no_fields(spark):
    rows = spark.createDataFrame([(1, "{}"), (2, "{}{}")], "request_id bigint, body string")
    got = {r["request_id"]: r["gender"] for r in parse_requests(rows).collect()}
    assert got == {1: "Male", 2: None}


@pytest.mark.parametrize(
    "values, median",
    [
        ([1.0, 2.0, 3.0, 4.0, math.nan], 3.0),
        ([-math.inf, 1.0, 2.0, math.inf], 1.0),
        ([-math.inf, -math.inf, 5.0], -math.inf),
        ([1.0, math.inf, math.inf], math.inf),
        ([0.0, 5e-324, 5e-324], 5e-324),
        ([None, 7.0], 7.0),
    ],
)
def test_exact_median_with_values_that_are_not_finite(spark, values, median):
    df = spark.createDataFrame([("a", v) for v in values], "k string, v double")
    assert quantiles.exact_rank_value(df, ["k"], "v").first()["median"] == median


def test_random_split_keeps_its_share_among_copies(spark):
    df = spark.range(1000).union(spark.range(500).select(F.lit(-1).cast("bigint"))).toDF("v")
    split = features.split_random(df, 0.2, 42)
    assert split.count() == 1500
    share = split.filter("part = 'test'").count() / 1500
    assert abs(share - 0.2) < 3 * math.sqrt(0.2 * 0.8 / 1500)
    again = features.split_random(df.repartition(7), 0.2, 42)
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, again.collect()))


def test_second_dashboard_prefers_english_names_and_falls_back(spark):
    rows = [
        (0, "Tiểu đường", 9.0, 9.0, 9.0),
        (1, "Diabetes", 5.0, 0.0, 100.0),
        (2, "Ung thư", None, 7.5, 40.0),
        (3, "Asthma", 0.0, None, None),
    ]
    columns = "position int, medical_condition string, avg_actual double, avg_predicted double, avg_billing double"
    got = [(r["actual"], r["predicted"]) for r in pricing.second_dashboard_series(spark.createDataFrame(rows, columns)).collect()]
    assert got == [(5.0, 98.0), (40.0, 7.5), (0.0, 0.0), (0.0, 0.0), (0.0, 0.0), (0.0, 0.0)]


def test_hospital_occupancy_counts_every_day(spark, odd):
    rows = read_table(spark, odd, "admissions")
    want = {}
    valid = rows.select("hospital", iso_date("date_of_admission").alias("a"), iso_date("discharge_date").alias("d"))
    for r in valid.filter("d > a").collect():
        days = want.setdefault(r["hospital"], [0, Counter()])
        days[0] += 1
        days[1].update(r["a"] + timedelta(i) for i in range((r["d"] - r["a"]).days))
    expected = {}
    for hospital, (stays, days) in want.items():
        peak = max(days.values())
        expected[hospital] = (stays, sum(days.values()), peak, min(d for d, n in days.items() if n == peak))
    assert {r[0]: tuple(r)[1:] for r in reports.hospital_occupancy(rows).collect()} == expected
