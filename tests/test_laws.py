"""Jobs whose results carry an allowed error or no fixed value, checked by their laws."""

import json
import math

import pytest

from wardlens.operators import pricing, reports as R
from wardlens.plans import live, reports
from .conftest import data_dir, duck_for


def _rank_ok(con, where_sql, value, n_col="billing_amount", table="admissions"):
    """The value's rank range among non-NULL bills is within 0.1% of n from the middle."""
    n, below, at_or_below = con.execute(
        f"SELECT count({n_col}), count(*) FILTER ({n_col} < ?), count(*) FILTER ({n_col} <= ?) "
        f"FROM {table} WHERE {where_sql}",
        [value, value],
    ).fetchone()
    middle = math.ceil(n / 2)
    slack = max(1.0, 0.001 * n)
    return below + 1 - slack <= middle <= at_or_below + slack


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_breakdown_median_within_rank_error(spark, scale):
    base = data_dir(scale)
    con = duck_for(base)
    rows = reports.billing_breakdown(spark, base).collect()
    exact = {(r.section, r.category): r for r in reports.billing_breakdown_exact(spark, base).collect()}
    assert set(exact) == {(r.section, r.category) for r in rows}
    for r in rows:
        col = "admission_type" if r.section == "BY_ADMISSION" else "insurance_provider"
        where = f"{col} IS NULL" if r.category is None else f"{col} = '{r.category}'"
        e = exact[(r.section, r.category)]
        assert (r.min, r.max, r.avg) == (e.min, e.max, e.avg)
        if r.median is None:
            assert e.median is None
        else:
            assert _rank_ok(con, where, r.median)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_billing_summary_and_headline(spark, scale):
    base = data_dir(scale)
    con = duck_for(base)
    s = reports.billing_summary(spark, base).first()
    adjusted = (
        "CASE medical_condition WHEN 'Cancer' THEN billing_amount * 1.8 "
        "WHEN 'Asthma' THEN billing_amount * 0.45 ELSE billing_amount END"
    )
    n, avg, lo, hi = con.execute(f"SELECT count(*), avg({adjusted}), min({adjusted}), max({adjusted}) FROM admissions").fetchone()
    assert s.total_patients == n and math.isclose(s.avg, avg, rel_tol=1e-9) and (s.min, s.max) == (lo, hi)
    con.execute(f"CREATE TEMP TABLE adj AS SELECT {adjusted} AS billing_amount FROM admissions")
    assert _rank_ok(con, "TRUE", s.median, table="adj")
    head = reports.billing_headline(spark, base).first()
    first = sorted(
        reports.billing_breakdown(spark, base).collect(), key=lambda r: (r.section, r.category is not None, r.category or "")
    )[0]
    assert (head.min, head.max, head.avg, head.median) == (first.min, first.max, first.avg, first.median)


def test_summary_of_empty_table(spark):
    empty = spark.createDataFrame([], "medical_condition string, billing_amount double")
    row = R.billing_summary(empty).first()
    assert row.total_patients == 0 and row.avg is None and row.median is None
    breakdown = spark.createDataFrame([], "section string, category string, min double, max double, avg double, median double")
    assert tuple(R.billing_headline(breakdown).first()) == (0.0, 0.0, 0.0, 0.0)


def test_small_bill_statistics(spark):
    rows = [("A", 1.0), ("A", 2.0), ("A", 3.0), ("A", 10.0), ("A", None)]
    df = spark.createDataFrame(rows, "medical_condition string, billing_amount double")
    s = R.billing_summary(df, adjust=False).first()
    assert (s.total_patients, s.avg, s.min, s.max, s.median) == (5, 4.0, 1.0, 10.0, 2.0)
    adm = spark.createDataFrame([(None, None, 5.0)], "admission_type string, insurance_provider string, billing_amount double")
    assert sorted(r.section for r in R.billing_breakdown(adm).collect()) == ["BY_ADMISSION", "BY_INSURANCE"]
    assert sorted(r.section for r in R.billing_breakdown_exact(adm).collect()) == ["BY_ADMISSION", "BY_INSURANCE"]


def test_jitter_stays_within_two_percent(spark, sf001):
    plain = {r.request_id: r for r in live.estimate_costs(spark, sf001).collect()}
    jittered = live.estimate_costs_jittered(spark, sf001, seed=11)
    again = live.estimate_costs_jittered(spark, sf001.rstrip("/"), seed=11)
    other = {r.request_id: r.predicted_billing for r in live.estimate_costs_jittered(spark, sf001, seed=12).collect()}
    rows = jittered.collect()
    assert sorted(rows) == sorted(again.collect())
    assert len(rows) == len(plain)
    factors = []
    for r in rows:
        p = plain[r.request_id]
        assert (r.status, r.currency, r.condition_localized, r.age_bias, r.live_sync) == (
            p.status, p.currency, p.condition_localized, p.age_bias, p.live_sync
        )
        if p.predicted_billing is None:
            assert r.predicted_billing is None
            continue
        assert abs(r.predicted_billing - p.predicted_billing) <= 0.02 * abs(p.predicted_billing) + 0.01
        if p.predicted_billing > 100:
            factors.append(r.predicted_billing / p.predicted_billing)
    assert min(factors) < 0.985 and max(factors) > 1.015
    assert any(other[r.request_id] != r.predicted_billing for r in rows if r.predicted_billing)


def test_published_events_round_trip(spark, tmp_path):
    base = data_dir("odd")
    sent = live.publish_admission_events(spark, base, sink=str(tmp_path / "topic")).collect()
    adm = spark.read.parquet(f"{base}/admissions.parquet").collect()
    assert len(sent) == len(adm)
    keys = {"Age", "Gender", "Medical Condition", "Admission Type", "Billing Amount", "Blood Type",
            "Insurance Provider", "Room Number", "Length_of_Stay", "timestamp", "Security_Label", "Patient_Mask_ID"}
    decoded = []
    for r in sent:
        doc = json.loads(r.value)
        assert set(doc) == keys and doc["Security_Label"] == "Confidential/Medical"
        assert doc["Patient_Mask_ID"] == r.patient_mask_id
        assert isinstance(doc["timestamp"], float)
        decoded.append((doc["Age"], doc["Gender"], doc["Medical Condition"], doc["Billing Amount"], doc["Room Number"]))
    want = [(a.age, a.gender, a.medical_condition, a.billing_amount, a.room_number) for a in adm]
    def key(t):
        return tuple((v is None, str(v)) for v in t)

    assert sorted(decoded, key=key) == sorted(want, key=key)


def test_mask_id_of_known_text(spark):
    from wardlens.operators.prepare import mask_id

    df = spark.createDataFrame([("abc",), (None,)], "name string")
    assert [r.m for r in df.select(mask_id("name").alias("m")).collect()] == ["ba7816bf8f01", None]


def test_live_mean_prefers_actual_unless_zero(spark):
    # Made-up snapshot rows for the test.
    snap = spark.createDataFrame(
        [(1, 0, "Ung thư", 72450.12, 71840.0, 3), (1, 1, "Tiểu đường", 0.0, 21450.0, 2), (1, 2, "Ung thư", 1.0, 2.0, 1)],
        "batch_id long, position int, medical_condition string, avg_actual double, avg_predicted double, count long",
    )
    means = {r._label: r.live_mean for r in pricing.live_means(snap).collect()}
    assert means == {"Ung thư": 72450.12, "Tiểu đường": 21450.0}


def test_worked_estimates(spark):
    # Made-up requests and snapshot rows for the test.
    bodies = [
        '{"Age": 45, "Gender": "Male", "Medical Condition": "Diabetes"}',
        '{"Age": 11, "Gender": "Female", "Medical Condition": "Asthma"}',
        '{"Age": 12, "Gender": "Male", "Medical Condition": "Asthma"}',
        '{"Age": 70, "Gender": "Male", "Medical Condition": "Cancer"}',
        '{"Age": 80, "Gender": "Male", "Medical Condition": "Migraine"}',
        '{"Age": "abc"}',
        '{"Age": 45',
        "{}",
    ]
    req = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "request_id long, body string")
    got = {r.request_id: r for r in pricing.estimate_costs(req, None).collect()}
    assert [got[i].predicted_billing for i in range(5)] == [21000.0, 4488.0, 8500.0, 77400.0, 30625.0]
    assert [got[i].age_bias for i in range(5)] == ["none", "applied", "none", "none", "applied"]
    assert got[5].status == "error" and got[5].predicted_billing is None and got[6].status == "error"
    assert got[7].predicted_billing == 21000.0 and got[0].live_sync == "inactive"
    fb = {r.request_id: r.predicted_billing for r in pricing.estimate_costs_fallback(req, None).collect()}
    assert [fb[i] for i in range(5)] == [22000, 5400, 9000, 75000, 28750]
    assert fb[5] == 22000 and fb[6] is None
    snap = spark.createDataFrame(
        [(1, 0, "Ung thư", 72450.12, 71840.0, 3), (1, 1, "Tiểu đường", 0.0, 21450.0, 2)],
        "batch_id long, position int, medical_condition string, avg_actual double, avg_predicted double, count long",
    )
    req2 = spark.createDataFrame(
        [(0, '{"Age": 70, "Gender": "Female", "Medical Condition": "Cancer"}'), (1, '{"Age": 45, "Gender": "Male", "Medical Condition": "Diabetes"}')],
        "request_id long, body string",
    )
    got2 = {r.request_id: r for r in pricing.estimate_costs(req2, snap).collect()}
    assert got2[0].predicted_billing == 74327.23 and got2[1].predicted_billing == 21022.5
    assert got2[0].live_sync == "active"
    fb2 = {r.request_id: r.predicted_billing for r in pricing.estimate_costs_fallback(req2, snap).collect()}
    assert fb2 == {0: 73215, 1: 21615}


def test_stream_stats_on_worked_events(spark):
    # Made-up event records for the test.
    values = [
        '{"Medical Condition": "Cancer", "Actual Billing": 100}',
        '{"Medical Condition": "Cancer"}',
        '{"Medical Condition": "Migraine", "Actual Billing": 50}',
        '{"Actual Billing": 10}',
    ]
    raw = spark.createDataFrame([(v,) for v in values], "value string")
    from wardlens.streaming import jobs

    running = {r.medical_condition: tuple(r)[1:] for r in jobs.condition_stats_stream(raw).collect()}
    assert running == {"Ung thư": (100.0, 71840.0, 2), "Migraine": (50.0, 49.0, 1), None: (10.0, 9.8, 0)}
    known = {r.medical_condition: tuple(r)[1:] for r in jobs.known_stats_stream(raw).collect()}
    assert known == {"Ung thư": (50.0, 71840.0, 2), "Tiểu đường": (10.0, 21450.0, 1)}


def test_returned_events_equal_those_of_a_json_sink(spark, tmp_path):
    sink = str(tmp_path / "topic")
    events = live.publish_admission_events(spark, data_dir("sf0.001"), sink, fmt="json")
    sent = sorted(r["value"] for r in spark.read.json(sink).collect())
    assert sorted(r["value"] for r in events.collect()) == sent and sent
