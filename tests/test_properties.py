"""Column rules against plain-Python versions over generated values, and
partition independence of the reports."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wardlens.functions.columns import age_band, iso_date, leading_decimal, leading_int, stay_length
from wardlens.functions.labels import CONDITION_LABELS
from wardlens.operators import prepare
from wardlens.operators import reports as R

from .compare import assert_same_rows
from .conftest import data_dir

SETTINGS = settings(max_examples=15, deadline=None)


def py_band(age):
    if age is None:
        return "65+"
    for lo, hi in ((0, 18), (19, 35), (36, 50), (51, 65)):
        if age <= hi:
            return f"{lo}-{hi}"
    return "65+"


def py_leading_int(text):
    if text is None or text == "":
        return None
    m = re.match(r"\s*([+-]?[0-9]+)", text)
    if not m:
        return 0
    v = int(m.group(1))
    return v if -(2**31) <= v < 2**31 else None


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(-5, 130)), min_size=1, max_size=40))
def test_age_band_matches_python(spark, ages):
    df = spark.createDataFrame([(a,) for a in ages], "age int")
    got = [r.b for r in df.select(age_band("age").alias("b")).collect()]
    assert got == [py_band(a) for a in ages]


TEXT = st.one_of(
    st.none(),
    st.text(alphabet=" 0123456789+-.eExRabc", max_size=8),
    st.integers(-10**12, 10**12).map(str),
)


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_leading_numbers_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(leading_int("t").alias("i"), leading_decimal("t").alias("d")).collect()
    assert [r.i for r in rows] == [py_leading_int(t) for t in texts]
    for t, r in zip(texts, rows):
        if t is None or t == "":
            assert r.d is None
            continue
        m = re.match(r"\s*([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)", t)
        want = float(m.group(1)) if m else 0.0
        assert r.d == want or (math.isinf(want) and r.d is not None and math.isinf(r.d))


@SETTINGS
@given(st.lists(st.tuples(st.dates(), st.integers(-40, 40), st.booleans()), min_size=1, max_size=30))
def test_stay_length_matches_python(spark, stays):
    import datetime as dt

    rows = []
    for start, days, valid in stays:
        end = start + dt.timedelta(days=days) if dt.date.min < start + dt.timedelta(days=days) < dt.date.max else start
        a = start.strftime("%Y-%m-%d") if start.year >= 1000 else None
        b = end.strftime("%Y-%m-%d") if valid else end.strftime("%d/%m/%Y")
        rows.append((a, b, (end - start).days if (valid and a is not None) else None))
    df = spark.createDataFrame([(a, b) for a, b, _ in rows], "a string, b string")
    got = [r.n for r in df.select(stay_length("a", "b").alias("n")).collect()]
    assert got == [n for _, _, n in rows]
    bad = spark.createDataFrame([("2021-02-30",), ("2024-02-29",), ("2024-2-9",)], "d string")
    assert [r.d is not None for r in bad.select(iso_date("d").alias("d")).collect()] == [False, True, False]


@SETTINGS
@given(st.lists(st.sampled_from(list(CONDITION_LABELS) + list(CONDITION_LABELS.values()) + ["cancer", " Cancer ", None, "Gout"]), min_size=1, max_size=30))
def test_translation_is_idempotent(spark, labels):
    df = spark.createDataFrame([(c, "Urgent") for c in labels], "medical_condition string, admission_type string")
    once = prepare.localize_admissions(df)
    twice = prepare.localize_admissions(once)
    assert once.collect() == twice.collect()
    assert [r.medical_condition for r in once.collect()] == [CONDITION_LABELS.get(c, c) if c else c for c in labels]


def test_reports_do_not_depend_on_partitioning(spark):
    base = data_dir("odd")
    adm = spark.read.parquet(f"{base}/admissions.parquet")
    shuffled = adm.repartition(13).orderBy(F.rand(9)).repartition(5)
    for report in (R.age_distribution, R.top_conditions, R.admission_stats, R.admission_mix, R.billing_breakdown_exact):
        assert_same_rows(report(adm).collect(), report(shuffled).collect())
    a, b = R.age_distribution(adm).collect(), R.age_distribution(shuffled).collect()
    assert sum(r.patient_count for r in a) == adm.count()
    assert abs(sum(r.percentage for r in a) - 100.0) <= 0.01 * len(a)
    assert [r.age_group for r in a] == [r.age_group for r in b]


def test_command_line_lists_and_runs_jobs(capsys):
    from wardlens.__main__ import jobs, main

    names = set(jobs())
    assert {"top_conditions", "estimate_costs", "stream_condition_stats", "train_wide_gbt", "nightly_run"} <= names
    assert not any(n.startswith("fit_") for n in names)
    main(["--list"])
    assert "age_distribution" in capsys.readouterr().out
    main(["age_distribution", data_dir("sf0.01"), "--show", "5"])
    assert "0-18" in capsys.readouterr().out


def test_share_of_total_both_ways(spark):
    base = data_dir("odd")
    adm = spark.read.parquet(f"{base}/admissions.parquet")
    a = R.share_of_total(adm, "hospital").collect()
    b = R.share_of_total(adm, "hospital", many_groups=True).collect()
    assert_same_rows(a, b)
    assert sum(r["count"] for r in a) == adm.count()


AGE = st.one_of(
    st.none(),
    st.just("<missing>"),
    st.integers(-200, 200),
    st.floats(-1e6, 1e6, allow_nan=False),
    st.booleans(),
    st.sampled_from(["45", " 45 ", "45.5", "-3", "abc", "", "4 5", "1e2", ".5", "5."]),
)
WORD = st.one_of(st.none(), st.just("<missing>"), st.sampled_from(["Male", "Female", "Cancer", "cancer", " Asthma", "Ung thư", "x"]))


def py_request(body):
    """The parsing rules in plain Python: defaults for absent or null keys."""
    import json

    try:
        obj = json.loads(body)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return (None, False, None, None, None)
    age = obj.get("Age")
    if age is None:
        value = 45.0
    elif isinstance(age, bool):
        value = None
    elif isinstance(age, (int, float)):
        value = float(age)
    else:
        text = age.strip(" ")
        value = float(text) if re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", text) else None
    return (
        value,
        value is not None,
        obj.get("Gender") if obj.get("Gender") is not None else "Male",
        obj.get("Medical Condition") if obj.get("Medical Condition") is not None else "Diabetes",
        obj.get("Admission Type"),
    )


@SETTINGS
@given(st.lists(st.tuples(AGE, WORD, WORD, WORD, st.sampled_from(["whole", "truncated", "array"])), min_size=1, max_size=25))
def test_request_parsing_matches_python(spark, requests):
    import json

    from wardlens.operators.events import parse_requests

    bodies = []
    for age, gender, condition, kind, shape in requests:
        obj = {}
        for key, value in (("Age", age), ("Gender", gender), ("Medical Condition", condition), ("Admission Type", kind)):
            if value != "<missing>":
                obj[key] = value
        text = json.dumps(obj, ensure_ascii=False)
        if shape == "truncated":
            text = text[:-1]
        elif shape == "array":
            text = json.dumps([obj])
        bodies.append(text)
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "request_id long, body string")
    got = {r.request_id: tuple(r)[1:] for r in parse_requests(df).collect()}
    for i, body in enumerate(bodies):
        want = py_request(body)
        g = got[i]
        assert g[1:] == want[1:], (body, g, want)
        assert (g[0] is None and want[0] is None) or math.isclose(g[0], want[0], rel_tol=1e-12), (body, g, want)


NUMBER = st.one_of(
    st.none(), st.just("<missing>"), st.integers(-10**6, 10**6), st.floats(-1e6, 1e6, allow_nan=False),
    st.sampled_from(["12.5", "45", "abc"]), st.booleans(),
)


def py_event(value):
    """Event decoding in plain Python: typed fields, reader's names first."""
    import json

    try:
        obj = json.loads(value)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return (None, None, None)

    def number(v):
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None

    age = obj.get("Age")
    age = age if isinstance(age, int) and not isinstance(age, bool) else None
    bill = number(obj.get("Actual Billing"))
    if bill is None:
        bill = number(obj.get("Billing Amount"))
    return (age, obj.get("Medical Condition"), bill)


@SETTINGS
@given(st.lists(st.tuples(NUMBER, NUMBER, NUMBER, WORD, st.booleans()), min_size=1, max_size=25))
def test_event_decoding_matches_python(spark, events):
    import json

    from wardlens.operators.events import parse_events

    values = []
    for age, actual, amount, condition, whole in events:
        obj = {}
        for key, v in (("Age", age), ("Actual Billing", actual), ("Billing Amount", amount), ("Medical Condition", condition)):
            if v != "<missing>":
                obj[key] = v
        text = json.dumps(obj, ensure_ascii=False)
        values.append(text if whole else text[: len(text) // 2])
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "msg_partition int, msg_offset long, value string")
    got = {r.msg_offset: (r.age, r.medical_condition, r.actual_billing) for r in parse_events(df).collect()}
    for i, v in enumerate(values):
        assert got[i] == py_event(v), (v, got[i])


FIELD = st.text(alphabet=st.sampled_from(list('ab ,"\\xé ư')), max_size=8)


def upload_field(value):
    """A field as the upload files write it: quoted with backslash escapes when
    it holds a comma, quote or backslash."""
    if value is None:
        return ""
    if any(ch in value for ch in ',"\\'):
        return '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'
    return value


@SETTINGS
@given(st.lists(st.lists(st.one_of(st.none(), FIELD), min_size=4, max_size=4), min_size=1, max_size=20))
def test_upload_lines_round_trip(spark, records):
    from wardlens.sources import uploads

    cols = ["name", "gender", "blood_type", "medical_condition"]
    lines = [("f.csv", 1, ",".join(cols))]
    for i, rec in enumerate(records):
        # name, age, gender, blood_type, medical_condition; the rest missing.
        fields = [upload_field(rec[0]), "1", upload_field(rec[1]), upload_field(rec[2]), upload_field(rec[3])]
        lines.append(("f.csv", i + 2, ",".join(fields)))
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    got = {r.line_no: (r.name, r.gender, r.blood_type, r.medical_condition) for r in uploads.typed_admissions(df, keep=["line_no"]).collect()}
    for i, rec in enumerate(records):
        want = tuple(v if v else None for v in rec)
        assert got[i + 2] == want, (lines[i + 1][2], got[i + 2], want)


def test_trailing_text_is_not_an_object(spark):
    from wardlens.operators.events import parse_events, parse_requests

    # Made-up record values for the test.
    values = ['{"Age": 5} trailing', '[{"Age": 5}]', ' {"Age": 5} ', '{"Age": 5']
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "msg_partition int, msg_offset long, value string")
    assert [r.age for r in parse_events(df).orderBy("msg_offset").collect()] == [None, None, 5, None]
    req = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "request_id long, body string")
    assert [r.age_valid for r in parse_requests(req).orderBy("request_id").collect()] == [False, False, True, False]
