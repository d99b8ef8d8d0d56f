"""Report files, summaries, feature vectors and model scores against recomputed values."""

import csv
import dataclasses
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from wardlens.plans import publishing, reports, training
from wardlens.plans import sql as reference

from .conftest import data_dir, duck_for

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_admission_series_is_the_mix_side_by_side(spark, scale):
    base = data_dir(scale)
    (row,) = reports.admission_series(spark, base).collect()
    mix = duck_for(base).execute(reference.load("admission_mix")).fetchall()
    assert Counter(zip(row["labels"], row["counts"], row["percentages"])) == Counter(mix)


@pytest.mark.parametrize("scale", SCALES)
def test_daily_summary_values(spark, scale, tmp_path):
    base = data_dir(scale)
    (row,) = publishing.daily_billing_summary(spark, base, str(tmp_path / "summary")).collect()
    factor = "CASE medical_condition WHEN 'Cancer' THEN 1.8 WHEN 'Asthma' THEN 0.45 ELSE 1 END"
    con = duck_for(base)
    bills = np.sort([b for (b,) in con.execute(f"SELECT billing_amount * {factor} FROM admissions WHERE billing_amount IS NOT NULL").fetchall()])
    assert row["total_patients"] == con.execute("SELECT count(*) FROM admissions").fetchone()[0]
    assert (row["avg"], row["min"], row["max"]) == pytest.approx((bills.mean(), bills[0], bills[-1]), rel=1e-9)
    rank = np.searchsorted(bills, row["median"] * (1 - 1e-12))
    assert abs(rank - len(bills) / 2) <= 0.001 * len(bills) + 1
    mix = con.execute(reference.load("admission_mix")).fetchall()
    assert Counter(zip(row["admission_labels"], row["admission_counts"], row["admission_percentages"])) == Counter(mix)


@pytest.mark.parametrize("scale", SCALES)
def test_feature_vectors_hold_codes_and_numbers(spark, scale):
    base = data_dir(scale)
    rows = training._clean(spark, base).collect()
    names = ["gender", "blood_type", "medical_condition", "insurance_provider", "admission_type"]
    codes = []
    for name in names:
        counts = Counter(r[name] for r in rows)
        codes.append({label: i for i, label in enumerate(sorted(counts, key=lambda label: (-counts[label], label.encode())))})
    want = Counter(
        (*[float(code[r[name]]) for name, code in zip(names, codes)], float(r.age), float(r.room_number), float(r.length_of_stay), r.billing_amount)
        for r in rows
    )
    assert Counter((*r.features, r.billing_amount) for r in training.feature_vectors(spark, base).collect()) == want


def _check_scores(scored, features, label, least):
    """Equal features must have equal predictions, which explain the label."""
    rows = scored.filter(F.col(label).isNotNull()).collect()
    predictions = {}
    for r in rows:
        assert predictions.setdefault(tuple(r[f] for f in features), r["prediction"]) == r["prediction"]
    y, p = (np.array([r[c] for r in rows]) for c in (label, "prediction"))
    assert 1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum() >= least


def test_scored_admissions(spark, sf001):
    scored = training.score_admissions(spark, sf001).cache()
    clean = training._clean(spark, sf001)
    assert scored.columns == [*clean.columns, "prediction"]
    assert scored.drop("prediction").exceptAll(clean).count() == 0 and scored.count() == clean.count()
    names = ["gender", "blood_type", "medical_condition", "insurance_provider", "admission_type", "age", "room_number", "length_of_stay"]
    _check_scores(scored, names, "billing_amount", 0.7)


def test_scored_admissions_of_the_network(spark, sf001):
    scored = training.score_admissions_mlp(spark, sf001).cache()
    names = ["age", "gender", "medical_condition", "admission_type", "billing_amount"]
    rows = spark.read.parquet(f"{sf001}/admissions.parquet").filter("age is not null").select(*names)
    assert scored.drop("prediction").exceptAll(rows).count() == 0 and scored.count() == rows.count()
    _check_scores(scored.withColumn("prediction", F.round("prediction", 6)), names[:-1], "billing_amount", 0.3)


def test_compared_models_share_their_test_rows(spark, sf001):
    tree, net = sorted(training.compare_cost_models(spark, sf001).collect())
    assert (tree.model, net.model) == ("wide_gbt", "wide_mlp")
    assert tree.test_rows == net.test_rows == training.random_split(spark, sf001).filter("part = 'test'").count()
    assert tree.r2 > 0.5 and net.r2 > 0
    assert all(0 < m.mae <= m.rmse for m in (tree, net))
