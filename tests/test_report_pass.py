"""Reports derived from the one-pass aggregate equal the standalone reports."""

import pytest

from wardlens.operators import report_pass
from wardlens.operators import reports as R

from .compare import assert_same_rows
from .conftest import data_dir, duck_for
from .test_laws import _rank_ok

EXACT = ["age_distribution", "top_conditions", "admission_mix", "admission_stats"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_one_pass_reports_equal_standalone(spark, scale):
    adm = spark.read.parquet(f"{data_dir(scale)}/admissions.parquet")
    derived = report_pass.all_reports(adm)
    for name in EXACT:
        ordered = name in ("age_distribution", "top_conditions")
        assert_same_rows(derived[name].collect(), getattr(R, name)(adm).collect(), ordered=ordered)
    # Statistics other than the approximate medians are exact.
    drop_median = ["section", "category", "min", "max", "avg"]
    assert_same_rows(
        derived["billing_breakdown"].select(*drop_median).collect(),
        R.billing_breakdown(adm).select(*drop_median).collect(),
    )
    assert_same_rows(
        derived["billing_summary"].drop("median").collect(), R.billing_summary(adm).drop("median").collect()
    )


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_one_pass_medians_within_rank_error(spark, scale):
    base = data_dir(scale)
    con = duck_for(base)
    adm = spark.read.parquet(f"{base}/admissions.parquet")
    for r in report_pass.all_reports(adm)["billing_breakdown"].collect():
        col = "admission_type" if r.section == "BY_ADMISSION" else "insurance_provider"
        where = f"{col} IS NULL" if r.category is None else f"{col} = '{r.category}'"
        assert r.median is None or _rank_ok(con, where, r.median)


def test_one_pass_on_empty_table(spark):
    empty = spark.read.parquet(f"{data_dir('odd')}/admissions.parquet").limit(0)
    reports = report_pass.all_reports(empty)
    row = reports["billing_summary"].first()
    assert row.total_patients == 0 and row.avg is None
    assert reports["age_distribution"].count() == 0
