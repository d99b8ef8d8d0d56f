"""Report jobs against their reference SQL at two scales and on the odd tables."""

import pytest

from wardlens.plans import reports
from wardlens.plans import sql as reference

from .compare import assert_same_rows
from .conftest import data_dir, duck_for

ORDERED = {"age_distribution", "top_conditions", "localized_top_conditions", "age_series", "condition_series"}
REPORTS = [
    "age_groups",
    "age_distribution",
    "top_conditions",
    "admission_stats",
    "admission_mix",
    "billing_breakdown_exact",
    "condition_adjusted_bills",
    "pediatric_adjusted_bills",
    "length_of_stay",
    "pseudonymize_admissions",
    "localized_admissions",
    "localized_admission_mix",
    "localized_top_conditions",
    "clean_training_rows",
    "batch_condition_stats",
    "age_series",
    "condition_series",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_exact_summary_matches_sql(spark, scale):
    base = data_dir(scale)
    got = reports.billing_summary_exact(spark, base).collect()
    want = duck_for(base).execute(reference.load("billing_summary_exact")).fetchall()
    assert_same_rows(got, want)
