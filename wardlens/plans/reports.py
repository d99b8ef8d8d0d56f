"""Report jobs over the admissions table of a data folder.

Each function takes a session and the folder holding the tables and returns
the report as a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import translate
from ..functions.labels import ADMISSION_LABELS, CONDITION_LABELS
from ..operators import prepare, pricing, reports
from ..sources.tables import read_table


def admissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The folder's admissions table as stored."""
    return read_table(spark, base_dir, "admissions")


def age_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every admission's age with its upper-inclusive age band."""
    return prepare.with_age_group(admissions(spark, base_dir).select("age"))


def age_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admissions and share of all rows per age band, in band order."""
    return reports.age_distribution(admissions(spark, base_dir))


def top_conditions(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The most common conditions with mean bill and share of all admissions."""
    return reports.top_conditions(admissions(spark, base_dir), n)


def admission_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stays, mean stay length and share per admission type."""
    return reports.admission_stats(admissions(spark, base_dir))


def admission_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per admission type and their share at one decimal."""
    return reports.admission_mix(admissions(spark, base_dir))


def billing_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bill statistics per admission type and per insurer with approximate medians."""
    return reports.billing_breakdown(admissions(spark, base_dir))


def billing_breakdown_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The billing breakdown with exact lower medians."""
    return reports.billing_breakdown_exact(admissions(spark, base_dir))


def billing_headline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline bill figures from the first row of the billing breakdown."""
    return reports.billing_headline(reports.billing_breakdown(admissions(spark, base_dir)))


def billing_summary(spark: SparkSession, base_dir: str, adjust: bool = True) -> DataFrame:
    """One-row statistics of the condition-adjusted bill over all admissions."""
    return reports.billing_summary(admissions(spark, base_dir), adjust=adjust)


def billing_summary_exact(spark: SparkSession, base_dir: str, adjust: bool = True) -> DataFrame:
    """The one-row bill statistics with an exact median, for audits."""
    return reports.billing_summary_exact(admissions(spark, base_dir), adjust=adjust)


def age_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The age distribution folded into aligned arrays for a chart."""
    return reports.age_series(admissions(spark, base_dir))


def condition_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The top conditions folded into aligned arrays for a chart."""
    return reports.condition_series(admissions(spark, base_dir))


def admission_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The admission mix folded into aligned arrays for a chart."""
    return reports.admission_series(admissions(spark, base_dir))


def condition_adjusted_bills(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each bill rescaled by its condition (Cancer up 80%, Asthma to 45%)."""
    df = admissions(spark, base_dir).select("medical_condition", "billing_amount")
    return prepare.adjust_by_condition(df)


def pediatric_adjusted_bills(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each bill reduced by 30% for patients under 12."""
    df = admissions(spark, base_dir).select("age", "billing_amount")
    return prepare.adjust_pediatric(df)


def hospital_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stays, patient days, most patients at once and the day of that, per hospital."""
    return reports.hospital_occupancy(admissions(spark, base_dir))


def length_of_stay(spark: SparkSession, base_dir: str, on_invalid: int | None = None) -> DataFrame:
    """Both dates of every stay and the stay length in days."""
    df = admissions(spark, base_dir).select("date_of_admission", "discharge_date")
    return prepare.with_length_of_stay(df, on_invalid=on_invalid)


def pseudonymize_admissions(spark: SparkSession, base_dir: str, salt: str | None = None) -> DataFrame:
    """Admissions with names replaced by a SHA-256 hash and identifying columns dropped."""
    return prepare.pseudonymize(admissions(spark, base_dir), salt=salt)


def localized_admissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admissions with condition and admission type labels translated."""
    return prepare.localize_admissions(admissions(spark, base_dir))


def localized_admission_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The admission mix over translated admission type labels."""
    df = admissions(spark, base_dir).select(translate("admission_type", ADMISSION_LABELS).alias("admission_type"))
    return reports.admission_mix(df)


def localized_top_conditions(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Top conditions over labels translated before grouping."""
    df = admissions(spark, base_dir).select(
        translate("medical_condition", CONDITION_LABELS).alias("medical_condition"), "billing_amount"
    )
    return reports.top_conditions(df, n)


def clean_training_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admissions as the wide cost models receive them."""
    return prepare.clean_training_rows(admissions(spark, base_dir))


def batch_condition_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """The live actual-versus-expected statistic over the whole admissions history."""
    df = admissions(spark, base_dir).select(
        "medical_condition", F.col("billing_amount").alias("actual_billing")
    )
    return pricing.condition_stats(df)
