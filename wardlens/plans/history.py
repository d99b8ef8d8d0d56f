"""Reports on the admissions history of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import history
from ..operators.prepare import pseudonymize
from ..session import scratch_path
from ..sources.tables import ADMISSIONS_SCHEMA, read_table, table_path

# What someone outside may know of a patient's stay.
OUTSIDE_KNOWLEDGE = ("age", "gender", "hospital", "date_of_admission")


def clean_admissions(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Write the cleaned admissions to a data folder that the training jobs can
    read in place of ``base_dir``, and return them with dates and stay length."""
    path = table_path(folder or scratch_path(spark, "cleaned"), "admissions")
    cleaned = history.clean_admissions(read_table(spark, base_dir, "admissions"))
    cleaned.select(*[F.col(f.name).cast(f.dataType) for f in ADMISSIONS_SCHEMA]).write.parquet(path)
    written = spark.read.schema(ADMISSIONS_SCHEMA).parquet(path)
    dated = written.withColumns({c: F.col(c).cast("date") for c in history.DATES})
    return dated.withColumn("length_of_stay", F.date_diff("discharge_date", "date_of_admission"))


def monthly_cost_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admissions and bills per condition and month, beside the year before."""
    return history.monthly_cost_trend(history.clean_admissions(read_table(spark, base_dir, "admissions"), history.TREND_COLUMNS))


def refit_price_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """The estimate service's base prices fitted to past bills."""
    return history.refit_price_list(read_table(spark, base_dir, "admissions"))


def unusual_bills(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stays whose bill lies far outside those of comparable stays."""
    return history.unusual_bills(history.clean_admissions(read_table(spark, base_dir, "admissions")))


def reidentification_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many patients of the pseudonymised admissions can be singled out."""
    rows = pseudonymize(read_table(spark, base_dir, "admissions"))
    return history.reidentification_risk(rows, OUTSIDE_KNOWLEDGE)
