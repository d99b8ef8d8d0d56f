"""Every report of the daily run from one pass over the admissions table.

The reports group the same rows by age band, condition, admission type and
insurer, and one summarises the whole table. Each row counts once for each of
these five sets, with only the amount that the set's report is about, and one
aggregate computes all groups in one scan and one shuffle (partial aggregation
first, so a hot key costs one row per task). The result has one row per group,
a few dozen in all, and is materialised once in the shared checkpoint folder.
Each report is then a projection of those rows, so publishing all of them
reads the table once instead of once per report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import age_band, age_band_order, share, stay_length
from ..functions.labels import AGE_BAND_EDGES, CONDITION_BILL_FACTORS
from ..session import shared_dir
from .prepare import adjusted_by_condition
from .reports import MEDIAN_ACCURACY, top_n


def report_sections(df: DataFrame, edges: Sequence[int] = AGE_BAND_EDGES, factors=CONDITION_BILL_FACTORS) -> DataFrame:
    """One row per group of every report, from one scan of ``df``.

    Columns: ``set`` (age, condition, admission, insurance or all), the group's
    ``label`` and ``band`` (the order of age bands), its number of ``rows`` and the
    ``total`` of all rows. ``avg``, ``min``, ``max`` and ``median`` are those of the bill, or
    for the whole table of the condition-adjusted bill; ``stay`` is the mean stay
    length. A set lacks the figures that its report does not show.
    """
    shared_dir(df.sparkSession)
    bill, stay = F.col("billing_amount"), stay_length("date_of_admission", "discharge_date")

    def counted(name: str, label, band=None, amount=None, ranked=True, stay=None):
        """What a row adds to its group of one set."""
        return F.struct(
            F.lit(name).alias("set"),
            F.lit(label).cast("string").alias("label"),
            F.lit(band).cast("int").alias("band"),
            F.lit(amount).cast("double").alias("amount"),
            F.lit(amount if ranked else None).cast("double").alias("ranked"),
            F.lit(stay).cast("double").alias("stay"),
        )

    sets = [
        counted("age", age_band("age", edges), age_band_order("age", edges)),
        counted("condition", F.col("medical_condition"), amount=bill, ranked=False),
        counted("admission", F.col("admission_type"), amount=bill, stay=stay),
        counted("insurance", F.col("insurance_provider"), amount=bill),
        counted("all", None, amount=adjusted_by_condition(factors=factors)),
    ]
    grouped = df.select(F.inline(F.array(*sets))).groupBy("set", "label", "band").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("amount").alias("avg"),
        F.min("amount").alias("min"),
        F.max("amount").alias("max"),
        F.percentile_approx("ranked", 0.5, MEDIAN_ACCURACY).alias("median"),
        F.avg("stay").alias("stay"),
    )
    total = F.max(F.when(F.col("set") == "all", F.col("rows"))).over(Window.partitionBy())
    # A few dozen rows, read by every report below: materialise them once.
    return grouped.withColumn("total", total).checkpoint()


def _of(sections: DataFrame, name: str) -> DataFrame:
    return sections.filter(F.col("set") == name)


def age_distribution(sections: DataFrame) -> DataFrame:
    rows = _of(sections, "age").orderBy("band")
    return rows.select(F.col("label").alias("age_group"), F.col("rows").alias("patient_count"), share("rows", "total").alias("percentage"))


def top_conditions(sections: DataFrame, n: int = 10) -> DataFrame:
    rows = _of(sections, "condition").select(
        F.col("label").alias("disease_name"),
        F.col("rows").alias("patient_count"),
        F.round("avg", 2).alias("avg_billing"),
        share("rows", "total").alias("percentage"),
    )
    return top_n(rows, "patient_count", "disease_name", n)


def admission_stats(sections: DataFrame) -> DataFrame:
    return _of(sections, "admission").select(
        F.col("label").alias("admission_type"),
        F.col("rows").alias("count"),
        F.round("stay", 1).alias("avg_length_of_stay"),
        share("rows", "total").alias("percentage"),
    )


def admission_mix(sections: DataFrame) -> DataFrame:
    return _of(sections, "admission").select(
        F.col("label").alias("admission_type"),
        F.col("rows").alias("counts"),
        share("rows", "total", 1, multiply_first=False).alias("percentages"),
    )


def _breakdown_rows(sections: DataFrame, name: str, tag: str) -> DataFrame:
    return _of(sections, name).select(
        F.lit(tag).alias("section"),
        F.col("label").alias("category"),
        "min",
        "max",
        F.round("avg", 2).alias("avg"),
        "median",
    )


def billing_breakdown(sections: DataFrame) -> DataFrame:
    return _breakdown_rows(sections, "admission", "BY_ADMISSION").unionByName(
        _breakdown_rows(sections, "insurance", "BY_INSURANCE")
    )


def billing_summary(sections: DataFrame) -> DataFrame:
    """The whole-table row: rows counted and the adjusted bill's statistics.

    Folded by a global aggregate, so an empty table still gives one row with
    0 rows and NULL statistics.
    """
    rows = _of(sections, "all")
    return rows.agg(
        F.coalesce(F.max("rows"), F.lit(0)).cast("bigint").alias("total_patients"),
        F.max("avg").alias("avg"),
        F.max("min").alias("min"),
        F.max("max").alias("max"),
        F.max("median").alias("median"),
    )


def all_reports(df: DataFrame) -> dict[str, DataFrame]:
    """Every report of the daily run, all from one scan of ``df``."""
    sections = report_sections(df)
    return {
        "billing_summary": billing_summary(sections),
        "age_distribution": age_distribution(sections),
        "top_conditions": top_conditions(sections),
        "admission_mix": admission_mix(sections),
        "admission_stats": admission_stats(sections),
        "billing_breakdown": billing_breakdown(sections),
    }


