"""Publishing jobs: the report bundle, the report run and the daily summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import prepare
from ..operators import report_pass
from ..operators import reports as R
from ..session import scratch_path
from ..sources import report_files
from ..sources.tables import read_table


def metadata(spark: SparkSession, mode: str) -> DataFrame:
    """The constant metadata section of a published document."""
    return spark.range(1).select(
        F.struct(
            F.lit(f"Apache Spark {spark.version}").alias("engine"),
            F.lit(mode).alias("mode"),
            F.current_timestamp().alias("generated_at"),
        ).alias("_metadata")
    )


def _as_section(df: DataFrame, name: str) -> DataFrame:
    return df.select(F.struct(*df.columns).alias(name))


def bundle(
    spark: SparkSession,
    summary: DataFrame,
    age: DataFrame,
    conditions: DataFrame,
    admissions_mix: DataFrame,
    admission_stats: DataFrame,
    breakdown: DataFrame,
    mode: str = "batch",
) -> DataFrame:
    """Nest one-row sections and small reports into a single document row.

    ``age``, ``conditions`` and ``admissions_mix`` are report rows that are
    folded into aligned arrays; ``admission_stats`` and ``breakdown`` are
    nested whole as arrays of rows (a few rows per category).
    """
    age_series = R.to_series(
        age, [F.col("age_group")], {"labels": "age_group", "values": "patient_count", "percentages": "percentage"}
    )
    condition_series = R.to_series(
        conditions,
        [F.col("patient_count") * -1, F.col("disease_name").isNull(), F.col("disease_name")],
        {"labels": "disease_name", "counts": "patient_count", "avg_billing": "avg_billing"},
    )
    admission_series = R.to_series(
        admissions_mix,
        [F.col("admission_type").isNull(), F.col("admission_type")],
        {"labels": "admission_type", "counts": "counts", "percentages": "percentages"},
    )
    stays = admission_stats.agg(
        F.sort_array(F.collect_list(F.struct(*admission_stats.columns))).alias("admission_stays")
    )
    billing = breakdown.agg(F.sort_array(F.collect_list(F.struct(*breakdown.columns))).alias("billing_breakdown"))
    headline = _as_section(R.billing_headline(breakdown), "billing_headline")
    return R.one_row(
        _as_section(summary, "billing_stats"),
        _as_section(age_series, "age_distribution"),
        _as_section(condition_series, "top_diseases"),
        _as_section(admission_series, "admission_stats"),
        stays,
        billing,
        headline,
        metadata(spark, mode),
    )


def report_bundle(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Every report over the admissions table nested into one JSON document.

    The document is written to ``out`` (a fresh folder below the shared folder
    by default) and read back, so the result is what was published.
    """
    reports = report_pass.all_reports(read_table(spark, base_dir, "admissions"))
    doc = bundle(
        spark,
        reports["billing_summary"],
        reports["age_distribution"],
        reports["top_conditions"],
        reports["admission_mix"],
        reports["admission_stats"],
        reports["billing_breakdown"],
    )
    out = out or scratch_path(spark, "report-bundle")
    report_files.write_report_json(doc, out)
    return spark.read.schema(doc.schema).json(out)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


AGE_REPORT = _schema(("age_group", T.StringType()), ("patient_count", T.LongType()), ("percentage", T.DoubleType()))
CONDITION_REPORT = _schema(
    ("disease_name", T.StringType()),
    ("patient_count", T.LongType()),
    ("avg_billing", T.DoubleType()),
    ("percentage", T.DoubleType()),
)
BILLING_REPORT = _schema(
    ("section", T.StringType()),
    ("category", T.StringType()),
    ("min", T.DoubleType()),
    ("max", T.DoubleType()),
    ("avg", T.DoubleType()),
    ("median", T.DoubleType()),
)
ADMISSION_REPORT = _schema(
    ("admission_type", T.StringType()),
    ("count", T.LongType()),
    ("avg_length_of_stay", T.DoubleType()),
    ("percentage", T.DoubleType()),
)


def run_reports(spark: SparkSession, adm: DataFrame, folder: str, reports: dict | None = None) -> DataFrame:
    """Write the four reports of ``adm`` as CSV folders below ``folder``, fetch
    them back typed by position, reshape them and publish one JSON bundle.
    Returns the bundle as published. All reports come from one scan of ``adm``
    (or from ``reports`` computed by :func:`report_pass.all_reports` earlier).
    """
    reports = reports or report_pass.all_reports(adm)
    written = {
        "age_distribution": (reports["age_distribution"], AGE_REPORT),
        "top_conditions": (reports["top_conditions"], CONDITION_REPORT),
        "billing_breakdown": (reports["billing_breakdown"], BILLING_REPORT),
        "admission_stats": (reports["admission_stats"], ADMISSION_REPORT),
    }
    fetched = {}
    for name, (report, schema) in written.items():
        path = f"{folder}/{name}"
        report_files.write_report_csv(report, path)
        fetched[name] = report_files.read_report(spark, path, schema)
    stats = fetched["admission_stats"]
    mix = R.with_share(
        stats.select("admission_type", F.col("count").alias("counts")), "counts", "percentages", 1, multiply_first=False
    )
    doc = bundle(
        spark,
        reports["billing_summary"],
        fetched["age_distribution"],
        fetched["top_conditions"],
        mix,
        stats,
        fetched["billing_breakdown"],
    )
    out = f"{folder}/bundle"
    report_files.write_report_json(doc, out)
    return spark.read.schema(doc.schema).json(out)


def report_run(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """The batch report run over the folder's admissions table.

    Four reports (age bands, top conditions, billing breakdown, admission
    statistics) are written as headerless CSV folders, fetched back typed by
    position, reshaped and published as one JSON bundle, which is returned.
    """
    folder = folder or scratch_path(spark, "report-run")
    return run_reports(spark, read_table(spark, base_dir, "admissions"), folder)


def publish_daily_summary(spark: SparkSession, adm: DataFrame, folder: str, adjust: bool = True) -> DataFrame:
    """Publish the daily summary of ``adm`` as one JSON document with constant
    metadata and write the pseudonymised admissions beside it. Returns the
    summary as published."""
    summary = R.billing_summary(adm, adjust=adjust)
    mix = R.to_series(
        R.admission_mix(adm),
        [F.col("admission_type").isNull(), F.col("admission_type")],
        {"admission_labels": "admission_type", "admission_counts": "counts", "admission_percentages": "percentages"},
    )
    row = R.one_row(summary, mix)
    doc = R.one_row(row, metadata(spark, "daily batch"))
    report_files.write_report_json(doc, f"{folder}/summary")
    prepare.pseudonymize(adm).write.mode("overwrite").parquet(f"{folder}/pseudonymized_admissions")
    published = spark.read.schema(doc.schema).json(f"{folder}/summary")
    return published.select(*row.columns)


def daily_billing_summary(spark: SparkSession, base_dir: str, folder: str | None = None, adjust: bool = True) -> DataFrame:
    """The daily summary over the folder's admissions: condition-adjusted bill
    statistics and the admission mix, published with the pseudonymised table."""
    folder = folder or scratch_path(spark, "daily-summary")
    return publish_daily_summary(spark, read_table(spark, base_dir, "admissions"), folder, adjust)
