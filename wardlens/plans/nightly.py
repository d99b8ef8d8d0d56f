"""The daily scheduled run, one step after another in one Spark application.

Ingest the uploaded CSV lines into the raw zone, register the catalog table,
run the four reports and the bundle over the registered table, publish the
daily billing summary, and train the wide tree cost model. Each step reads
what the previous one wrote, so a failed run can be restarted from its step.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features as feat
from ..operators import models, report_pass
from ..operators.prepare import clean_training_rows
from ..session import scratch_path
from ..sources.report_files import write_report_json
from ..sources.tables import read_table
from . import ingest, publishing

STEP_SCHEMA = "step int, name string, output string, rows bigint, seconds double"


def run_nightly(spark: SparkSession, base_dir: str, folder: str) -> DataFrame:
    """Run every step below ``folder`` and return one row per step."""
    steps = []

    def record(name: str, output: str, rows: int, started: float) -> None:
        steps.append((len(steps) + 1, name, output, int(rows), round(time.perf_counter() - started, 3)))

    started = time.perf_counter()
    raw = f"{folder}/raw/admissions"
    table = ingest.ingest_uploads(
        spark, read_table(spark, base_dir, "upload_lines"), raw, overwrite=True, database_location=f"{folder}/warehouse"
    )
    record("ingest and register", raw, table.count(), started)

    started = time.perf_counter()
    # One pass over the registered table serves all reports.
    sections = report_pass.all_reports(table)
    bundle = publishing.run_reports(spark, table, f"{folder}/reports", sections)
    record("reports and bundle", f"{folder}/reports", bundle.count(), started)

    started = time.perf_counter()
    summary = publishing.publish_daily_summary(spark, table, f"{folder}/summary")
    record("daily billing summary", f"{folder}/summary", summary.first()["total_patients"], started)

    started = time.perf_counter()
    split = feat.split_random(clean_training_rows(table), 0.2, 42).checkpoint()
    train = split.filter(F.col("part") == "train").drop("part")
    test = split.filter(F.col("part") == "test").drop("part")
    model = models.train_wide_gbt(train)
    models.save_model(model, f"{folder}/models/wide-gbt")
    write_report_json(models.regression_metrics(models.score(model, test)).coalesce(1), f"{folder}/models/wide-gbt-metrics")
    record("train wide tree model", f"{folder}/models/wide-gbt", train.count(), started)

    return spark.createDataFrame(steps, STEP_SCHEMA)


def nightly_run(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """The daily run over a data folder, writing below the shared folder."""
    return run_nightly(spark, base_dir, folder or scratch_path(spark, "nightly"))
