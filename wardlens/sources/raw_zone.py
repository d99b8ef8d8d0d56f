"""The raw zone: landed admissions and their catalog table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.labels import ADMISSION_COLUMNS


def land_raw(df: DataFrame, path: str, overwrite: bool = False, fmt: str = "parquet") -> str:
    """Write ``df`` to ``path``; an existing copy is replaced only when
    ``overwrite`` is set and is otherwise left exactly as it was."""
    df.write.mode("overwrite" if overwrite else "ignore").format(fmt).save(path)
    return path


def register_admissions(
    spark: SparkSession,
    path: str,
    database: str = "healthcare",
    table: str = "admissions",
    fmt: str = "parquet",
    database_location: str | None = None,
) -> DataFrame:
    """Create the database if absent and re-create an external table over the
    raw zone; the files themselves are untouched. Returns the table's description."""
    location = f" LOCATION '{database_location}'" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{location}")
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{table}`")
    columns = ", ".join(f"`{n}` {t.upper()}" for n, t in ADMISSION_COLUMNS)
    spark.sql(f"CREATE TABLE `{database}`.`{table}` ({columns}) USING {fmt} LOCATION '{path}'")
    return spark.sql(f"DESCRIBE TABLE EXTENDED `{database}`.`{table}`")
