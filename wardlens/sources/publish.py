"""Publishing whole result sets so that readers never see a partial one.

Each result is written to a fresh folder ``<root>/_data/<key>=<value>-<id>``
that no one else writes. Only after that write has committed, a one-row record
``(value, path)`` is written as the next numbered entry of the commit log,
``<root>/_commits/<number>``. Readers go through the log, so a folder left by
an interrupted write is never read, and nothing has to be deleted or renamed.

Numbers have no gaps, so the newest entry is found by a binary search for the
first missing one. Publishing and reading the newest result thus cost about
the same after ten and after a million results.

A root has one writer, which publishes growing key values. A value that is not
above the newest one is not published again: a replayed micro-batch recomputes
the same rows from checkpointed state, so the first copy stands.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = "value long, path string"


def _commits(spark: SparkSession, root: str, number: int | str) -> DataFrame | None:
    """The log entry ``number``, or all for ``*``; None if there is none."""
    try:
        entry = spark.read.schema(COMMIT_SCHEMA).parquet(f"{root.rstrip('/')}/_commits/{number}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    # An interrupted write leaves a folder without files.
    return entry if entry.inputFiles() else None


def newest_commit(spark: SparkSession, root: str) -> tuple[int, Row | None]:
    """The number of log entries and the last one."""
    found, missing = 0, 1
    while _commits(spark, root, missing - 1) is not None:
        found, missing = missing, 2 * missing
    while missing - found > 1:
        middle = (found + missing) // 2
        if _commits(spark, root, middle - 1) is None:
            missing = middle
        else:
            found = middle
    return found, _commits(spark, root, found - 1).first() if found else None


def publish_partition(df: DataFrame, root: str, key: str, value: int) -> bool:
    """Publish ``df`` with column ``key`` = ``value``; False if already published."""
    spark = df.sparkSession
    root = root.rstrip("/")
    number, newest = newest_commit(spark, root)
    if newest is not None and value <= newest["value"]:
        return False
    path = f"{root}/_data/{key}={value}-{uuid.uuid4().hex}"
    df.withColumn(key, F.lit(value).cast("long")).write.mode("errorifexists").parquet(path)
    record = spark.createDataFrame([(int(value), path)], COMMIT_SCHEMA)
    record.coalesce(1).write.mode("append").parquet(f"{root}/_commits/{number}")
    return True


def _read(spark: SparkSession, paths: list[str], schema) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*paths)


def read_published(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """Every published result of ``root``; None when nothing is published yet."""
    log = _commits(spark, root, "*")
    return None if log is None else _read(spark, [r["path"] for r in log.collect()], schema)


def read_newest(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The result published last; None when none exists."""
    _, newest = newest_commit(spark, root)
    return None if newest is None else _read(spark, [newest["path"]], schema)
