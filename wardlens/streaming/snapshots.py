"""Live per-condition snapshots published from a streaming aggregate.

A running aggregate (complete output mode, state in the checkpoint) is handed
to ``foreachBatch`` each trigger; the full current result is published as one
snapshot with its ``batch_id`` through the commit log of the snapshot root.
Readers take the committed snapshot with the largest batch id; published rows
have the shape of the ``stats_snapshots`` table, so the same readers serve both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.pricing import latest_snapshot
from ..sources.publish import publish_partition, read_newest, read_published
from ..sources.tables import STATS_SNAPSHOTS_SCHEMA

SNAPSHOT_COLUMNS = ("medical_condition", "avg_actual", "avg_predicted", "count")


def snapshot_rows(stats: DataFrame) -> DataFrame:
    """A result of a few rows (one per label) in published snapshot form.

    Rows are numbered in label order (NULL first) in one partition, which is
    fine for a snapshot of one row per condition label.
    """
    order = Window.orderBy(F.col("medical_condition").asc_nulls_first())
    return stats.select(
        F.current_timestamp().alias("published_at"),
        (F.row_number().over(order) - 1).cast("int").alias("position"),
        *[F.col(c) for c in SNAPSHOT_COLUMNS],
    )


def publish_snapshot(stats: DataFrame, batch_id: int, root: str) -> bool:
    """Publish a full current result as snapshot ``batch_id``; an empty result
    keeps the previous snapshot."""
    # Read twice (emptiness, then the write): keep the few rows for the call.
    stats = stats.persist()
    try:
        if stats.isEmpty():
            return False
        return publish_partition(snapshot_rows(stats), root, "batch_id", batch_id)
    finally:
        stats.unpersist()


# State partitions of the running per-label aggregate: the state holds one
# row per condition label, so a few partitions serve any event volume (the
# partial aggregate before the shuffle absorbs a hot label).
STATE_PARTITIONS = 16


def write_snapshots(
    stats: DataFrame,
    root: str,
    checkpoint: str,
    every: str | None = "3 seconds",
    query_name: str | None = None,
    state_partitions: int | None = STATE_PARTITIONS,
) -> StreamingQuery:
    """Start publishing a running aggregate as snapshots.

    ``every`` is the processing-time trigger; ``None`` processes what is
    available and stops. State lives in ``checkpoint``, so a stopped and
    restarted query neither loses nor double-counts events. The query is
    started with ``state_partitions`` shuffle partitions, which its
    checkpoint then keeps, instead of the session's setting for batch jobs.
    """
    spark = stats.sparkSession
    writer = (
        stats.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: publish_snapshot(df, batch_id, root))
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    if state_partitions is None:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    # The query copies the session's settings when it starts.
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def read_snapshots(spark: SparkSession, root: str) -> DataFrame | None:
    """Every published snapshot of ``root``; None when none is published yet."""
    return read_published(spark, root, STATS_SNAPSHOTS_SCHEMA)


def newest_snapshot(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest published snapshot of ``root``, or None."""
    newest = read_newest(spark, root, STATS_SNAPSHOTS_SCHEMA)
    return None if newest is None else latest_snapshot(newest)
