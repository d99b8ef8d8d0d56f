"""Streaming jobs over a data folder, run until the available input is consumed.

Each job reads a table of the folder as a file stream (files named like the
table are picked up as they arrive), keeps its state in a checkpoint below the
shared folder and publishes to a folder there; the returned DataFrame reads
what was published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import pricing
from ..session import scratch_path
from ..sources.publish import read_published
from ..sources.tables import read_table, read_table_stream
from ..streaming import archive, jobs, snapshots

# Files a micro-batch takes at most, so a backlog is worked off in steps.
FILES_PER_TRIGGER = 1000


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def event_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The folder's event records as a stream of bounded micro-batches."""
    return read_table_stream(spark, base_dir, "event_messages", max_files_per_trigger=FILES_PER_TRIGGER)


def publish_condition_snapshots(
    records: DataFrame, root: str, checkpoint: str, every: str | None = None, known_only: bool = False
):
    """Start the condition statistics over a stream of event records, from a
    broker topic or from files."""
    stats = jobs.known_stats_stream(records) if known_only else jobs.condition_stats_stream(records)
    return snapshots.write_snapshots(stats, root, checkpoint, every)


def _final_snapshot(spark: SparkSession, root: str) -> DataFrame:
    newest = snapshots.newest_snapshot(spark, root)
    if newest is None:
        return spark.createDataFrame([], "medical_condition string, avg_actual double, avg_predicted double, count bigint")
    return newest.select(*snapshots.SNAPSHOT_COLUMNS)


def stream_condition_stats(spark: SparkSession, base_dir: str, root: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Run the condition-statistics stream to the end of the topic and return
    the final published snapshot."""
    root = root or scratch_path(spark, "condition-snapshots")
    checkpoint = checkpoint or scratch_path(spark, "condition-snapshots-checkpoint")
    _run(publish_condition_snapshots(event_records(spark, base_dir), root, checkpoint))
    return _final_snapshot(spark, root)


def stream_known_stats(spark: SparkSession, base_dir: str, root: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Run the known-condition stream to the end of the topic and return the
    final published snapshot."""
    root = root or scratch_path(spark, "known-snapshots")
    checkpoint = checkpoint or scratch_path(spark, "known-snapshots-checkpoint")
    _run(publish_condition_snapshots(event_records(spark, base_dir), root, checkpoint, known_only=True))
    return _final_snapshot(spark, root)


def archive_event_topic(spark: SparkSession, base_dir: str, root: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Land the folder's events in the raw zone, each once, and return them."""
    root = root or scratch_path(spark, "event-archive")
    checkpoint = checkpoint or scratch_path(spark, "event-archive-checkpoint")
    _run(archive.write_archive(event_records(spark, base_dir), root, checkpoint, every=None))
    return archive.landed_events(spark, root)


def _estimate_stream(spark, base_dir, sink, checkpoint, estimator, name, columns) -> DataFrame:
    sink = sink or scratch_path(spark, name)
    checkpoint = checkpoint or scratch_path(spark, f"{name}-checkpoint")

    def newest(s: SparkSession) -> DataFrame:
        return pricing.latest_snapshot(read_table(s, base_dir, "stats_snapshots"))

    requests = read_table_stream(spark, base_dir, "estimate_requests", max_files_per_trigger=FILES_PER_TRIGGER)
    _run(jobs.write_estimates(requests, newest, sink, checkpoint, estimator=estimator))
    published = read_published(spark, sink)
    if published is None:
        return estimator(read_table(spark, base_dir, "estimate_requests").limit(0), None).select(*columns)
    return published.select(*columns)


def estimate_costs_stream(spark: SparkSession, base_dir: str, sink: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Estimate the folder's requests as a stream, re-reading the newest
    snapshot of its ``stats_snapshots`` table for every micro-batch."""
    columns = ["request_id", "status", "predicted_billing", "currency", "condition_localized", "age_bias", "live_sync"]
    return _estimate_stream(spark, base_dir, sink, checkpoint, pricing.estimate_costs, "estimates", columns)


def estimate_costs_fallback_stream(
    spark: SparkSession, base_dir: str, sink: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """The dashboard's offline estimate over the folder's requests as a stream,
    re-reading the newest snapshot for every micro-batch."""
    columns = ["request_id", "predicted_billing"]
    return _estimate_stream(
        spark, base_dir, sink, checkpoint, pricing.estimate_costs_fallback, "fallback-estimates", columns
    )


def live_path_estimates(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Events build the condition snapshot, which then prices every request."""
    root = root or scratch_path(spark, "live-snapshots")
    checkpoint = scratch_path(spark, "live-snapshots-checkpoint")
    _run(publish_condition_snapshots(event_records(spark, base_dir), root, checkpoint))
    snapshot = snapshots.newest_snapshot(spark, root)
    requests = read_table(spark, base_dir, "estimate_requests")
    return pricing.estimate_costs(requests, snapshot, snapshot_exists=snapshot is not None)
