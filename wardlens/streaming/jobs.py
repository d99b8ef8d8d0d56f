"""Streaming jobs over the admission event topic and the estimate requests.

Sources are any streaming DataFrame with the topic's ``value`` column (Kafka
or files); sinks publish whole micro-batch results atomically, keyed by batch
id, so a restart from the checkpoint neither loses nor repeats output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..operators import events, pricing
from ..sources.publish import publish_partition
from ..sources.tables import EVENT_MESSAGES_SCHEMA

SnapshotSource = Callable[[SparkSession], "DataFrame | None"]


def read_event_stream(spark: SparkSession, fmt: str = "kafka", options: dict | None = None, path: str | None = None) -> DataFrame:
    """Subscribe to the event topic; yields at least a ``value`` column.

    For Kafka pass ``subscribe`` and ``kafka.bootstrap.servers`` in
    ``options`` (the value is cast to text downstream); file formats read
    records with the topic's columns from ``path``.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    return reader.schema(EVENT_MESSAGES_SCHEMA).load(path) if path else reader.load()


def condition_stats_stream(raw: DataFrame) -> DataFrame:
    """Running mean actual and expected bill and count per translated condition."""
    parsed = events.parse_events(raw, keep=())
    return pricing.condition_stats(parsed.select("medical_condition", "actual_billing"))


def known_stats_stream(raw: DataFrame) -> DataFrame:
    """Running 2-decimal mean bill and count for the six known conditions."""
    return pricing.known_condition_stats(pricing.known_condition_events(raw))


Estimator = Callable[[DataFrame, "DataFrame | None"], DataFrame]


def estimate_batch(
    requests: DataFrame, batch_id: int, snapshots: SnapshotSource, sink: str, estimator: Estimator = pricing.estimate_costs
) -> None:
    """Estimate one micro-batch of requests against the newest snapshot now
    present and publish it as batch ``batch_id`` of ``sink``."""
    spark = requests.sparkSession
    snapshot = snapshots(spark)
    estimates = estimator(requests, snapshot)
    publish_partition(estimates, sink, "batch", batch_id)


def write_estimates(
    requests: DataFrame,
    snapshots: SnapshotSource,
    sink: str,
    checkpoint: str,
    every: str | None = None,
    estimator: Estimator = pricing.estimate_costs,
) -> StreamingQuery:
    """Start estimating a request stream into ``sink``; each request once.

    ``estimator`` is the rule set: the rule-based estimate by default, or the
    dashboard's offline estimate.
    """
    writer = (
        requests.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: estimate_batch(df, batch_id, snapshots, sink, estimator))
    )
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()
