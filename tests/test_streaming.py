"""Streaming jobs: final results against reference SQL, and restarts from a checkpoint."""

import glob
import shutil
import threading
import time

import pytest
from pyspark.sql import functions as F
from wardlens.plans import sql as reference
from wardlens.plans import streams
from wardlens.sources import publish
from wardlens.streaming import archive, jobs, snapshots

from .compare import assert_same_rows
from .conftest import data_dir, duck_for

CASES = [
    ("stream_condition_stats", "stream_condition_stats"),
    ("stream_known_stats", "stream_known_stats"),
    ("estimate_costs_stream", "estimate_costs"),
    ("estimate_costs_fallback_stream", "estimate_costs_fallback"),
    ("live_path_estimates", "live_path_estimates"),
    ("archive_event_topic", "archive_event_topic"),
]


def _split_topic(spark, base, parts):
    records = spark.read.parquet(f"{base}/event_messages.parquet")
    return records.randomSplit([1.0] * parts, seed=3)


def test_estimate_stream_restart_once_per_request(spark, tmp_path):
    base = data_dir("sf0.01")
    topic = tmp_path / "requests"
    topic.mkdir()
    requests = spark.read.parquet(f"{base}/estimate_requests.parquet")
    halves = requests.randomSplit([1.0, 1.0], seed=5)
    for i, half in enumerate(halves):
        half.coalesce(1).write.parquet(str(tmp_path / f"staging{i}"))
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")

    def arrive(i):
        src = glob.glob(str(tmp_path / f"staging{i}" / "*.parquet"))[0]
        shutil.copy(src, topic / f"estimate_requests-{i}.parquet")


    for t in ("stats_snapshots",):
        shutil.copy(f"{base}/{t}.parquet", topic / f"{t}.parquet")
    arrive(0)
    streams.estimate_costs_stream(spark, str(topic), sink=sink, checkpoint=checkpoint)
    arrive(1)
    got = streams.estimate_costs_stream(spark, str(topic), sink=sink, checkpoint=checkpoint).collect()
    want = duck_for(base).execute(reference.load("estimate_costs")).fetchall()
    assert_same_rows(got, want)


def test_archive_restarts_and_takes_binary_values(spark, tmp_path):
    base, topic = data_dir("odd"), str(tmp_path / "topic")
    root, checkpoint = str(tmp_path / "archive"), str(tmp_path / "checkpoint")
    broker = "value binary, partition int, offset bigint"
    for chunk in _split_topic(spark, base, 2):
        renamed = chunk.select(F.col("value").cast("binary"), F.col("msg_partition").alias("partition"), F.col("msg_offset").alias("offset"))
        renamed.write.mode("append").parquet(topic)
        records = spark.readStream.schema(broker).parquet(topic)
        streams._run(archive.write_archive(records, root, checkpoint, every=None))
    con = duck_for(base)
    assert_same_rows(archive.landed_events(spark, root).collect(), con.execute(reference.load("archive_event_topic")).fetchall())
    bad = "SELECT * EXCLUDE broker_time FROM event_messages WHERE CASE WHEN json_valid(value) THEN json_type(value) <> 'OBJECT' ELSE true END"
    assert_same_rows(archive.quarantined_records(spark, root).collect(), con.execute(bad).fetchall())


def test_newest_result_is_found_among_many(spark, tmp_path):
    root = str(tmp_path / "results")
    assert publish.read_newest(spark, root) is None and publish.read_published(spark, root) is None
    rows = spark.range(1)
    for value in (0, 3, 4, 7, 8):
        assert publish.publish_partition(rows, root, "batch", value)
        assert publish.read_newest(spark, root).first()["batch"] == value
    # A repeated micro-batch and the folder of an interrupted commit change nothing.
    assert not publish.publish_partition(rows, root, "batch", 8)
    (tmp_path / "results" / "_commits" / "5" / "_temporary").mkdir(parents=True)
    assert publish.newest_commit(spark, root)[0] == 5
    assert publish.publish_partition(rows, root, "batch", 9)
    assert sorted(r["batch"] for r in publish.read_published(spark, root).collect()) == [0, 3, 4, 7, 8, 9]
