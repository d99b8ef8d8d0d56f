"""Follow the admission event topic and keep the live condition snapshot fresh.

    python -m wardlens.follow --snapshots /shared/live --checkpoint /shared/live-state \\
        --option kafka.bootstrap.servers=broker:9092 --option subscribe=admissions

The job runs until it is stopped, also while no records arrive. While they do, the
mean actual and expected bill per condition is published every three seconds, always
as a whole snapshot. It may be stopped at any time: started again with the same
checkpoint it goes on where it was, without losing or repeating records.
"""

from __future__ import annotations

import argparse
import signal

from pyspark.sql import SparkSession

from .plans.streams import publish_condition_snapshots
from .streaming.jobs import read_event_stream


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wardlens.follow", description="Publish live condition statistics until stopped.")
    parser.add_argument("--format", default="kafka", help="streaming source, such as kafka or parquet")
    parser.add_argument("--path", help="folder or pattern of a file source")
    parser.add_argument("--option", action="append", default=[], metavar="NAME=VALUE", help="option of the source")
    parser.add_argument("--snapshots", required=True, help="folder that receives the snapshots")
    parser.add_argument("--checkpoint", required=True, help="folder of the job's state, kept between runs")
    parser.add_argument("--every", default="3 seconds", help="time between snapshots")
    parser.add_argument("--known-only", action="store_true", help="only the six known conditions")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("wardlens-follow").config("spark.ui.enabled", "false").getOrCreate()
    options = dict(option.split("=", 1) for option in args.option)
    records = read_event_stream(spark, args.format, options, args.path)
    query = publish_condition_snapshots(records, args.snapshots, args.checkpoint, args.every, args.known_only)
    try:
        query.awaitTermination()
    except KeyboardInterrupt:
        pass  # stopped by hand or by the cluster manager
    finally:
        query.stop()


if __name__ == "__main__":
    signal.signal(signal.SIGTERM, signal.default_int_handler)
    main()
