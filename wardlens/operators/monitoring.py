"""Health of the event topic and of the cost models' inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import age_band
from ..session import shared_dir
from .events import decoded, event_fields
from .quantiles import exact_rank_values

HOUR = 3_600_000_000
# The delay that the dashboard promises, in microseconds.
PROMISED_DELAY = 500_000

DRIFT_FEATURES = ("age_group", "gender", "medical_condition", "admission_type")


def event_delays(records: DataFrame) -> DataFrame:
    """Per UTC hour of ``broker_time``: records, undecodable ones, and how long
    events took from sender to broker, in microseconds.

    Delays are negative when the sender's clock runs ahead. A record without a
    numeric timestamp has none. The median and the 95th percentile are exact.
    """
    shared_dir(records.sparkSession)
    broker = F.unix_micros("broker_time")
    sent = F.round(F.col("_event")["timestamp"] * 1e6).try_cast("bigint")
    # Three small columns, stored because several passes read them.
    delays = (
        decoded(records, keep=["broker_time"])
        .select(
            F.timestamp_micros(broker - F.pmod(broker, F.lit(HOUR))).alias("hour"),
            F.col("_event").isNull().alias("undecodable"),
            F.try_subtract(broker, sent).alias("delay"),
        )
        .checkpoint()
    )
    counts = {
        "records": F.count("*"),
        "undecodable": F.count_if("undecodable"),
        "timed": F.count("delay"),
        "under_half_second": F.count_if(F.col("delay") < PROMISED_DELAY),
        "max_delay": F.max("delay"),
    }
    report = exact_rank_values(delays, ["hour"], "delay", {"median_delay": 0.5, "p95_delay": 0.95}, also=counts)
    return report.select(
        "hour", "records", "undecodable", "timed", "under_half_second", "median_delay", "p95_delay", "max_delay"
    )


def input_drift(admissions: DataFrame, records: DataFrame) -> DataFrame:
    """Shares of the narrow models' input values in the admissions history and
    in the live events, with each feature's total variation distance.

    Values compare exactly and NULL is a value of its own. Shares of an empty
    side, and with them the distance, are NULL.
    """
    shared_dir(admissions.sparkSession)
    fields = event_fields()
    events = decoded(records).filter(F.col("_event").isNotNull())
    live = events.select(*[fields[c].alias(c) for c in ("age", *DRIFT_FEATURES[1:])])

    def counted(rows: DataFrame, side: str) -> DataFrame:
        rows = rows.withColumn("age_group", F.when(F.col("age").isNotNull(), age_band("age")))
        pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in DRIFT_FEATURES])
        return rows.select(F.inline(pairs)).groupBy("feature", "value").agg(F.count("*").alias(side))

    sides = ["history_rows", "live_rows"]
    either = counted(admissions, sides[0]).unionByName(counted(live, sides[1]), allowMissingColumns=True)
    counts = either.groupBy("feature", "value").agg(*[F.coalesce(F.sum(s), F.lit(0)).alias(s) for s in sides]).checkpoint()
    # One row per feature.
    totals = F.broadcast(counts.groupBy("feature").agg(*[F.sum(s).alias(f"_{s}") for s in sides]))
    shares = counts.join(totals, "feature").select(
        "feature", "value", *sides, *[F.try_divide(s, f"_{s}").alias(s.replace("rows", "share")) for s in sides]
    )
    gap = F.abs(F.col("live_share") - F.col("history_share"))
    distances = F.broadcast(shares.groupBy("feature").agg((F.sum(gap) / 2).alias("distance")))
    return shares.join(distances, "feature")
