"""Jobs of the live path over a data folder: events, snapshots and estimates."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import stay_length
from ..functions.labels import SECURITY_LABEL
from ..operators import events, monitoring, pricing
from ..operators.prepare import mask_id
from ..sources.tables import read_table


def parse_event_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every event record decoded into typed fields, replays included."""
    return events.parse_events(read_table(spark, base_dir, "event_messages"))


def event_expected_bills(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every event with its translated condition and expected bill."""
    parsed = parse_event_messages(spark, base_dir).select(
        "msg_partition", "msg_offset", "medical_condition", "actual_billing"
    )
    return pricing.with_expected_bill(parsed)


def expected_cost_error(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far expected bills of events lie from actual bills."""
    return pricing.prediction_error(event_expected_bills(spark, base_dir), "actual_billing", "prediction")


def parse_estimate_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimate request bodies as typed fields with defaults."""
    return events.parse_requests(read_table(spark, base_dir, "estimate_requests"))


def latest_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest published per-condition snapshot."""
    return pricing.latest_snapshot(read_table(spark, base_dir, "stats_snapshots"))


def live_mean_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each request's translated condition and its live mean bill."""
    return pricing.live_mean_lookup(read_table(spark, base_dir, "estimate_requests"), latest_snapshot(spark, base_dir))


def estimate_costs(spark: SparkSession, base_dir: str, jitter_seed: int | None = None) -> DataFrame:
    """Rule-based estimate of every request against the newest snapshot."""
    return pricing.estimate_costs(
        read_table(spark, base_dir, "estimate_requests"), latest_snapshot(spark, base_dir), jitter_seed=jitter_seed
    )


def estimate_costs_jittered(spark: SparkSession, base_dir: str, seed: int = 7) -> DataFrame:
    """Rule-based estimates with seeded +-2% variation per request."""
    return estimate_costs(spark, base_dir, jitter_seed=seed)


def estimate_costs_fallback(spark: SparkSession, base_dir: str) -> DataFrame:
    """The dashboard's offline estimate of every request."""
    return pricing.estimate_costs_fallback(
        read_table(spark, base_dir, "estimate_requests"), latest_snapshot(spark, base_dir)
    )


def second_dashboard_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest snapshot's bills for the second dashboard's chart."""
    return pricing.second_dashboard_series(latest_snapshot(spark, base_dir))


def dashboard_condition_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest snapshot aligned to the dashboard's six labels."""
    return pricing.dashboard_condition_series(latest_snapshot(spark, base_dir))


def backtest_estimates(spark: SparkSession, base_dir: str) -> DataFrame:
    """How close both rule-based estimates come to the bills of past admissions."""
    return pricing.backtest_estimates(read_table(spark, base_dir, "admissions"), latest_snapshot(spark, base_dir))


def event_delay_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly delays of the event topic, with undecodable records counted."""
    return monitoring.event_delays(read_table(spark, base_dir, "event_messages"))


def model_input_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """The narrow cost models' inputs compared between history and live events."""
    return monitoring.input_drift(read_table(spark, base_dir, "admissions"), read_table(spark, base_dir, "event_messages"))


def admission_events(admissions: DataFrame, published_at=None) -> DataFrame:
    """Admission rows as masked JSON events in the sender's key spelling.

    Name, doctor and hospital never leave; the name survives only as its
    12-digit masked id. ``published_at`` (a timestamp column) defaults to now.
    """
    stamp = published_at if published_at is not None else F.current_timestamp()
    masked = mask_id("name")
    body = F.struct(
        F.col("age").alias("Age"),
        F.col("gender").alias("Gender"),
        F.col("medical_condition").alias("Medical Condition"),
        F.col("admission_type").alias("Admission Type"),
        F.col("billing_amount").alias("Billing Amount"),
        F.col("blood_type").alias("Blood Type"),
        F.col("insurance_provider").alias("Insurance Provider"),
        F.col("room_number").alias("Room Number"),
        stay_length("date_of_admission", "discharge_date").alias("Length_of_Stay"),
        (F.unix_micros(stamp).cast("double") / F.lit(1e6)).alias("timestamp"),
        F.lit(SECURITY_LABEL).alias("Security_Label"),
        masked.alias("Patient_Mask_ID"),
    )
    return admissions.select(
        masked.alias("patient_mask_id"), F.to_json(body, {"ignoreNullFields": "false"}).alias("value")
    )


def send_events(events: DataFrame, sink: str, fmt: str = "text", options: dict | None = None) -> None:
    """Send each ``value`` as one record without a key.

    ``fmt="kafka"`` sends to topic ``sink`` with the broker ``options``
    (``kafka.bootstrap.servers`` and so on); a file format appends to folder
    ``sink``.
    """
    writer = events.select("value").write.options(**(options or {}))
    if fmt == "kafka":
        writer.format("kafka").option("topic", sink).save()
    else:
        writer.mode("append").format(fmt).save(sink)


def publish_admission_events(
    spark: SparkSession, base_dir: str, sink: str | None = None, fmt: str = "text", options: dict | None = None
) -> DataFrame:
    """Publish every admission as a masked JSON event and return what was sent.

    Without a ``sink`` the events go to a fresh text folder below the shared
    folder. All events carry the time at which publishing began, so the result has
    exactly the records sent, whatever the sink. A text folder is read back.
    """
    from ..session import scratch_path

    began = F.lit(datetime.now(timezone.utc))
    out = admission_events(read_table(spark, base_dir, "admissions"), began)
    if sink is None:
        sink, fmt = scratch_path(spark, "admission-events"), "text"
    send_events(out, sink, fmt, options)
    if fmt != "text":
        return out
    sent = spark.read.text(sink)
    return sent.select(F.get_json_object("value", "$.Patient_Mask_ID").alias("patient_mask_id"), "value")
