"""Expected bills, live condition statistics and rule-based cost estimates.

The live snapshot is a handful of rows (one per condition label), so lookups
against it are broadcast hash joins after an explicit row-count check; beyond
the limit the same join runs as a shuffle join. Requests are never collected.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import col_of, lookup, nearest_whole, translate
from ..functions.labels import (
    CONDITION_LABELS,
    DASHBOARD_CONDITION_ORDER,
    ESTIMATE_BASE_PRICES,
    FALLBACK_BASE_PRICES,
    STREAM_PRICES,
    UNKNOWN_BASE_PRICE,
)
from .events import EVENT_TEXT_SCHEMA, REQUEST_DEFAULTS, decoded, numeric_text, parse_requests

# Snapshots up to this many rows are broadcast to the requests.
SNAPSHOT_BROADCAST_ROWS = 100_000


def expected_bill(
    condition: str | Column, bill: str | Column, prices: Mapping[str, float] = STREAM_PRICES, fallback: float = 0.98
) -> Column:
    """List price of the (translated) condition, else ``fallback`` x the bill."""
    return F.coalesce(lookup(condition, prices), col_of(bill) * F.lit(fallback))


def with_expected_bill(
    events: DataFrame,
    condition: str = "medical_condition",
    bill: str = "actual_billing",
    labels: Mapping[str, str] = CONDITION_LABELS,
    prices: Mapping[str, float] = STREAM_PRICES,
) -> DataFrame:
    """Translate the condition and add ``prediction``, the expected bill."""
    translated = events.withColumn(condition, translate(condition, labels))
    return translated.withColumn("prediction", expected_bill(condition, bill, prices))


def condition_stats(events: DataFrame, condition: str = "medical_condition", bill: str = "actual_billing") -> DataFrame:
    """Mean actual and expected bill and count per translated condition.

    ``count`` counts the condition (not rows), so the NULL group reports 0.
    Works on a batch table or as a running aggregate over a stream.
    """
    priced = with_expected_bill(events, condition, bill)
    return priced.groupBy(condition).agg(
        F.avg(bill).alias("avg_actual"),
        F.avg("prediction").alias("avg_predicted"),
        F.count(condition).alias("count"),
    )


def known_condition_events(raw: DataFrame, value: str = "value") -> DataFrame:
    """Events of the six known conditions with defaults, from raw JSON records.

    Records that are not JSON objects are skipped. A missing condition counts
    as Diabetes and a missing or unparseable bill as 0; only the six translated
    labels are kept, so records already carrying a translated label count too.
    """
    objects = decoded(raw, value, EVENT_TEXT_SCHEMA).filter(F.col("_event").isNotNull())
    j = F.col("_event")
    condition = translate(F.coalesce(j["Medical Condition"], F.lit("Diabetes")), CONDITION_LABELS)
    bill = F.coalesce(numeric_text(F.coalesce(j["Actual Billing"], j["Billing Amount"])), F.lit(0.0))
    return objects.select(condition.alias("medical_condition"), bill.alias("actual_billing")).filter(
        F.col("medical_condition").isin(list(STREAM_PRICES))
    )


def known_condition_stats(events: DataFrame) -> DataFrame:
    """2-decimal mean bill, list price and count per known translated label."""
    stats = events.groupBy("medical_condition").agg(
        F.round(F.avg("actual_billing"), 2).alias("avg_actual"), F.count(F.lit(1)).alias("count")
    )
    return stats.select(
        "medical_condition", "avg_actual", lookup("medical_condition", STREAM_PRICES).alias("avg_predicted"), "count"
    )


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """All rows of the publication with the largest ``batch_id``."""
    newest = snapshots.agg(F.max("batch_id")).scalar()
    return snapshots.filter(F.col("batch_id") == newest).select(
        "batch_id", "position", "medical_condition", "avg_actual", "avg_predicted", "count"
    )


def live_means(snapshot: DataFrame) -> DataFrame:
    """One row per snapshot label: the first row by position gives ``live_mean``,
    its ``avg_actual``, or ``avg_predicted`` when that is NULL or 0."""
    live = F.coalesce(F.nullif(F.col("avg_actual"), F.lit(0.0)), F.col("avg_predicted"))
    first = F.min_by(F.struct(live.alias("live_mean"), F.col("avg_actual"), F.col("avg_predicted")), F.col("position"))
    return (
        snapshot.filter(F.col("medical_condition").isNotNull())
        .groupBy(F.col("medical_condition").alias("_label"))
        .agg(first.alias("_m"))
        .select("_label", "_m.live_mean", "_m.avg_actual", "_m.avg_predicted")
    )


def bounded_broadcast(small: DataFrame, max_rows: int = SNAPSHOT_BROADCAST_ROWS) -> DataFrame:
    """``small`` with a broadcast hint when it has at most ``max_rows`` rows."""
    return F.broadcast(small) if small.limit(max_rows + 1).count() <= max_rows else small


def with_live_mean(
    requests: DataFrame, snapshot: DataFrame, label: str = "condition_localized", broadcast: bool = True
) -> DataFrame:
    """Attach ``live_mean`` of the request's translated label; rows never multiply."""
    means = live_means(snapshot).select("_label", F.col("live_mean").alias("_live"))
    if broadcast:
        means = bounded_broadcast(means)
    joined = requests.join(means, requests[label] == means["_label"], "left")
    return joined.drop("_label")


def live_mean_lookup(requests: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per request: translated condition and the snapshot's live mean for it."""
    parsed = parse_requests(requests).withColumn(
        "condition_localized", translate("medical_condition", CONDITION_LABELS)
    )
    joined = with_live_mean(parsed, snapshot)
    return joined.select("request_id", "condition_localized", F.col("_live").alias("live_mean"))


def jitter_factor(key: str | Column, seed: int, low: float = 0.98, high: float = 1.02) -> Column:
    """A factor in [low, high) drawn from a hash of the key and the seed, so it
    does not depend on partitioning or row order."""
    k = F.col(key) if isinstance(key, str) else key
    h = F.xxhash64(F.lit(int(seed)), k)
    unit = F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
    return F.lit(low) + F.lit(high - low) * unit


def _blended(prices: Mapping[str, float], base_share: float, live_share: float) -> Column:
    """Base price of the English condition, blended with the live mean if any."""
    base, live = F.coalesce(lookup("medical_condition", prices), F.lit(UNKNOWN_BASE_PRICE)), F.col("_live")
    return F.when(live.isNotNull(), F.lit(base_share) * base + F.lit(live_share) * live).otherwise(base)


def for_patient(value: Column) -> Column:
    """A price as the service charges it for the patient's ``age`` and ``gender``."""
    age = F.col("age")
    value = F.when(age < 12, value * F.lit(0.55)).when(
        age > 65, value * (F.lit(1.0) + F.lit(0.015) * (age - F.lit(65)))
    ).otherwise(value)
    return F.when(F.col("gender") == F.lit("Female"), value * F.lit(0.96)).otherwise(value)


def service_value() -> Column:
    """The service's estimate from ``medical_condition``, ``_live``, ``age`` and ``gender``."""
    return for_patient(_blended(ESTIMATE_BASE_PRICES, 0.95, 0.05))


def offline_value() -> Column:
    """The dashboard's offline estimate from ``medical_condition``, ``_live`` and
    ``age``; a NULL age has no effect."""
    age, value = F.col("age"), _blended(FALLBACK_BASE_PRICES, 0.3, 0.7)
    return F.when(age < 12, value * F.lit(0.6)).when(age > 75, value * F.lit(1.15)).otherwise(value)


def to_cents(value: Column) -> Column:
    """At least 0, rounded to 2 decimals."""
    return F.round(F.greatest(F.lit(0.0), value), 2)


def estimate_costs(
    requests: DataFrame,
    snapshot: DataFrame | None,
    snapshot_exists: bool | None = None,
    jitter_seed: int | None = None,
) -> DataFrame:
    """Rule-based estimate per request.

    Base price by English condition (25000 if unknown), blended 95/5 with the
    live mean when the snapshot has the translated label; age below 12 x 0.55,
    above 65 x (1 + 0.015 (age - 65)); ``Female`` x 0.96; optional seeded
    +-2% jitter; floored at 0 and rounded to cents. Requests with an invalid
    age get status ``error`` and NULL elsewhere.
    """
    parsed = parse_requests(requests).withColumn(
        "condition_localized", translate("medical_condition", CONDITION_LABELS)
    )
    if snapshot is not None:
        parsed = with_live_mean(parsed, snapshot)
        if snapshot_exists is None:
            snapshot_exists = snapshot.limit(1).count() > 0
    else:
        parsed = parsed.withColumn("_live", F.lit(None).cast("double"))
        snapshot_exists = False

    age, value = F.col("age"), service_value()
    if jitter_seed is not None:
        value = value * jitter_factor("request_id", jitter_seed)
    ok = F.col("age_valid")

    def on_success(c: Column) -> Column:
        return F.when(ok, c)

    return parsed.select(
        "request_id",
        F.when(ok, F.lit("success")).otherwise(F.lit("error")).alias("status"),
        on_success(to_cents(value)).alias("predicted_billing"),
        on_success(F.lit("USD")).alias("currency"),
        on_success(F.col("condition_localized")).alias("condition_localized"),
        on_success(F.when((age < 12) | (age > 75), F.lit("applied")).otherwise(F.lit("none"))).alias("age_bias"),
        on_success(F.lit("active" if snapshot_exists else "inactive")).alias("live_sync"),
    )


def estimate_costs_fallback(requests: DataFrame, snapshot: DataFrame | None) -> DataFrame:
    """The dashboard's offline estimate: own price list, 30/70 blend with the
    live mean, age below 12 x 0.6 and above 75 x 1.15, rounded to whole units.
    A body that is not a JSON object gives NULL."""
    parsed = parse_requests(requests).withColumn(
        "condition_localized", translate("medical_condition", CONDITION_LABELS)
    )
    if snapshot is not None:
        parsed = with_live_mean(parsed, snapshot)
    else:
        parsed = parsed.withColumn("_live", F.lit(None).cast("double"))
    # Only a body that is not a JSON object leaves the defaulted condition NULL.
    is_object = F.col("medical_condition").isNotNull()
    return parsed.select("request_id", F.when(is_object, nearest_whole(offline_value())).alias("predicted_billing"))


def backtest_estimates(admissions: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Error of both estimates over past admissions, per rule and condition.

    Every admission with an age and a finite bill is priced as if it were a
    request, with the requests' defaults for a missing gender or condition.
    One pass prices each row by both rules and aggregates both errors.
    """
    bill = F.col("billing_amount")
    known = admissions.filter(F.col("age").isNotNull() & ~F.isnan(bill) & (F.abs(bill) < math.inf))
    requests = known.select(
        "billing_amount",
        F.col("age").cast("double").alias("age"),
        *[F.coalesce(c, F.lit(REQUEST_DEFAULTS[c])).alias(c) for c in ("gender", "medical_condition")],
    ).withColumn("condition_localized", translate("medical_condition", CONDITION_LABELS))
    rules = {"service": to_cents(service_value()), "offline": nearest_whole(offline_value()).cast("double")}
    priced = with_live_mean(requests, snapshot).select("medical_condition", "billing_amount", *[v.alias(r) for r, v in rules.items()])

    def summary(rule: str) -> Column:
        error = bill - F.col(rule)
        return F.struct(
            F.lit(rule).alias("rule"),
            F.count("*").alias("admissions"),
            F.avg(bill).alias("mean_bill"),
            F.avg(rule).alias("mean_estimate"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
        )

    both = priced.groupBy("medical_condition").agg(*[summary(r).alias(f"_{r}") for r in rules])
    rows = both.select("medical_condition", F.inline(F.array(*[f"_{r}" for r in rules])))
    return rows.select("rule", "medical_condition", "admissions", "mean_bill", "mean_estimate", "mae", "rmse")


def dashboard_condition_series(snapshot: DataFrame, labels=DASHBOARD_CONDITION_ORDER) -> DataFrame:
    """The snapshot aligned to the dashboard's fixed label list, slot 1 to 6.

    Values are rounded to whole units (halves up); a label with no row or a
    NULL value gives 0; other labels are ignored.
    """
    spark = snapshot.sparkSession
    slots = spark.createDataFrame([(i + 1, lab) for i, lab in enumerate(labels)], "slot int, label string")
    firsts = (
        snapshot.filter(F.col("medical_condition").isin(list(labels)))
        .groupBy(F.col("medical_condition").alias("_label"))
        .agg(F.min_by(F.struct("avg_actual", "avg_predicted"), F.col("position")).alias("_m"))
    )
    joined = slots.join(F.broadcast(firsts), slots["label"] == firsts["_label"], "left")
    return joined.select(
        "slot",
        "label",
        F.coalesce(nearest_whole(F.col("_m.avg_actual")), F.lit(0)).cast("bigint").alias("actual"),
        F.coalesce(nearest_whole(F.col("_m.avg_predicted")), F.lit(0)).cast("bigint").alias("predicted"),
    ).orderBy("slot")


def second_dashboard_series(snapshot: DataFrame) -> DataFrame:
    """The snapshot aligned to the second dashboard's six conditions.

    A condition's first row under its English name counts, else its first row
    under the translated one. A mean that is NULL or 0 falls back to the row's
    ``avg_billing`` (98% of it for the expected bill), where the snapshot has that
    column, and then to 0. Values are not rounded.
    """
    english = {translated: name for name, translated in CONDITION_LABELS.items()}
    slots = snapshot.sparkSession.createDataFrame(
        [(i + 1, label, english[label]) for i, label in enumerate(DASHBOARD_CONDITION_ORDER)],
        "slot int, label string, english string",
    )
    billing = F.col("avg_billing") if "avg_billing" in snapshot.columns else F.lit(None).cast("double")
    named = snapshot.withColumn("_billing", billing).filter(F.col("medical_condition").isin([*english, *english.values()]))
    first = named.groupBy("medical_condition").agg(
        F.min_by(F.struct("avg_actual", "avg_predicted", "_billing"), F.col("position")).alias("row")
    )
    # At most one row for each of the twelve names.
    first = F.broadcast(first)
    found = (
        slots.join(first.select(F.col("medical_condition").alias("english"), F.col("row").alias("a")), "english", "left")
        .join(first.select(F.col("medical_condition").alias("label"), F.col("row").alias("b")), "label", "left")
        .select("slot", "label", F.coalesce("a", "b").alias("row"))
    )

    def mean(name: str, share: float) -> Column:
        own = F.col(f"row.{name}")
        return F.coalesce(F.when(own != 0, own), F.col("row._billing") * share, F.lit(0.0))

    return found.select(
        "slot", "label", mean("avg_actual", 1.0).alias("actual"), mean("avg_predicted", 0.98).alias("predicted")
    ).orderBy("slot")


def prediction_error(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """Rows with both values: n, mean absolute error, root mean squared error and
    R-squared (NULL when n is 0 or the label is constant).

    Written as conditional aggregates rather than a filter, so nothing is
    pushed below the (possibly expensive) projections that produce the columns.
    """
    y, p = F.col(label), F.col(prediction)
    both = y.isNotNull() & p.isNotNull()
    err = F.when(both, y - p)
    agg = scored.agg(
        F.count(err).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("_mse"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(F.when(both, y)) * F.count(err)).alias("_sst"),
    )
    sst = F.col("_sst")
    return agg.select(
        "n",
        "mae",
        F.sqrt("_mse").alias("rmse"),
        F.when((F.col("n") > 0) & (sst > 0), F.lit(1.0) - F.col("_sse") / sst).alias("r2"),
    )
