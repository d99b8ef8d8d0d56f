"""Decoding of event records and estimate requests from JSON text.

All parsing is ``from_json`` against a fixed schema (JVM-side, per row, no
shuffle), so these operators apply unchanged to batch tables and streams.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import DOUBLE_LITERAL_PATTERN, col_of

# Event keys in both spellings: the sender writes "Billing Amount" and
# "Patient_Mask_ID", the reader expects "Actual Billing" and "Patient ID".
EVENT_SCHEMA = (
    "`Patient ID` string, `Patient_Mask_ID` string, `Age` int, `Gender` string, "
    "`Medical Condition` string, `Admission Type` string, `Actual Billing` double, "
    "`Billing Amount` double, `timestamp` double"
)

# The same keys read as text, for consumers that accept numeric text.
EVENT_TEXT_SCHEMA = "`Medical Condition` string, `Actual Billing` string, `Billing Amount` string"

REQUEST_SCHEMA = "`Age` string, `Gender` string, `Medical Condition` string, `Admission Type` string"

REQUEST_DEFAULTS = {"age": "45", "gender": "Male", "medical_condition": "Diabetes"}

# Strict JSON: single-quoted text such as a printed dictionary is not an object,
# and neither "NaN" nor "Infinity" is a number.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_object(text: str | Column, fields: str) -> Column:
    """``text`` decoded as one struct of ``fields``; NULL unless the whole text
    is exactly one JSON object.

    Spark's reader stops after the first value. So the text is read as the first
    element of an array that a marker follows: trailing text or a second object
    breaks the array or moves the marker.
    """
    marked = F.concat(F.lit("["), col_of(text).cast("string"), F.lit(',{"_end":1}]'))
    parsed = F.from_json(marked, f"array<struct<{fields}, `_end` int>>", JSON_OPTIONS)

    def only(values: Column) -> Column:
        return F.when((F.size(values) == 2) & (F.get(values, F.lit(1))["_end"] == 1), F.get(values, F.lit(0)))

    # Bound to a name, so the text is parsed once.
    return F.transform(F.array(parsed), only)[0]


def event_fields(event: str | Column = "_event") -> dict[str, Column]:
    """Typed event fields from a decoded record.

    Extra keys are ignored and missing ones are NULL; age must be a JSON integer
    and the bill a JSON number (quoted numbers give NULL). The reader's key
    names win over the sender's when both are present.
    """
    j = col_of(event)
    return {
        "patient_id": F.coalesce(j["Patient ID"], j["Patient_Mask_ID"]),
        "age": j["Age"],
        "gender": j["Gender"],
        "medical_condition": j["Medical Condition"],
        "admission_type": j["Admission Type"],
        "actual_billing": F.coalesce(j["Actual Billing"], j["Billing Amount"]),
        "event_time": F.timestamp_seconds(j["timestamp"]),
    }


def decoded(raw: DataFrame, value: str = "value", fields: str = EVENT_SCHEMA, keep: Sequence[str] = ()) -> DataFrame:
    """The columns ``keep`` and each record as one struct ``_event`` of
    ``fields``, NULL where the record is not a JSON object.

    The struct comes from a one-element explode: filters on its fields stay above
    it instead of being pushed below with the decoding copied into them, so a
    record is parsed once however many fields are taken or filtered on.
    """
    return raw.select(*keep, F.explode(F.array(json_object(value, fields))).alias("_event"))


def parse_events(raw: DataFrame, value: str = "value", keep: tuple[str, ...] = ("msg_partition", "msg_offset")) -> DataFrame:
    """One typed event per record, keeping the record's identifying columns."""
    kept = [c for c in keep if c in raw.columns]
    return decoded(raw, value, keep=kept).select(*kept, *[v.alias(k) for k, v in event_fields().items()])


def numeric_text(c: str | Column) -> Column:
    """Double value of trimmed text that is a decimal literal; else NULL."""
    t = F.trim(col_of(c))
    return F.when(t.rlike(DOUBLE_LITERAL_PATTERN), t.try_cast("double"))


def parse_requests(requests: DataFrame, body: str = "body", keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """Typed estimate requests with defaults for absent or null fields.

    Age 45, gender ``Male`` and condition ``Diabetes`` fill in; admission type
    has no default. ``age`` accepts a JSON number or numeric text and sets
    ``age_valid``; a body that is not a JSON object gives NULL fields.
    """
    kept = [c for c in keep if c in requests.columns]
    staged = requests.select(
        *kept,
        F.explode(F.array(json_object(body, REQUEST_SCHEMA))).alias("_request"),
    )
    j = F.col("_request")
    ok = j.isNotNull()
    age_text = F.coalesce(j["Age"], F.lit(REQUEST_DEFAULTS["age"]))
    age = numeric_text(age_text)
    return staged.select(
        *kept,
        F.when(ok, age).alias("age"),
        (ok & age.isNotNull()).alias("age_valid"),
        F.when(ok, F.coalesce(j["Gender"], F.lit(REQUEST_DEFAULTS["gender"]))).alias("gender"),
        F.when(ok, F.coalesce(j["Medical Condition"], F.lit(REQUEST_DEFAULTS["medical_condition"]))).alias(
            "medical_condition"
        ),
        F.when(ok, j["Admission Type"]).alias("admission_type"),
    )
