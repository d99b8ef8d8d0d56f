"""Landing the event topic in the raw zone, each event once.

A sender's retries carry exactly the same text, so the text's SHA-256 digest
tells events apart. The digests seen are the streaming state: it is kept in the
checkpoint for good, since a retry may come at any time, and spread over the
shuffle partitions. The RocksDB state store holds it on disk rather than in memory.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.events import decoded, event_fields

LANDED_COLUMNS = {
    "patient_id": "string",
    "age": "int",
    "gender": "string",
    "medical_condition": "string",
    "admission_type": "string",
    "actual_billing": "double",
    "event_seconds": "double",
}
QUARANTINE_COLUMNS = {"msg_partition": "int", "msg_offset": "bigint", "value": "string"}
LANDED, QUARANTINED = "landed", "quarantined"


def topic_records(raw: DataFrame) -> DataFrame:
    """``msg_partition``, ``msg_offset`` and the text ``value`` of topic records,
    also from a broker source, which names them otherwise and has binary values."""
    names = {"partition": "msg_partition", "offset": "msg_offset"}
    renamed = raw.withColumnsRenamed({old: new for old, new in names.items() if new not in raw.columns})
    return renamed.select(*[F.col(c).cast(t).alias(c) for c, t in QUARANTINE_COLUMNS.items()])


def archive_rows(raw: DataFrame) -> DataFrame:
    """Events once each, and records that are no JSON object with their place."""
    records = decoded(topic_records(raw), keep=list(QUARANTINE_COLUMNS))
    is_event = F.col("_event").isNotNull()
    place = F.concat_ws(":", "msg_partition", "msg_offset")
    fields = event_fields() | {"event_seconds": F.col("_event")["timestamp"]}
    return (
        records.withColumn("_identity", F.when(is_event, F.sha2("value", 256)).otherwise(place))
        .dropDuplicates(["_identity"])
        .select(
            *[fields[c].alias(c) for c in LANDED_COLUMNS],
            *[F.when(~is_event, F.col(c)).alias(c) for c in QUARANTINE_COLUMNS],
            F.when(is_event, LANDED).otherwise(QUARANTINED).alias("outcome"),
        )
    )


def write_archive(raw: DataFrame, root: str, checkpoint: str, every: str | None = "1 minute") -> StreamingQuery:
    """Start archiving a stream of topic records below ``root``.

    Rows are stored by ``outcome``. The file sink's log makes each micro-batch
    appear once and whole, also when it is repeated after a restart. ``every`` is
    the trigger; None processes what is available and stops.
    """
    writer = (
        archive_rows(raw)
        .writeStream.outputMode("append")
        .format("parquet")
        .partitionBy("outcome")
        .option("path", root)
        .option("checkpointLocation", checkpoint)
    )
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def _archived(spark: SparkSession, root: str, outcome: str, columns: dict[str, str]) -> DataFrame:
    schema = ", ".join(f"{c} {t}" for c, t in (LANDED_COLUMNS | QUARANTINE_COLUMNS | {"outcome": "string"}).items())
    try:
        rows = spark.read.schema(schema).parquet(root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], schema)
    return rows.filter(F.col("outcome") == outcome).select(*columns)


def landed_events(spark: SparkSession, root: str) -> DataFrame:
    """The archived events; none before the first micro-batch."""
    return _archived(spark, root, LANDED, LANDED_COLUMNS)


def quarantined_records(spark: SparkSession, root: str) -> DataFrame:
    """The records that could not be decoded, with partition, offset and text."""
    return _archived(spark, root, QUARANTINED, QUARANTINE_COLUMNS)
