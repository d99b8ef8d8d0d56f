"""Reading the service's Parquet tables from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..functions.labels import ADMISSION_COLUMNS

_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "timestamp": T.TimestampType(),
}


def struct_of(columns: list[tuple[str, str]]) -> T.StructType:
    """A nullable StructType from (name, type name) pairs."""
    return T.StructType([T.StructField(n, _TYPES[t], True) for n, t in columns])


ADMISSIONS_SCHEMA = struct_of(ADMISSION_COLUMNS)
UPLOAD_LINES_SCHEMA = struct_of([("file_name", "string"), ("line_no", "bigint"), ("line", "string")])
EVENT_MESSAGES_SCHEMA = struct_of(
    [("msg_partition", "int"), ("msg_offset", "bigint"), ("broker_time", "timestamp"), ("value", "string")]
)
ESTIMATE_REQUESTS_SCHEMA = struct_of([("request_id", "bigint"), ("received_at", "timestamp"), ("body", "string")])
STATS_SNAPSHOTS_SCHEMA = struct_of(
    [
        ("batch_id", "bigint"),
        ("published_at", "timestamp"),
        ("position", "int"),
        ("medical_condition", "string"),
        ("avg_actual", "double"),
        ("avg_predicted", "double"),
        ("count", "bigint"),
    ]
)

SCHEMAS = {
    "admissions": ADMISSIONS_SCHEMA,
    "upload_lines": UPLOAD_LINES_SCHEMA,
    "event_messages": EVENT_MESSAGES_SCHEMA,
    "estimate_requests": ESTIMATE_REQUESTS_SCHEMA,
    "stats_snapshots": STATS_SNAPSHOTS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of a data folder with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def read_table_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of a data folder as a file stream.

    The table may be one Parquet file or a folder of part files. Files that are
    added later, to the folder or beside the file under a name that starts like
    the table's, continue the stream.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}*.parquet")
