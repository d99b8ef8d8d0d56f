"""Admissions CSV uploads: parsing upload lines, landing and reading CSV files.

An upload is a CSV file whose first line is a header; fields are separated by
commas and may be double-quoted, with a backslash inside quotes making the next
character literal. Lines are parsed with Spark's own CSV parser (``from_csv``),
row by row on the executors, so files of any number and size parse in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import INT_LITERAL_PATTERN, col_of, iso_date, leading_decimal, leading_int, strict_double, strict_int
from ..functions.labels import ADMISSION_COLUMNS
from ..operators.prepare import normalize_headers, snake_case_column
from .tables import ADMISSIONS_SCHEMA

CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": "\\", "mode": "PERMISSIVE"}
# A bill as the audit accepts it: digits with an optional fraction and exponent.
BILL_PATTERN = r"^[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?\z"
TEXT_SCHEMA = ", ".join(f"`{name}` string" for name, _ in ADMISSION_COLUMNS)


def data_lines(upload_lines: DataFrame) -> DataFrame:
    """Lines after each file's header line, without empty lines."""
    return upload_lines.filter((F.col("line_no") > 1) & (F.col("line") != ""))


def split_fields(line: str | Column = "line") -> Column:
    """The 15 admissions fields of a CSV line as a struct of text.

    Missing trailing fields and empty fields are NULL; extra fields are ignored.
    """
    return F.from_csv(F.col(line) if isinstance(line, str) else line, TEXT_SCHEMA, CSV_OPTIONS)


def _field(parsed: Column, name: str) -> Column:
    return F.nullif(parsed[name], F.lit(""))


def typed_admissions(upload_lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One admissions row per data line, typed by the declared schema.

    A number takes a value only when the whole field is a valid literal of its
    type; otherwise it is NULL and the row stays. Text keeps case and spaces.
    """
    parsed = data_lines(upload_lines).select(*keep, split_fields().alias("_f"))
    cols = []
    for name, kind in ADMISSION_COLUMNS:
        raw = _field(F.col("_f"), name)
        if kind == "int":
            raw = strict_int(raw)
        elif kind == "double":
            raw = strict_double(raw)
        cols.append(raw.alias(name))
    return parsed.select(*keep, *cols)


def coerce_upload_fields(upload_lines: DataFrame) -> DataFrame:
    """Numeric fields of each data line cast by their leading numeric prefix,
    as a lenient loader does: '12.7' is 12, 'R204' is 0, '1234.5 USD' 1234.5."""
    parsed = data_lines(upload_lines).select("file_name", "line_no", split_fields().alias("_f"))
    return parsed.select(
        "file_name",
        "line_no",
        leading_int(_field(F.col("_f"), "age")).alias("age"),
        leading_int(_field(F.col("_f"), "room_number")).alias("room_number"),
        leading_decimal(_field(F.col("_f"), "billing_amount")).alias("billing_amount"),
    )


def header_columns(upload_lines: DataFrame) -> DataFrame:
    """Each file's header fields with their snake_case column names."""
    headers = upload_lines.filter(F.col("line_no") == 1)
    return headers.select(
        "file_name", F.posexplode(F.split(F.col("line"), ",", -1)).alias("_pos", "raw_header")
    ).select(
        "file_name",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "raw_header",
        snake_case_column("raw_header").alias("column_name"),
    )


FAULTS = ("wrong_field_count", "bad_numbers", "bad_dates")


def line_faults(line: str | Column = "line") -> Column:
    """A struct of booleans, one for each of ``FAULTS``, for a data line.

    Numbers and dates are only judged on lines with 15 fields; empty fields are
    no fault. The field count comes from the CSV parser itself: a marker added as
    another field must be read as the sixteenth and last.
    """
    marked = F.concat(col_of(line), F.lit(",end"))
    parsed = F.from_csv(marked, f"{TEXT_SCHEMA}, _marker string, _more string", CSV_OPTIONS)

    def judged(f: Column) -> Column:
        complete = F.coalesce((f["_marker"] == "end") & f["_more"].isNull(), F.lit(False))

        def bad(name: str, ok) -> Column:
            return F.coalesce((f[name] != "") & ~ok(f[name]), F.lit(False))

        number = {"age": INT_LITERAL_PATTERN, "room_number": INT_LITERAL_PATTERN, "billing_amount": BILL_PATTERN}
        numbers = [bad(name, lambda c, p=pattern: c.rlike(p)) for name, pattern in number.items()]
        dates = [bad(name, lambda c: iso_date(c).isNotNull()) for name in ("date_of_admission", "discharge_date")]
        return F.struct(
            (~complete).alias(FAULTS[0]),
            (complete & (numbers[0] | numbers[1] | numbers[2])).alias(FAULTS[1]),
            (complete & (dates[0] | dates[1])).alias(FAULTS[2]),
        )

    return F.transform(F.array(parsed), judged)[0]


def audit_uploads(upload_lines: DataFrame) -> DataFrame:
    """Records and faults of every upload file, one row per file.

    Equal lines of a file are counted together first, so a line is judged once
    however often it repeats and a very large file is spread over tasks.
    """
    header = F.col("line_no") == 1
    data = (F.col("line_no") > 1) & (F.col("line") != "")
    kind = F.when(header, "header").when(data, "data").otherwise("none").alias("kind")
    texts = upload_lines.groupBy("file_name", kind, "line").agg(F.count("*").alias("n"))
    names = F.transform(F.split("line", ",", -1), snake_case_column)
    expected = F.array(*[F.lit(name) for name, _ in ADMISSION_COLUMNS])
    judged = texts.select(
        "file_name",
        "n",
        F.coalesce((F.col("kind") == "header") & (names == expected), F.lit(False)).alias("good_header"),
        F.when(F.col("kind") == "data", line_faults()).alias("faults"),
    )
    is_data, n = F.col("faults").isNotNull(), F.col("n")

    def lines(condition: Column, count: Column = n) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    clean = is_data
    for fault in FAULTS:
        clean = clean & ~F.col(f"faults.{fault}")
    return judged.groupBy("file_name").agg(
        F.max("good_header").alias("header_ok"),
        lines(is_data).alias("data_lines"),
        lines(is_data, n - 1).alias("repeated_lines"),
        *[lines(F.col(f"faults.{fault}")).alias(fault) for fault in FAULTS],
        lines(clean).alias("clean_lines"),
    )


def faulty_lines(upload_lines: DataFrame) -> DataFrame:
    """``file_name``, ``line_no``, ``line`` and the ``faults`` of each data line
    that has any."""
    judged = data_lines(upload_lines).select("file_name", "line_no", "line", F.explode(F.array(line_faults())).alias("_f"))
    found = F.filter(F.array(*[F.when(F.col(f"_f.{fault}"), fault) for fault in FAULTS]), lambda x: x.isNotNull())
    return judged.select("file_name", "line_no", "line", found.alias("faults")).filter(F.size("faults") > 0)


def write_upload_files(upload_lines: DataFrame, folder: str, lines_per_part: int = 1_000_000) -> str:
    """Write upload lines back out as CSV files, one folder per upload file.

    A file of more than ``lines_per_part`` lines is written by several tasks as
    several parts, each a range of its lines below a copy of its header. So whoever
    reads the folder and skips the header of every part sees one file.
    """
    tasks = int(upload_lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    longest = upload_lines.agg(F.max("line_no")).first()[0] or 0
    size = max(lines_per_part, -(-longest // tasks))  # so that no task gets two parts of a file
    part = F.greatest(F.floor((F.col("line_no") - 2) / size), F.lit(0)).cast("int").alias("part")
    lines = upload_lines.select("file_name", "line_no", "line", part)
    if longest > size + 1:
        long_files = lines.groupBy("file_name").agg(F.max("part").alias("last")).filter("last > 0")
        headers = lines.filter("line_no = 1").drop("part").join(long_files, "file_name")
        further = F.explode(F.sequence(F.lit(1), "last")).alias("part")
        lines = lines.unionByName(headers.select("file_name", "line_no", "line", further))
    task = F.pmod(F.xxhash64("file_name") + F.col("part"), F.lit(tasks)).cast("int")
    (
        lines.repartitionById(tasks, task)
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", "line")
        .write.mode("overwrite")
        .partitionBy("file_name")
        .text(folder)
    )
    return folder


def read_admissions_csv(spark: SparkSession, path: str, escape: str = "\\") -> DataFrame:
    """CSV files with one header line, bound by position to the 15 declared columns."""
    return spark.read.schema(ADMISSIONS_SCHEMA).csv(path, header=True, quote='"', escape=escape, mode="PERMISSIVE")


def read_csv_inferred(spark: SparkSession, path: str, escape: str = "\\") -> DataFrame:
    """CSV files with names from the header (in snake_case) and types inferred from the text."""
    df = spark.read.csv(path, header=True, inferSchema=True, quote='"', escape=escape)
    return normalize_headers(df)


def _is_missing(error: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in (error.getCondition() or "") or "Path does not exist" in str(error)


def read_first_available(spark: SparkSession, paths: Sequence[str], fmt: str = "parquet") -> DataFrame:
    """Read the first of ``paths`` that exists.

    Only a missing path falls through to the next; any other error is raised.
    When no path exists the last error is raised.
    """
    last = None
    for path in paths:
        try:
            if fmt == "csv":
                return read_admissions_csv(spark, path)
            return spark.read.format(fmt).load(path)
        except AnalysisException as error:
            if not _is_missing(error):
                raise
            last = error
    raise last if last else ValueError("no paths given")
