"""Row-level preparation of admissions: typing, cleaning, labels and masking.

Every operator here is a narrow transformation (no shuffle) and works on batch
and streaming DataFrames alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import (
    age_band,
    col_of,
    leading_decimal,
    leading_int,
    stay_length,
    translate,
)
from ..functions.labels import (
    ADMISSION_LABELS,
    AGE_BAND_EDGES,
    CONDITION_BILL_FACTORS,
    CONDITION_LABELS,
    SECURITY_LABEL,
)

NON_FEATURE_COLUMNS = ("name", "doctor", "date_of_admission", "discharge_date")
PSEUDONYMIZED_DROPS = ("name", "doctor", "room_number")


def snake_case(header: str) -> str:
    """Python twin of :func:`snake_case_column` for names known on the driver."""
    kept = re.sub(r"[^A-Za-z0-9_\s]", "", header.lower()).strip()
    return re.sub(r"\s+", "_", kept)


def snake_case_column(c: str | Column) -> Column:
    """Lower-case, drop characters other than ASCII letters, digits, ``_`` and
    white space, trim, and turn each run of white space into one ``_``."""
    kept = F.regexp_replace(F.regexp_replace(F.lower(col_of(c)), r"[^a-z0-9_\s]", ""), r"^\s+|\s+$", "")
    return F.regexp_replace(kept, r"\s+", "_")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its snake_case form ('Blood Type' -> 'blood_type')."""
    return df.toDF(*[snake_case(c) for c in df.columns])


def coerce_types(
    df: DataFrame,
    int_columns: Sequence[str] = ("age", "room_number"),
    double_columns: Sequence[str] = ("billing_amount",),
) -> DataFrame:
    """Cast text fields by their leading numeric prefix, as a lenient loader does.

    ``'12.7'`` and ``'12x'`` give 12, ``'abc'`` gives 0 and NULL stays NULL.
    """
    cols = {c: leading_int(F.col(c).cast("string")) for c in int_columns if c in df.columns}
    cols.update({c: leading_decimal(F.col(c).cast("string")) for c in double_columns if c in df.columns})
    return df.withColumns(cols)


def with_length_of_stay(
    df: DataFrame,
    on_invalid: int | None = None,
    admitted: str = "date_of_admission",
    discharged: str = "discharge_date",
    name: str = "length_of_stay",
) -> DataFrame:
    """Add the stay length in days (may be zero or negative).

    NULL when a date is missing; ``on_invalid`` when a date is not a valid
    ``YYYY-MM-DD`` calendar day.
    """
    return df.withColumn(name, stay_length(admitted, discharged, on_invalid))


def with_age_group(df: DataFrame, edges: Sequence[int] = AGE_BAND_EDGES, age: str = "age") -> DataFrame:
    """Add ``age_group`` with upper-inclusive bands; NULL age lands in the last band."""
    return df.withColumn("age_group", age_band(age, edges))


def adjusted_by_condition(
    condition: str | Column = "medical_condition",
    bill: str | Column = "billing_amount",
    factors: Mapping[str, float] = CONDITION_BILL_FACTORS,
) -> Column:
    """The bill scaled by an exact-match condition factor; others unchanged."""
    condition, bill = col_of(condition), col_of(bill)
    expr = None
    for label, factor in factors.items():
        hit = condition == F.lit(label)
        expr = F.when(hit, bill * F.lit(factor)) if expr is None else expr.when(hit, bill * F.lit(factor))
    return bill if expr is None else expr.otherwise(bill)


def adjust_by_condition(
    df: DataFrame,
    factors: Mapping[str, float] = CONDITION_BILL_FACTORS,
    name: str = "adjusted_billing",
) -> DataFrame:
    """Add the condition-adjusted bill: Cancer x 1.8 and Asthma x 0.45 by default."""
    return df.withColumn(name, adjusted_by_condition(factors=factors))


def adjusted_pediatric(
    age: str | Column = "age", bill: str | Column = "billing_amount", under: int = 12, factor: float = 0.7
) -> Column:
    """The bill times ``factor`` when age is below ``under``; NULL age leaves it."""
    age, bill = col_of(age), col_of(bill)
    return F.when(age < F.lit(under), bill * F.lit(factor)).otherwise(bill)


def adjust_pediatric(df: DataFrame, under: int = 12, factor: float = 0.7, name: str = "adjusted_billing") -> DataFrame:
    """Add the children's bill reduction used by the narrow tree model's label."""
    return df.withColumn(name, adjusted_pediatric(under=under, factor=factor))


def pseudonymize(
    df: DataFrame,
    col: str = "name",
    drop: Iterable[str] = PSEUDONYMIZED_DROPS,
    salt: str | None = None,
    name: str = "patient_hash",
) -> DataFrame:
    """Put the SHA-256 (64 hex digits) of the optionally salted name first and
    drop identifying columns. This is pseudonymisation, not encryption."""
    value = F.col(col) if salt is None else F.concat(F.lit(salt), F.col(col))
    hashed = F.sha2(value, 256).alias(name)
    dropped = set(drop)
    return df.select(hashed, *[c for c in df.columns if c not in dropped])


def mask_id(c: str | Column, length: int = 12) -> Column:
    """First ``length`` hex digits of the SHA-256 of the value's text; NULL stays NULL."""
    return F.substring(F.sha2(col_of(c).cast("string"), 256), 1, length)


def with_mask_id(df: DataFrame, id_col: str = "name", length: int = 12, name: str = "patient_mask_id") -> DataFrame:
    """Add a short masked identifier and the constant security label."""
    return df.withColumns({name: mask_id(id_col, length), "security_label": F.lit(SECURITY_LABEL)})


def localize(df: DataFrame, col: str, mapping: Mapping[str, str]) -> DataFrame:
    """Replace the labels of ``col`` by exact match; others and NULL pass through."""
    return df.withColumn(col, translate(col, mapping))


def localize_admissions(
    df: DataFrame,
    conditions: Mapping[str, str] = CONDITION_LABELS,
    admission_types: Mapping[str, str] = ADMISSION_LABELS,
) -> DataFrame:
    """Translate condition and admission type labels for the dashboard language."""
    return df.withColumns(
        {
            "medical_condition": translate("medical_condition", conditions),
            "admission_type": translate("admission_type", admission_types),
        }
    )


def drop_non_features(df: DataFrame, cols: Iterable[str] = NON_FEATURE_COLUMNS) -> DataFrame:
    """Drop identifying and date columns; absent ones are ignored."""
    return df.drop(*cols)


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL in ``subset`` (all columns by default).

    Written as ``IS NOT NULL`` conjuncts so the checks on stored columns reach
    the Parquet scan as pushed filters.
    """
    cols = list(subset) if subset else df.columns
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df if cond is None else df.filter(cond)


def clean_training_rows(df: DataFrame) -> DataFrame:
    """Admissions as the wide cost models receive them: stay length added,
    identifying and date columns dropped, rows with any NULL removed."""
    return drop_incomplete(drop_non_features(with_length_of_stay(df)))


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Supply defaults for NULL or absent columns, keeping each default's type.

    Values are read as text first, so numeric text such as ``"45"`` is
    accepted for a numeric default; text that does not parse becomes NULL
    rather than failing the job.
    """
    kinds = {bool: "boolean", int: "bigint", float: "double", str: "string"}
    cols = {}
    for name, default in defaults.items():
        kind = kinds[type(default)]
        present = F.col(name).cast("string") if name in df.columns else F.lit(None).cast("string")
        text = F.coalesce(present, F.lit(str(default)))
        cols[name] = text if kind == "string" else F.trim(text).try_cast(kind)
    return df.withColumns(cols)


def keep_known(df: DataFrame, col: str, labels: Iterable[str]) -> DataFrame:
    """Keep rows whose ``col`` is one of ``labels``."""
    return df.filter(F.col(col).isin(list(labels)))
