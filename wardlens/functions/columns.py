"""Column expressions shared by the operators.

Everything here builds a ``Column`` from Spark built-ins, so it stays inside
whole-stage code generation and runs on the executors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from .labels import AGE_BAND_EDGES

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
INT_LITERAL_PATTERN = r"^[+-]?[0-9]+\z"
DOUBLE_LITERAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
LEADING_INT_PATTERN = r"^\s*([+-]?[0-9]+)"
LEADING_DECIMAL_PATTERN = r"^\s*([+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?)"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_map(mapping: Mapping) -> Column:
    """A literal MapType column holding ``mapping``."""
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def lookup(c: str | Column, mapping: Mapping) -> Column:
    """Value of ``mapping`` at the column's value; NULL for a missing or NULL key."""
    c = col_of(c)
    return F.when(c.isNotNull(), F.try_element_at(literal_map(mapping), c))


def translate(c: str | Column, mapping: Mapping) -> Column:
    """Replace a label by exact match; unknown labels and NULL pass through."""
    c = col_of(c)
    return F.coalesce(lookup(c, mapping), c)


def iso_date(c: str | Column) -> Column:
    """Parse text written exactly ``YYYY-MM-DD`` naming a real day; else NULL."""
    c = col_of(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def stay_length(admitted: str | Column, discharged: str | Column, on_invalid: int | None = None) -> Column:
    """Discharge minus admission in days.

    NULL when either date is NULL; ``on_invalid`` when both are present but one
    is not a valid ISO calendar date.
    """
    a, d = col_of(admitted), col_of(discharged)
    days = F.datediff(iso_date(d), iso_date(a))
    if on_invalid is None:
        return days.cast("int")
    return (
        F.when(a.isNull() | d.isNull(), F.lit(None).cast("int"))
        .otherwise(F.coalesce(days, F.lit(on_invalid)))
        .cast("int")
    )


def age_band(age: str | Column, edges: Sequence[int] = AGE_BAND_EDGES) -> Column:
    """Upper-inclusive band label: ``0-18``, ``19-35``, ... and ``<last>+``.

    Ages below the first edge fall in the first band; NULL falls in the last.
    """
    age = col_of(age)
    expr = None
    lower = 0
    for edge in edges:
        label = f"{lower}-{edge}"
        expr = F.when(age <= edge, label) if expr is None else expr.when(age <= edge, label)
        lower = edge + 1
    return expr.otherwise(f"{edges[-1]}+")


def age_band_order(age: str | Column, edges: Sequence[int] = AGE_BAND_EDGES) -> Column:
    """Position of the band ``age_band`` gives, for ordering custom edges by age."""
    age = col_of(age)
    expr = None
    for i, edge in enumerate(edges):
        expr = F.when(age <= edge, i) if expr is None else expr.when(age <= edge, i)
    return expr.otherwise(len(edges))


def strict_int(c: str | Column) -> Column:
    """Integer value of text that is exactly an integer literal; else NULL."""
    c = col_of(c)
    return F.when(c.rlike(INT_LITERAL_PATTERN), c.try_cast("int"))


def strict_double(c: str | Column) -> Column:
    """Double value of text that is exactly a decimal literal; else NULL."""
    c = col_of(c)
    return F.when(c.rlike(DOUBLE_LITERAL_PATTERN), c.try_cast("double"))


def leading_int(c: str | Column) -> Column:
    """Longest leading integer after leading white space, 0 when there is none.

    ``'12.7'`` gives 12, ``'12x'`` 12, ``'abc'`` 0; NULL and empty text stay NULL.
    """
    c = col_of(c)
    digits = F.regexp_extract(c, LEADING_INT_PATTERN, 1)
    return F.when(c.isNull() | (c == ""), F.lit(None).cast("int")).otherwise(
        F.when(digits == "", F.lit(0)).otherwise(digits.try_cast("int"))
    )


def leading_decimal(c: str | Column) -> Column:
    """Longest leading decimal number after leading white space, 0.0 when none.

    ``'1234.5 USD'`` gives 1234.5, ``'n/a'`` 0.0; NULL and empty text stay NULL.
    """
    c = col_of(c)
    number = F.regexp_extract(c, LEADING_DECIMAL_PATTERN, 1)
    return F.when(c.isNull() | (c == ""), F.lit(None).cast("double")).otherwise(
        F.when(number == "", F.lit(0.0)).otherwise(number.try_cast("double"))
    )


def round_half_up(c: str | Column, scale: int = 0) -> Column:
    """Round half away from zero (Spark's ``round``) to ``scale`` decimals."""
    return F.round(col_of(c), scale)


def nearest_whole(c: str | Column) -> Column:
    """Nearest whole number with halves rounded up, as a bigint."""
    return F.floor(col_of(c) + F.lit(0.5)).cast("bigint")


def share(part: str | Column, total: str | Column, scale: int = 2, multiply_first: bool = True) -> Column:
    """Percentage of ``part`` in ``total`` rounded to ``scale`` decimals, as a double.

    ``multiply_first`` picks ``part * 100 / total`` (the report queries) over
    ``part / total * 100`` (the dashboard mix); the two differ on ties.
    """
    p, t = col_of(part).cast("double"), col_of(total).cast("double")
    value = F.try_divide(p * F.lit(100.0), t) if multiply_first else F.try_divide(p, t) * F.lit(100.0)
    return F.round(value, scale)
