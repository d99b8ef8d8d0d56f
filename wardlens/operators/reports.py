"""Batch reports over the admissions table.

Each report is a grouped aggregate that Spark runs as a partial (map-side)
aggregate, one shuffle on the group key and a final aggregate, so a hot key
(one admission type holding a third of the rows) costs no more than any other:
each task ships one partial row per key. Shares of the whole table are computed
from the group counts, never from a second scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import age_band, age_band_order, iso_date, share, stay_length
from ..functions.labels import AGE_BAND_EDGES, CONDITION_BILL_FACTORS
from .prepare import adjusted_by_condition

# Relative rank error of the approximate median is 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 10000


def with_share(
    groups: DataFrame,
    count_col: str,
    name: str,
    scale: int = 2,
    multiply_first: bool = True,
    many_groups: bool = False,
) -> DataFrame:
    """Add each group's share of all rows, from the sum of the group counts.

    By default the total is a window over the already aggregated rows: one
    scan of the table, and only the group rows (a handful for categorical keys)
    meet in one partition. With ``many_groups`` the total is a scalar subquery
    instead, which costs a second pass over the input but keeps the group rows
    spread out, for keys with millions of values.
    """
    if many_groups:
        total = groups.agg(F.sum(count_col)).scalar()
    else:
        total = F.sum(count_col).over(Window.partitionBy())
    return groups.withColumn(name, share(F.col(count_col), total, scale, multiply_first))


def share_of_total(df: DataFrame, key: str | Sequence[str], scale: int = 2, many_groups: bool = False) -> DataFrame:
    """Rows per group and ``round(count * 100 / all rows, scale)``."""
    keys = [key] if isinstance(key, str) else list(key)
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))
    return with_share(groups, "count", "percentage", scale, many_groups=many_groups)


def age_distribution(df: DataFrame, edges: Sequence[int] = AGE_BAND_EDGES) -> DataFrame:
    """Rows and share per age band, bands in age order; empty bands omitted."""
    banded = df.select(age_band("age", edges).alias("age_group"), age_band_order("age", edges).alias("_order"))
    groups = banded.groupBy("age_group", "_order").agg(F.count(F.lit(1)).alias("patient_count"))
    return with_share(groups, "patient_count", "percentage").orderBy("_order").drop("_order")


def top_conditions(df: DataFrame, n: int = 10, condition: str = "medical_condition") -> DataFrame:
    """The ``n`` most common conditions with mean bill and share of all rows.

    The share is of the whole table, before the cut; ties go to the label
    ascending with NULL last.
    """
    groups = df.groupBy(F.col(condition).alias("disease_name")).agg(
        F.count(F.lit(1)).alias("patient_count"),
        F.round(F.avg("billing_amount"), 2).alias("avg_billing"),
    )
    ranked = with_share(groups, "patient_count", "percentage")
    return top_n(ranked, "patient_count", "disease_name", n)


def top_n(report: DataFrame, by: str, label: str, n: int = 10) -> DataFrame:
    """Keep the ``n`` rows with the largest ``by``; ties by ``label``, NULL last."""
    return report.orderBy(F.col(by).desc(), F.col(label).asc_nulls_last()).limit(n)


def admission_stats(df: DataFrame) -> DataFrame:
    """Stays, mean stay length (1 decimal) and share per admission type."""
    groups = df.groupBy("admission_type").agg(
        F.count(F.lit(1)).alias("count"),
        F.round(F.avg(stay_length("date_of_admission", "discharge_date")), 1).alias("avg_length_of_stay"),
    )
    return with_share(groups, "count", "percentage")


def admission_mix(df: DataFrame, key: str = "admission_type") -> DataFrame:
    """Rows per admission type and their share at one decimal (divide first)."""
    groups = df.groupBy(key).agg(F.count(F.lit(1)).alias("counts"))
    return with_share(groups, "counts", "percentages", scale=1, multiply_first=False)


def billing_stats(bill: Column) -> list[Column]:
    """min, max, 2-decimal mean and approximate median of a bill column."""
    return [
        F.min(bill).alias("min"),
        F.max(bill).alias("max"),
        F.round(F.avg(bill), 2).alias("avg"),
        F.percentile_approx(bill, 0.5, MEDIAN_ACCURACY).alias("median"),
    ]


SECTIONS = (("BY_ADMISSION", "admission_type"), ("BY_INSURANCE", "insurance_provider"))


def _sectioned(df: DataFrame, sections: Sequence[tuple[str, str]]) -> tuple[DataFrame, list[str]]:
    """The section columns and the bill, the only columns the breakdown reads."""
    cols = [c for _, c in sections]
    return df.select(*cols, "billing_amount"), cols


def _section_tag(cols: Sequence[str], sections: Sequence[tuple[str, str]]) -> Column:
    """The section tag of a grouping-set row, from its grouping id."""
    gid = F.col("_gid")
    n = len(cols)
    expr = None
    for i, (tag, _) in enumerate(sections):
        # In a grouping set that keeps only column i, every other bit is set.
        bits = sum(1 << (n - 1 - j) for j in range(n) if j != i)
        expr = F.when(gid == bits, F.lit(tag)) if expr is None else expr.when(gid == bits, F.lit(tag))
    return expr


def _category(cols: Sequence[str], sections: Sequence[tuple[str, str]]) -> Column:
    """The value of the column a row's section groups by."""
    expr = None
    for tag, c in sections:
        hit = F.col("section") == tag
        expr = F.when(hit, F.col(c)) if expr is None else expr.when(hit, F.col(c))
    return expr


def billing_breakdown(df: DataFrame, sections: Sequence[tuple[str, str]] = SECTIONS) -> DataFrame:
    """Bill statistics per admission type and per insurer, stacked with a tag.

    One scan serves every section through grouping sets; ``grouping_id`` tells
    the sections apart, so a NULL category stays its own group in each.
    The median is the approximate one (rank error 1/10000 of the group).
    """
    data, cols = _sectioned(df, sections)
    agg = data.groupingSets([[c] for c in cols], *cols).agg(
        *billing_stats(F.col("billing_amount")), F.grouping_id().alias("_gid")
    )
    tagged = agg.withColumn("section", _section_tag(cols, sections))
    return tagged.select("section", _category(cols, sections).alias("category"), "min", "max", "avg", "median")


def billing_breakdown_exact(df: DataFrame, sections: Sequence[tuple[str, str]] = SECTIONS) -> DataFrame:
    """The billing breakdown with the exact lower median of each group.

    Every row is emitted once per section, tagged, so one scan serves both
    sections; min, max and mean come from the first pass of the exact median.
    """
    from .quantiles import exact_rank_value

    tags = F.array(
        *[F.struct(F.lit(tag).alias("section"), F.col(c).cast("string").alias("category")) for tag, c in sections]
    )
    rows = df.select(F.inline(tags), "billing_amount")
    stats = {
        "min": F.min("_x"),
        "max": F.max("_x"),
        "avg": F.round(F.avg("_x"), 2),
    }
    exact = exact_rank_value(rows, ["section", "category"], "billing_amount", 0.5, "median", also=stats)
    return exact.select("section", "category", "min", "max", "avg", "median")


def billing_headline(breakdown: DataFrame) -> DataFrame:
    """min, max, avg and median of the first breakdown row by section, then
    category with NULL first; zeros when the breakdown is empty."""
    first = F.min_by(
        F.struct("min", "max", "avg", "median"),
        F.struct("section", F.col("category").isNotNull().alias("_has"), "category"),
    ).alias("_first")
    picked = breakdown.agg(first, F.count(F.lit(1)).alias("_n"))

    def field(name: str) -> Column:
        return F.when(F.col("_n") == 0, F.lit(0.0)).otherwise(F.col(f"_first.{name}")).alias(name)

    return picked.select(*[field(c) for c in ("min", "max", "avg", "median")])


def billing_summary(df: DataFrame, adjust: bool = True, factors=CONDITION_BILL_FACTORS) -> DataFrame:
    """One row: rows counted, and mean, min, max and approximate median of the
    (condition-adjusted) bill. Empty input gives 0 and NULLs."""
    bill = adjusted_by_condition(factors=factors) if adjust else F.col("billing_amount")
    return df.select(bill.alias("_bill")).agg(
        F.count(F.lit(1)).alias("total_patients"),
        F.avg("_bill").alias("avg"),
        F.min("_bill").alias("min"),
        F.max("_bill").alias("max"),
        F.percentile_approx("_bill", 0.5, MEDIAN_ACCURACY).alias("median"),
    )


def billing_summary_exact(df: DataFrame, adjust: bool = True, factors=CONDITION_BILL_FACTORS) -> DataFrame:
    """``billing_summary`` with the exact lower median of the adjusted bill,
    found by histogram refinement rather than a sketch; the other statistics
    come from the refinement's first pass."""
    from .quantiles import exact_rank_value

    bill = adjusted_by_condition(factors=factors) if adjust else F.col("billing_amount")
    stats = {
        "total_patients": F.count(F.lit(1)),
        "avg": F.avg("_x"),
        "min": F.min("_x"),
        "max": F.max("_x"),
    }
    exact = exact_rank_value(df.select(bill.alias("_bill")), [], "_bill", 0.5, "median", also=stats)
    return exact.select("total_patients", "avg", "min", "max", "median")


def to_series(report: DataFrame, order: Sequence[Column] | None, fields: dict[str, str]) -> DataFrame:
    """Fold a small report into one row of aligned arrays.

    ``fields`` maps output array names to report columns. Rows are ordered by
    ``order`` (struct comparison), or left in any order when ``order`` is None.
    The report must be small (a top-k, bands, a few categories): its rows meet
    in one task.
    """
    order = list(order or [F.lit(0)])
    keyed = F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(order)])
    item = F.struct(keyed.alias("_key"), *[F.col(c).alias(c) for c in fields.values()])
    folded = report.agg(F.sort_array(F.collect_list(item)).alias("_items"))

    def field_of(c: str):
        return lambda x: x[c]

    return folded.select(*[F.transform("_items", field_of(c)).alias(name) for name, c in fields.items()])


def age_series(df: DataFrame, edges: Sequence[int] = AGE_BAND_EDGES) -> DataFrame:
    """The age distribution as ``labels``, ``values`` and ``percentages`` arrays."""
    report = age_distribution(df, edges)
    return to_series(
        report, [F.col("age_group")], {"labels": "age_group", "values": "patient_count", "percentages": "percentage"}
    )


def condition_series(df: DataFrame, n: int = 10) -> DataFrame:
    """The top conditions as ``labels``, ``counts`` and ``avg_billing`` arrays,
    in report order (count descending, label ascending with NULL last)."""
    report = top_conditions(df, n)
    order = [F.col("patient_count") * -1, F.col("disease_name").isNull(), F.col("disease_name")]
    return to_series(report, order, {"labels": "disease_name", "counts": "patient_count", "avg_billing": "avg_billing"})


def admission_series(df: DataFrame) -> DataFrame:
    """The admission mix as ``labels``, ``counts`` and ``percentages`` arrays."""
    report = admission_mix(df)
    return to_series(
        report,
        [F.col("admission_type").isNull(), F.col("admission_type")],
        {"labels": "admission_type", "counts": "counts", "percentages": "percentages"},
    )


def one_row(*sections: DataFrame) -> DataFrame:
    """Combine one-row frames with distinct columns into a single row.

    Each frame is widened with NULL columns and the union is folded by
    ``first(ignorenulls)``, which keeps a NULL section NULL and needs no join.
    """
    cols = [c for s in sections for c in s.columns]
    union = None
    for s in sections:
        union = s if union is None else union.unionByName(s, allowMissingColumns=True)
    return union.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])


def hospital_occupancy(admissions: DataFrame) -> DataFrame:
    """Stays, patient days and the busiest day of every hospital.

    Stays of at least one day count; one occupies its bed from the admission
    day up to the day before discharge. Arrivals and departures are added up per
    hospital and day first, so the running occupancy is taken over days, not over
    stays, however busy a hospital is. Of equally busy days the earliest is named.
    """
    stays = admissions.filter(stay_length("date_of_admission", "discharge_date") >= 1)
    moves = F.array(
        F.struct(iso_date("date_of_admission").alias("day"), F.lit(1).alias("change")),
        F.struct(iso_date("discharge_date").alias("day"), F.lit(-1).alias("change")),
    )
    days = (
        stays.select("hospital", F.inline(moves))
        .groupBy("hospital", "day")
        .agg(F.count_if(F.col("change") == 1).alias("arrivals"), F.sum("change").alias("change"))
        .withColumn("patients", F.sum("change").over(Window.partitionBy("hospital").orderBy("day")))
    )
    number = F.unix_date("day")
    return (
        days.groupBy("hospital")
        .agg(
            F.sum("arrivals").alias("stays"),
            (-F.sum(F.col("change") * number)).alias("patient_days"),
            F.max(F.struct("patients", (-number).alias("before"))).alias("peak"),
        )
        .select(
            "hospital",
            "stays",
            "patient_days",
            F.col("peak.patients").alias("peak_patients"),
            F.date_from_unix_date(-F.col("peak.before")).alias("peak_day"),
        )
    )
