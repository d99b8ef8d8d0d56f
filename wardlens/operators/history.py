"""Reports on the admissions history: a cleaned copy of it, cost trends, prices fitted
to past bills, bills to audit, and the risk of sharing the pseudonymised rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import age_band, iso_date, lookup
from ..functions.labels import ADMISSION_COLUMNS, ADMISSION_LABELS, CONDITION_LABELS, ESTIMATE_BASE_PRICES
from ..session import scratch_path
from .features import category_codes
from .pricing import for_patient
from .quantiles import exact_rank_values

SPELLINGS = {
    "gender": {"male": "Male", "female": "Female"},
    "admission_type": {name.lower(): name for name in ADMISSION_LABELS},
    "medical_condition": {spelled.lower(): name for name, label in CONDITION_LABELS.items() for spelled in (name, label)},
}
DATES = ("date_of_admission", "discharge_date")


def any_date(text: Column) -> Column:
    """The real day that ``YYYY-MM-DD`` or ``DD/MM/YYYY`` names; else NULL."""
    turned = F.regexp_replace(text, r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1")
    return iso_date(turned)


def clean_admissions(admissions: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Admissions with uniform labels and real dates, each record once.

    Text loses white space around it, and empty text becomes NULL. Genders, admission
    types and conditions get one spelling, translated conditions their English name.
    ``length_of_stay`` is added. Incomplete rows stay. Cleaning the result again
    changes nothing.

    A report that needs few columns names them in ``keep``. It still gets one row for each
    record, however many agree in these columns: what the others hold is compared by
    two hashes, so that it isn't shuffled. Both agree for different records with a
    chance of 1 in 2^128, too rare for any table.
    """
    columns = []
    for name, kind in ADMISSION_COLUMNS:
        value = F.col(name)
        if kind == "string":
            value = F.nullif(F.btrim(value.cast("string"), F.lit(" \t\r\n")), F.lit(""))
            if name in SPELLINGS:
                value = F.coalesce(lookup(F.lower(value), SPELLINGS[name]), value)
            if name in DATES:
                value = any_date(value)
        columns.append(value.alias(name))
    stay = F.date_diff("discharge_date", "date_of_admission").alias("length_of_stay")
    cleaned = admissions.select(*columns).select("*", stay)
    if keep is None:
        return cleaned.distinct()
    others = [c for c in cleaned.columns if c not in keep]
    facts = [*others, *[F.isnull(c) for c in others]]  # a hash passes over NULL, wherever it stands
    hashes = [F.xxhash64(F.lit(seed), *facts).alias(f"others{seed}") for seed in (0, 1)]
    return cleaned.select(*keep, *hashes).distinct().select(*keep)


TREND_COLUMNS = ("date_of_admission", "medical_condition", "billing_amount", "length_of_stay")


def monthly_cost_trend(cleaned: DataFrame) -> DataFrame:
    """Admissions, mean bill and mean stay per month and condition, beside the number
    and mean bill of the same month a year earlier. It needs the ``TREND_COLUMNS``."""
    month = F.trunc("date_of_admission", "month").alias("month")
    months = cleaned.filter(F.col("date_of_admission").isNotNull()).groupBy(month, "medical_condition")
    months = months.agg(
        F.count("*").alias("admissions"), F.avg("billing_amount").alias("mean_bill"), F.avg("length_of_stay").alias("mean_stay")
    )
    # Each month also counts as the year before of the month a year later.
    before = {"admissions": "admissions_year_before", "mean_bill": "mean_bill_year_before"}
    own = F.struct("month", "admissions", "mean_bill", "mean_stay", *[F.lit(None).cast(months.schema[c].dataType).alias(n) for c, n in before.items()])
    later = F.struct(
        F.add_months("month", 12).alias("month"),
        *[F.lit(None).cast(months.schema[c].dataType).alias(c) for c in ("admissions", "mean_bill", "mean_stay")],
        *[F.col(c).alias(n) for c, n in before.items()],
    )
    both = months.select("medical_condition", F.inline(F.array(own, later))).groupBy("month", "medical_condition")
    columns = ["admissions", "mean_bill", "mean_stay", "admissions_year_before", "mean_bill_year_before"]
    trend = both.agg(*[F.max(c).alias(c) for c in columns]).filter(F.col("admissions").isNotNull())
    return trend.fillna(0, ["admissions_year_before"])


def refit_price_list(admissions: DataFrame) -> DataFrame:
    """The base price per condition that fits past bills best, beside today's price.

    A bill is estimated as base price times the patient's factor; the fitted price has
    the least squared error and is not below 0. Errors are taken in a second pass
    from the rows themselves, as sums of squares would lose small ones.
    """
    bill, factor = F.col("billing_amount"), for_patient(F.lit(1.0))
    known = F.col("age").isNotNull() & ~F.isnan(bill) & (F.abs(bill) < math.inf)
    rows = admissions.filter(known & F.col("medical_condition").isin(list(ESTIMATE_BASE_PRICES)))
    rows = rows.select("medical_condition", "billing_amount", factor.alias("factor"))
    by_condition = rows.groupBy("medical_condition")
    fits = by_condition.agg((F.sum(F.col("factor") * bill) / F.sum(F.col("factor") * F.col("factor"))).alias("price")).collect()
    fitted = {r["medical_condition"]: max(0.0, r["price"]) for r in fits}  # one row per priced condition

    def price(prices: dict[str, float]) -> Column:
        return lookup("medical_condition", prices) if prices else F.lit(None).cast("double")

    def error(prices: dict[str, float]) -> Column:
        return F.sqrt(F.avg(F.pow(price(prices) * F.col("factor") - bill, 2)))

    return by_condition.agg(
        F.count("*").alias("admissions"), error(ESTIMATE_BASE_PRICES).alias("current_rmse"), error(fitted).alias("fitted_rmse")
    ).select(
        "medical_condition",
        "admissions",
        price(ESTIMATE_BASE_PRICES).alias("current_price"),
        price(fitted).alias("fitted_price"),
        "current_rmse",
        "fitted_rmse",
    )


def unusual_bills(cleaned: DataFrame) -> DataFrame:
    """Stays billed more than 1.5 quartile distances outside the quartiles of the stays
    with the same condition, admission type and age band.

    The stays are written to the shared folder once, as finding the quartiles reads
    them several times and cleaning them again each time would cost a shuffle.
    """
    keys = ["medical_condition", "admission_type", "band"]
    bill = F.col("billing_amount")
    names = ["name", "hospital", "date_of_admission", "medical_condition", "admission_type", "billing_amount"]
    band = F.when(F.col("age").isNotNull(), age_band("age")).alias("band")
    billed = cleaned.filter(~F.isnan(bill) & (F.abs(bill) < math.inf)).select(*names, band)
    path = scratch_path(cleaned.sparkSession, "billed-stays")
    billed.write.parquet(path)
    rows = cleaned.sparkSession.read.schema(billed.schema).parquet(path)
    quartiles = exact_rank_values(rows, keys, "billing_amount", {"q1": 0.25, "q3": 0.75})
    width = 1.5 * (F.col("q3") - F.col("q1"))
    limits = quartiles.select(
        *[F.col(k).alias(f"of_{k}") for k in keys], (F.col("q1") - width).alias("lower_limit"), (F.col("q3") + width).alias("upper_limit")
    )
    same = [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in keys]
    found = rows.join(limits, same).filter((bill < F.col("lower_limit")) | (bill > F.col("upper_limit")))
    return found.select(*names, "lower_limit", "upper_limit")


# Columns with up to this many values send them to every executor to number their rows.
BROADCAST_LABELS = 1_000_000


def numbered_patients(rows: DataFrame, patient: str) -> tuple[DataFrame, int]:
    """``rows`` with the patient as a number, and how many patients there are.

    The number is a hash; it is taken with another seed if two patients share one. A
    second hash tells them apart then, so that only numbers are shuffled and no texts.
    Two patients agree in both with a chance of 1 in 2^128, too rare for any table.
    """
    second = F.xxhash64(F.lit(-1), F.col(patient))
    for seed in count():
        number = F.xxhash64(F.lit(seed), F.col(patient))
        numbers = rows.groupBy(number.alias("number")).agg(F.min(second).alias("low"), F.max(second).alias("high"))
        found = numbers.agg(F.count("*").alias("patients"), F.count_if(F.col("low") != F.col("high")).alias("shared")).first()
        if not found["shared"]:
            return rows.withColumn(patient, number), found["patients"]


def packed(codes: Sequence[str], sizes: Sequence[int], chosen: Sequence[bool]) -> list[Column]:
    """The chosen codes, from 0 to below their sizes, as digits of as few whole numbers as hold them."""
    numbers, room = [F.lit(0).cast("bigint")], 1 << 62
    for code, size, taken in zip(codes, sizes, chosen):
        if size > room:
            numbers, room = [*numbers, F.lit(0).cast("bigint")], 1 << 62
        room //= size
        numbers[-1] = numbers[-1] * F.lit(size).cast("bigint") + (F.col(code) if taken else F.lit(0))
    return numbers


# Choices of columns that the bits of one whole number can stand for.
CHOICES_AT_ONCE = 63


def lone_patients(finest: DataFrame, sizes: dict[str, int], choices: Sequence[Sequence[str]], together: Sequence[str]) -> DataFrame:
    """``known, groups, singled_out`` of up to 63 choices of the columns in ``sizes``.

    ``finest`` has the smallest and largest patient of each combination of codes. Its
    rows are partitioned by the columns ``together``, so the groups of every choice with
    all of these lie whole in a partition and need no shuffle. There each row gets two
    sets of choices as bits: ``begun``, where it is the first row of its group, and
    ``alone``, where its patient is the only one in the group. The groups of the other
    choices have fewer values and are merged by a shuffle into one such row each.
    """
    codes = {k: f"{k}_code" for k in sizes}
    begun, alone, merged = F.lit(0).cast("bigint"), F.lit(0).cast("bigint"), []
    for i, choice in enumerate(choices):
        bit, rest = F.lit(1 << i).cast("bigint"), [codes[k] for k in sizes if k not in choice]
        if not set(together).issubset(choice):
            key = packed(list(codes.values()), list(sizes.values()), [k in choice for k in sizes])
            merged.append(F.struct(bit.alias("begun"), *[k.alias(f"key{n}") for n, k in enumerate(key)]))
            continue
        first, low, high = F.lit(True), F.col("low"), F.col("high")
        if rest:
            group = Window.partitionBy(*[codes[k] for k in choice]).orderBy(*rest)
            whole = group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            first, low, high = F.row_number().over(group) == 1, F.min("low").over(whole), F.max("high").over(whole)
        begun += F.when(first, bit).otherwise(0)
        alone += F.when(low == high, bit).otherwise(0)
    marked = finest.select("low", begun.alias("begun"), alone.alias("alone"))
    if merged:
        rows = finest.select("low", "high", F.inline(F.array(*merged)))
        groups = rows.groupBy(*[c for c in rows.columns if c not in ("low", "high")]).agg(F.min("low").alias("low"), F.max("high").alias("high"))
        marked = marked.union(groups.select("low", "begun", F.when(F.col("low") == F.col("high"), F.col("begun")).otherwise(0)))
    # One row per lone patient, and one for each set of groups that rows begin.
    marked = marked.select("begun", "alone", F.when(F.col("alone") > 0, F.col("low")).alias("lone"))
    counted = marked.groupingSets([["begun"], ["lone"]], "begun", "lone").agg(F.count("*").alias("rows"), F.bit_or("alone").alias("alone"))
    totals = [
        F.struct(
            F.lit(",".join(choice)).alias("known"),
            F.coalesce(F.sum(F.when(F.getbit("begun", F.lit(i)) == 1, F.col("rows"))), F.lit(0)).alias("groups"),
            F.count_if(F.col("lone").isNotNull() & (F.getbit("alone", F.lit(i)) == 1)).alias("singled_out"),
        )
        for i, choice in enumerate(choices)
    ]
    return counted.agg(F.array(*totals).alias("totals")).select(F.inline("totals"))


def reidentification_risk(pseudonymized: DataFrame, known: Sequence[str], patient: str = "patient_hash") -> DataFrame:
    """How many patients stand alone for someone who knows any of the ``known`` columns.

    Groups of equal values are formed once for all columns and merged for every choice
    of fewer. Each keeps only its smallest and largest patient: if they are the
    same, that patient is alone in the group, however many rows it has. Patients and
    values are numbered first, so that a group is a few numbers and not its texts.

    The groups are then partitioned by the two columns with the most values. As equal
    groups are merged before, frequent values of these two don't fill one partition.
    """
    rows, patients = numbered_patients(pseudonymized.filter(F.col(patient).isNotNull()).select(patient, *known), patient)
    table = category_codes(rows, known)
    # The code of NULL is the number of a column's other values.
    sizes = {r["column_name"]: r["code"] + 1 for r in table.filter(F.col("label").isNull()).collect()}
    codes = [f"{k}_code" for k in known]
    for name, code in zip(known, codes):
        labels = table.filter(F.col("column_name") == name).select(F.col("label").alias("_label"), F.col("code").alias(code))
        labels = F.broadcast(labels) if sizes[name] <= BROADCAST_LABELS else labels
        rows = rows.join(labels, F.col(name).cast("string").eqNullSafe(F.col("_label"))).drop("_label")
    finest = rows.groupBy(*codes).agg(F.min(patient).alias("low"), F.max(patient).alias("high"))

    widest = sorted(known, key=lambda k: sizes[k])[-2:]
    finest = finest.repartition(*[f"{k}_code" for k in widest])
    choices = [c for n in range(1, len(known) + 1) for c in combinations(known, n)]
    parts = [choices[i : i + CHOICES_AT_ONCE] for i in range(0, len(choices), CHOICES_AT_ONCE)]
    counted = reduce(DataFrame.union, [lone_patients(finest, {k: sizes[k] for k in known}, part, widest) for part in parts])
    share = F.try_divide(F.col("singled_out"), F.col("patients")).alias("share")
    return counted.withColumn("patients", F.lit(patients).cast("bigint")).select("known", "groups", "patients", "singled_out", share)
