"""Reports on the admissions history against reference SQL, and their laws."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from wardlens.operators import history as operators
from wardlens.plans import history, training
from wardlens.plans import sql as reference
from wardlens.sources.tables import ADMISSIONS_SCHEMA, read_table

from .compare import assert_same_rows, shuffled
from .conftest import data_dir

JOBS = ["clean_admissions", "monthly_cost_trend", "refit_price_list", "unusual_bills", "reidentification_risk"]


def test_cleaned_admissions_stay_the_same_and_can_be_trained_on(spark, tmp_path):
    once = history.clean_admissions(spark, data_dir("odd"), str(tmp_path))
    again = operators.clean_admissions(once)
    assert once.exceptAll(again).count() == again.exceptAll(once).count() == 0
    complete = [c for c in once.columns if c not in ("name", "doctor", *operators.DATES)]
    assert training.random_split(spark, str(tmp_path)).count() >= once.dropna(subset=complete).count() > 0


def test_few_columns_of_cleaned_admissions_keep_every_record(spark):
    names = [f.name for f in ADMISSIONS_SCHEMA]
    # Made-up records that differ in one column only, or in which column is missing.
    changes = [{}, {}, {"doctor": None}, {"name": None}, {"doctor": "x", "name": None}, {"doctor": None, "name": "x"}, {"age": None}]
    changes += [{"room_number": 2}, {"billing_amount": -0.0}, {"billing_amount": 0.0}, {"billing_amount": float("nan")}, {"billing_amount": None}]
    usual = dict.fromkeys(names, "same") | {"age": 1, "room_number": 1, "billing_amount": 1.0, "date_of_admission": "2024-01-01"}
    rows = spark.createDataFrame([tuple((usual | c)[n] for n in names) for c in changes], ADMISSIONS_SCHEMA)
    for columns in (["medical_condition"], list(operators.TREND_COLUMNS), ["name", "billing_amount"]):
        whole, few = operators.clean_admissions(rows).select(columns), operators.clean_admissions(rows, columns)
        assert few.count() == 10 and whole.exceptAll(few).count() == few.exceptAll(whole).count() == 0


def test_cost_trend_shuffles_less_than_the_cleaned_rows(spark):
    trend, whole = history.monthly_cost_trend(spark, data_dir("sf0.01")), operators.clean_admissions(read_table(spark, data_dir("sf0.01"), "admissions"))
    assert trend.collect() and whole.collect()
    assert shuffled(trend, "dataSize") < shuffled(whole, "dataSize") / 2


def test_reports_of_an_empty_history(spark):
    empty = spark.read.parquet(f"{data_dir('sf0.001')}/admissions.parquet").limit(0)
    cleaned = operators.clean_admissions(empty)
    for report in (cleaned, operators.monthly_cost_trend(cleaned), operators.refit_price_list(empty), operators.unusual_bills(cleaned)):
        assert report.collect() == []
    rows = empty.withColumn("patient_hash", F.col("name"))
    risk = operators.reidentification_risk(rows, history.OUTSIDE_KNOWLEDGE).collect()
    assert len(risk) == 15 and all(tuple(r)[1:] == (0, 0, 0, None) for r in risk)


def test_risk_groups_are_merged_as_numbers(spark):
    rows = spark.createDataFrame([("p", 1, "a"), ("p", 1, "a"), ("q", 1, None), ("r", 2, ""), (None, 3, "b")], "who string, x int, y string")
    risk = operators.reidentification_risk(rows, ["x", "y"], "who")
    # The smallest and largest of texts can't be kept without sorting all rows.
    assert "SortAggregate" not in risk._jdf.queryExecution().toString()
    assert {tuple(r)[:4] for r in risk.collect()} == {("x", 2, 3, 1), ("y", 3, 3, 3), ("x,y", 3, 3, 3)}


def test_cost_trend_counts_each_month_once(spark):
    rows = [("2023-01-05", None, 10.0, 3), ("2023-01-09", None, None, None), ("2024-01-31", None, 30.0, 2), ("2024-01-01", "x", None, 1), (None, "x", 5.0, 1)]
    stays = spark.createDataFrame(rows, "day string, medical_condition string, billing_amount double, length_of_stay int")
    trend = operators.monthly_cost_trend(stays.withColumn("date_of_admission", F.to_date("day")))
    found = {(str(r[0])[:7], *r[1:]) for r in trend.collect()}
    assert found == {("2023-01", None, 2, 10.0, 3.0, 0, None), ("2024-01", None, 1, 30.0, 2.0, 2, 10.0), ("2024-01", "x", 1, None, 1.0, 0, None)}
    # The months and those of the year before come from one pass over the stays.
    assert trend._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1


def risk_by_hand(rows, known):
    people = {r[0] for r in rows if r[0] is not None}
    for n in range(1, len(known) + 1):
        for choice in combinations(range(len(known)), n):
            groups = {}
            for who, *facts in rows:
                if who is not None:
                    groups.setdefault(tuple(facts[i] for i in choice), set()).add(who)
            lone = {who for g in groups.values() if len(g) == 1 for who in g}
            yield ",".join(known[i] for i in choice), len(groups), len(people), len(lone), len(lone) / len(people)


@pytest.mark.parametrize("at_once", [63, 4])
def test_risk_with_missing_values_and_repeated_rows(spark, monkeypatch, at_once):
    monkeypatch.setattr(operators, "CHOICES_AT_ONCE", at_once)
    rows = [(None if i % 11 == 0 else f"p{i % 40}", i % 2 or None, i % 7 or None, str(i * i % 13) if i % 5 else None) for i in range(90)]
    rows += rows[:20]
    risk = operators.reidentification_risk(spark.createDataFrame(rows, "who string, a int, b int, c string"), ["a", "b", "c"], "who")
    assert_same_rows(risk.collect(), list(risk_by_hand(rows, ["a", "b", "c"])))


def test_risk_shuffles_each_row_a_few_times_only(spark):
    rows = spark.range(10_000).selectExpr("cast(id as string) who", "id % 2 a", "id % 3 b", "id % 100 c", "id div 100 d")
    risk = operators.reidentification_risk(rows, ["a", "b", "c", "d"], "who")
    assert len(risk.collect()) == 15
    assert shuffled(risk, "shuffleRecordsWritten") < 60_000  # not once for each of the 15 choices


def test_patients_that_share_a_number_get_others(spark, monkeypatch):
    rows, calls, taken = spark.createDataFrame([("p",), ("q",), ("q",), ("",)], "who string"), [], F.xxhash64

    def once_the_same(*cols):
        calls.append(cols)
        return F.lit(7).cast("bigint") if len(calls) == 2 else taken(*cols)

    monkeypatch.setattr(F, "xxhash64", once_the_same)
    numbered, patients = operators.numbered_patients(rows, "who")
    assert len(calls) == 3 and patients == numbered.distinct().count() == 3 and numbered.count() == 4


def test_numbering_patients_shuffles_no_texts(spark, monkeypatch):
    rows = spark.range(2_000).select(F.sha2(F.col("id").cast("string"), 256).alias("who"))
    counted, first = [], type(rows).first
    monkeypatch.setattr(type(rows), "first", lambda df: counted.append(df) or first(df))
    assert operators.numbered_patients(rows, "who")[1] == 2_000
    counted[0].collect()
    assert shuffled(counted[0], "dataSize") < 2_000 * 64  # less than the texts alone


def test_packed_codes_of_very_large_columns_stay_apart(spark):
    size = 1 << 40
    rows = spark.createDataFrame([(a, b) for a in (0, 1, size - 1) for b in (0, 1, size - 1)], "a bigint, b bigint")
    keys = operators.packed(["a", "b"], [size, size], [True, True])
    assert len(keys) == 2 and rows.select(*keys).distinct().count() == 9


def test_unusual_bills_reads_its_rows_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(bill):
        read.add(1)
        return bill

    rows = spark.range(100).select((F.col("id") * F.col("id")).cast("double").alias("bill"))
    names = ["name", "hospital", "medical_condition", "admission_type"]
    stays = rows.select(
        *[F.lit("x").alias(n) for n in names], F.lit(30).alias("age"), F.current_date().alias("date_of_admission"),
        counted.asNondeterministic()("bill").alias("billing_amount"),
    )
    assert operators.unusual_bills(stays).count() == 0
    assert read.value == 100
