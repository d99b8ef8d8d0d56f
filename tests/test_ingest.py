"""Upload parsing, raw-zone landing and report files."""

import pytest
from wardlens.sources import uploads
from .conftest import data_dir


def test_snake_case_is_idempotent(spark):
    from wardlens.operators.prepare import snake_case_column

    df = spark.createDataFrame(
        [("Blood Type",), ("BLOOD TYPE",), ("blood_type",), ("\tDate of  Admission ",), ("Billing Amount ($)",)], "h string"
    )
    once = df.select(snake_case_column("h").alias("h"))
    twice = once.select(snake_case_column("h").alias("h"))
    got = [r.h for r in once.collect()]
    assert got == ["blood_type", "blood_type", "blood_type", "date_of_admission", "billing_amount"]
    assert [r.h for r in twice.collect()] == got


def test_csv_lines_parse_by_position(spark):
    # Made-up upload lines for the test: quoting, backslash escapes, short and long rows.
    lines = [
        ("f.csv", 1, "Name,Age,Gender"),
        ("f.csv", 2, 'Ann,42,Female,A+,Cancer,2024-01-01,Doc,"Clinic, Ltd",Aetna,100.5,101,Urgent,2024-01-03,Drug,Normal'),
        ("f.csv", 3, '"Bo \\"B\\" \\\\ x",12.7,Male'),
        ("f.csv", 4, ""),
        ("f.csv", 5, "Cy,45x,,O-,Asthma,2024-02-30,D,H,I,1234.5 USD,R204,Elective,2024-03-01,M,T,extra"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    rows = uploads.typed_admissions(df).orderBy("name").collect()
    assert len(rows) == 3
    ann, bo, cy = rows
    assert (ann.age, ann.hospital, ann.billing_amount, ann.room_number) == (42, "Clinic, Ltd", 100.5, 101)
    assert bo.name == 'Bo "B" \\ x' and bo.age is None and bo.gender == "Male" and bo.blood_type is None
    assert cy.age is None and cy.gender is None and cy.billing_amount is None and cy.room_number is None
    assert cy.test_results == "T"
    coerced = uploads.coerce_upload_fields(df).orderBy("line_no").collect()
    assert [(r.age, r.room_number, r.billing_amount) for r in coerced] == [(42, 101, 100.5), (12, None, None), (45, 0, 1234.5)]


def test_leading_prefix_rules(spark):
    from wardlens.functions.columns import leading_decimal, leading_int

    vals = ["42", "12.7", "12x", " 33", "R204", "abc", None, "", "-20.5", "n/a", "1e3x"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = df.select(leading_int("v").alias("i"), leading_decimal("v").alias("d")).collect()
    assert [r.i for r in got] == [42, 12, 12, 33, 0, 0, None, None, -20, 0, 1]
    assert [r.d for r in got] == [42.0, 12.7, 12.0, 33.0, 0.0, 0.0, None, None, -20.5, 0.0, 1000.0]


def test_read_first_available_falls_through(spark, tmp_path):
    base = data_dir("sf0.01")
    df = uploads.read_first_available(spark, [str(tmp_path / "nope"), f"{base}/admissions.parquet"])
    assert df.count() == spark.read.parquet(f"{base}/admissions.parquet").count()
    with pytest.raises(Exception):
        uploads.read_first_available(spark, [str(tmp_path / "nope")])


def test_long_upload_files_are_written_in_parts(spark, tmp_path):
    lines = spark.read.parquet(f"{data_dir('odd')}/upload_lines.parquet")
    whole = uploads.write_upload_files(lines, str(tmp_path / "whole"))
    parts = uploads.write_upload_files(lines, str(tmp_path / "parts"), lines_per_part=90)
    files = [len(list(f.glob("*.txt"))) for f in (tmp_path / "parts").glob("file_name=*")]
    assert max(files) > 3
    read = [sorted(map(repr, uploads.read_admissions_csv(spark, folder).collect())) for folder in (whole, parts)]
    assert read[0] == read[1] and len(read[0]) > 100
