"""Row-level preparation operators on small rows built here, odd ones included."""

import hashlib

from wardlens.operators import prepare


def test_coerce_types_by_leading_prefix(spark):
    df = spark.createDataFrame(
        [("42", "R204", "1234.5 USD"), ("12.7", " 33", "n/a"), ("12x", None, "-20.5"), ("abc", "", None)],
        "age string, room_number string, billing_amount string",
    )
    rows = prepare.coerce_types(df).collect()
    assert [(r.age, r.room_number, r.billing_amount) for r in rows] == [
        (42, 0, 1234.5), (12, 33, 0.0), (12, None, -20.5), (0, None, None)
    ]


def test_fill_defaults_accepts_numeric_text(spark):
    df = spark.createDataFrame([(None, None), ("45.5", "Female"), ("abc", None)], "Age string, Gender string")
    rows = prepare.fill_defaults(df, {"Age": 45.0, "Gender": "Male", "Medical Condition": "Diabetes"}).collect()
    assert [(r.Age, r.Gender, r["Medical Condition"]) for r in rows] == [
        (45.0, "Male", "Diabetes"), (45.5, "Female", "Diabetes"), (None, "Male", "Diabetes")
    ]


def test_masking_and_known_labels(spark):
    # Made-up names for the test.
    df = spark.createDataFrame([("abc", "Ung thư"), (None, "Gout"), ("Ann", "Tiểu đường")], "name string, c string")
    masked = prepare.with_mask_id(df).collect()
    assert [r.patient_mask_id for r in masked] == ["ba7816bf8f01", None, masked[2].patient_mask_id]
    assert all(r.security_label == "Confidential/Medical" for r in masked)
    assert [r.c for r in prepare.keep_known(df, "c", ["Ung thư", "Tiểu đường"]).collect()] == ["Ung thư", "Tiểu đường"]
    hashed = prepare.pseudonymize(df, drop=("name",)).collect()
    assert hashed[0].patient_hash == hashlib.sha256(b"abc").hexdigest() and hashed[1].patient_hash is None
    assert hashed[2].patient_hash == hashlib.sha256("Ann".encode()).hexdigest()
    salted = prepare.pseudonymize(df, drop=("name",), salt="s").collect()
    assert salted[0].patient_hash != hashed[0].patient_hash


def test_normalize_headers_renames_columns(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`Blood Type` int, `Date of Admission` int, `AGE` int")
    assert prepare.normalize_headers(df).columns == ["blood_type", "date_of_admission", "age"]


def test_drop_incomplete_and_non_features(spark):
    df = spark.createDataFrame([(1, "a", "x"), (None, "b", "y"), (3, None, "z")], "age int, name string, doctor string")
    assert prepare.drop_non_features(df).columns == ["age"]
    assert [r.age for r in prepare.drop_incomplete(df).collect()] == [1]
    assert [r.age for r in prepare.drop_incomplete(df, ["age"]).collect()] == [1, 3]
