"""The audit of upload files against plain-Python rules. All lines here are made up."""

import datetime as dt
import re

import pytest

from wardlens.functions.labels import ADMISSION_COLUMNS
from wardlens.sources.uploads import audit_uploads, faulty_lines

from .conftest import data_dir

NAMES = [name for name, _ in ADMISSION_COLUMNS]
GOOD = 'Ann,33,Female,A+,Asthma,2022-05-04,Bo,"Oak, Elm",Care,12.5,204,Urgent,2022-05-09,Drug,Normal'


def split(line):
    return re.findall(r'(?:^|,)("(?:[^"\\\\]|\\\\.)*"|[^,]*)', line)


def faults(line):
    fields = split(line)
    if len(fields) != 15:
        return ["wrong_field_count"]
    f = dict(zip(NAMES, fields))
    found = []
    patterns = {"age": r"[+-]?[0-9]+", "room_number": r"[+-]?[0-9]+", "billing_amount": r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"}
    if any(f[c] and not re.fullmatch(p, f[c]) for c, p in patterns.items()):
        found.append("bad_numbers")

    def real(day):
        try:
            return bool(re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", day)) and bool(dt.date.fromisoformat(day))
        except ValueError:
            return False

    if any(f[c] and not real(f[c]) for c in ("date_of_admission", "discharge_date")):
        found.append("bad_dates")
    return found


@pytest.mark.parametrize(
    "line, found",
    [
        (GOOD, []),
        (GOOD + ",more", ["wrong_field_count"]),
        (GOOD + ",end", ["wrong_field_count"]),
        (GOOD.replace(",Normal", ""), ["wrong_field_count"]),
        (",,,,,,,,,,,,,,", []),
        (GOOD.replace("33", " 33"), ["bad_numbers"]),
        (GOOD.replace("12.5", "1e-05"), []),
        (GOOD.replace("12.5", ".5"), ["bad_numbers"]),
        (GOOD.replace("204", "R204").replace("2022-05-04", "2022-02-30"), ["bad_numbers", "bad_dates"]),
        (GOOD.replace("2022-05-09", "09/05/2022"), ["bad_dates"]),
    ],
)
def test_faults_of_one_line(spark, line, found):
    lines = spark.createDataFrame([("f", 2, line)], "file_name string, line_no bigint, line string")
    assert [r.faults for r in faulty_lines(lines).collect()] == ([found] if found else [])


def test_files_without_a_right_header(spark):
    rows = [("none", 2, GOOD), ("empty", 2, ""), ("short", 1, "Name,Age"), ("right", 1, ",".join(NAMES).upper())]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = {r.file_name: (r.header_ok, r.data_lines) for r in audit_uploads(lines).collect()}
    assert got == {"none": (False, 1), "empty": (False, 0), "short": (False, 0), "right": (True, 0)}
