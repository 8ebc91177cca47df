"""Typed reading of raw text, on hand-built values including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mobility_lake.functions import read_bool, read_date, read_double, read_int, read_list, read_timestamp

INT_CASES = [
    ("58", 58), (" 58 ", 58), ("58.0", 58), ("58.", 58), ("+7", 7), ("-3", -3), ("12.5", None),
    ("", None), ("NULL", None), ("null", None), ("58a", None), (None, None), ("1e3", None),
    ("99999999999", None), ("58.00", 58), ("58\n", 58),
]

TS_CASES = [
    ("2019-01-01 09:17:05.8940", dt.datetime(2019, 1, 1, 9, 17, 5, 894000)),
    ("2019-01-01 09:17:05", dt.datetime(2019, 1, 1, 9, 17, 5)),
    ("2019-01-01 00:00:00.7350", dt.datetime(2019, 1, 1, 0, 0, 0, 735000)),
    ("2019-02-30 00:00:00", None), ("2019-01-01T00:00:00", None), ("2019-01-01", None),
    ("junk", None), ("", None), (None, None), ("2019-01-01 24:00:00", None),
    ("2019-01-01 00:00:00.1234567", None), ("2019-01-01 00:00:00\n", None),
]

DOUBLE_CASES = [("38.325009", 38.325009), ("-120.5", -120.5), ("", None), ("NaN", None),
                ("nan", None), ("abc", None), (None, None), (" 1.5 ", 1.5), ("1e3", 1000.0), (".5", 0.5)]

BOOL_CASES = [("True", True), ("false", False), (" TRUE ", True), ("yes", None), ("", None), (None, None)]

LIST_CASES = [("['KEY', 'CREDITCARD']", ["KEY", "CREDITCARD"]), ("[]", []), ("KEY", None), (None, None),
              ("['KEY']", ["KEY"])]


def _run(spark, cases, fn):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(cases)], "i int, v string")
    got = {r["i"]: r["x"] for r in df.select("i", fn("v").alias("x")).collect()}
    return [(cases[i][0], got[i], cases[i][1]) for i in range(len(cases))]


@pytest.mark.parametrize("fn,cases", [(read_int, INT_CASES), (read_timestamp, TS_CASES),
                                      (read_double, DOUBLE_CASES), (read_bool, BOOL_CASES),
                                      (read_list, LIST_CASES)])
def test_read_rules(spark, fn, cases):
    for raw, got, want in _run(spark, cases, fn):
        assert got == want, f"{fn.__name__}({raw!r}) = {got!r}, want {want!r}"


def test_read_date(spark):
    cases = [("2019-01-01", dt.date(2019, 1, 1)), ("2019-02-29", None), ("2019-1-1", None), ("", None)]
    for raw, got, want in _run(spark, cases, read_date):
        assert got == want, raw


def test_readers_stay_in_codegen(spark):
    """The read rules are built-in expressions: no Python evaluation in the plan."""
    df = spark.createDataFrame([("1", "2019-01-01 00:00:00")], "a string, b string")
    plan = df.select(read_int("a"), read_timestamp("b"), F.lit(1))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
