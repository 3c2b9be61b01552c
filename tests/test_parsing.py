"""Typing rules for export text, on hand-made odd values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wayfarer.functions import parsing


def _one(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_integer_rule(spark):
    vals = ["1.9", "-1.9", "1e3", "true", " 7 ", "+5", "", None, "Y", "12345678901", "3."]
    assert _one(spark, vals, parsing.parse_int) == [1, -1, None, None, 7, 5, None, None, None,
                                                    None, None]


@pytest.mark.parametrize("raw,expected", [
    ("59601", "59601"), ("596010112", "59601"), ("59601.0", "59601"), (" 59601 ", "59601"),
    ("59601-0112", "59601"), ("02134", "02134"), ("2134", "02134"), ("021340112", "02134"),
    ("K1A 0B1", None), ("", None), ("99999999999", None), (None, None), ("213", "00213"),
    ("123456", None), ("21340112", "02134"), ("12", None), ("5960-1234", "05960"),
])
def test_zip_rule(spark, raw, expected):
    assert _one(spark, [raw], parsing.normalize_zip) == [expected]


def test_date_rule(spark):
    vals = ["2013-05-01 00:00:00", "2015-07-09", "0000-00-00", "TBD", None, "2013-02-30",
            " 2016-01-02 ", "2016-1-2", "2016-01-02T10:00:00"]
    got = _one(spark, vals, parsing.parse_date)
    assert got == [dt.date(2013, 5, 1), dt.date(2015, 7, 9), None, None, None, None,
                   dt.date(2016, 1, 2), None, None]


def test_stay_across_midnight_is_one_night(spark):
    df = spark.createDataFrame([("2014-06-01 23:59:00", "2014-06-02 00:01:00")], "s string, e string")
    n = df.select(F.datediff(parsing.parse_date("e"), parsing.parse_date("s"))).first()[0]
    assert n == 1


def test_decimal_and_money_rules(spark):
    vals = ["-124.5", "0", "0.0", "abc", "1e3", " 45.25 ", ".5", "NaN", None]
    assert _one(spark, vals, parsing.parse_double) == [-124.5, 0.0, 0.0, None, None, 45.25, 0.5,
                                                       None, None]
    money = _one(spark, ["12.345", "-3.10", "x"], parsing.parse_money)
    assert [None if m is None else float(m) for m in money] == [12.35, -3.1, None]


def test_text_rule_trims_and_keeps_case(spark):
    assert _one(spark, [" ca ", "", "   ", None, "Ut"], parsing.clean_text) == ["ca", None, None,
                                                                               None, "Ut"]


def test_year_and_digit_run(spark):
    assert _one(spark, ["2016.csv", "abcd.csv", None], parsing.year_of_source) == [2016, None, None]
    assert _one(spark, ["14", "14 days", "Maximum stay 14 nights", "", None, "none", "3 nights"],
                parsing.first_digit_run) == [14, 14, 14, None, None, None, 3]
