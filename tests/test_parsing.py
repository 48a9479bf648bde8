"""Parser edge cases: integers, decimals, dates, flags and department repair."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from storeledger.functions import parsing as P
from storeledger.functions.measures import ratio


def _one(spark, expr, value, typ="string"):
    return spark.createDataFrame([(value,)], f"v {typ}").select(expr(F.col("v")).alias("o")).first().o


def test_parse_int(spark):
    cases = {" 12 ": 12, "12.0": None, "+5": 5, "-7": -7, "1e2": None, "\r12": None, "2147483647": 2147483647,
             "2147483648": None, "": None, "20 23": None, None: None, "one": None}
    for text, want in cases.items():
        assert _one(spark, P.parse_int, text) == want, text


def test_parse_decimal(spark):
    cases = {"382.99": D("382.99"), " 383 ": D("383.00"), "0.004": D("0.00"), "0.005": D("0.01"),
             "-0.005": D("-0.01"), "1e2": D("100.00"), "n/a": None, "$18.50": None, "12%": None, "": None,
             "99999999.995": None, ".5": D("0.50")}
    for text, want in cases.items():
        assert _one(spark, lambda c: P.parse_decimal(c, 10, 2), text) == want, text


def test_margin_needs_cr_stripped_and_caps_at_1000(spark):
    def margin(c):
        return P.parse_decimal(P.strip_carriage_returns(c), 5, 2)

    assert _one(spark, margin, "27.50\r") == D("27.50")
    assert _one(spark, margin, "1000") is None
    assert _one(spark, margin, "999.994") == D("999.99")


def test_dates(spark):
    def sale(c):
        return P.parse_date(c, P.SALE_DATE_FORMATS)

    def hire(c):
        return P.parse_date(c, P.HIRE_DATE_FORMATS)

    assert _one(spark, sale, "2024-2-1") == dt.date(2024, 2, 1)
    assert _one(spark, sale, " 01/02/2024 ") == dt.date(2024, 2, 1)
    assert _one(spark, sale, "31/02/2023") is None
    assert _one(spark, sale, "TBD") is None
    assert _one(spark, hire, "04-03-2021") == dt.date(2021, 3, 4)
    assert _one(spark, hire, "2020-02-30") is None
    assert _one(spark, hire, "31/13/2020") is None


def test_flags_and_departments(spark):
    for text, want in {" y ": "YES", "TRUE": "YES", "1": "YES", "Yes": "YES", "no": "NO", None: "NO",
                       "n/a": "NO", "": "NO"}.items():
        assert _one(spark, P.yes_no_flag, text) == want
    for text, want in {"Apllinces": "APPLIANCES", " mobl ": "MOBILE", "Mobile Phones": "MOBILE PHONES",
                       None: None, " tv & video ": "TV & VIDEO"}.items():
        assert _one(spark, P.repaired_department, text) == want


def test_ratio_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(D("2.01"), 2), (D("-0.05"), 10), (D("1.00"), 0), (None, 3)],
                               "n decimal(20,2), d int")
    got = [r.o for r in df.select(ratio(F.col("n"), F.col("d")).alias("o")).collect()]
    assert got == [D("1.01"), D("-0.01"), None, None]
