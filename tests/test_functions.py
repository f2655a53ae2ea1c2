"""Column functions on small hand-built rows, odd values included.

Names, emails and phone numbers below are made up for the test.
"""

import datetime as dt

from pyspark.sql import functions as F

from larder.functions import text as T
from larder.functions.dates import parse_mixed_date


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_clean_phone(spark):
    cases = {"+7 (916) 123-45-67": "+79161234567", "89161234567": "+79161234567",
             "9161234567": "+79161234567", "8-916-123-45-67": "+79161234567",
             "nine one six": None, None: None, "": None, "79161234567": "+79161234567"}
    rows = one_col(spark, list(cases)).select("v", T.clean_phone("v").alias("p")).collect()
    assert {r["v"]: r["p"] for r in rows} == cases


def test_title_case_restarts_after_non_letters(spark):
    cases = {"belozersk-on-vale": "Belozersk-On-Vale", "SAINT ORIEL": "Saint Oriel",
             "о'нил": "О'Нил", "": "", None: None, "x2y": "X2Y"}
    rows = one_col(spark, list(cases)).select("v", T.title_case("v").alias("t")).collect()
    assert {r["v"]: r["t"] for r in rows} == cases


def test_strip_ws_removes_tabs_and_line_breaks(spark):
    rows = one_col(spark, ["\t a b \n", "  ", None]).select(T.strip_ws("v").alias("s")).collect()
    assert [r["s"] for r in rows] == ["a b", "", None]


def test_email_rule_unicode_and_untrimmed(spark):
    cases = {"ivan.petrov@mail.example": True, "иван@почта.рф": True, " a@b.co": False,
             "a@b": False, "no-at-sign.example": False, None: False, "a@b.c\n": False}
    rows = one_col(spark, list(cases)).select("v", T.is_valid_email("v").alias("ok")).collect()
    assert {r["v"]: r["ok"] for r in rows} == cases


def test_email_domain(spark):
    cases = {" Ann@Mail.Example ": "mail.example", "x@y@z.test": "z.test", "nodomain@": None,
             "plain": None, None: None}
    rows = one_col(spark, list(cases)).select("v", T.email_domain("v").alias("d")).collect()
    assert {r["v"]: r["d"] for r in rows} == cases


def test_parse_mixed_dates(spark):
    cases = {"2024-02-29": dt.date(2024, 2, 29), "29/02/2024": dt.date(2024, 2, 29),
             "29.02.2024": dt.date(2024, 2, 29), "2024/02/29": dt.date(2024, 2, 29),
             "2023-02-29": None, "31.04.2024": None, "2024-2-3": None, "": None, None: None,
             " 2024-01-05 ": dt.date(2024, 1, 5)}
    rows = one_col(spark, list(cases)).select("v", parse_mixed_date("v").alias("d")).collect()
    assert {r["v"]: r["d"] for r in rows} == cases


def test_join_names_skips_nulls(spark):
    df = spark.createDataFrame([("A", "B"), (None, "B"), ("A", None), (None, None)], "f string, l string")
    got = [r[0] for r in df.select(T.join_names("f", "l")).collect()]
    assert got == ["A B", "B", "A", None]


def test_prefix_match_is_anchored_at_start(spark):
    df = one_col(spark, ["+79161234567x", "x+79161234567", None])
    got = [r[0] for r in df.select(F.coalesce(T.prefix_match("v", T.PHONE_PATTERN), F.lit(False))).collect()]
    assert got == [True, False, False]
