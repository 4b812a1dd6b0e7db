"""Parsing rules: every bad value becomes NULL, good values parse exactly.

All inputs, including the deliberately broken values, are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from veeduria.functions import cleaning as c


def one(spark, values, fn, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_money_rounds_half_up_and_rejects_grouping(spark):
    assert one(spark, ["1.2345", "x", "1,234", " 7 ", "1e3", "\t5", None], c.money) == [
        Decimal("1.235"), None, None, Decimal("7.000"), None, None, None]


def test_grouped_money_drops_commas(spark):
    assert one(spark, ["1,234", "4,512,300", "12"], c.grouped_money) == [
        Decimal("1234.000"), Decimal("4512300.000"), Decimal("12.000")]


def test_decimal_overflow_is_null(spark):
    assert one(spark, ["12345.6", "99999.99999", "123.45678"], lambda x: c.parse_decimal(x, 10, 5)) == [
        Decimal("12345.60000"), Decimal("99999.99999"), Decimal("123.45678")]
    assert one(spark, ["123456.1"], lambda x: c.parse_decimal(x, 10, 5)) == [None]


def test_codes_are_canonical(spark):
    assert one(spark, ["05", "5.0", "x", " 5 ", None], c.code) == ["5", "5", None, "5", None]


def test_int_rejects_fractions(spark):
    assert one(spark, ["12", "5.0", "x"], c.parse_int) == [12, None, None]


def test_month_first_dates(spark):
    assert one(spark, ["2021-07-15T00:00:00.000", "7/5/2021", "02/30/2021", "sin fecha", ""],
               c.month_first_date) == [dt.date(2021, 7, 15), dt.date(2021, 7, 5), None, None, None]


def test_day_first_dates(spark):
    assert one(spark, ["5/7/2021", "31/12/2020", "2021-07-15"], c.day_first_date) == [
        dt.date(2021, 7, 5), dt.date(2020, 12, 31), dt.date(2021, 7, 15)]


def test_registry_dates_before_1959_are_placeholders(spark):
    assert one(spark, ["19581231", "19590101", "00000000"], c.compact_registry_date) == [
        None, dt.date(1959, 1, 1), None]


def test_delivery_timestamps_and_typo_years(spark):
    def parse(x):
        return c.without_typo_years(c.wall_clock(x, c.ISO_SPACE_OPTIONAL_FRACTION))

    assert one(spark, ["0218-07-15 01:02:03.0000000", "2022-09-16 06:53:53.5743970", "2022-02-30 01:02:03"],
               parse) == [None, dt.datetime(2022, 9, 16, 6, 53, 53, 574397), None]


def test_twelve_hour_clock(spark):
    def parse(x):
        return c.wall_clock(x, c.MONTH_FIRST_24H, c.MONTH_FIRST_12H)

    assert one(spark, ["3/14/2021 2:30:00 PM", "03/14/2021 14:30:00", "14/03/2021 14:30:00"], parse) == [
        dt.datetime(2021, 3, 14, 14, 30), dt.datetime(2021, 3, 14, 14, 30), None]


def test_tax_id_scrub(spark):
    assert one(spark, ["NIT 900.123.456-7", "890,123,456", "890123456-7\t", "8901�23"], c.scrub_tax_id) == [
        "9001234567", "890123456", "8901234567", "890123"]


def test_event_time_needs_six_digit_clock(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 5), t) for t in ["102829", "246000", "10282", None]],
                               "event_date date, event_time string")
    got = [r[0] for r in df.select(c.event_time()).collect()]
    assert got == [dt.datetime(2024, 2, 5, 10, 28, 29), None, None, None]
