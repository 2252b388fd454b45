"""Typing rules for raw text and display formatting, checked value by value."""

import math

import pytest
from pyspark.sql import functions as F

from indicator_mart.functions.casts import lenient_double, lenient_int, strict_int
from indicator_mart.functions.text import area_label, format_count, format_percent

CAST_INPUTS = [" 12 ", "12.0", "12.5", "-12.5", "1e3", "1,234", "", "abc", "NaN", "3000000000", None, "1.5d", " 45.2 ", "n/a", "0x1F"]


def test_lenient_double(spark):
    df = spark.createDataFrame([(v,) for v in CAST_INPUTS], "x string")
    got = {r.x: r.d for r in df.select("x", lenient_double(F.col("x")).alias("d")).collect()}
    assert got[" 12 "] == 12.0 and got["12.5"] == 12.5 and got["1e3"] == 1000.0 and got[" 45.2 "] == 45.2
    assert math.isnan(got["NaN"])
    for bad in ["1,234", "", "abc", "1.5d", "n/a", "0x1F", None]:
        assert got[bad] is None, bad


def test_lenient_int_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(v,) for v in CAST_INPUTS], "x string")
    got = {r.x: r.i for r in df.select("x", lenient_int(F.col("x")).alias("i")).collect()}
    assert got[" 12 "] == 12 and got["12.0"] == 12 and got["12.5"] == 13 and got["-12.5"] == -13
    assert got["1e3"] == 1000
    for bad in ["1,234", "", "abc", "NaN", "3000000000", "1.5d", "n/a", None]:
        assert got[bad] is None, bad


def test_strict_int_reads_every_way_to_write_a_number(spark):
    df = spark.createDataFrame([(" 2023 ",), ("2022",), (None,), ("2023.0",), ("2.023e3",), ("2022.5",), ("-0.5",)], "x string")
    assert [r.y for r in df.select(strict_int(F.col("x"), "year").alias("y")).collect()] == [2023, 2022, None, 2023, 2023, 2023, -1]


@pytest.mark.parametrize("bad", ["20x3", "", "n/a", "2,023", "NaN", "3000000000"])
def test_strict_int_fails_the_job_on_malformed_text(spark, bad):
    df = spark.createDataFrame([("2023",), (bad,)], "x string")
    with pytest.raises(Exception, match="malformed year"):
        df.select(strict_int(F.col("x"), "year")).collect()


def test_format_percent_matches_python_on_every_tenth_and_ties(spark):
    values = [i / 100 for i in range(0, 10001)] + [12.25, 0.15, -0.05, -12.25, 39.65, 1234.55, 2.675, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select("x", format_percent(F.col("x")).alias("t")).collect()
    for r in got:
        expected = "N/A" if r.x is None else f"{r.x:.1f}%"
        assert r.t == expected, (r.x, r.t, expected)


def test_format_count_and_area_label(spark):
    df = spark.createDataFrame([(1234567, "Kent County", "DE"), (0, None, "DE"), (999, "A, B", None)], "n long, name string, st string")
    rows = df.select(format_count(F.col("n")).alias("c"), area_label(F.col("name"), F.col("st")).alias("l")).collect()
    assert [(r.c, r.l) for r in rows] == [("1,234,567", "Kent County, DE"), ("0", None), ("999", None)]
