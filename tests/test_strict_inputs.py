"""Inputs that look nearly right, and runs that stop half-way; all rows are made up for the tests."""

import glob
import os

from pyspark.sql import functions as F

from cartlens import jobs
from cartlens.functions.parsing import parse_id, parse_price
from cartlens.sources.landing import csv_field_count, validate_landing_headers
from cartlens.schemas import RAW_FIELDS


def test_only_spaces_are_trimmed_around_numbers(spark):
    texts = [" 7 ", "\t7", "7\n", "7\r", "\x017", "+7", "1.5", ""]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i")
    assert [r[0] for r in rows.select(parse_id("t")).collect()] == [7, None, None, None, None, 7, None, None]
    prices = [r[0] for r in rows.select(parse_price("t").cast("double")).collect()]
    assert prices == [7.0, None, None, None, None, 7.0, 1.5, None]


def test_long_quoted_field_is_one_field(spark):
    line = 'a,"' + 'x,""y"",' * 15000 + '",b'
    assert spark.createDataFrame([(line,)], "t string").select(csv_field_count(F.col("t"))).first()[0] == 3


def test_second_carriage_return_belongs_to_the_header(spark):
    header = ",".join(RAW_FIELDS)
    lines = spark.createDataFrame(
        [("one", 1, header + "\r"), ("two", 1, header + "\r\r")], "file_name string, line_no long, line string"
    )
    assert {r.file_name: r.header_ok for r in validate_landing_headers(lines).collect()} == {"one": True, "two": False}


def test_cleaning_a_table_needs_no_shuffle(spark, data_root):
    plan = jobs.clean(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
