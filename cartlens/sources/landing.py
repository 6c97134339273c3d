"""Checks of landing files, read from a table of their physical lines.

The input has one row per physical line: file name, 1-based line number, the
line's text without its newline, and the file's landing time.  Both checks
are aggregations or filters keyed by file, so no file is ever assembled in
one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.schemas import RAW_FIELDS

BOM = "﻿"


def _without_cr(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def validate_landing_headers(lines: DataFrame) -> DataFrame:
    """One row per file: byte-order mark, CRLF endings, header check and data-line count.

    The header is line 1 without one leading byte-order mark and one trailing
    carriage return, split on commas and compared exactly with the nine
    expected names.
    """
    expected = F.array(*[F.lit(n) for n in RAW_FIELDS])
    headers = lines.filter(F.col("line_no") == 1).select(
        "file_name",
        F.col("line").startswith(BOM).alias("has_bom"),
        F.split(_without_cr(F.regexp_replace("line", "^" + BOM, "")), ",", -1).alias("header"),
    )
    non_empty = _without_cr(F.col("line")) != ""
    stats = lines.groupBy("file_name").agg(
        F.coalesce(F.bool_and(F.when(F.col("line") != "", F.col("line").endswith("\r"))), F.lit(False)).alias("crlf"),
        F.count_if((F.col("line_no") > 1) & non_empty).alias("data_lines"),
    )
    header = F.col("header")
    checked = headers.select(
        "file_name",
        "has_bom",
        (header == expected).alias("header_ok"),
        F.array_except(expected, header).alias("missing_columns"),
        F.filter(header, lambda name: ~F.array_contains(expected, name)).alias("extra_columns"),
        ((F.array_sort(header) == F.array_sort(expected)) & (header != expected)).alias("reordered"),
    )
    # Both sides hold one row per file; adaptive execution picks the join strategy from their size.
    joined = stats.join(checked, "file_name", "left")
    return joined.select(
        "file_name",
        F.coalesce("has_bom", F.lit(False)).alias("has_bom"),
        "crlf",
        F.coalesce("header_ok", F.lit(False)).alias("header_ok"),
        F.coalesce("missing_columns", expected).alias("missing_columns"),
        F.coalesce("extra_columns", F.array().cast("array<string>")).alias("extra_columns"),
        F.coalesce("reordered", F.lit(False)).alias("reordered"),
        "data_lines",
    )


# A double-quoted CSV field (doubled quotes inside are literal) that starts a field.  Possessive, so a long field takes no deep recursion.
QUOTED_FIELD = r'(?<=^|,)"[^"]*+(?:""[^"]*+)*+"'


def csv_field_count(line: Column) -> Column:
    """Number of CSV fields: commas outside double-quoted fields, plus one."""
    unquoted = F.regexp_replace(line, QUOTED_FIELD, "")
    return (F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1).cast("int")


def malformed_landing_lines(lines: DataFrame, fields: int = len(RAW_FIELDS)) -> DataFrame:
    """Data lines whose CSV field count is not ``fields``, whatever the file's header says."""
    text = _without_cr(F.col("line"))
    data = lines.filter((F.col("line_no") > 1) & (text != "")).select(
        "file_name", "line_no", csv_field_count(text).alias("field_count"), text.alias("line")
    )
    return data.filter(F.col("field_count") != fields)
