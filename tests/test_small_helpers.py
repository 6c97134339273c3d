"""Hand-worked values for helpers and for the assembled model inputs; rows are made up for the tests."""

import math
import random

from cartlens.__main__ import main
from cartlens.operators.features import fill_numeric, with_class_weights
from cartlens.operators.reports import ordered_report, preview
from cartlens.plans import training
from cartlens.schemas import CATEGORICAL_INPUTS, LABEL, NUMERIC_INPUTS
from cartlens.sources.tables import publish, read_table


def model_rows(spark):
    columns = ["session_id", LABEL, *NUMERIC_INPUTS, *CATEGORICAL_INPUTS]
    labels = [("toys", "low"), ("toys", "low"), ("tools", "high")]
    rows = [(str(i), i % 2, *(float(i + k) for k in range(len(NUMERIC_INPUTS))), *pair) for i, pair in enumerate(labels)]
    return spark.createDataFrame(rows, columns)


def test_missing_numbers_become_the_fill_value(spark):
    rows = spark.createDataFrame([(None, 1.0), (2.0, None)], "a double, b double")
    assert [tuple(r) for r in fill_numeric(rows, ["a"], 5.0).collect()] == [(5.0, 1.0), (2.0, None)]


def test_table_is_read_by_name_and_by_path(spark, workdir):
    path = publish(spark.range(3), "read_both_ways", workdir)
    assert read_table(spark, "read_both_ways").count() == read_table(spark, path).count() == 3


def test_class_weights_balance_the_labels(spark):
    weights = {r.session_id: r.weight for r in with_class_weights(model_rows(spark)).collect()}
    assert weights == {"0": 0.75, "1": 1.5, "2": 0.75}


def test_class_weights_read_the_sessions_once(spark):
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(len(batch))
            yield batch

    rows = model_rows(spark).select("session_id", LABEL)
    weights = {r.session_id: r.weight for r in training.class_weight_table(rows.mapInPandas(counted, rows.schema)).collect()}
    assert weights == {"0": 0.75, "1": 1.5, "2": 0.75} and reads.value == 3


def test_reports_are_read_in_order_and_previewed(spark):
    rows = spark.createDataFrame([("b", 1), ("a", 2), ("c", 3)], "name string, n int").repartition(3)
    assert [r.name for r in ordered_report(rows, rows["n"].desc()).collect()] == ["c", "a", "b"]
    assert [r.name for r in preview(ordered_report(rows, "name"), 2).collect()] == ["a", "b"]


def test_command_line_prints_as_many_rows_as_asked(spark, data_root, capsys):
    assert main(["daily_funnel", f"{data_root}/sf0.001", "--rows", "3"]) == 0
    printed = [line for line in capsys.readouterr().out.splitlines() if line.startswith("|")]
    assert len(printed) == 4
