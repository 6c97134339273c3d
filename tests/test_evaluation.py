import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F

from cartlens.operators import evaluation

SCORED = "model string, label int, probability double"


def small(spark):
    rows = [("m", 1, 0.9), ("m", 0, 0.8), ("m", 1, 0.8), ("m", 0, 0.1)]
    return spark.createDataFrame(rows, SCORED)


def test_exact_areas_on_tied_scores(spark):
    r = evaluation.ranking_metrics(small(spark)).first()
    assert r.auc_roc == pytest.approx(0.875) and r.auc_pr == pytest.approx(11 / 12)


def test_confusion_and_classification(spark):
    c = evaluation.confusion_matrix(small(spark)).first()
    assert (c.tp, c.fp, c.fn, c.tn, c.total) == (2, 1, 0, 1, 4)
    m = evaluation.classification_metrics(small(spark)).first()
    assert m.accuracy == 0.75 and m.precision == pytest.approx(2 / 3) and m.recall == 1.0 and m.f1 == pytest.approx(0.8)


def test_exactly_half_is_negative(spark):
    df = spark.createDataFrame([("m", 1, 0.5), ("m", 0, 0.5)], SCORED)
    c = evaluation.confusion_matrix(df).first()
    assert (c.tp, c.fp, c.fn, c.tn) == (0, 0, 1, 1)
    m = evaluation.classification_metrics(df).first()
    assert (m.precision, m.recall, m.f1) == (0.0, 0.0, 0.0)


def test_areas_match_spark_evaluator(spark, data_root):
    scores = spark.read.parquet(f"{data_root}/sf0.001/model_scores.parquet")
    ours = {r.model: r for r in evaluation.ranking_metrics(scores).collect()}
    to_vec = F.udf(lambda p: Vectors.dense([1.0 - p, p]), VectorUDT())
    for model in ours:
        rows = scores.filter(F.col("model") == model).select(
            to_vec("probability").alias("rawPrediction"), F.col("label").cast("double").alias("label")
        )
        for metric, field in (("areaUnderROC", "auc_roc"), ("areaUnderPR", "auc_pr")):
            spark_value = BinaryClassificationEvaluator(metricName=metric, numBins=0).evaluate(rows)
            assert getattr(ours[model], field) == pytest.approx(spark_value, rel=1e-9)


def test_many_range_partitions_give_same_areas(spark):
    rng = np.random.default_rng(7)
    n = 3000
    pdf = pd.DataFrame({
        "model": rng.choice(["a", "b"], n),
        "label": rng.integers(0, 2, n).astype("int32"),
        "probability": np.round(rng.random(n), 2),
    })
    df = spark.createDataFrame(pdf)
    fine = evaluation.cumulative_counts(df, partitions=13)
    coarse = evaluation.cumulative_counts(df, partitions=1)
    cols = ["model", "t", "tp", "fp"]
    assert fine.select(cols).exceptAll(coarse.select(cols)).count() == 0
    # Brute force: rows at or above each threshold.
    got = {(r.model, r.t): (r.tp, r.fp) for r in fine.collect()}
    for (model, t), (tp, fp) in list(got.items())[:50]:
        sub = pdf[(pdf.model == model) & (pdf.probability >= t)]
        assert (tp, fp) == (int((sub.label == 1).sum()), int((sub.label == 0).sum()))


def test_threshold_grid_against_brute_force(spark):
    rng = np.random.default_rng(3)
    probs = np.concatenate([rng.random(400), np.arange(40) / 39.0, [0.0, 1.0]])
    labels = rng.integers(0, 2, len(probs))
    pdf = pd.DataFrame({"model": "m", "label": labels.astype("int32"), "probability": probs})
    grid = {r.i: r for r in evaluation.threshold_metrics(spark.createDataFrame(pdf)).collect()}
    assert sorted(grid) == list(range(40))
    for i, r in grid.items():
        t = i / 39
        pred = pdf.probability >= t
        tp = int((pred & (pdf.label == 1)).sum())
        fp = int((pred & (pdf.label == 0)).sum())
        assert (r.tp, r.fp, r.flagged) == (tp, fp, tp + fp)
        assert r.threshold == t
    recalls = [grid[i].recall for i in range(40)]
    assert all(a >= b for a, b in zip(recalls, recalls[1:]))


def test_roc_curve_edges(spark):
    curve = {r.i: r for r in evaluation.roc_curve(small(spark)).collect()}
    assert len(curve) == 40
    assert (curve[0].tpr, curve[0].fpr) == (1.0, 1.0)
    assert (curve[39].tpr, curve[39].fpr) == (0.0, 0.0)


def test_best_model_tie_goes_to_logistic(spark):
    comp = spark.createDataFrame(
        [("Random Forest", 0.8), ("Logistic Regression", 0.8)], "model string, auc_roc double"
    )
    assert evaluation.best_model(comp).first().model == "Logistic Regression"
    flagged = {r.model: r.is_best for r in evaluation.flag_best(comp).collect()}
    assert flagged == {"Logistic Regression": True, "Random Forest": False}
    comp2 = spark.createDataFrame([("Random Forest", 0.81), ("Logistic Regression", 0.8)], "model string, auc_roc double")
    assert evaluation.best_model(comp2).first().model == "Random Forest"
