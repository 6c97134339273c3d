"""Evaluation of scored rows: confusion counts, exact curve areas and threshold grids.

Input is one row per scored example with a model name, a 0/1 label and the
model's probability of label 1.  Everything is computed for all models in one
job, grouped by the model column; no scored row ever reaches the driver.

Exact areas need counts accumulated over distinct probabilities in descending
order.  Instead of a window over each model's whole curve (one task per
model), the distinct probabilities are range-partitioned, checkpointed so that
partition numbers stay fixed, summed per partition (a table of
models x partitions rows), and each partition then adds the totals of the
partitions before it.  That is a distributed prefix sum: no task holds more
than one range of the curve.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.functions import safe_ratio
from cartlens.schemas import CATEGORICAL_INPUTS, FOREST, LOGISTIC, NUMERIC_INPUTS
from cartlens.sources.tables import checkpointed

MODEL, LABEL, PROB = "model", "label", "probability"


def _counts(predicted: Column, label: Column) -> list[Column]:
    return [
        F.count_if(predicted & (label == 1)).alias("tp"),
        F.count_if(predicted & (label == 0)).alias("fp"),
        F.count_if(~predicted & (label == 1)).alias("fn"),
        F.count_if(~predicted & (label == 0)).alias("tn"),
    ]


def confusion_matrix(scored: DataFrame, threshold: float = 0.5, model: str = MODEL, label: str = LABEL, prob: str = PROB) -> DataFrame:
    """tp, fp, fn, tn per model, predicting 1 when probability is above ``threshold``."""
    grouped = scored.groupBy(model).agg(*_counts(F.col(prob) > threshold, F.col(label)), F.count(F.lit(1)).alias("total"))
    total = F.col("total")
    return grouped.select(
        model,
        "tp",
        "fp",
        "fn",
        "tn",
        "total",
        *[(F.col(c) / total).alias(f"{c}_share") for c in ("tp", "fp", "fn", "tn")],
    )


def _classification(counts: DataFrame, model: str) -> DataFrame:
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    precision = safe_ratio(tp, tp + fp)
    recall = safe_ratio(tp, tp + fn)
    total = tp + fp + fn + tn
    with_pr = counts.select(
        model,
        F.when(total > 0, (tp + tn) / total).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
    )
    p, r = F.col("precision"), F.col("recall")
    return with_pr.select(
        model, "accuracy", "precision", "recall", F.when(p + r == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r)).alias("f1")
    )


def classification_metrics(scored: DataFrame, threshold: float = 0.5, model: str = MODEL, label: str = LABEL, prob: str = PROB) -> DataFrame:
    """Accuracy, precision, recall and F1 of label 1 per model; 0 on a zero denominator."""
    counts = scored.groupBy(model).agg(*_counts(F.col(prob) > threshold, F.col(label)))
    return _classification(counts, model)


def cumulative_counts(scored: DataFrame, model: str = MODEL, label: str = LABEL, prob: str = PROB, partitions: int | None = None) -> DataFrame:
    """Per model and distinct probability t (descending): rows at t and cumulative counts at or above t.

    Columns: model, t, pos, neg (rows at t), tp, fp (rows at or above t), P, N (model totals).
    """
    spark = scored.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    points = scored.groupBy(F.col(model).alias("m"), F.col(prob).alias("t")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )
    ranged = checkpointed(
        points.repartitionByRange(n, F.col("m"), F.col("t").desc()).withColumn("part", F.spark_partition_id())
    )
    part_totals = ranged.groupBy("m", "part").agg(F.sum("pos").alias("ppos"), F.sum("neg").alias("pneg"))
    # At most models x partitions rows, so the per-model window below is small.
    before = Window.partitionBy("m").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("m")
    offsets = part_totals.select(
        "m",
        "part",
        F.coalesce(F.sum("ppos").over(before), F.lit(0)).alias("off_pos"),
        F.coalesce(F.sum("pneg").over(before), F.lit(0)).alias("off_neg"),
        F.sum("ppos").over(whole).alias("P"),
        F.sum("pneg").over(whole).alias("N"),
    )
    within = Window.partitionBy("m", "part").orderBy(F.col("t").desc()).rowsBetween(Window.unboundedPreceding, 0)
    joined = ranged.join(offsets, ["m", "part"])
    return joined.select(
        F.col("m").alias(model),
        "t",
        "pos",
        "neg",
        (F.col("off_pos") + F.sum("pos").over(within)).alias("tp"),
        (F.col("off_neg") + F.sum("neg").over(within)).alias("fp"),
        "P",
        "N",
    )


def ranking_metrics(scored: DataFrame, model: str = MODEL, label: str = LABEL, prob: str = PROB) -> DataFrame:
    """Exact trapezoid areas under the ROC and precision-recall curves per model.

    Equal probabilities form one threshold.  The ROC curve starts at (0, 0);
    the PR curve starts at (0, precision of the highest threshold).
    """
    cum = cumulative_counts(scored, model, label, prob)
    tp, fp, pos, neg, P, N = (F.col(c) for c in ("tp", "fp", "pos", "neg", "P", "N"))
    prev_tp, prev_fp = tp - pos, fp - neg
    roc_term = F.when((P > 0) & (N > 0), (neg / N) * (prev_tp + tp) / (2.0 * P)).otherwise(F.lit(0.0))
    precision = tp / (tp + fp)
    prev_precision = F.when(prev_tp + prev_fp == 0, precision).otherwise(prev_tp / (prev_tp + prev_fp))
    pr_term = F.when(P > 0, (pos / P) * (precision + prev_precision) / 2.0).otherwise(F.lit(0.0))
    return cum.groupBy(model).agg(F.sum(roc_term).alias("auc_roc"), F.sum(pr_term).alias("auc_pr"))


def _threshold_index(prob: Column, points: int) -> Column:
    """Highest i with i / (points - 1) <= prob, or -1 when there is none."""
    steps = float(points - 1)
    k0 = F.floor(prob * steps).cast("int")
    k = (
        F.when((k0 + 1) / steps <= prob, k0 + 1)
        .when(k0 / steps > prob, k0 - 1)
        .otherwise(k0)
    )
    return F.least(F.greatest(k, F.lit(-1)), F.lit(points - 1))


def threshold_grid(scored: DataFrame, points: int = 40, model: str = MODEL, label: str = LABEL, prob: str = PROB) -> DataFrame:
    """Confusion counts per model at thresholds i / (points - 1), predicting 1 when probability >= threshold.

    Rows are first counted per (model, highest threshold reached): at most
    ``points + 1`` rows per model.  Each such row then adds its counts to every
    threshold it reaches, so the grid is built from the small table only.
    """
    buckets = scored.groupBy(F.col(model).alias("m"), _threshold_index(F.col(prob), points).alias("k")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )
    totals = buckets.groupBy("m").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    grid = totals.select("m", "P", "N", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
    reached = (
        buckets.filter(F.col("k") >= 0)
        .select("m", F.explode(F.sequence(F.lit(0), F.col("k"))).alias("i"), "pos", "neg")
        .groupBy("m", "i")
        .agg(F.sum("pos").alias("tp"), F.sum("neg").alias("fp"))
    )
    joined = grid.join(reached, ["m", "i"], "left").fillna(0, subset=["tp", "fp"])
    return joined.select(
        F.col("m").alias(model),
        F.col("i").cast("int").alias("i"),
        (F.col("i") / float(points - 1)).alias("threshold"),
        F.col("tp").cast("bigint").alias("tp"),
        F.col("fp").cast("bigint").alias("fp"),
        (F.col("P") - F.col("tp")).cast("bigint").alias("fn"),
        (F.col("N") - F.col("fp")).cast("bigint").alias("tn"),
    )


def roc_curve(scored: DataFrame, points: int = 40, model: str = MODEL, label: str = LABEL, prob: str = PROB) -> DataFrame:
    """True and false positive rates at ``points`` evenly spaced thresholds; 0 on a zero denominator."""
    grid = threshold_grid(scored, points, model, label, prob)
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return grid.select(model, "i", "threshold", safe_ratio(tp, tp + fn).alias("tpr"), safe_ratio(fp, fp + tn).alias("fpr"))


def threshold_metrics(scored: DataFrame, points: int = 40, model: str = MODEL, label: str = LABEL, prob: str = PROB) -> DataFrame:
    """Counts, flagged rows, precision, recall and F1 of label 1 at each grid threshold."""
    grid = threshold_grid(scored, points, model, label, prob)
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    with_pr = grid.select(
        "*", (tp + fp).alias("flagged"), safe_ratio(tp, tp + fp).alias("precision"), safe_ratio(tp, tp + fn).alias("recall")
    )
    p, r = F.col("precision"), F.col("recall")
    return with_pr.select(
        model, "i", "threshold", "tp", "fp", "fn", "tn", "flagged", "precision", "recall",
        F.when(p + r == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r)).alias("f1"),
    )


def compare_models(scored: DataFrame, threshold: float = 0.5, model: str = MODEL, label: str = LABEL, prob: str = PROB) -> DataFrame:
    """The six metrics of every model in one table (one row per model)."""
    ranking = ranking_metrics(scored, model, label, prob)
    classes = classification_metrics(scored, threshold, model, label, prob)
    return ranking.join(classes, model).select(model, "auc_roc", "auc_pr", "accuracy", "precision", "recall", "f1")


def _preference(model: str) -> Column:
    return F.when(F.col(model) == LOGISTIC, F.lit(0)).when(F.col(model) == FOREST, F.lit(1)).otherwise(F.lit(2))


def best_model(comparison: DataFrame, metric: str = "auc_roc", model: str = MODEL) -> DataFrame:
    """The model with the highest ``metric``; a tie goes to logistic regression."""
    return comparison.orderBy(F.col(metric).desc_nulls_last(), _preference(model), F.col(model)).limit(1).select(model, metric)


def flag_best(comparison: DataFrame, metric: str = "auc_roc", model: str = MODEL) -> DataFrame:
    """Adds ``is_best``, true on exactly one row (ties go to logistic regression)."""
    # The comparison has one row per model, so a global window is small.
    order = Window.orderBy(F.col(metric).desc_nulls_last(), _preference(model), F.col(model))
    return comparison.withColumn("is_best", F.row_number().over(order) == 1)


def input_drift(features: DataFrame) -> DataFrame:
    """How far each model input's distribution in the latest cohort month is from that of all earlier months.

    ``numeric_gap`` is the largest distance between the two cumulative
    distributions, ``label_gap`` half the summed difference of label shares;
    both are 0 for equal distributions, 1 for disjoint ones, and NULL without
    earlier rows.  ``features`` is read several times: pass a stored table.
    """
    # One row per month.
    months = {r["cohort_month"]: r["count"] for r in features.groupBy("cohort_month").count().collect()}
    latest = max(months, default=None)
    new, old = months.get(latest, 0), sum(n for month, n in months.items() if month != latest)
    sided = features.withColumn("latest", (F.col("cohort_month") == F.lit(latest)).cast("int"))

    def gap(new_rows: Column, old_rows: Column) -> Column:
        return F.abs(F.try_divide(new_rows, F.lit(float(new))) - F.try_divide(old_rows, F.lit(float(old))))

    numbers = sided.select("latest", *[F.col(c).cast("double").alias(c) for c in NUMERIC_INPUTS])
    numbers = numbers.unpivot("latest", list(NUMERIC_INPUTS), "input", "value")
    numeric = cumulative_counts(numbers, "input", "latest", "value").groupBy("input").agg(F.max(gap(F.col("tp"), F.col("fp"))).alias("numeric_gap"))
    labels = sided.unpivot("latest", list(CATEGORICAL_INPUTS), "input", "value").groupBy("input", "value").agg(
        F.count_if(F.col("latest") == 1).alias("new"), F.count_if(F.col("latest") == 0).alias("old")
    )
    categorical = labels.groupBy("input").agg((F.sum(gap(F.col("new"), F.col("old"))) / 2).alias("label_gap"))
    both = numeric.unionByName(categorical, allowMissingColumns=True)
    return both.select("input", F.lit(old).cast("long").alias("earlier_rows"), F.lit(new).cast("long").alias("latest_rows"), "numeric_gap", "label_gap")
