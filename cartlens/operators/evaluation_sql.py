"""DuckDB reference SQL for evaluation over the ``model_scores`` view.

A row is predicted abandoned when its probability is above 0.5; curve grids
predict positive when the probability is at least the threshold ``i / 39``.
"""

COUNTS_CTE = r"""
WITH counts AS (
  SELECT model,
    count(*) FILTER (WHERE probability > 0.5 AND label = 1) AS tp,
    count(*) FILTER (WHERE probability > 0.5 AND label = 0) AS fp,
    count(*) FILTER (WHERE NOT probability > 0.5 AND label = 1) AS fn,
    count(*) FILTER (WHERE NOT probability > 0.5 AND label = 0) AS tn,
    count(*) AS total
  FROM model_scores GROUP BY model
)"""

CONFUSION_MATRIX_SQL = COUNTS_CTE + r"""
SELECT model, tp, fp, fn, tn, total,
  CAST(tp AS DOUBLE) / total AS tp_share, CAST(fp AS DOUBLE) / total AS fp_share,
  CAST(fn AS DOUBLE) / total AS fn_share, CAST(tn AS DOUBLE) / total AS tn_share
FROM counts
"""

CLASSIFICATION_CTE = COUNTS_CTE + r""",
classes AS (
  SELECT model,
    CASE WHEN total > 0 THEN CAST(tp + tn AS DOUBLE) / total END AS accuracy,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fp) END AS precision,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fn) END AS recall
  FROM counts
),
metrics AS (
  SELECT model, accuracy, precision, recall,
    CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
  FROM classes
)"""

CLASSIFICATION_METRICS_SQL = CLASSIFICATION_CTE + "\nSELECT model, accuracy, precision, recall, f1 FROM metrics\n"

RANKING_CTE = r"""
points AS (
  SELECT model, probability AS t,
    CAST(count(*) FILTER (WHERE label = 1) AS DOUBLE) AS pos,
    CAST(count(*) FILTER (WHERE label = 0) AS DOUBLE) AS neg
  FROM model_scores GROUP BY model, probability
),
cumulative AS (
  SELECT *,
    sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
    sum(pos) OVER (PARTITION BY model) AS p_all, sum(neg) OVER (PARTITION BY model) AS n_all
  FROM points
  WINDOW w AS (PARTITION BY model ORDER BY t DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
areas AS (
  SELECT model,
    sum(CASE WHEN p_all > 0 AND n_all > 0 THEN (neg / n_all) * ((tp - pos) + tp) / (2.0 * p_all) ELSE 0 END) AS auc_roc,
    sum(CASE WHEN p_all > 0 THEN (pos / p_all) * (tp / (tp + fp)
          + CASE WHEN (tp - pos) + (fp - neg) = 0 THEN tp / (tp + fp) ELSE (tp - pos) / ((tp - pos) + (fp - neg)) END) / 2.0
        ELSE 0 END) AS auc_pr
  FROM cumulative GROUP BY model
)"""

RANKING_METRICS_SQL = "WITH " + RANKING_CTE.strip() + "\nSELECT model, auc_roc, auc_pr FROM areas\n"

COMPARE_MODELS_SQL = CLASSIFICATION_CTE + ",\n" + RANKING_CTE.strip() + r"""
SELECT a.model, a.auc_roc, a.auc_pr, m.accuracy, m.precision, m.recall, m.f1
FROM areas a JOIN metrics m USING (model)
"""

BEST_MODEL_SQL = "WITH " + RANKING_CTE.strip() + r"""
SELECT model, auc_roc FROM areas
ORDER BY auc_roc DESC, CASE model WHEN 'Logistic Regression' THEN 0 WHEN 'Random Forest' THEN 1 ELSE 2 END, model
LIMIT 1
"""

GRID_CTE = r"""
WITH grid AS (
  SELECT m.model, CAST(r.i AS INTEGER) AS i, CAST(r.i AS DOUBLE) / CAST(39 AS DOUBLE) AS threshold
  FROM (SELECT DISTINCT model FROM model_scores) m, range(0, 40) r(i)
),
counts AS (
  SELECT g.model, g.i, g.threshold,
    count(*) FILTER (WHERE s.probability >= g.threshold AND s.label = 1) AS tp,
    count(*) FILTER (WHERE s.probability >= g.threshold AND s.label = 0) AS fp,
    count(*) FILTER (WHERE NOT s.probability >= g.threshold AND s.label = 1) AS fn,
    count(*) FILTER (WHERE NOT s.probability >= g.threshold AND s.label = 0) AS tn
  FROM grid g JOIN model_scores s ON s.model = g.model
  GROUP BY g.model, g.i, g.threshold
)"""

ROC_CURVE_SQL = GRID_CTE + r"""
SELECT model, i, threshold,
  CASE WHEN tp + fn = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fn) END AS tpr,
  CASE WHEN fp + tn = 0 THEN 0.0 ELSE CAST(fp AS DOUBLE) / (fp + tn) END AS fpr
FROM counts
"""

THRESHOLD_METRICS_SQL = GRID_CTE + r""",
rates AS (
  SELECT *, tp + fp AS flagged,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fp) END AS precision,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / (tp + fn) END AS recall
  FROM counts
)
SELECT model, i, threshold, tp, fp, fn, tn, flagged, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM rates
"""
