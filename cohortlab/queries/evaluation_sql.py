"""DuckDB reference SQL for the exact evaluation queries."""

from cohortlab.queries.shared_sql import CONFUSION_COUNTS, HOLDOUT_METRICS, safe_divide

HAS_VALID_PREDICTION = "true_label IN (0, 1) AND predicted_label IN (0, 1)"
HAS_VALID_SCORE = "true_label IN (0, 1) AND score BETWEEN 0 AND 1"


def evaluation_ctes(condition: str) -> str:
    """Build CTEs for the distinct ``cases`` matching a condition and their ``metrics``, ``levels`` and ``areas``."""
    return f"""
cases AS (SELECT DISTINCT * FROM holdout_scores WHERE {condition}),
metrics AS (
    SELECT run_id, tn + fp + fn + tp AS n_cases, {HOLDOUT_METRICS}
    FROM (SELECT run_id, {CONFUSION_COUNTS} FROM cases GROUP BY run_id)),
levels AS (
    SELECT *, (sum(pos) OVER falling)::BIGINT AS tp, (sum(neg) OVER falling)::BIGINT AS fp,
           (sum(pos) OVER run)::BIGINT AS n_positive, (sum(neg) OVER run)::BIGINT AS n_negative
    FROM (SELECT run_id, score, sum(true_label) AS pos, sum(1 - true_label) AS neg FROM cases GROUP BY run_id, score)
    WINDOW run AS (PARTITION BY run_id), falling AS (PARTITION BY run_id ORDER BY score DESC)),
areas AS (
    SELECT run_id, n_positive, n_negative,
           sum(pos * (n_negative - fp + neg / 2)) / nullif(n_positive * n_negative, 0) AS auc,
           {safe_divide("sum(pos * tp / (tp + fp))", "n_positive")} AS avg_precision
    FROM levels GROUP BY run_id, n_positive, n_negative)"""


CONFUSION_MATRIX = f"""
WITH {evaluation_ctes(HAS_VALID_PREDICTION)}
SELECT run_id, truth AS true_label, guess AS predicted_label,
       count(*) FILTER (cases.true_label = truth AND cases.predicted_label = guess) AS n_cases
FROM cases, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS matrix(truth, guess) GROUP BY run_id, truth, guess"""

CLASSIFICATION_METRICS = f"WITH {evaluation_ctes(HAS_VALID_PREDICTION)} FROM metrics"

ROC_CURVE = f"""
WITH {evaluation_ctes(HAS_VALID_SCORE)},
kept AS (
    FROM levels WHERE n_positive > 0 AND n_negative > 0
    WINDOW falling AS (PARTITION BY run_id ORDER BY score DESC)
    QUALIFY coalesce(2 * tp <> lag(tp) OVER falling + lead(tp) OVER falling
                     OR 2 * fp <> lag(fp) OVER falling + lead(fp) OVER falling, true))
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY score DESC) AS point_no, score AS threshold,
       tp, fp, fp / n_negative AS fpr, tp / n_positive AS tpr
FROM kept
UNION ALL
SELECT DISTINCT run_id, 0, NULL, 0, 0, 0, 0 FROM kept"""

ROC_AUC = f"WITH {evaluation_ctes(HAS_VALID_SCORE)} SELECT run_id, n_positive, n_negative, auc FROM areas"

PR_CURVE = f"""
WITH {evaluation_ctes(HAS_VALID_SCORE)}
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY score) - 1 AS point_no, score AS threshold,
       tp / (tp + fp) AS precision_at, tp / n_positive AS recall_at
FROM levels WHERE n_positive > 0
UNION ALL
SELECT run_id, count(*), NULL, 1, 0 FROM levels WHERE n_positive > 0 GROUP BY run_id"""

AVERAGE_PRECISION = f"""
WITH {evaluation_ctes(HAS_VALID_SCORE)} SELECT run_id, n_positive + n_negative AS n_cases, n_positive, avg_precision FROM areas"""

MODEL_FORMAT_COMPARISON = f"""
WITH {evaluation_ctes(HAS_VALID_PREDICTION)}
SELECT model_name, coalesce(lower(dataset_format), 'raw') AS dataset_format, count(*) AS n_runs,
       sum(n_cases)::BIGINT AS n_cases, avg(test_accuracy) AS mean_accuracy, avg(test_precision) AS mean_precision,
       avg(test_recall) AS mean_recall, avg(test_f1) AS mean_f1,
       first(run_id ORDER BY test_precision DESC, run_id) AS best_run_id
FROM metrics JOIN experiment_runs USING (run_id) GROUP BY 1, 2"""

SVM_THRESHOLD_CHOICE = f"""
WITH {evaluation_ctes(HAS_VALID_SCORE)}
SELECT run_id, score AS threshold, n_negative - fp AS tn, fp, n_positive - tp AS fn, tp,
       tp / (tp + fp) AS precision_at, tp / n_positive AS recall_at
FROM levels WHERE n_positive > 0 AND 10 * tp >= 9 * n_positive
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY precision_at DESC, score) = 1"""
