"""DuckDB reference SQL for the hyperparameter search reports."""

from cohortlab.queries.evaluation_sql import (
    HAS_VALID_PREDICTION,
    HAS_VALID_SCORE,
    evaluation_ctes,
)

_SEARCH_CTES = """
fits AS (
    SELECT DISTINCT run_id, config_no, fold,
           CASE WHEN train_precision BETWEEN 0 AND 1 THEN train_precision END AS train,
           CASE WHEN val_precision BETWEEN 0 AND 1 THEN val_precision END AS val,
           CASE WHEN val_recall BETWEEN 0 AND 1 THEN val_recall END AS recall
    FROM fold_scores),
finished AS (
    SELECT run_id, config_no, avg(val) AS mean_val, stddev_pop(val) AS std_val,
           (row_number() OVER (PARTITION BY run_id ORDER BY round(avg(val), 9) DESC, config_no))::INT AS place,
           (rank() OVER (PARTITION BY run_id ORDER BY round(avg(val), 9) DESC))::INT AS shared_place
    FROM fits GROUP BY run_id, config_no HAVING count(val) = count(*)),
winning_fits AS (FROM fits SEMI JOIN (FROM finished WHERE place = 1) USING (run_id, config_no)),
settings AS (
    SELECT run_id, config_no,
           array_to_string([p.param_name || '=' || coalesce(p.param_value, 'none') FOR p IN params], ',') AS params
    FROM search_configs)"""

DATASET_TAGS = r"""
WITH sources AS (
    SELECT *, regexp_replace(coalesce(dataset_tag, ''), '^[\s\p{Z}]+$', '') AS given,
           regexp_replace(regexp_extract(coalesce(dataset_path, ''), '([^/]+)/*$', 1), '(.)\.[^.]+$', '\1') AS stem,
           coalesce(nullif(given, ''), nullif(stem, ''), lower(dataset_format), 'raw') AS source,
           trim(regexp_replace(source, '[^\p{L}\p{N}-]+', '_', 'g'), '_') AS safe
    FROM experiment_runs)
SELECT run_id, if(safe = '' AND given = '' AND stem = '', 'dataset', safe) AS tag,
       CASE model_name WHEN 'KNN' THEN 'knn' WHEN 'SVM' THEN 'svm' WHEN 'RandomForest' THEN 'rf' END
       || '_experiment_results' || if(tag = '', '', '_' || tag) || '.csv' AS results_file
FROM sources"""

TOP_CONFIGS = f"""
WITH {_SEARCH_CTES}
SELECT run_id, place, config_no, params, mean_val, std_val
FROM finished LEFT JOIN settings USING (run_id, config_no) WHERE place <= 5"""

SEARCH_MISSING_FITS = f"""
WITH {_SEARCH_CTES},
needed AS (
    SELECT run_id, config_no, unnest(range(if(fast_mode, 3, 5)))::INT AS fold, model_name
    FROM experiment_runs JOIN search_configs USING (run_id))
SELECT needed.*, if(fits.fold IS NULL, 'absent', 'failed') AS reason
FROM needed LEFT JOIN fits USING (run_id, config_no, fold) WHERE val IS NULL"""

CV_SCORE_STATS = f"""
WITH {_SEARCH_CTES}
SELECT run_id, metric, config_no, count(score)::INT AS n_folds, avg(score) AS score_mean,
       var_pop(score) AS score_variance, stddev_pop(score) AS score_std
FROM (SELECT *, unnest(['precision', 'recall']) AS metric, unnest([val, recall]) AS score FROM winning_fits)
GROUP BY run_id, metric, config_no"""

GRID_SCORE_SUMMARY = f"""
WITH {_SEARCH_CTES}
SELECT run_id, count(*)::INT AS n_configs, (count(*) - count(mean_val))::INT AS n_failed,
       avg(mean_val) AS score_mean, stddev_samp(mean_val) AS score_std, min(mean_val) AS score_min,
       quantile_cont(mean_val, 0.25) AS score_q1, quantile_cont(mean_val, 0.5) AS score_median,
       quantile_cont(mean_val, 0.75) AS score_q3, max(mean_val) AS score_max
FROM (SELECT DISTINCT run_id, config_no FROM fits) LEFT JOIN finished USING (run_id, config_no) GROUP BY run_id"""

PARAM_EFFECTS = f"""
WITH {_SEARCH_CTES},
entries AS (
    SELECT DISTINCT run_id, config_no, p.param_name, coalesce(p.param_value, 'none') AS param_value
    FROM (SELECT run_id, config_no, unnest(params) AS p FROM search_configs) WHERE p.param_name IS NOT NULL)
SELECT run_id, param_name, param_value, count(*)::INT AS n_configs, avg(mean_val) AS score_mean,
       stddev_samp(mean_val) AS score_std, min(mean_val) AS score_min, max(mean_val) AS score_max
FROM finished JOIN entries USING (run_id, config_no) GROUP BY run_id, param_name, param_value"""

BEST_FOLD_STABILITY = f"""
WITH {_SEARCH_CTES}
SELECT run_id, config_no, list(val ORDER BY fold) AS val_scores, avg(val) AS score_mean, stddev_pop(val) AS score_std,
       var_pop(val) AS score_variance, min(val) AS score_min, max(val) AS score_max,
       score_max - score_min AS score_range, 100 * score_std / nullif(score_mean, 0) AS variation_pct,
       CASE WHEN round(variation_pct, 9) < 5 THEN 'excellent' WHEN round(variation_pct, 9) < 10 THEN 'good'
            WHEN round(variation_pct, 9) < 15 THEN 'moderate' ELSE 'low' END AS band
FROM winning_fits GROUP BY run_id, config_no"""

OVERFIT_GAP = f"""
WITH {_SEARCH_CTES}
SELECT run_id, config_no, avg(train) AS mean_train, avg(val) AS mean_val, mean_train - mean_val AS gap,
       CASE WHEN round(gap, 9) > 0.05 THEN 'overfit' WHEN round(gap, 9) < 0 THEN 'unusual'
            WHEN gap IS NOT NULL THEN 'fine' END AS verdict
FROM winning_fits GROUP BY run_id, config_no"""

SEARCH_RESULTS_EXPORT = f"""
WITH {_SEARCH_CTES},
wide AS (
    SELECT run_id, config_no, avg(train) AS mean_train_score,
           {", ".join(f"max(val) FILTER (fold = {fold}) AS split{fold}_test_score" for fold in range(5))}
    FROM fits GROUP BY run_id, config_no)
SELECT run_id, config_no, params, COLUMNS('split._test_score'), mean_val AS mean_test_score,
       std_val AS std_test_score, shared_place AS rank_test_score, mean_train_score,
       max(mean_val) OVER (PARTITION BY run_id) AS best_cv_precision,
       model_name, dataset_path, n_features, train_samples
FROM wide LEFT JOIN finished USING (run_id, config_no) LEFT JOIN settings USING (run_id, config_no)
     LEFT JOIN experiment_runs USING (run_id)"""

RUN_SUMMARY_LOG = f"""
WITH {_SEARCH_CTES}, {evaluation_ctes(f"{HAS_VALID_PREDICTION} AND {HAS_VALID_SCORE}")},
winners AS (
    SELECT run_id, config_no, avg(val) AS cv_precision_mean, stddev_pop(val) AS cv_precision_std,
           avg(recall) AS cv_recall_mean, stddev_pop(recall) AS cv_recall_std, avg(train) - avg(val) AS overfitting_gap
    FROM winning_fits GROUP BY run_id, config_no)
SELECT run_id, model_name, strftime(make_timestamp(epoch_us(started_at)), '%Y-%m-%dT%H:%M:%S') AS run_time,
       train_samples + n_cases AS n_samples, n_features, train_samples, n_cases AS test_samples,
       params AS best_params, test_accuracy, test_precision, test_recall, test_f1, auc AS test_auc,
       avg_precision AS test_average_precision, cv_precision_mean, cv_precision_std, cv_recall_mean, cv_recall_std,
       overfitting_gap
FROM experiment_runs JOIN winners USING (run_id) JOIN metrics USING (run_id) JOIN areas USING (run_id)
     LEFT JOIN settings USING (run_id, config_no)"""
