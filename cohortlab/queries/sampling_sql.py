"""DuckDB reference SQL for the splitting queries."""

from cohortlab.queries.shared_sql import QUOTA_CTES, STUDY_ROW_CTES

CLASS_DISTRIBUTION = f"""
WITH {STUDY_ROW_CTES}, {QUOTA_CTES}
SELECT train_percent, 'train' AS split, label, n_train AS n_rows,
       max(n_train) OVER (PARTITION BY train_percent) - n_train AS n_synthetic
FROM quotas
UNION ALL
SELECT train_percent, 'test', label, n_class - n_train, 0 FROM quotas"""

STRATIFIED_SPLIT = f"""
WITH {STUDY_ROW_CTES}, {QUOTA_CTES}
SELECT id, label,
       if(row_number() OVER (PARTITION BY label ORDER BY md5('42:split:' || id), id) <= n_train, 'train', 'test')
       AS split
FROM labelled JOIN quotas USING (label) WHERE train_percent = 75"""

STRATIFIED_KFOLD = f"""
WITH {STUDY_ROW_CTES},
ranked AS (
    SELECT id, label, row_number() OVER (PARTITION BY label ORDER BY md5('42:fold:' || id), id) - 1 AS turn
    FROM labelled)
SELECT id, label, if(label = 0, turn % 3, 2 - turn % 3)::INT AS fold_3,
       if(label = 0, turn % 5, 4 - turn % 5)::INT AS fold_5
FROM ranked"""
