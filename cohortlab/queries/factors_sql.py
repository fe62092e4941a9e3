"""DuckDB reference SQL for the exact factor queries."""

from cohortlab.queries.shared_sql import STUDY_ROW_CTES, profile_ctes

_IMPUTED_CTES = f"""{STUDY_ROW_CTES}, {profile_ctes("labelled")},
filled AS (SELECT *, coalesce(num, fill) AS amount FROM cells JOIN profiles USING (feature, pos))"""

FACTOR_INPUTS = f"""
WITH {_IMPUTED_CTES}
SELECT id, coalesce(list(amount ORDER BY pos) FILTER (is_numeric), []) AS numeric_values,
       coalesce(list(val ORDER BY pos) FILTER (NOT is_numeric), []) AS categoricals, label
FROM filled JOIN labelled USING (id) GROUP BY id, label"""

FEATURE_DISTANCES = f"""
WITH {_IMPUTED_CTES}
SELECT a.feature AS feature_a, b.feature AS feature_b, sum((a.amount - b.amount) ** 2) AS squared_distance,
       sqrt(squared_distance) AS distance
FROM filled a JOIN filled b ON a.id = b.id AND a.pos < b.pos WHERE a.is_numeric AND b.is_numeric GROUP BY 1, 2"""

FACTOR_SCORES = f"""
WITH {_IMPUTED_CTES},
loadings AS (
    SELECT *, membership / coalesce(nullif(sum(membership) OVER (PARTITION BY model_id, cluster_no), 0), 1) AS loading
    FROM factor_memberships),
scores AS (
    SELECT model_id, id, cluster_no, sum(loading * coalesce(amount, 0)) AS factor
    FROM (SELECT id, loadings.* FROM labelled, loadings) LEFT JOIN filled USING (id, feature)
    GROUP BY model_id, id, cluster_no)
SELECT model_id, id, list(factor ORDER BY cluster_no) AS factors, gender, ethnicity, jundice, label
FROM scores JOIN labelled USING (id) GROUP BY ALL"""
