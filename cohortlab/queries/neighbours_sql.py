"""DuckDB reference SQL for the exact kNN queries. These compare all pairs, so they are only suitable for tests."""

from cohortlab.queries.sampling_sql import STRATIFIED_SPLIT
from cohortlab.queries.shared_sql import (
    CONFUSION_COUNTS,
    ENCODING_CTES,
    HOLDOUT_METRICS,
    STUDY_ROW_CTES,
    profile_ctes,
)
from cohortlab.questionnaire import ANSWERS

_NEIGHBOUR_CTES = f"""{ENCODING_CTES},
pairs AS (
    SELECT q.id, c.id AS neighbour_id, c.label AS vote, unnest(['euclidean', 'manhattan']) AS metric,
           unnest([list_distance(q.features, c.features),
                   list_sum([abs(pair[1] - pair[2]) FOR pair IN list_zip(q.features, c.features)])]) AS distance
    FROM (FROM encoded WHERE label IS NULL) q, (FROM encoded WHERE label IS NOT NULL) c),
neighbours AS (
    SELECT *, (row_number() OVER (PARTITION BY metric, id ORDER BY distance, neighbour_id))::INT AS place FROM pairs)"""

KNN_JOIN = f"""
WITH {_NEIGHBOUR_CTES} SELECT metric, id AS query_id, place, neighbour_id, distance FROM neighbours WHERE place <= 5"""

KNN_CLASSIFY_UNIFORM = f"""
WITH {_NEIGHBOUR_CTES}
SELECT id, n_neighbors, avg(vote) AS score, (score > 0.5)::INT AS prediction
FROM (SELECT *, unnest([5, 10]) AS n_neighbors FROM neighbours WHERE metric = 'euclidean')
WHERE place <= n_neighbors GROUP BY id, n_neighbors"""

KNN_CLASSIFY_WEIGHTED = f"""
WITH {_NEIGHBOUR_CTES}
SELECT id, metric,
       if(min(distance) = 0, avg(vote) FILTER (distance = 0), sum(vote / distance) / sum(1 / distance)) AS score,
       (round(score, 9) > 0.5)::INT AS prediction
FROM neighbours WHERE place <= 5 GROUP BY id, metric"""

KNN_HOLDOUT_BASELINE = f"""
WITH {STUDY_ROW_CTES}, {profile_ctes("labelled", (*ANSWERS, "screening_score"))},
vectors AS (
    SELECT id, label, split, list(coalesce(num, fill) ORDER BY pos) AS features
    FROM cells JOIN profiles USING (feature, pos) JOIN ({STRATIFIED_SPLIT}) USING (id) GROUP BY id, label, split),
voters AS (
    SELECT q.id, q.label AS true_label, c.label AS vote
    FROM (FROM vectors WHERE split = 'test') q, (FROM vectors WHERE split = 'train') c
    QUALIFY row_number() OVER (PARTITION BY q.id ORDER BY list_distance(q.features, c.features), c.id) <= 5),
predicted AS (SELECT true_label, (avg(vote) > 0.5)::INT AS predicted_label FROM voters GROUP BY id, true_label)
SELECT *, {HOLDOUT_METRICS} FROM (SELECT {CONFUSION_COUNTS} FROM predicted)"""
