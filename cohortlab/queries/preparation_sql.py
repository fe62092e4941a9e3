"""DuckDB reference SQL for the cleaning, encoding and profiling queries."""

from cohortlab.queries.shared_sql import (
    ANSWER_MEANS,
    ENCODING_CTES,
    LABEL,
    LABEL_STATUS,
    STUDY_ROW_CTES,
    cells,
    profile_ctes,
    parse_binary,
)
from cohortlab.questionnaire import (
    ANSWERS,
    CATEGORICAL_FEATURES,
    FLAG_FEATURES,
    KNOWN_COLUMNS,
    NUMERIC_FEATURES,
)

_DISTINCT_FORMS = "(SELECT DISTINCT * FROM intake_forms)"


def _pivot_numeric_columns(value_expr: str) -> str:
    return ", ".join(
        f"max({value_expr}) FILTER (feature = '{name}') AS {name}"
        for name in NUMERIC_FEATURES
    )


CLEAN_SCREENING_ROWS = (
    f"WITH {STUDY_ROW_CTES} SELECT id, {', '.join(KNOWN_COLUMNS)} FROM data_rows"
)

NORMALIZE_LABELS = (
    f"SELECT id, {LABEL} AS label, {LABEL_STATUS} AS status FROM screenings"
)

INFER_COLUMN_KINDS = f"""
WITH {STUDY_ROW_CTES}, {profile_ctes("data_rows")}
SELECT feature, n_filled, n_numbers, if(is_numeric, 'numeric', 'categorical') AS kind FROM profiles"""

COERCE_NUMERIC = f"""
SELECT submission_id, {_pivot_numeric_columns("num")}, (count(val) - count(num))::INT AS n_failed
FROM {cells(_DISTINCT_FORMS, NUMERIC_FEATURES, "submission_id")} GROUP BY submission_id"""

ONE_HOT_ENCODE = f"""
WITH {STUDY_ROW_CTES}, cells AS {cells("data_rows", CATEGORICAL_FEATURES)},
categories AS (SELECT DISTINCT feature, val AS category FROM cells WHERE val IS NOT NULL)
SELECT id,
       coalesce(list((val IS NOT DISTINCT FROM category)::INT ORDER BY pos, category) FILTER (category IS NOT NULL), [])
       AS indicators,
       coalesce(list(feature || '_' || val ORDER BY pos) FILTER (val = category), []) AS active_names
FROM cells LEFT JOIN categories USING (feature) GROUP BY id"""

IMPUTE_MODE = f"""
WITH {STUDY_ROW_CTES}, {profile_ctes("data_rows", NUMERIC_FEATURES)}
SELECT id, {_pivot_numeric_columns("coalesce(num, fill)")}, (count(*) - count(num))::INT AS n_imputed
FROM cells JOIN profiles USING (feature) GROUP BY id"""

FEATURE_DICTIONARY = f"""
WITH {ENCODING_CTES}
SELECT slot, concat_ws('_', feature, category) AS encoded_name, feature AS source_column, category,
       CASE WHEN is_numeric THEN fill END AS fill_value
FROM slots"""

PREPARE_FEATURES = f"WITH {ENCODING_CTES} FROM encoded WHERE label IS NOT NULL"

PREPARE_NEW_FORMS = f"""
WITH {ENCODING_CTES}
SELECT submission_id,
       list(if(is_numeric, coalesce(num, fill), (val IS NOT DISTINCT FROM category)::DOUBLE) ORDER BY slot) AS features,
       (count(*) FILTER (is_numeric AND num IS NULL))::INT AS n_imputed,
       (count(DISTINCT feature) FILTER (NOT is_numeric AND val IS NOT NULL) - count(*) FILTER (val = category))::INT
       AS n_unseen
FROM {cells(_DISTINCT_FORMS, key="submission_id")} JOIN slots USING (feature) GROUP BY submission_id"""

VALUE_COUNTS = f"""
SELECT feature AS column_name,
       (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, val NULLS FIRST))::INT AS place,
       val, count(*) AS n_rows
FROM {cells(_DISTINCT_FORMS, KNOWN_COLUMNS, "submission_id")} GROUP BY feature, val QUALIFY place <= 20"""

INDICATOR_COUNTS = f"""
WITH {STUDY_ROW_CTES}
SELECT feature, (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, val))::INT AS place,
       feature || '_' || val AS indicator_name, count(*) AS n_rows
FROM {cells("data_rows")} WHERE val IS NOT NULL GROUP BY feature, val QUALIFY place <= 20"""

OUT_OF_DOMAIN_CELLS = f"""
WITH {STUDY_ROW_CTES}
SELECT id, feature AS column_name, val, screening_score, age
FROM {cells("data_rows", FLAG_FEATURES, "id, screening_score, age")} WHERE val IS NULL OR val NOT IN ('0', '1')"""

GROUP_MEANS = f"""
WITH {STUDY_ROW_CTES}
SELECT is_autistic, count(*) AS n_rows, {ANSWER_MEANS}
FROM data_rows WHERE is_autistic IS NOT NULL GROUP BY is_autistic"""

GROUP_MEANS_TRANSPOSED = f"""
WITH {STUDY_ROW_CTES}
SELECT feature AS question, count(num) FILTER (flag = 0) AS n_0, count(num) FILTER (flag = 1) AS n_1,
       avg(num) FILTER (flag = 0) AS mean_0, avg(num) FILTER (flag = 1) AS mean_1
FROM {cells("data_rows", ANSWERS, parse_binary("is_autistic") + " AS flag")} GROUP BY feature"""
