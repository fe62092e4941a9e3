"""DuckDB reference SQL for the streaming jobs' output after all available input is processed."""

from cohortlab.queries.evaluation_sql import HAS_VALID_PREDICTION, evaluation_ctes
from cohortlab.queries.preparation_sql import PREPARE_FEATURES, PREPARE_NEW_FORMS
from cohortlab.queries.shared_sql import (
    ANSWER_MEANS,
    CONFUSION_COUNTS,
    IS_HEADER,
    LABEL,
    LABEL_STATUS,
    safe_divide,
    parse_binary,
)
from cohortlab.queries.uploads_sql import RECORD_CTES
from cohortlab.questionnaire import KNOWN_COLUMNS

STREAM_FORM_INGEST = f"""
SELECT DISTINCT submission_id, screening_id, site_code, submitted_at, {LABEL_STATUS} AS status, {LABEL} AS label
FROM intake_forms"""

STREAM_SCREENING_UPSERT = f"""
WITH winners AS (
    SELECT screening_id AS id, submission_id, {", ".join(KNOWN_COLUMNS)} FROM intake_forms
    WHERE screening_id IS NOT NULL AND (class_asd IS NULL OR NOT {IS_HEADER})
    QUALIFY row_number() OVER (PARTITION BY screening_id ORDER BY submitted_at DESC NULLS LAST, submission_id DESC) = 1)
FROM winners
UNION ALL
SELECT id, NULL, {", ".join(KNOWN_COLUMNS)} FROM screenings ANTI JOIN winners USING (id)"""

STREAM_ANSWER_MEANS = f"""
WITH forms AS (SELECT DISTINCT * REPLACE ({parse_binary("is_autistic")} AS is_autistic) FROM intake_forms)
SELECT make_timestamp(epoch_us(submitted_at))::DATE AS submitted_on, is_autistic, count(*) AS n_forms, {ANSWER_MEANS}
FROM forms WHERE submitted_at IS NOT NULL AND is_autistic IS NOT NULL GROUP BY 1, 2"""

STREAM_KNN_SCORING = f"""
WITH voters AS (
    SELECT submission_id,
           min({{'distance': list_distance(form.features, corpus.features), 'id': id, 'vote': label}}, 5) AS nearest
    FROM ({PREPARE_NEW_FORMS}) form, ({PREPARE_FEATURES}) corpus GROUP BY submission_id)
SELECT submission_id, nearest[1].id AS nearest_id, score, (score > 0.5)::INT AS prediction
FROM (SELECT *, list_avg([voter.vote FOR voter IN nearest]) AS score FROM voters)"""

STREAM_CSV_INGEST = f"""
WITH {RECORD_CTES},
labels AS (
    SELECT file_id, line_no, {LABEL} AS label
    FROM (SELECT *, fields[if(layout = 'headerless', greatest(len(names), 18), list_position(names, 'Class/ASD'))]
                    AS class_asd
          FROM records WHERE layout = 'headerless' OR (layout IN ('header', 'factors') AND line_no > 1)))
SELECT file_id, layout, count(*) FILTER (label = 0) AS n_negative, count(*) FILTER (label = 1) AS n_positive,
       count(line_no) - count(label) AS n_dropped
FROM files LEFT JOIN labels USING (file_id) GROUP BY file_id, layout"""

STREAM_RUN_METRICS = f"""
WITH {evaluation_ctes(HAS_VALID_PREDICTION)},
days AS (
    SELECT run_id, make_timestamp(epoch_us(scored_at))::DATE AS scored_on, {CONFUSION_COUNTS} FROM cases GROUP BY 1, 2)
SELECT run_id, scored_on, model_name, tn, fp, fn, tp,
       {safe_divide("tp", "tp + fp")} AS day_precision, {safe_divide("tp", "tp + fn")} AS day_recall,
       {safe_divide("sum(tp) OVER so_far", "sum(tp + fp) OVER so_far")} AS running_precision,
       {safe_divide("sum(tp) OVER so_far", "sum(tp + fn) OVER so_far")} AS running_recall
FROM days LEFT JOIN experiment_runs USING (run_id)
WINDOW so_far AS (PARTITION BY run_id ORDER BY scored_on)"""
