"""DuckDB reference SQL for the queries over uploaded CSV files."""

from cohortlab.queries.shared_sql import (
    IS_HEADER,
    parse_number,
    quote_literals,
    parse_binary,
)
from cohortlab.questionnaire import ANSWERS, CSV_NAMES, KNOWN_COLUMNS
from cohortlab.sources.uploads import MISSING_TOKENS

_KNOWN_NAMES = quote_literals(tuple(CSV_NAMES.values()))
_ANSWER_NAMES = quote_literals(tuple(CSV_NAMES[name] for name in ANSWERS))
_QUOTED_FIELD_PATTERN = '"(?:[^"]|"")*"'

RECORD_CTES = rf"""
parsed AS (
    SELECT file_id, dataset_format,
           [[if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
             FOR field IN regexp_extract_all(',' || line, ',({_QUOTED_FIELD_PATTERN}|[^,]*)', 1)]
            FOR line IN regexp_extract_all(ltrim(coalesce(body, ''), chr(65279)), '(?:{_QUOTED_FIELD_PATTERN}|[^\r\n])+')]
           AS lines
    FROM screening_files),
files AS (
    SELECT file_id, lines, coalesce(lines[1], []) AS names,
           CASE WHEN len(lines) = 0 THEN 'empty'
                WHEN lower(dataset_format) = 'factors' AND 'Class/ASD' NOT IN lines[1] THEN 'rejected'
                WHEN 'Class/ASD' NOT IN lines[1] THEN 'headerless'
                WHEN lower(dataset_format) = 'factors'
                     OR list_bool_or([starts_with(n, 'Factor_') FOR n IN lines[1]]) THEN 'factors'
                ELSE 'header' END AS layout
    FROM parsed),
records AS (
    SELECT file_id, names, layout, line_no,
           [if(field IN {quote_literals(MISSING_TOKENS)}, NULL, field) FOR field IN line] AS fields
    FROM (SELECT file_id, names, layout, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files))"""

CSV_LAYOUT_CHECK = f"""
WITH {RECORD_CTES}
SELECT file_id, layout, len(names)::INT AS n_fields,
       len(lines) - (layout NOT IN ('empty', 'headerless'))::INT AS n_records,
       if(layout = 'header', [n FOR n IN {_KNOWN_NAMES} IF n NOT IN names], []) AS missing_columns,
       if(layout = 'header', [n FOR n IN names IF n NOT IN {_KNOWN_NAMES}], []) AS extra_columns
FROM files"""

CSV_SCAN_HEADER = f"""
WITH {RECORD_CTES}
SELECT file_id, line_no - 1 AS record_no,
       {", ".join(f"fields[list_position(names, '{csv_name}')] AS {name}" for name, csv_name in CSV_NAMES.items())}
FROM records WHERE layout = 'header' AND line_no > 1"""

CSV_SCAN_HEADERLESS = f"""
WITH {RECORD_CTES}
SELECT file_id, line_no AS record_no,
       {", ".join(f"fields[greatest(len(names) - 18, 0) + {n}] AS {name}" for n, name in enumerate(KNOWN_COLUMNS, 1))}
FROM records WHERE layout = 'headerless' AND NOT {IS_HEADER}"""

CSV_SCAN_RENAMED = f"""
WITH {RECORD_CTES}
SELECT file_id, line_no - 1 AS record_no, fields[1] AS source_id,
       {", ".join(f"fields[{n}] AS {name}" for n, name in enumerate(KNOWN_COLUMNS, 2))}
FROM records WHERE len(names) = 19 AND line_no > 1"""

FACTOR_FILE_SCAN = f"""
WITH {RECORD_CTES}
SELECT file_id, line_no - 1 AS record_no,
       [{parse_number("fields[i]")} FOR i IN firsts IF starts_with(names[i], 'Factor_')] AS factors,
       [names[i] FOR i IN firsts IF NOT starts_with(names[i], 'Factor_') AND names[i] <> 'Class/ASD'] AS other_names,
       [fields[i] FOR i IN firsts IF NOT starts_with(names[i], 'Factor_') AND names[i] <> 'Class/ASD'] AS other_values,
       fields[list_position(names, 'Class/ASD')] AS class_asd
FROM (SELECT *, [i FOR i IN range(1, len(names) + 1) IF list_position(names, names[i]) = i] AS firsts FROM records)
WHERE layout = 'factors' AND line_no > 1"""

CSV_COLUMN_KINDS = f"""
WITH {RECORD_CTES},
cells AS (
    SELECT file_id, column_name, CASE WHEN line_no > 1 THEN fields[list_position(names, column_name)] END AS val
    FROM (SELECT *, unnest(list_distinct(names)) AS column_name FROM records WHERE 'Class/ASD' IN names)
    WHERE column_name NOT IN ('id', 'Class/ASD'))
SELECT file_id, column_name, count(val) AS n_filled, count({parse_number("val")}) AS n_numbers,
       if(n_filled = n_numbers, 'numeric', 'categorical') AS kind,
       if(n_filled = n_numbers, 1, count(DISTINCT val)) AS encoded_width
FROM cells GROUP BY file_id, column_name"""

FLAG_COLUMN_AUDIT = f"""
WITH pooled AS (SELECT *, is_autistic AS val FROM ({CSV_SCAN_RENAMED}) WHERE NOT {IS_HEADER}),
counts AS (SELECT val, count(*) AS n_rows FROM pooled GROUP BY val)
FROM (
    SELECT 'value' AS section, (row_number() OVER (ORDER BY n_rows DESC, val NULLS FIRST))::INT AS place, val, n_rows
    FROM counts
    UNION ALL
    SELECT 'indicator', (row_number() OVER (ORDER BY n_rows DESC, val))::INT, 'is_autistic_' || val, n_rows
    FROM counts WHERE val IS NOT NULL
    UNION ALL BY NAME
    SELECT 'odd_row' AS section, (row_number() OVER (ORDER BY file_id, record_no))::INT AS place,
           val, file_id, source_id, screening_score, age
    FROM pooled WHERE val IS NULL OR val NOT IN ('0', '1'))
WHERE place <= 20"""

ANSWER_MEANS_REPORT = f"""
WITH {RECORD_CTES},
cells AS (
    SELECT question, {parse_number("fields[list_position(names, question)]")} AS num,
           {parse_binary("fields[list_position(names, 'is_autistic')]")} AS flag
    FROM (SELECT *, unnest({_ANSWER_NAMES}) AS question FROM records
          WHERE line_no > 1 AND 'is_autistic' IN names AND list_has_all(names, {_ANSWER_NAMES})))
SELECT question, count(num) FILTER (flag = 0) AS n_0, count(num) FILTER (flag = 1) AS n_1,
       avg(num) FILTER (flag = 0) AS mean_0, avg(num) FILTER (flag = 1) AS mean_1
FROM (SELECT unnest({_ANSWER_NAMES}) AS question) LEFT JOIN cells USING (question) GROUP BY question"""
