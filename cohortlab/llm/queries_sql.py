"""DuckDB equivalents for the parts of the corpus queries that can be expressed in SQL."""

import string

_LOWER = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"

BASE_LICENSE_PHRASES_SQL = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), {_LOWER}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM documents
), places AS (
    SELECT doc_id, place, CASE
        WHEN w[place + 1 : place + 4] = ['under', 'the', 'mit', 'license'] THEN 'mit'
        WHEN w[place + 1 : place + 4] = ['apache', 'license', 'version', '2'] THEN 'apache-2'
        WHEN w[place + 1 : place + 3] = ['cc', 'by', 'nc'] THEN 'cc-by-nc'
    END AS label
    FROM (SELECT *, unnest(list_filter(range(len(w)), lambda i: w[i + 1] IN ('under', 'apache', 'cc'))) AS place
          FROM split)
)
SELECT doc_id, any_value(len(w)) AS n_words, count(label) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN (FROM places WHERE label IS NOT NULL) USING (doc_id)
GROUP BY doc_id
"""

LONGEST_URL_RULES_SQL = f"""
WITH rules(rule_host, rule_path) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')
), parts AS (
    SELECT page_id, translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWER}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
GROUP BY ALL
"""

EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH contents AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first(doc_id) OVER (PARTITION BY content ORDER BY n_points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM contents
"""
