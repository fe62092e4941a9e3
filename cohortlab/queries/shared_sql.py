"""DuckDB SQL fragments shared by the reference queries."""

from cohortlab.questionnaire import FEATURES


def quote_literals(values: tuple[str, ...]) -> str:
    """Format ``values`` as a SQL list of string literals."""
    return "[" + ", ".join(f"'{value}'" for value in values) + "]"


def trim_whitespace(expr: str) -> str:
    """Build SQL that trims leading and trailing spaces, tabs and line breaks."""
    return f"trim({expr}, ' ' || chr(9) || chr(10) || chr(13))"


def parse_number(expr: str) -> str:
    """Build SQL that parses a string as a finite decimal number, returning null if it is invalid."""
    parsed = f"TRY_CAST({trim_whitespace(expr)} AS DOUBLE)"
    is_decimal = f"regexp_full_match({trim_whitespace(expr)}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
    return f"(CASE WHEN {is_decimal} AND isfinite({parsed}) THEN {parsed} END)"


def parse_binary(expr: str) -> str:
    """Build SQL that parses any decimal representation of 0 or 1, returning null for other values."""
    return f"(CASE {parse_number(expr)} WHEN 0 THEN 0 WHEN 1 THEN 1 END)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Build a SQL division that returns 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


IS_HEADER = f"lower({trim_whitespace('class_asd')}) = 'class/asd'"
LABEL = parse_binary("class_asd")
LABEL_STATUS = f"""CASE WHEN class_asd IS NULL THEN 'missing' WHEN {IS_HEADER} THEN 'header'
    WHEN {LABEL} IS NOT NULL THEN 'ok' ELSE 'invalid' END"""
ANSWER_MEANS = ", ".join(
    f"avg({parse_number(f'a{n}_score')}) AS a{n}_mean" for n in range(1, 11)
)

CONFUSION_COUNTS = """
    count(*) FILTER (true_label = 0 AND predicted_label = 0) AS tn,
    count(*) FILTER (true_label = 0 AND predicted_label = 1) AS fp,
    count(*) FILTER (true_label = 1 AND predicted_label = 0) AS fn,
    count(*) FILTER (true_label = 1 AND predicted_label = 1) AS tp"""
HOLDOUT_METRICS = f"""
    {safe_divide("tp + tn", "tn + fp + fn + tp")} AS test_accuracy, {safe_divide("tp", "tp + fp")} AS test_precision,
    {safe_divide("tp", "tp + fn")} AS test_recall, {safe_divide("2 * tp", "2 * tp + fp + fn")} AS test_f1"""

STUDY_ROW_CTES = f"""
data_rows AS (SELECT *, {LABEL} AS label FROM screenings WHERE NOT {IS_HEADER}),
labelled AS (FROM data_rows WHERE label IS NOT NULL)"""


def cells(relation: str, columns: tuple[str, ...] = FEATURES, key: str = "id") -> str:
    """Build a subquery that unpivots ``columns`` into rows of column name, position, raw value and parsed number."""
    return f"""(
    SELECT *, {parse_number("val")} AS num
    FROM (SELECT {key}, unnest({quote_literals(columns)}) AS feature, unnest(range({len(columns)})) AS pos,
                 unnest([{", ".join(columns)}]) AS val FROM {relation}))"""


def profile_ctes(relation: str, columns: tuple[str, ...] = FEATURES) -> str:
    """Build the ``cells``, ``modes`` and ``profiles`` CTEs, giving each column's counts, inferred type and mode."""
    return f"""
cells AS {cells(relation, columns)},
modes AS (
    SELECT feature, num AS fill FROM cells WHERE num IS NOT NULL GROUP BY feature, num
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, num) = 1),
profiles AS (
    SELECT feature, pos, count(val) AS n_filled, count(num) AS n_numbers, count(val) = count(num) AS is_numeric,
           coalesce(min(fill), 0) AS fill
    FROM cells LEFT JOIN modes USING (feature) GROUP BY feature, pos)"""


ENCODING_CTES = f"""{STUDY_ROW_CTES}, {profile_ctes("data_rows")},
slots AS (
    SELECT (row_number() OVER (ORDER BY NOT is_numeric, pos, category) - 1)::INT AS slot, *
    FROM (SELECT DISTINCT feature, pos, is_numeric, fill, CASE WHEN NOT is_numeric THEN val END AS category
          FROM cells JOIN profiles USING (feature, pos) WHERE is_numeric OR val IS NOT NULL)),
encoded AS (
    SELECT id, list(if(is_numeric, coalesce(num, fill), (val IS NOT DISTINCT FROM category)::DOUBLE) ORDER BY slot)
           AS features, label
    FROM cells JOIN slots USING (feature) JOIN data_rows USING (id) GROUP BY id, label)"""

QUOTA_CTES = """
class_shares AS (
    SELECT *, sum(n_class) OVER (PARTITION BY train_percent) AS n, train_percent * n // 100 AS t
    FROM (SELECT label, count(*) AS n_class, unnest([70, 75]) AS train_percent FROM labelled GROUP BY label)),
quotas AS (
    SELECT train_percent, label, n_class, (n_class * t // n + (
        row_number() OVER (PARTITION BY train_percent ORDER BY n_class * t % n DESC, label)
        <= t - sum(n_class * t // n) OVER (PARTITION BY train_percent))::INT)::BIGINT AS n_train
    FROM class_shares)"""
