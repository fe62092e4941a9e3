"""Parse uploaded CSV files, each according to its own header.

Spark's CSV reader applies one schema to all files, but uploads differ in column count, order and layout.
Here each file is a row (``file_id``, ``file_path``, ``dataset_format``, ``body``) that built-in
expressions split into records and fields, with no shuffle or Python UDF.
A large file may be split into parts, one row each; see ``csv_files``.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.naming import dataset_format
from cohortlab.functions.text import is_header_line, number
from cohortlab.questionnaire import (
    CSV_LABEL,
    CSV_NAMES,
    FACTOR_PREFIX,
    KNOWN_COLUMNS,
    LABEL,
)

# Field values treated as null on an exact match; these are pandas' defaults.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

RAW_LAYOUTS = ("header", "headerless")
READABLE_LAYOUTS = (*RAW_LAYOUTS, "factors")

# Quoting begins only at the start of a field. Possessive quantifiers keep matching linear and avoid stack overflows.
QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_RECORD_PATTERN = rf'(?:[^"\r\n]++|(?<![^,\n])"{QUOTED_TEXT_PATTERN}"?|"|\r(?!\n))++'
_FIELD_PATTERN = rf',((?:"{QUOTED_TEXT_PATTERN}"?)?+[^,]*+)'
_QUOTED_FIELD_PATTERN = rf'(?s)\A"({QUOTED_TEXT_PATTERN})"?(.*)'


def unless_missing(field: Column) -> Column:
    """Replace missing-value tokens with null."""
    return F.when(~field.isin(*MISSING_TOKENS), field)


def _unquote_field(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_extract(field, _QUOTED_FIELD_PATTERN, 2)
    return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(field)


def _split_fields(record: Column) -> Column:
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(
        record.contains('"'), F.transform(raw_fields, _unquote_field)
    ).otherwise(F.split(record, ","))


def _body_without_bom() -> Column:
    body = F.coalesce("body", F.lit(""))
    return F.when(body.startswith("\ufeff"), F.substr(body, F.lit(2))).otherwise(body)


def _split_records() -> Column:
    return F.regexp_extract_all(_body_without_bom(), F.lit(_RECORD_PATTERN), 0)


def first_record() -> Column:
    """Return the first record in ``body``, or an empty string if there is none."""
    return F.regexp_extract(_body_without_bom(), _RECORD_PATTERN, 0)


def _has_header() -> Column:
    return F.col("layout") != "headerless"


def _is_factor(name: Column) -> Column:
    return name.startswith(FACTOR_PREFIX)


def with_layout(files_df: DataFrame) -> DataFrame:
    """Add ``names``, the fields of each file's first record, and the ``layout`` inferred from them."""
    if "first_record" not in files_df.columns:
        files_df = files_df.withColumns(
            {"first_record": first_record(), "records_before": F.lit(0)}
        )
    empty_array = F.array().cast("array<string>")
    with_names_df = files_df.withColumnRenamed("first_record", "names").withColumn(
        "names",
        F.when(F.col("names") != "", _split_fields(F.col("names"))).otherwise(
            empty_array
        ),
    )
    is_factor_format = dataset_format() == "factors"
    is_label_missing = ~F.array_contains("names", CSV_LABEL)
    layout = (
        F.when(F.size("names") == 0, "empty")
        .when(
            is_label_missing,
            F.when(is_factor_format, "rejected").otherwise("headerless"),
        )
        .when(is_factor_format | F.exists("names", _is_factor), "factors")
        .otherwise("header")
    )
    # The generator blocks predicate pushdown, so the header is parsed once however many filters use it.
    return with_names_df.withColumn("layout", F.explode(F.array(layout)))


def file_layouts(files_df: DataFrame) -> DataFrame:
    """Apply :func:`with_layout` and return one row per file, even for multipart files."""
    return (
        with_layout(files_df)
        .filter(F.col("records_before") == 0)
        .drop("records_before")
    )


def describe_layouts(files_df: DataFrame) -> DataFrame:
    """Return each file's layout, field and record counts, and missing or extra columns versus the questionnaire."""
    expected_names = F.lit(list(CSV_NAMES.values()))
    is_header_layout = F.col("layout") == "header"
    counts_df = (
        with_layout(files_df)
        .groupBy("file_id", "layout", "names")
        .agg(F.sum(F.size(_split_records())).alias("n_all"))
    )
    return counts_df.select(
        "file_id",
        "layout",
        F.size("names").alias("n_fields"),
        F.greatest(F.col("n_all") - _has_header().cast("int"), F.lit(0)).alias(
            "n_records"
        ),
        F.filter(
            expected_names,
            lambda name: is_header_layout & ~F.array_contains("names", name),
        ).alias("missing_columns"),
        F.filter(
            "names",
            lambda name: is_header_layout & ~F.array_contains(expected_names, name),
        ).alias("extra_columns"),
    )


def unreadable_files(files_df: DataFrame) -> DataFrame:
    """Return the empty and rejected files, with ``layout`` and ``reason``."""
    reason = F.when(F.col("layout") == "empty", "the file has no record").otherwise(
        f"the file is declared as factors but has no {CSV_LABEL} column"
    )
    unreadable_df = file_layouts(files_df).filter(
        ~F.col("layout").isin(*READABLE_LAYOUTS)
    )
    return unreadable_df.drop("names").withColumn("reason", reason)


def _explode_records(files_df: DataFrame, skip_first: Column) -> DataFrame:
    """Explode files into one row per record, adding ``fields`` and a 1-based ``record_no`` to the file columns."""
    parsed_records = F.transform(
        _split_records(),
        lambda record: F.transform(_split_fields(record), unless_missing),
    )
    records_df = files_df.select(
        "*", F.posexplode(parsed_records).alias("record_no", "fields")
    ).drop("body")
    record_no = (
        F.col("records_before") + F.col("record_no") + (~skip_first).cast("bigint")
    )
    return records_df.withColumn("record_no", record_no).filter(F.col("record_no") > 0)


def _header_positions(column_names: Column) -> Column:
    """Return the 0-based index of each name's first occurrence in the header, or -1 if absent."""
    return F.transform(
        column_names, lambda name: (F.array_position("names", name) - 1).cast("int")
    )


def _known_positions() -> Column:
    """Locate the known columns by name or, without a header, as the trailing fields of the first record."""
    n_columns = len(KNOWN_COLUMNS)
    start = F.greatest(F.size("names") - n_columns, F.lit(0))
    header_positions = _header_positions(F.lit(list(CSV_NAMES.values())))
    return F.when(_has_header(), header_positions).otherwise(
        F.sequence(start, start + n_columns - 1)
    )


def _fields_at(positions_col: str) -> Column:
    return F.transform(positions_col, lambda position: F.get("fields", position))


def _read_known_columns(files_df: DataFrame, columns: Iterable[str]) -> DataFrame:
    records_df = _explode_records(
        files_df.withColumn("positions", _known_positions()), _has_header()
    )
    positions = F.col("positions")
    selected_cols = [
        F.get("fields", positions[KNOWN_COLUMNS.index(name)]).alias(name)
        for name in columns
    ]
    return records_df.select("file_id", "layout", "record_no", *selected_cols)


def raw_records(files_df: DataFrame, layouts: Sequence[str] = RAW_LAYOUTS) -> DataFrame:
    """Parse questionnaire files into ``file_id``, ``record_no`` and the known columns as strings.

    All records are kept for files with a header. For headerless files, unlabelled records and embedded
    header lines are dropped.
    """
    records_df = _read_known_columns(
        with_layout(files_df).filter(F.col("layout").isin(*layouts)), KNOWN_COLUMNS
    )
    return records_df.filter(_has_header() | ~is_header_line()).drop("layout")


def record_labels(files_df: DataFrame) -> DataFrame:
    """Return the raw label of every record in every readable file, regardless of layout."""
    return _read_known_columns(
        with_layout(files_df).filter(F.col("layout").isin(*READABLE_LAYOUTS)), [LABEL]
    )


def factor_records(files_df: DataFrame) -> DataFrame:
    """Parse factor files into numeric factors, the label, and the names and string values of all other columns."""
    names = F.array_distinct("names")
    other_names = F.filter(names, lambda name: ~_is_factor(name) & (name != CSV_LABEL))
    factor_files_df = with_layout(files_df).filter(F.col("layout") == "factors")
    with_positions_df = factor_files_df.withColumns(
        {
            "other_names": other_names,
            "other_positions": _header_positions(other_names),
            "factor_positions": _header_positions(F.filter(names, _is_factor)),
            "label_position": _header_positions(F.lit([CSV_LABEL]))[0],
        }
    )
    return _explode_records(with_positions_df, _has_header()).select(
        "file_id",
        "record_no",
        F.transform(_fields_at("factor_positions"), number).alias("factors"),
        "other_names",
        _fields_at("other_positions").alias("other_values"),
        F.get("fields", "label_position").alias(LABEL),
    )


def renamed_records(files_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Parse files with exactly ``len(names)`` fields, skipping the first record and assigning names by position."""
    records_df = _explode_records(
        with_layout(files_df).filter(F.size("names") == len(names)), F.lit(True)
    )
    renamed_cols = [
        F.get("fields", position).alias(name) for position, name in enumerate(names)
    ]
    return records_df.select("file_id", "record_no", *renamed_cols)


def fields_by_position(
    files_df: DataFrame, positions: Mapping[str, int], skip_first: bool
) -> DataFrame:
    """Select fields from each record by position, aliased to the given names."""
    records_df = _explode_records(with_layout(files_df), F.lit(skip_first))
    return records_df.select(
        *(F.get("fields", position).alias(name) for name, position in positions.items())
    )


def _missing_columns(columns: Sequence[str]) -> Column:
    return F.array_except(F.lit([CSV_NAMES[name] for name in columns]), "names")


def records_with_columns(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Read the given known columns from files whose header contains all of them. No label is required."""
    complete_df = with_layout(files_df).filter(F.size(_missing_columns(columns)) == 0)
    return _read_known_columns(
        complete_df.withColumn("layout", F.lit("header")), columns
    ).drop("layout")


def files_without_columns(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the files that :func:`records_with_columns` skips, with their missing column names."""
    incomplete_df = file_layouts(files_df).filter(F.size(_missing_columns(columns)) > 0)
    return incomplete_df.select(
        "file_id",
        "file_path",
        F.array_join(_missing_columns(columns), " ").alias("lacks"),
    )


def _files_with_header(files_df: DataFrame) -> DataFrame:
    with_header_df = with_layout(files_df).filter(
        F.col("layout").isin("header", "factors")
    )
    return with_header_df.withColumn(
        "columns", F.array_except("names", F.lit(["id", CSV_LABEL]))
    )


def feature_cells(files_df: DataFrame) -> DataFrame:
    """Unpivot the feature columns of files with a header into ``file_id``, ``column_name`` and ``val``.

    Each column also gets one row with a null value, so that files without records still report their columns.
    """
    with_header_df = _files_with_header(files_df)
    records_df = _explode_records(
        with_header_df.withColumn("positions", _header_positions(F.col("columns"))),
        _has_header(),
    )
    cells_df = records_df.select(
        "file_id", "fields", F.inline(F.arrays_zip("columns", "positions"))
    ).select(
        "file_id",
        F.col("columns").alias("column_name"),
        F.get("fields", "positions").alias("val"),
    )
    column_names_df = with_header_df.select(
        "file_id", F.explode("columns").alias("column_name")
    )
    return cells_df.unionByName(column_names_df, allowMissingColumns=True)
