"""Load and audit uploaded CSV files. Invalid files are reported without failing the job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.text import parse_binary
from cohortlab.operators import profiling
from cohortlab.operators.cleaning import filter_data_rows
from cohortlab.operators.windows import top_per_group
from cohortlab.questionnaire import ANSWERS, CSV_NAMES, KNOWN_COLUMNS
from cohortlab.runtime import materialize
from cohortlab.sources import uploads
from cohortlab.sources.sinks import OutputFolder

REPORT_ROWS = 20


def report_unreadable(files_df: DataFrame, output: OutputFolder) -> None:
    """Write a report of empty and rejected files, with the reason for each."""
    unreadable_df = uploads.unreadable_files(files_df).select(
        "file_id", "file_path", "layout", "reason"
    )
    output.write_csv("unreadable_files.csv", unreadable_df)


def check_layouts(files_df: DataFrame, output: OutputFolder) -> DataFrame:
    """Return the detected layout of each file, and report unreadable files."""
    report_unreadable(files_df, output)
    return uploads.describe_layouts(files_df)


def load_raw_records(
    files_df: DataFrame,
    output: OutputFolder,
    layouts: Sequence[str] = uploads.RAW_LAYOUTS,
) -> DataFrame:
    """Write the records from all questionnaire files to one table with the known columns."""
    return output.write_table(
        "raw_records.parquet", uploads.raw_records(files_df, layouts)
    )


def load_factor_records(files_df: DataFrame, output: OutputFolder) -> DataFrame:
    """Write the records from all factor files to one table, and report files missing the label column."""
    report_unreadable(files_df, output)
    return output.write_table(
        "factor_records.parquet", uploads.factor_records(files_df)
    )


def audit_flag_column(
    files_df: DataFrame, flag_col: str = "is_autistic", top_n: int = REPORT_ROWS
) -> DataFrame:
    """Audit a binary column, mapping each file's columns by position to an id and the known columns.

    The report sections list the most frequent values (``value``), the indicators that one-hot encoding
    would produce (``indicator``), and the first records with a value other than 0 or 1 (``odd_row``).
    """
    context_cols = ["file_id", "source_id", "screening_score", "age"]
    records_df = filter_data_rows(
        uploads.renamed_records(files_df, ("source_id", *KNOWN_COLUMNS))
    )
    cells_df = materialize(
        profiling.unpivot_columns(
            records_df, [flag_col], keep=[*context_cols, "record_no"]
        )
    )
    counts_df = profiling.count_values(cells_df)
    invalid_cells_df = cells_df.filter(profiling.is_out_of_domain("val", ("0", "1")))
    sections = {
        "value": profiling.top_values(counts_df, top_n),
        "indicator": profiling.top_indicators(counts_df, top_n),
        "odd_row": top_per_group(
            invalid_cells_df, ["column_name"], ["file_id", "record_no"], top_n
        ),
    }
    values_df, indicators_df, invalid_rows_df = (
        df.withColumn("section", F.lit(name)) for name, df in sections.items()
    )
    audit_df = values_df.unionByName(indicators_df).unionByName(
        invalid_rows_df, allowMissingColumns=True
    )
    return audit_df.select("section", "place", "val", "n_rows", *context_cols)


def compare_answer_means(
    files_df: DataFrame, output: OutputFolder, flag_col: str = "is_autistic"
) -> DataFrame:
    """Return each answer's mean by flag value (0 or 1), and report files missing a required column."""
    required_cols = (*ANSWERS, flag_col)
    output.write_csv(
        "files_without_answers.csv",
        uploads.files_without_columns(files_df, required_cols),
    )
    question_names = {name: CSV_NAMES[name] for name in ANSWERS}
    records_df = uploads.records_with_columns(
        files_df, required_cols
    ).withColumnsRenamed(question_names)
    means_df = profiling.pivot_group_means(
        records_df, parse_binary(flag_col), (0, 1), list(question_names.values())
    )
    return means_df.withColumnRenamed("column_name", "question")
