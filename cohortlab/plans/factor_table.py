"""Build factor tables, which replace numeric features with factor scores and keep categorical columns and the label."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.errors import DataError
from cohortlab.functions.text import column
from cohortlab.operators.cleaning import filter_labelled_rows
from cohortlab.operators.clustering import FuzzySettings
from cohortlab.operators.factors import (
    FEWEST_FACTORS,
    FactorInputs,
    FactorModel,
    FactorSweep,
    saved_loadings,
    with_saved_factors,
)
from cohortlab.operators.preparation import FeatureEncoder
from cohortlab.questionnaire import CSV_LABEL, CSV_NAMES, FACTOR_PREFIX
from cohortlab.runtime import materialize
from cohortlab.sources.datasets import Dataset
from cohortlab.sources.sinks import OutputFolder

FACTORS_FILE = "factors.csv"
FACTORS_BY_MODEL_FILE = "factors_by_model.csv"


@dataclass(frozen=True)
class FactorTable:
    """The scored rows (``id``, ``factors``, ``categoricals``, ``label``), fitted model and output CSV path."""

    rows: DataFrame
    model: FactorModel
    path: str


def build_factor_table(
    dataset: Dataset,
    output: OutputFolder,
    settings: FuzzySettings = FuzzySettings(),
    min_factors: int = FEWEST_FACTORS,
    max_factors: int | None = None,
    file_name: str = FACTORS_FILE,
) -> FactorTable:
    """Select the factor count by the elbow method and write the factor table, sweep results and memberships."""
    if not re.fullmatch(r"[^/]+\.csv", file_name):
        raise DataError(
            f"The factor table needs a file name that ends in .csv, not {file_name!r}."
        )
    spark = dataset.rows.sparkSession
    output.require_unread(spark, file_name, [dataset.path] if dataset.path else [])
    inputs = FactorInputs.fit(dataset.rows, dataset.features)
    if inputs.label_counts.ok == 0:
        raise DataError("The data set has no row with a label of 0 or 1.")
    sweep = FactorSweep.fit(inputs, settings, min_factors, max_factors)
    model = sweep.chosen
    scored_df = inputs.rows.withColumn("factors", model.scores(inputs.numeric))
    output.write_csvs(
        {
            file_name: _to_csv_layout(scored_df, model.n_factors, inputs.categorical),
            "factor_elbow.csv": sweep.describe(spark),
            "factor_memberships.csv": model.describe(spark),
        }
    )
    factors_df = scored_df.select("id", "factors", inputs.categoricals(), "label")
    return FactorTable(factors_df, model, output.entry(file_name))


def apply_factor_models(
    dataset: Dataset,
    memberships_df: DataFrame,
    passthrough_cols: Sequence[str],
    output: OutputFolder,
) -> DataFrame:
    """Project every labelled row onto each saved model, and write one factor table per ``model_id``.

    A model may treat any feature as numeric; non-numeric values are imputed with the column's mode.
    """
    labelled_df = filter_labelled_rows(dataset.rows)
    encoder = FeatureEncoder.fit_numbers(labelled_df, dataset.features)
    loadings_df = materialize(saved_loadings(memberships_df, encoder.names))
    scored_df = with_saved_factors(
        labelled_df.select("id", encoder.vector(), *passthrough_cols, "label"),
        loadings_df,
    )
    scored_df = materialize(
        scored_df.select("model_id", "id", "factors", *passthrough_cols, "label")
    )

    # All models with the same number of factors share a header, and are written in one pass.
    factor_counts = [
        n for (n,) in loadings_df.select(F.size("loadings")).distinct().collect()
    ] or [0]
    tables = (
        _to_csv_layout(
            scored_df.filter(F.size("factors") == n), n, passthrough_cols, "model_id"
        )
        for n in factor_counts
    )
    output.write_csv_per_key(FACTORS_BY_MODEL_FILE, "model_id", tables)
    return scored_df


def _to_csv_layout(
    scored_df: DataFrame,
    n_factors: int,
    categorical_cols: Sequence[str],
    *key_cols: str,
) -> DataFrame:
    return scored_df.select(
        *key_cols,
        "id",
        *(
            F.col("factors")[i].alias(f"{FACTOR_PREFIX}{i + 1}")
            for i in range(n_factors)
        ),
        *(column(name).alias(CSV_NAMES.get(name, name)) for name in categorical_cols),
        F.col("label").alias(CSV_LABEL),
    )
