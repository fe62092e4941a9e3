"""Naming helpers for runs and their output files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DATASET_FORMATS = ("raw", "factors")

# Model name -> prefix of its output files.
FILE_PREFIXES = {"KNN": "knn", "SVM": "svm", "RandomForest": "rf"}


def dataset_format() -> Column:
    """Return the ``dataset_format`` column in lower case, defaulting to ``raw`` when null."""
    format_col = F.coalesce("dataset_format", F.lit("raw"))
    # Avoid lower() for known formats: its first call in each JVM spends seconds loading Unicode tables.
    known_formats = [
        F.when(format_col.rlike(rf"(?i)\A{name}\z"), name) for name in DATASET_FORMATS
    ]
    return F.coalesce(*known_formats, F.lower(format_col))


def _sanitize_file_name(text: Column) -> Column:
    return F.btrim(F.regexp_replace(text, r"[^\p{L}\p{N}-]+", "_"), F.lit("_"))


def dataset_tag() -> Column:
    """Derive a filename-safe tag from ``dataset_tag``, falling back to ``dataset_path``, then ``dataset_format``."""
    explicit_tag = F.col("dataset_tag")
    basename = F.substring_index(F.btrim("dataset_path", F.lit("/")), "/", -1)
    stem = F.regexp_replace(basename, r"(?<!\A)\.[^.]+\z", "")
    return (
        F.when(explicit_tag.rlike(r"(?U)\S"), _sanitize_file_name(explicit_tag))
        .when(stem != "", _sanitize_file_name(stem))
        .otherwise(
            F.coalesce(
                F.nullif(_sanitize_file_name(dataset_format()), F.lit("")),
                F.lit("dataset"),
            )
        )
    )


def file_name(model_name: str, artifact: str, tag: str = "") -> str:
    """Build the name of a run's output file: ``PREFIX_artifact_TAG.csv``."""
    parts = (FILE_PREFIXES.get(model_name, model_name.lower()), artifact, tag)
    return "_".join(filter(None, parts)) + ".csv"


def results_file() -> Column:
    """Return the :func:`file_name` of each logged run's results, or null if its ``model_name`` is unknown."""
    prefix = F.coalesce(
        *(
            F.when(F.col("model_name") == name, prefix)
            for name, prefix in FILE_PREFIXES.items()
        )
    )
    suffix = F.concat_ws(
        "_", F.lit("_experiment_results"), F.nullif(dataset_tag(), F.lit(""))
    )
    return F.concat(prefix, suffix, F.lit(".csv"))


def param_value(param: Column) -> Column:
    """Return the value of a hyperparameter entry, or ``none`` if it is null (no limit)."""
    return F.coalesce(param["param_value"], F.lit("none"))


def format_params(params_col: str = "params") -> Column:
    """Format hyperparameter entries as ``name=value,name=value``, skipping entries with a null name."""
    entries = F.transform(
        params_col,
        lambda param: F.concat(param["param_name"], F.lit("="), param_value(param)),
    )
    return F.array_join(entries, ",")
