"""The command line. Every command reads ``input`` and writes its results into ``--output``."""

import argparse
import logging
import sys
from argparse import Namespace
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cohortlab.errors import DataError
from cohortlab.functions.draws import DEFAULT_SEED
from cohortlab.functions.naming import DATASET_FORMATS
from cohortlab.models.family import Family
from cohortlab.models.forest import MAX_TRAINING_ROWS, RandomForest
from cohortlab.models.knn import NearestNeighbours
from cohortlab.models.svm import SupportVectors
from cohortlab.operators import graph_audits
from cohortlab.operators.clustering import FuzzySettings
from cohortlab.operators.curves import ScoreLevels
from cohortlab.operators.factors import FEWEST_FACTORS
from cohortlab.operators.graph import Graph
from cohortlab.operators.run_log import SUMMARY_LOG
from cohortlab.plans import graph_loading, upload_reports
from cohortlab.plans.each_upload import run_on_each_upload
from cohortlab.plans.experiment import Design, run_experiment
from cohortlab.plans.factor_table import FACTORS_FILE, build_factor_table
from cohortlab.plans.leakage import measure_leakage
from cohortlab.plans.scoring import Scorer
from cohortlab.plans.search_costs import compare_search_costs
from cohortlab.plans.study import (
    compare_raw_and_factors,
    compare_top_features,
    outcome_table,
)
from cohortlab.runtime import spread
from cohortlab.session import build_session
from cohortlab.sources.csv_files import read_csv_files
from cohortlab.sources.datasets import Dataset
from cohortlab.sources.sinks import OutputFolder
from cohortlab.sources.tables import (
    BATCH_BYTES,
    is_table,
    read_files,
    read_table,
    stream_table,
)
from cohortlab.streaming.forms import (
    DailyAnswerMeans,
    FormIngest,
    NeighbourScoring,
    ScreeningUpsert,
)
from cohortlab.streaming.runs import RunMonitor
from cohortlab.streaming.uploads import UploadIngest
from cohortlab.vocabulary import SCREENING

EXIT_DATA_ERROR = 3
EXIT_EXPERIMENT_FAILED_BASE = 10

MODELS = ("knn", "svm", "forest")
STREAM_JOBS = (
    "forms",
    "upsert",
    "answer-means",
    "knn-scores",
    "uploads",
    "run-metrics",
)


def _load_dataset(spark: SparkSession, options: Namespace) -> Dataset:
    return Dataset.read(
        spark, options.input, options.format, options.tag, options.exclude
    )


def _build_design(options: Namespace) -> Design:
    return Design(
        not options.full_grid,
        options.seed,
        options.train_percent,
        options.max_indicators,
    )


def _build_model_families(options: Namespace) -> dict[str, Family]:
    given = dict(options.parallelism)
    knn, svm, forest = (given.get(model, given.get("")) for model in MODELS)
    return {
        "knn": NearestNeighbours(knn),
        "svm": SupportVectors(parallelism=svm),
        "forest": RandomForest(forest, options.max_training_rows),
    }


def _build_study_kwargs(spark: SparkSession, options: Namespace) -> dict:
    return {
        "dataset": _load_dataset(spark, options),
        "output": options.output,
        "design": _build_design(options),
    }


def _read_input_csv(spark: SparkSession, options: Namespace) -> DataFrame:
    if is_table(options.input):
        return spread(spark.read.parquet(options.input))
    return read_csv_files(spark, options.input, getattr(options, "format", None))


def _read_input_documents(spark: SparkSession, options: Namespace) -> DataFrame:
    return (
        _read_input_csv(spark, options)
        if is_table(options.input)
        else read_files(spark, options.input)
    )


def _load_graph(spark: SparkSession, options: Namespace) -> Graph:
    return Graph.of(*map(spark.read.parquet, (options.input, *options.schema)))


def _fits_at_once(text: str) -> tuple[str, int]:
    model, _, count = text.rpartition("=")
    if model not in ("", *MODELS) or not count.isdigit() or int(count) < 1:
        raise argparse.ArgumentTypeError(
            f"expected N or MODEL=N, with a positive N and a model from {MODELS}"
        )
    return model, int(count)


def _log_path(text: str) -> str:
    return text if text.endswith(".csv") else OutputFolder(text).entry(SUMMARY_LOG)


def _results_file(text: str) -> tuple[str, str]:
    model, _, path = text.partition("=")
    if model not in MODELS or not path:
        raise argparse.ArgumentTypeError(
            f"expected MODEL=FILE, with a model from {MODELS}"
        )
    return model, path


def experiment(spark: SparkSession, options: Namespace) -> None:
    """Tune, refit, evaluate and log one classifier."""
    family = _build_model_families(options)[options.model]
    finished = run_experiment(
        **_build_study_kwargs(spark, options),
        family=family,
        results_file=options.results,
    )
    finished.summary().drop("run_id").show(truncate=False, vertical=True)


def study(spark: SparkSession, options: Namespace) -> int:
    """Run all three classifiers on the raw data and on its factors.

    The exit status is 10 plus the position of the first of the six experiments that failed.
    """
    outcomes = compare_raw_and_factors(
        **_build_study_kwargs(spark, options),
        families=[*_build_model_families(options).values()],
    )
    outcome_table(spark, outcomes).show(truncate=False)
    for position, outcome in enumerate(outcomes):
        if outcome.error:
            print(
                f"{outcome.model_name} on {outcome.dataset_format} data failed: {outcome.error}",
                file=sys.stderr,
            )
            return EXIT_EXPERIMENT_FAILED_BASE + position
    return 0


def top_features(spark: SparkSession, options: Namespace) -> None:
    """Compare the classifiers on all features and on a forest's most important ones."""
    families = list(_build_model_families(options).values())
    compare_top_features(
        **_build_study_kwargs(spark, options), n_top=options.top, families=families
    ).show(truncate=60)


def search_costs(spark: SparkSession, options: Namespace) -> None:
    """Tune all three classifiers and report each configuration's precision and times."""
    families = _build_model_families(options)
    files = {families[model].name: path for model, path in options.results}
    costs = compare_search_costs(
        **_build_study_kwargs(spark, options),
        families=[*families.values()],
        results_files=files,
    )
    _output_report(
        costs.orderBy("model_name", "config_no"), options.output, "search_costs.csv"
    )


def leakage(spark: SparkSession, options: Namespace) -> None:
    """Measure what is gained by preparing the features before the split instead of on training rows alone."""
    measure_leakage(
        **_build_study_kwargs(spark, options),
        family=_build_model_families(options)[options.model],
    ).show(truncate=False)


def factors(spark: SparkSession, options: Namespace) -> None:
    """Replace the numeric features by a few fuzzy factors."""
    settings = FuzzySettings(seed=options.seed)
    dataset = _load_dataset(spark, options)
    table = build_factor_table(
        dataset, options.output, settings, options.fewest, options.most, options.name
    )
    print(f"Wrote {table.model.n_factors} factors to {table.path}")


def train(spark: SparkSession, options: Namespace) -> None:
    """Fit the preparation and a forest on all labelled rows, and save them."""
    Scorer.train(
        _load_dataset(spark, options), options.seed, options.max_training_rows
    ).save(spark, options.output)


def score(spark: SparkSession, options: Namespace) -> None:
    """Score a table of forms with a saved model."""
    scores = Scorer.load(spark, options.model).score(
        spark.read.parquet(options.input), options.key
    )
    options.output.write_table("form_scores.parquet", scores)


def thresholds(spark: SparkSession, options: Namespace) -> None:
    """Choose each run's most precise decision threshold for a required recall."""
    chosen = ScoreLevels.of(spark.read.parquet(options.input)).best_thresholds(
        options.recall
    )
    _output_report(chosen.orderBy("run_id"), options.output, "thresholds.csv")


def each_upload(spark: SparkSession, options: Namespace) -> None:
    """Run the nearest-neighbour experiment on every CSV file alone."""
    run_on_each_upload(
        _read_input_csv(spark, options), options.output, options.seed
    ).groupBy("status").count().show()


def load_csv(spark: SparkSession, options: Namespace) -> None:
    """Load CSV files of any layout into a table of raw records and one of factor records."""
    files = _read_input_csv(spark, options)
    upload_reports.load_raw_records(files, options.output)
    upload_reports.load_factor_records(files, options.output)
    options.output.write_csv("files.csv", files.select("file_id", "file_path"))


def audit_flag(spark: SparkSession, options: Namespace) -> None:
    """Audit a yes-or-no column over all CSV files."""
    audit = upload_reports.audit_flag_column(
        _read_input_csv(spark, options), options.column
    )
    _output_report(audit.orderBy("section", "place"), options.output, "flag_audit.csv")


def answer_means(spark: SparkSession, options: Namespace) -> None:
    """Compare the mean answers without and with an earlier diagnosis over all CSV files."""
    means = upload_reports.compare_answer_means(
        _read_input_csv(spark, options), options.output
    )
    _output_report(means.orderBy("question"), options.output, "answer_means.csv")


def load_rdf(spark: SparkSession, options: Namespace) -> None:
    """Load RDF/XML files into a table of statements, or merge them with stored ones."""
    files = _read_input_documents(spark, options)
    if options.store:
        graph_loading.merge(
            Graph.of(*map(spark.read.parquet, options.store)), files, options.output
        )
    else:
        graph_loading.ingest_rdf_files(files, options.output)


def ontology(spark: SparkSession, options: Namespace) -> None:
    """List the terms, patients, tests and questions in RDF/XML files."""
    report = graph_loading.report(
        _read_input_documents(spark, options), options.output, options.namespace
    )
    _output_report(
        report.orderBy("section", "entity"), options.output, "ontology_report.csv"
    )


def populate_graph(spark: SparkSession, options: Namespace) -> None:
    """State every respondent of a questionnaire table as a patient, a test and replies."""
    graph_loading.populate(
        spark.read.parquet(options.input), options.output, options.namespace
    )


def tabulate_graph(spark: SparkSession, options: Namespace) -> None:
    """Turn a graph's patients and tests into a questionnaire table."""
    graph_loading.export_screening_table(
        _load_graph(spark, options), options.output, options.namespace
    )


def audit_graph(spark: SparkSession, options: Namespace) -> None:
    """Check a graph's facts against its declarations."""
    graph = _load_graph(spark, options)
    options.output.write_csvs(
        {
            "domain_range_violations.csv": graph_audits.domain_range_violations(graph),
            "literal_violations.csv": graph_audits.literal_violations(graph),
            "relation_violations.csv": graph_audits.relation_violations(graph),
            "disjointness_violations.csv": graph_audits.disjointness_violations(graph),
        }
    )


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job over a folder of tables, resuming from where it stopped."""
    tables, output = options.input, options.output

    def source(name: str = "intake_forms") -> DataFrame:
        return stream_table(spark, tables, name, options.batch_bytes)

    jobs = {
        "forms": lambda: FormIngest(source(), output),
        "upsert": lambda: ScreeningUpsert(
            source(), output, read_table(spark, tables, "screenings")
        ),
        "answer-means": lambda: DailyAnswerMeans(source(), output),
        "knn-scores": lambda: NeighbourScoring(
            source(), output, Dataset.screenings(spark, tables)
        ),
        "uploads": lambda: UploadIngest(source("screening_files"), output),
        "run-metrics": lambda: RunMonitor(
            source("holdout_scores"),
            output,
            read_table(spark, tables, "experiment_runs"),
        ),
    }
    jobs[options.job]().start(options.every).awaitTermination()


def _output_report(report: DataFrame, output: OutputFolder, name: str) -> None:
    output.write_csv(name, report)
    report.show(60, truncate=False)


def _build_parent_parsers() -> dict[str, argparse.ArgumentParser]:
    """Groups of options that several commands take."""
    groups = defaultdict(lambda: argparse.ArgumentParser(add_help=False))
    groups["seed"].add_argument(
        "--seed", type=int, default=DEFAULT_SEED, help="seed of every random draw"
    )
    groups["format"].add_argument(
        "--format", type=str.lower, choices=DATASET_FORMATS, default="raw"
    )
    groups["namespace"].add_argument(
        "--namespace", default=SCREENING, help="IRI prefix of the graph's terms"
    )
    groups["schema"].add_argument(
        "--schema",
        nargs="+",
        default=(),
        metavar="TABLE",
        help="tables with declarations",
    )
    groups["log"].add_argument(
        "--log",
        type=_log_path,
        help="the shared summary log (*.csv), or a folder for it",
    )
    groups["forest"].add_argument(
        "--max-training-rows",
        type=int,
        default=MAX_TRAINING_ROWS,
        help="most rows that one forest learns from",
    )
    add = groups["dataset"].add_argument
    add(
        "--tag",
        help="name of the data set in file names and the log (default: the file's stem)",
    )
    add(
        "--exclude",
        nargs="+",
        default=(),
        metavar="COLUMN",
        help="columns that are no features",
    )
    add = groups["tuning"].add_argument
    add(
        "--full-grid",
        action="store_true",
        help="search the full grid on 5 folds, not the fast on 3",
    )
    add(
        "--train-percent",
        type=int,
        help="training share (default: 70 for SVM, otherwise 75)",
    )
    add(
        "--max-indicators",
        type=int,
        help="refuse a data set with more categories than this",
    )
    add(
        "--parallelism",
        type=_fits_at_once,
        nargs="+",
        default=(),
        metavar="[MODEL=]N",
        help="most fits at once",
    )
    return groups


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    parser = argparse.ArgumentParser(prog="cohortlab", description=__doc__)
    shared = _build_parent_parsers()
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(action: Callable, source: str, *groups: str) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        summary = action.__doc__.splitlines()[0]
        parents = [shared[group] for group in groups]
        command = commands.add_parser(
            name, parents=parents, help=summary, description=action.__doc__
        )
        command.add_argument("input", help=source)
        command.add_argument(
            "--output", type=OutputFolder, required=True, help="folder for the results"
        )
        command.set_defaults(action=action)
        return command

    one_dataset = ("a CSV file or a Parquet table", "seed", "format", "dataset")
    tuned = (*one_dataset, "tuning", "log", "forest")
    many_files = "a folder of files, or a Parquet table with one file per row"

    command = add(experiment, *tuned)
    command.add_argument("--model", choices=MODELS, required=True)
    command.add_argument(
        "--results",
        metavar="FILE",
        help="where the search table goes (default: the output folder)",
    )
    add(study, *tuned)
    add(top_features, *tuned).add_argument(
        "--top", type=int, default=3, help="features to keep"
    )
    command = add(search_costs, *tuned)
    command.add_argument(
        "--results", type=_results_file, nargs="+", default=(), metavar="MODEL=FILE"
    )
    add(leakage, *tuned).add_argument("--model", choices=MODELS, default="knn")
    command = add(factors, *one_dataset)
    command.add_argument(
        "--fewest",
        type=int,
        default=FEWEST_FACTORS,
        help="smallest number of factors to try",
    )
    command.add_argument(
        "--most",
        type=int,
        help="largest one (default: half the numeric features, plus 1)",
    )
    command.add_argument(
        "--name",
        default=FACTORS_FILE,
        help="name of the factor table in the output folder",
    )
    add(train, *one_dataset, "forest")
    command = add(score, "a Parquet table of forms")
    command.add_argument(
        "--model",
        type=OutputFolder,
        required=True,
        help="output folder of the train command",
    )
    command.add_argument(
        "--key", default="submission_id", help="column that identifies a form"
    )
    add(thresholds, "a Parquet table of scored cases").add_argument(
        "--recall", type=float, default=0.9
    )
    add(each_upload, many_files, "seed", "format", "log")
    add(load_csv, many_files, "format")
    add(audit_flag, many_files).add_argument("--column", default="is_autistic")
    add(answer_means, many_files)
    add(load_rdf, many_files).add_argument(
        "--store", nargs="+", metavar="TABLE", help="statements to merge with"
    )
    add(ontology, many_files, "namespace")
    add(populate_graph, "a Parquet table of questionnaires", "namespace")
    add(tabulate_graph, "a Parquet table of statements", "schema", "namespace")
    add(audit_graph, "a Parquet table of statements", "schema")
    command = add(stream, "a folder of Parquet tables")
    command.add_argument("--job", choices=STREAM_JOBS, required=True)
    command.add_argument(
        "--every", help='interval such as "1 minute" (default: catch up, then stop)'
    )
    command.add_argument(
        "--batch-bytes", type=int, default=BATCH_BYTES, help="most input in one batch"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = build_parser().parse_args(arguments)
    options.output = replace(options.output, log_path=getattr(options, "log", None))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        return options.action(build_session(), options) or 0
    except DataError as error:
        print(error, file=sys.stderr)
        return EXIT_DATA_ERROR
