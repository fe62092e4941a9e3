"""Load RDF/XML files and questionnaires as RDF statements. Unparseable files are quarantined without failing the job."""

from urllib.parse import unquote

from pyspark.sql import DataFrame

from cohortlab.operators.cleaning import filter_data_rows
from cohortlab.operators.graph import Graph
from cohortlab.operators.graph_population import as_statements, count_invalid_cells
from cohortlab.operators.patients import ScreeningGraph
from cohortlab.runtime import materialize
from cohortlab.sources import rdf_xml
from cohortlab.sources.sinks import OutputFolder
from cohortlab.vocabulary import SCREENING

QUARANTINE_FILE = "quarantined_files.csv"
MERGED_GRAPH_FILE = "merged_graph.parquet"


def read_statements(files_df: DataFrame, output: OutputFolder) -> DataFrame:
    """Parse each file once, quarantine those that fail, and return the statements from the rest."""
    parsed_df = materialize(rdf_xml.parse_files(files_df))
    output.write_csv(QUARANTINE_FILE, rdf_xml.extract_parse_errors(parsed_df))
    return rdf_xml.extract_statements(parsed_df)


def ingest_rdf_files(files_df: DataFrame, output: OutputFolder) -> DataFrame:
    """Write the statements from all files to one table, including RDF lists and other blank nodes."""
    return output.write_table("statements.parquet", read_statements(files_df, output))


def merge(stored_graph: Graph, files_df: DataFrame, output: OutputFolder) -> DataFrame:
    """Write the deduplicated union of a stored graph and the incoming files to a new table.

    The inputs are not modified, so an interrupted merge is safe to rerun.
    """
    input_dirs = {
        unquote(uri).rpartition("/")[0] for uri in stored_graph.statements.inputFiles()
    }
    output.require_unread(files_df.sparkSession, MERGED_GRAPH_FILE, input_dirs)
    return output.write_table(
        MERGED_GRAPH_FILE,
        stored_graph.merged_with(Graph.of(read_statements(files_df, output))),
    )


def report(
    files_df: DataFrame, output: OutputFolder, namespace: str = SCREENING
) -> DataFrame:
    """Ingest the files and report their combined terms, patients, tests, questions, and tested or flagged patients."""
    return ScreeningGraph(
        Graph.of(ingest_rdf_files(files_df, output)), namespace
    ).report()


def populate(
    screenings_df: DataFrame, output: OutputFolder, namespace: str = SCREENING
) -> DataFrame:
    """Write the data rows of a questionnaire table as RDF statements, and report invalid cell counts."""
    data_df = filter_data_rows(screenings_df)
    output.write_csv("unfit_cells.csv", count_invalid_cells(data_df))
    return output.write_table(
        "respondent_statements.parquet", as_statements(data_df, namespace)
    )


def export_screening_table(
    graph: Graph, output: OutputFolder, namespace: str = SCREENING
) -> DataFrame:
    """Export the graph's patients and their tests as a questionnaire table."""
    return output.write_table(
        "graph_screenings.parquet", ScreeningGraph(graph, namespace).questionnaires()
    )
