"""Queries that load, search and audit the knowledge graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.operators import graph_audits
from cohortlab.operators.graph import Graph, has_blank_node, local_name
from cohortlab.operators.patients import (
    DID_TEST,
    IS_AUTISTIC,
    PATIENT,
    TEST,
    ScreeningGraph,
)
from cohortlab.plans import graph_loading
from cohortlab.runtime import spread
from cohortlab.sources.sinks import OutputFolder
from cohortlab.sources.tables import read_table
from cohortlab.vocabulary import SCREENING


def _read_graph(spark: SparkSession, data_dir: str) -> Graph:
    return Graph.of(
        read_table(spark, data_dir, "kg_schema"),
        read_table(spark, data_dir, "kg_triples"),
    )


def _read_ontology_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "ontology_files"))


def _select_patient_columns(entities_df: DataFrame, *extra_cols: str) -> DataFrame:
    return entities_df.select(
        F.col("entity").alias("patient"),
        local_name("entity").alias("local_name"),
        *extra_cols
    )


def rdf_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all statements from the RDF/XML files to a table, and return those without blank nodes."""
    output = OutputFolder.given_or_new(spark, output_dir)
    return graph_loading.ingest_rdf_files(
        _read_ontology_files(spark, data_dir), output
    ).filter(~has_blank_node())


def kg_merge_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the stored graph with the incoming files, flagging new statements."""
    output = OutputFolder.given_or_new(spark, output_dir)
    return graph_loading.merge(
        _read_graph(spark, data_dir), _read_ontology_files(spark, data_dir), output
    ).filter(~has_blank_node())


def ontology_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the RDF/XML files' classes, properties, patients, tests, questions, and tested or flagged patients."""
    return graph_loading.report(
        _read_ontology_files(spark, data_dir),
        OutputFolder.given_or_new(spark, output_dir),
    )


def kg_schema_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the declared classes, object properties and datatype properties with their usage counts."""
    return (
        _read_graph(spark, data_dir)
        .term_usage()
        .select("kind", "term", local_name("term").alias("local_name"), "n_uses")
    )


def kg_class_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all patients, tests and questions, including instances of transitive subclasses."""
    members_df = ScreeningGraph(_read_graph(spark, data_dir)).class_members()
    return members_df.select(
        "class_name", "entity", local_name("entity").alias("local_name"), "min_depth"
    )


def kg_patients_with_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patients who took a test, with the number of tests per patient."""
    return _select_patient_columns(
        ScreeningGraph(_read_graph(spark, data_dir)).tested_patients(), "n_tests"
    )


def kg_flagged_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patients flagged as autistic, and whether each took a test."""
    return _select_patient_columns(
        ScreeningGraph(_read_graph(spark, data_dir)).flagged_patients(), "took_test"
    )


def kg_flagged_and_tested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patients who are flagged as autistic and took a test, using the generic graph search."""
    patient_iri, test_iri, flag_iri, did_test_iri = (
        SCREENING + name for name in (PATIENT, TEST, IS_AUTISTIC, DID_TEST)
    )
    return _select_patient_columns(
        _read_graph(spark, data_dir).search(
            patient_iri, values={flag_iri: True}, related={did_test_iri: test_iri}
        )
    )


def kg_answer_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the proportion of yes answers per question, grouped by the patient's autism flag."""
    return ScreeningGraph(_read_graph(spark, data_dir)).answer_shares()


def kg_domain_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entities that violate a property's declared domain or range."""
    return graph_audits.domain_range_violations(_read_graph(spark, data_dir))


def kg_literal_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return datatype property values that violate their declared datatype or enumeration."""
    return graph_audits.literal_violations(_read_graph(spark, data_dir))


def kg_relation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return self-loops and reciprocal edges that violate irreflexive or asymmetric properties."""
    return graph_audits.relation_violations(_read_graph(spark, data_dir))


def kg_disjoint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entities that belong to two classes declared as disjoint."""
    return graph_audits.disjointness_violations(_read_graph(spark, data_dir))


def kg_populate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert each respondent to patient, test and answer statements, and report invalid cell counts."""
    screenings_df = read_table(spark, data_dir, "screenings")
    return graph_loading.populate(
        screenings_df, OutputFolder.given_or_new(spark, output_dir)
    )


def kg_screening_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the graph as a questionnaire table with one row per patient and test."""
    return graph_loading.export_screening_table(
        _read_graph(spark, data_dir), OutputFolder.given_or_new(spark, output_dir)
    )
