"""Queries over the patients, tests and answers in the screening graph."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.text import number
from cohortlab.operators.graph import Graph, is_blank, local_name, boolean_value
from cohortlab.operators.skew import join_lookup
from cohortlab.questionnaire import ANSWERS
from cohortlab.runtime import materialize
from cohortlab.vocabulary import SCREENING

# Class and property names as they appear in the graph.
PATIENT = "paziente"
TEST = "test"
QUESTION = "domanda"
DID_TEST = "did_test"
HAS_QUESTION = "has_question"
IS_AUTISTIC = "isAutistic"
QUESTION_NUMBER = "NumQuestion"
REPLY = "Risposta"
PATIENT_ID, TEST_ID = "IdPaziente", "IdTest"

# Questionnaire column -> the patient's attribute and its XML Schema datatype.
ATTRIBUTES = {
    "age": ("Age", "nonNegativeInteger"),
    "gender": ("Gender", "string"),
    "ethnicity": ("Etnia", "string"),
    "jundice": ("Ittero", "boolean"),
    "is_autistic": (IS_AUTISTIC, "boolean"),
    "pdd_parent": ("PDDparent", "boolean"),
}


def _single_distinct_value(value: Column) -> Column:
    """Return a group's only distinct value, or null if it has none or more than one."""
    return F.when(F.min(value) == F.max(value), F.min(value))


class ScreeningGraph:
    """Query interface for a graph whose screening terms share one namespace."""

    def __init__(self, graph: Graph, namespace: str = SCREENING):
        self.graph = graph
        self.namespace = namespace

    def class_members(self) -> DataFrame:
        """Return ``class_name``, ``entity`` and ``min_depth`` for all patients, tests and questions."""
        members = self.graph.members(
            [self.namespace + name for name in (PATIENT, TEST, QUESTION)]
        )
        return members.select(
            local_name("class").alias("class_name"), "entity", "min_depth"
        )

    @cached_property
    def _members(self) -> DataFrame:
        return materialize(self.class_members().drop("min_depth"))

    def _entities(self, class_name: str, alias: str = "entity") -> DataFrame:
        return self._members.filter(F.col("class_name") == class_name).select(
            F.col("entity").alias(alias)
        )

    def _test_counts(self) -> DataFrame:
        counts = self.graph.count_links(self.namespace + DID_TEST, self._entities(TEST))
        return counts.withColumnRenamed("n_targets", "n_tests")

    def _flagged(self) -> DataFrame:
        return self.graph.having_values(
            self._entities(PATIENT), {self.namespace + IS_AUTISTIC: True}
        )

    def tested_patients(self) -> DataFrame:
        """Return ``entity`` and ``n_tests`` for patients who took a test."""
        return self._entities(PATIENT).join(self._test_counts(), "entity")

    def flagged_patients(self) -> DataFrame:
        """Return ``entity`` and ``took_test`` for patients with at least one autism flag set to true."""
        flagged = self._flagged().join(self._test_counts(), "entity", "left")
        return flagged.select("entity", F.col("n_tests").isNotNull().alias("took_test"))

    def report(self) -> DataFrame:
        """List the declared terms, class members, tested patients and flagged patients by ``section``."""
        sections = (
            self.graph.declared_terms()
            .union(self._members)
            .union(self.tested_patients().select(F.lit("took_test"), "entity"))
            .union(self._flagged().select(F.lit("autistic"), "entity"))
            .toDF("section", "entity")
        )
        return sections.filter(~is_blank("entity")).withColumn(
            "local_name", local_name("entity")
        )

    def answer_shares(self) -> DataFrame:
        """Compute the fraction of yes answers per question, for flagged and unflagged patients.

        All tests share a few question nodes, so path counts are aggregated after every hop instead of
        enumerating paths. Each join then matches one materialized row per node and flag, and can split a hot key.
        """
        flags = self._sole_truth(IS_AUTISTIC, "patient", "is_autistic")
        flags = flags.join(self._entities(PATIENT, "patient"), "patient", "left_semi")
        test_path_counts = (
            self.graph.links(self.namespace + DID_TEST, "patient", "test")
            .distinct()
            .join(materialize(flags), "patient")
            .groupBy("test", "is_autistic")
            .agg(F.count("*").alias("n_paths"))
            .join(self._entities(TEST, "test"), "test", "left_semi")
        )
        question_path_counts = (
            self.graph.links(self.namespace + HAS_QUESTION, "test", "node")
            .distinct()
            .join(materialize(test_path_counts), "test")
            .groupBy("node", "is_autistic")
            .agg(F.sum("n_paths").alias("n_paths"))
            .join(self._entities(QUESTION, "node"), "node", "left_semi")
        )
        numbers = (
            self.graph.literals(self.namespace + QUESTION_NUMBER)
            .select("subj", "obj")
            .toDF("node", "question")
        )
        yes_paths = F.when(F.col("reply"), F.col("n_paths")).otherwise(0)
        return (
            question_path_counts.join(self._sole_truth(REPLY, "node", "reply"), "node")
            .join(numbers.distinct(), "node")
            .groupBy("is_autistic", "question")
            .agg(F.sum("n_paths").alias("n_answers"), F.sum(yes_paths).alias("n_yes"))
            .withColumn("yes_share", F.col("n_yes") / F.col("n_answers"))
        )

    def questionnaires(self) -> DataFrame:
        """Return one row per ``patient`` and ``test``, with the ten ``answers``, their sum and patient attributes.

        Values that are missing or conflicting in the graph are null.
        """
        patient_tests = self.graph.links(
            self.namespace + DID_TEST, "patient", "test"
        ).distinct()
        patients = self._entities(PATIENT, "patient").join(
            self._attributes(), "patient", "left"
        )
        tests = self._entities(TEST, "test").join(self._answers(), "test", "left")
        joined = join_lookup(
            join_lookup(patient_tests, patients, ["patient"]), tests, ["test"]
        )
        return joined.select(
            "patient",
            "test",
            F.array(*ANSWERS).alias("answers"),
            *list(ATTRIBUTES)[:-1],
            sum(map(F.col, ANSWERS)).alias("screening_score"),
            "pdd_parent",
        )

    def _attributes(self) -> DataFrame:
        casts = {
            "nonNegativeInteger": number("obj"),
            "string": F.col("obj"),
            "boolean": boolean_value().cast("int"),
        }
        values = {
            name: F.when(F.col("pred") == self.namespace + attribute, casts[datatype])
            for name, (attribute, datatype) in ATTRIBUTES.items()
        }
        literals = self.graph.literals(
            *(self.namespace + attribute for attribute, _ in ATTRIBUTES.values())
        )
        by_patient = literals.withColumns(values).groupBy(
            F.col("subj").alias("patient")
        )
        return by_patient.agg(
            *(_single_distinct_value(F.col(name)).alias(name) for name in values)
        )

    def _answers(self) -> DataFrame:
        """Pivot answers to one row per ``test``, using a lookup join for the few question nodes all tests share."""

        def get_attribute_values(
            attribute: str, alias: str, value: Column
        ) -> DataFrame:
            literals = self.graph.literals(self.namespace + attribute)
            return (
                literals.select(F.col("subj").alias("node"), value.alias(alias))
                .dropna()
                .distinct()
            )

        questions = dict(enumerate(ANSWERS, start=1))
        nodes = (
            get_attribute_values(QUESTION_NUMBER, "question", number("obj"))
            .filter(F.col("question").isin(*questions))
            .join(
                get_attribute_values(REPLY, "reply", boolean_value().cast("int")),
                "node",
            )
            .join(self._entities(QUESTION, "node"), "node", "left_semi")
        )
        joined = join_lookup(
            self.graph.links(self.namespace + HAS_QUESTION, "test", "node"),
            nodes,
            ["node"],
        )
        answers = {
            name: F.when(F.col("question") == question, F.col("reply"))
            for question, name in questions.items()
        }
        return joined.groupBy("test").agg(
            *(
                _single_distinct_value(expr).alias(name)
                for name, expr in answers.items()
            )
        )

    def _sole_truth(
        self, attribute: str, subject_col: str, value_col: str
    ) -> DataFrame:
        """Return each node's boolean value for an attribute, dropping nodes with missing or conflicting values."""
        by_subject = self.graph.literals(self.namespace + attribute).groupBy(
            F.col("subj").alias(subject_col)
        )
        return by_subject.agg(
            _single_distinct_value(boolean_value()).alias(value_col)
        ).dropna()
