"""Convert each questionnaire row to screening graph statements for a patient, a test and its answers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.text import number, equals_ignore_case, parse_binary
from cohortlab.operators import patients as terms
from cohortlab.questionnaire import ANSWERS
from cohortlab.runtime import create_local_df
from cohortlab.vocabulary import OWL, RDF, SCREENING, XSD

_STATEMENT_SCHEMA = (
    "subj string, pred string, obj string, is_iri boolean, datatype string"
)
_TYPE = RDF + "type"
_INDIVIDUAL = OWL + "NamedIndividual"


def as_statements(df: DataFrame, namespace: str = SCREENING) -> DataFrame:
    """Convert rows with an ``id`` and the questionnaire columns to statements, and add the shared question nodes.

    Values that are null or invalid for their property produce no statement. No shuffle is required.
    """
    row_id = F.col("id").cast("string")
    literal_cols = _literal_columns()
    patient, test = (
        F.concat(F.lit(namespace + name), row_id)
        for name in (terms.PATIENT, terms.TEST)
    )
    links = [
        *((node, _TYPE, F.lit(_INDIVIDUAL)) for node in (patient, test)),
        (patient, _TYPE, F.lit(namespace + terms.PATIENT)),
        (test, _TYPE, F.lit(namespace + terms.TEST)),
        (patient, namespace + terms.DID_TEST, test),
        *(
            (
                test,
                namespace + terms.HAS_QUESTION,
                F.concat(F.lit(_question_node(namespace, question, "")), answer),
            )
            for question, answer in enumerate(ANSWERS, start=1)
        ),
    ]
    literals = [
        (patient, terms.PATIENT_ID, row_id, "string"),
        (test, terms.TEST_ID, row_id, "string"),
        *(
            (patient, attribute, F.col(name), datatype)
            for name, (attribute, datatype) in terms.ATTRIBUTES.items()
        ),
    ]
    statements = [
        *(
            F.struct(subj, F.lit(pred), obj, F.lit(True), F.lit(None))
            for subj, pred, obj in links
        ),
        *(
            F.struct(
                subj,
                F.lit(namespace + attribute),
                obj,
                F.lit(False),
                F.lit(XSD + datatype),
            )
            for subj, attribute, obj, datatype in literals
        ),
    ]
    parsed_df = df.select(
        "id", *(expr.alias(name) for name, expr in literal_cols.items())
    )
    statements_df = parsed_df.select(
        F.inline(
            F.array(*(stmt.cast(f"struct<{_STATEMENT_SCHEMA}>") for stmt in statements))
        )
    )
    return statements_df.dropna(subset="obj").union(
        _question_statements(df.sparkSession, namespace)
    )


def count_invalid_cells(df: DataFrame) -> DataFrame:
    """Count the non-null values that cannot be converted to a literal, as ``n_unfit`` per ``column_name``."""
    counts = (
        F.count_if(F.col(name).isNotNull() & expr.isNull()).alias(name)
        for name, expr in _literal_columns().items()
    )
    return df.agg(*counts).unpivot([], None, "column_name", "n_unfit")


def _literal_columns() -> dict[str, Column]:
    """Map each column name to an expression that returns its RDF literal text, or null for invalid values."""
    boolean_cols = [
        *ANSWERS,
        *(
            name
            for name, (_, datatype) in terms.ATTRIBUTES.items()
            if datatype == "boolean"
        ),
    ]
    age = number("age")
    age_text = F.coalesce(
        F.col("age").try_cast("decimal(38, 0)").cast("string"),
        F.format_string("%.0f", age),
    )
    return {
        **{name: _boolean_literal(name) for name in boolean_cols},
        "age": F.when((age >= 0) & (age % 1 == 0), age_text),
        "gender": F.when(equals_ignore_case("gender", "f"), "F").when(
            equals_ignore_case("gender", "m"), "M"
        ),
        "ethnicity": F.col("ethnicity"),
    }


def _boolean_literal(col_name: str) -> Column:
    yes_no_flag = F.when(equals_ignore_case(col_name, "yes"), 1).when(
        equals_ignore_case(col_name, "no"), 0
    )
    return (F.coalesce(parse_binary(col_name), yes_no_flag) == 1).cast("string")


def _question_node(namespace: str, question: int, reply: str) -> str:
    return f"{namespace}quest{question}_{reply}"


def _question_statements(spark: SparkSession, namespace: str) -> DataFrame:
    statements = []
    for question in range(1, len(ANSWERS) + 1):
        for reply in ("true", "false"):
            node = _question_node(namespace, question, reply)
            statements += [
                (node, _TYPE, _INDIVIDUAL, True, None),
                (node, _TYPE, namespace + terms.QUESTION, True, None),
                (
                    node,
                    namespace + terms.QUESTION_NUMBER,
                    str(question),
                    False,
                    XSD + "nonNegativeInteger",
                ),
                (node, namespace + terms.REPLY, reply, False, XSD + "boolean"),
            ]
    return create_local_df(spark, statements, _STATEMENT_SCHEMA)
