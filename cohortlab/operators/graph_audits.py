"""Validate a graph's facts against its own schema declarations.

The audits use the closed-world assumption: anything not asserted is false. Declarations are broadcast when
small enough. Otherwise the join keys are salted, since facts share few predicates and the join would be skewed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.graph import FALSE_TEXTS, INTEGER_TYPES, TRUE_TEXTS, Graph
from cohortlab.operators.skew import join_lookup
from cohortlab.runtime import broadcast_if_small, materialize
from cohortlab.vocabulary import OWL, RDFS, XSD


def domain_range_violations(graph: Graph) -> DataFrame:
    """Find entities that use a property without belonging to its declared domain or range."""
    relations = graph.typed([OWL + "ObjectProperty"], "pred")
    domains = graph.links(RDFS + "domain", "pred", "class").withColumn(
        "side", F.lit("domain")
    )
    ranges = graph.links(RDFS + "range", "pred", "class").join(
        relations, "pred", "left_semi"
    )
    axioms = materialize(
        domains.unionByName(ranges.withColumn("side", F.lit("range"))).distinct()
    )

    is_subject = F.col("side") == "domain"
    usage_df = (
        join_lookup(graph.statements.distinct(), axioms, ["pred"])
        .groupBy(
            "side",
            "pred",
            "class",
            F.when(is_subject, F.col("subj")).otherwise(F.col("obj")).alias("entity"),
        )
        .agg(
            F.count("*").alias("n_uses"),
            F.count_if(~is_subject & ~F.col("is_iri")).alias("n_literals"),
        )
    )
    # A literal violates the range even if its text matches a member's IRI.
    n_violations = F.when(F.col("min_depth").isNull(), F.col("n_uses")).otherwise(
        F.col("n_literals")
    )
    return (
        usage_df.join(graph.members(axioms), ["class", "entity"], "left")
        .select(
            "side",
            "pred",
            F.col("class").alias("expected_class"),
            "entity",
            n_violations.alias("n_statements"),
        )
        .filter(F.col("n_statements") > 0)
    )


def literal_violations(graph: Graph) -> DataFrame:
    """Find attribute values that violate their declared datatype or enumeration, and report the ``reason``."""
    enumerations = broadcast_if_small(
        graph.links(OWL + "oneOf", "range", "head").distinct()
    )
    allowed_df = graph.list_items(enumerations).join(enumerations, "head")
    allowed_df = allowed_df.select(
        "range", F.col("item").alias("obj"), F.lit(True).alias("allowed")
    ).distinct()
    ranges = (
        graph.links(RDFS + "range", "pred", "range")
        .join(graph.typed([OWL + "DatatypeProperty"], "pred"), "pred", "left_semi")
        .join(enumerations, "range", "left")
        .select("pred", "range", F.col("head").isNotNull().alias("enumerated"))
        .distinct()
    )

    text, datatype = F.col("obj"), F.col("datatype")
    expects_string = F.col("enumerated") | (F.col("range") == XSD + "string")
    expects_bool = F.col("range") == XSD + "boolean"
    expects_int = F.col("range") == XSD + "nonNegativeInteger"
    wrong_datatype = (
        (expects_string & (datatype != XSD + "string"))
        | (expects_bool & (datatype != XSD + "boolean"))
        | (expects_int & ~datatype.isin(*INTEGER_TYPES))
    )
    # Integers may have any number of digits, so validate them with a regex instead of casting.
    is_valid_int = text.rlike(r"\A\+?0*+[1-9][0-9]*+\z") | (
        text.rlike(r"\A[+-]?0++\z") & (datatype != XSD + "positiveInteger")
    )
    reason = (
        F.when(F.col("is_iri"), "not_literal")
        .when(wrong_datatype, "wrong_datatype")
        .when(
            (expects_bool & ~text.isin(*TRUE_TEXTS, *FALSE_TEXTS))
            | (expects_int & ~is_valid_int),
            "bad_value",
        )
        .when(F.col("enumerated") & F.col("allowed").isNull(), "not_allowed")
    )
    constrained_df = join_lookup(
        graph.statements,
        ranges.filter(expects_string | expects_bool | expects_int),
        ["pred"],
    )
    return (
        join_lookup(constrained_df, allowed_df, ["range", "obj"], "left")
        .select("subj", "pred", "obj", "datatype", reason.alias("reason"))
        .dropna(subset="reason")
        .distinct()
    )


def relation_violations(graph: Graph) -> DataFrame:
    """Find self-loops on irreflexive or asymmetric relations, and bidirectional pairs on asymmetric ones."""
    asymmetric_iri = OWL + "AsymmetricProperty"
    declared = graph.typed([asymmetric_iri, OWL + "IrreflexiveProperty"], "pred")
    relations = declared.groupBy("pred").agg(
        F.bool_or(F.col("type") == asymmetric_iri).alias("asymmetric")
    )
    source, target = F.col("subj"), F.col("obj")
    links = join_lookup(graph.statements.filter("is_iri"), relations, ["pred"])
    # Grouping by the unordered pair finds both directions in one shuffle; a self-join would need two.
    pairs = (
        links.filter(F.col("asymmetric") | (source == target))
        .groupBy(
            "pred",
            F.least(source, target).alias("entity_a"),
            F.greatest(source, target).alias("entity_b"),
        )
        .agg(
            (F.bool_or(source <= target) & F.bool_or(source >= target)).alias("mutual")
        )
    )
    violation = F.when(F.col("entity_a") == F.col("entity_b"), "self_loop").otherwise(
        "two_way"
    )
    return pairs.filter("mutual").select(
        violation.alias("violation"), "pred", "entity_a", "entity_b"
    )


def disjointness_violations(graph: Graph) -> DataFrame:
    """Find entities that belong to two disjoint classes, with one row per entity and class pair."""
    axioms = graph.typed([OWL + "AllDisjointClasses"], "axiom")
    heads = graph.links(OWL + "members", "axiom", "head").join(
        axioms, "axiom", "left_semi"
    )
    disjoint_classes = broadcast_if_small(
        graph.list_items(heads)
        .filter("is_iri")
        .select("head", F.col("item").alias("class"))
    )
    # Each collected set is bounded by the size of its disjoint class list, and every pair in it is a violation.
    conflicts = (
        graph.members(disjoint_classes)
        .join(disjoint_classes, "class")
        .groupBy("entity", "head")
        .agg(F.collect_set("class").alias("classes"))
        .filter(F.size("classes") > 1)
    )
    classes_after_a = F.filter(
        "classes", lambda class_iri: class_iri > F.col("class_a")
    )
    pairs = conflicts.withColumn("class_a", F.explode("classes")).withColumn(
        "class_b", F.explode(classes_after_a)
    )
    return pairs.select("entity", "class_a", "class_b").distinct()
