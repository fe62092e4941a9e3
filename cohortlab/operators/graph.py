"""Queries over a knowledge graph stored as a table of RDF statements.

A statement has ``subj``, ``pred``, ``obj``, ``is_iri`` and ``datatype``. It is a *link* if ``is_iri`` is true,
otherwise a *literal*. Each query filters by predicate before deduplicating statements.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab import runtime
from cohortlab.errors import DataError
from cohortlab.operators.skew import join_lookup
from cohortlab.runtime import collect_if_small, create_local_df, materialize
from cohortlab.vocabulary import (
    BLANK_PREFIX,
    RDF,
    RDFS,
    STATEMENT_COLUMNS,
    TERM_KINDS,
    XSD,
)

TRUE_TEXTS = ("true", "1")
FALSE_TEXTS = ("false", "0")
INTEGER_TYPES = (XSD + "nonNegativeInteger", XSD + "positiveInteger", XSD + "integer")


def local_name(iri_col: str) -> Column:
    """Extract the part of an IRI after the last ``#`` or ``/``."""
    return F.substring_index(F.substring_index(iri_col, "#", -1), "/", -1)


def is_blank(node_col: str) -> Column:
    """Return whether a node is a blank node (has no IRI)."""
    return F.col(node_col).startswith(BLANK_PREFIX)


def has_blank_node() -> Column:
    """Return whether a statement's subject or object is a blank node."""
    return is_blank("subj") | (F.col("is_iri") & is_blank("obj"))


def boolean_value() -> Column:
    """Parse a well-formed ``xsd:boolean`` literal, returning null for any other statement."""
    parsed = F.when(F.col("obj").isin(*TRUE_TEXTS), True).when(
        F.col("obj").isin(*FALSE_TEXTS), False
    )
    return F.when(F.col("datatype") == XSD + "boolean", parsed)


def _equals_string_literal(value: bool | int | str) -> Column:
    if isinstance(value, bool):
        return boolean_value() == value
    if isinstance(value, int):
        return F.col("datatype").isin(*INTEGER_TYPES) & (
            F.col("obj").try_cast("bigint") == value
        )
    return (F.col("datatype") == XSD + "string") & (F.col("obj") == value)


def find_reachable_nodes(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``root``, ``node`` and minimum ``depth`` for every node reachable via edges (``source``, ``target``).

    Each root is included at depth 0, and cycles are supported. Class hierarchies and lists are usually small,
    so if both the input and the result fit the broadcast limits, the traversal runs on the driver and its
    result is broadcast. Otherwise it runs one join per level.
    """
    roots_and_edges = edges.select("source", "target").unionByName(
        roots.select("root"), allowMissingColumns=True
    )
    roots_and_edges = materialize(roots_and_edges.distinct())
    collected = collect_if_small(roots_and_edges)
    reachable = None if collected is None else _local_bfs(collected)
    if reachable is not None:
        return F.broadcast(
            create_local_df(
                roots.sparkSession, reachable, "root string, node string, depth int"
            )
        )
    return _distributed_bfs(
        roots_and_edges.select("root").dropna(), roots_and_edges.drop("root").dropna()
    )


def _distributed_bfs(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Run a breadth-first search using joins, checkpointing at every level."""
    visited = frontier = materialize(
        roots.select("root", F.col("root").alias("node"), F.lit(0).alias("depth"))
    )
    depth = 0
    while not frontier.isEmpty():
        depth += 1
        next_nodes = frontier.join(edges, F.col("node") == F.col("source")).select(
            "root", F.col("target").alias("node")
        )
        combined = visited.unionByName(next_nodes.withColumn("depth", F.lit(depth)))
        visited = materialize(
            combined.groupBy("root", "node").agg(F.min("depth").alias("depth"))
        )
        frontier = visited.filter(F.col("depth") == depth)
    return visited


def _local_bfs(roots_and_edges: pa.Table) -> list[tuple] | None:
    """Run a breadth-first search from each root; return ``None`` as soon as the result is too large to broadcast."""
    adjacency, reachable = defaultdict(list), []
    for edge in roots_and_edges.select(["source", "target"]).drop_null().to_pylist():
        adjacency[edge["source"]].append(edge["target"])
    for root in roots_and_edges["root"].drop_null().to_pylist():
        depths, queue = {root: 0}, [root]
        for node in queue:
            unvisited = [target for target in adjacency[node] if target not in depths]
            depths.update(dict.fromkeys(unvisited, depths[node] + 1))
            queue += unvisited
        reachable += [(root, node, depth) for node, depth in depths.items()]
        if len(reachable) > runtime.MAX_BROADCAST_ROWS:
            return None
    return reachable


@dataclass(frozen=True)
class Graph:
    """RDF statements, possibly with duplicates. Plain literals are typed ``xsd:string``; links have no datatype."""

    statements: DataFrame

    @classmethod
    def of(cls, *tables: DataFrame) -> Self:
        """Build a graph from the union of the given statement tables."""
        union_df = reduce(
            DataFrame.unionByName,
            (table.select(*STATEMENT_COLUMNS) for table in tables),
        )
        datatype = F.when(
            ~F.col("is_iri"), F.coalesce("datatype", F.lit(XSD + "string"))
        )
        return cls(union_df.withColumn("datatype", datatype))

    def links(self, predicate: str, subject_col: str, object_col: str) -> DataFrame:
        """Return the subject and object of each link with this predicate, aliased to the given column names."""
        links_df = self.statements.filter(
            F.col("is_iri") & (F.col("pred") == predicate)
        )
        return links_df.select(
            F.col("subj").alias(subject_col), F.col("obj").alias(object_col)
        )

    def literals(self, *predicates: str) -> DataFrame:
        """Return the literal statements with the given predicates."""
        return self.statements.filter(
            ~F.col("is_iri") & F.col("pred").isin(*predicates)
        )

    def typed(self, types: Iterable[str], node_col: str) -> DataFrame:
        """Return the nodes, in column ``node_col``, whose directly asserted ``type`` is one of ``types``."""
        return self.links(RDF + "type", node_col, "type").filter(
            F.col("type").isin(*types)
        )

    def declared_terms(self) -> DataFrame:
        """Return the ``kind`` and ``term`` of each named class, relation and attribute."""
        kind = F.coalesce(
            *(F.when(F.col("type") == iri, kind) for kind, iri in TERM_KINDS.items())
        )
        declared = self.typed(TERM_KINDS.values(), "term").filter(~is_blank("term"))
        return declared.select(kind.alias("kind"), "term").distinct()

    def term_usage(self) -> DataFrame:
        """Return ``n_uses`` per declared term: a class's direct member count or a property's statement count."""
        is_type_assertion = F.col("is_iri") & (F.col("pred") == RDF + "type")
        uses = F.array(
            F.struct(F.lit(False).alias("as_class"), F.col("pred").alias("term")),
            F.struct(
                F.lit(True).alias("as_class"),
                F.when(is_type_assertion, F.col("obj")).alias("term"),
            ),
        )
        counts = (
            self.statements.distinct()
            .select(F.inline(uses))
            .groupBy("as_class", "term")
            .count()
        )
        terms = self.declared_terms().withColumn("as_class", F.col("kind") == "class")
        usage_df = terms.join(counts, ["as_class", "term"], "left")
        return usage_df.select(
            "kind", "term", F.coalesce("count", F.lit(0)).alias("n_uses")
        )

    def subclasses(self, classes: DataFrame | Sequence[str]) -> DataFrame:
        """Pair each ``class`` with itself and its transitive subclasses, as ``type`` and ``depth``."""
        if not isinstance(classes, DataFrame):
            classes = create_local_df(
                self.statements.sparkSession, zip(classes), "class string"
            )
        subclass_edges = self.links(RDFS + "subClassOf", "target", "source")
        return find_reachable_nodes(
            classes.select(F.col("class").alias("root")), subclass_edges
        ).toDF("class", "type", "depth")

    def members(
        self, classes: DataFrame | Sequence[str], include_classes: bool = False
    ) -> DataFrame:
        """Return ``class``, ``entity`` and ``min_depth`` for each instance of these classes or their subclasses.

        With ``include_classes``, also return the classes and subclasses themselves.
        """
        hierarchy = self.subclasses(classes)
        members = join_lookup(
            self.links(RDF + "type", "entity", "type"), hierarchy, ["type"]
        ).drop("type")
        if include_classes:
            members = members.unionByName(hierarchy.withColumnRenamed("type", "entity"))
        return members.groupBy("class", "entity").agg(F.min("depth").alias("min_depth"))

    def having_values(
        self, entities: DataFrame, values: Mapping[str, bool | int | str]
    ) -> DataFrame:
        """Filter to rows whose ``entity`` has a literal of matching type and value for every given attribute."""
        for predicate, value in values.items():
            matches = (
                self.literals(predicate)
                .filter(_equals_string_literal(value))
                .select(F.col("subj").alias("entity"))
            )
            entities = entities.join(matches.distinct(), "entity", "left_semi")
        return entities

    def count_links(self, predicate: str, targets: DataFrame) -> DataFrame:
        """Count the distinct targets each ``entity`` links to as ``n_targets``, omitting entities with none."""
        links = (
            self.links(predicate, "source", "entity")
            .distinct()
            .join(targets, "entity", "left_semi")
        )
        return links.groupBy(F.col("source").alias("entity")).agg(
            F.count("*").alias("n_targets")
        )

    def search(
        self,
        class_iri: str,
        values: Mapping[str, bool | int | str] | None = None,
        related: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Find class members (``entity``) that match ``values`` and link to members of the ``related`` classes.

        Undeclared terms raise ``DataError``, since a misspelt term would otherwise silently match nothing.
        """
        values, related = values or {}, related or {}
        terms = {class_iri, *values, *related, *related.values()}
        declared = self.declared_terms().filter(F.col("term").isin(*terms)).collect()
        if unknown := terms - {row.term for row in declared}:
            raise DataError(f"The graph does not declare {', '.join(sorted(unknown))}.")

        members = materialize(self.members([class_iri, *related.values()]))
        matches = self.having_values(
            members.filter(F.col("class") == class_iri), values
        )
        for predicate, target_class in related.items():
            link_counts = self.count_links(
                predicate, members.filter(F.col("class") == target_class)
            )
            matches = matches.join(link_counts, "entity", "left_semi")
        return matches.select("entity")

    def list_items(self, heads: DataFrame) -> DataFrame:
        """Return ``head``, ``item`` and ``is_iri`` for each element of the RDF lists starting at ``heads``."""
        list_nodes = find_reachable_nodes(
            heads.select(F.col("head").alias("root")),
            self.links(RDF + "rest", "source", "target"),
        )
        item_statements = self.statements.filter(F.col("pred") == RDF + "first")
        items = item_statements.join(list_nodes, F.col("subj") == F.col("node"))
        return items.select(
            F.col("root").alias("head"), F.col("obj").alias("item"), "is_iri"
        ).distinct()

    def merged_with(self, incoming: "Graph") -> DataFrame:
        """Return the deduplicated union of both graphs, with ``is_new`` marking statements only in ``incoming``."""
        existing_df = self.statements.withColumn("is_new", F.lit(False))
        union_df = existing_df.unionByName(
            incoming.statements.withColumn("is_new", F.lit(True))
        )
        return union_df.groupBy(*STATEMENT_COLUMNS).agg(
            F.bool_and("is_new").alias("is_new")
        )
