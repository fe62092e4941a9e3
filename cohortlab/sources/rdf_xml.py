"""Parse RDF/XML files into rows of RDF statements.

Spark's XML reader matches literal tag names, whereas RDF is namespace-based and each file may declare its
own prefixes. Each task therefore parses its files with the standard library's XML parser.
"""

import hashlib
import itertools
import re
from collections.abc import Iterator
from urllib.parse import urldefrag, urljoin
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortlab.vocabulary import BLANK_PREFIX, RDF, XSD

_XML = "http://www.w3.org/XML/1998/namespace"
_SYNTAX_ATTRIBUTES = {
    RDF + name
    for name in ("about", "ID", "nodeID", "resource", "datatype", "parseType")
}
_HAS_SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*:")
_PARSED_SCHEMA = (
    "file_id bigint, file_path string, problem string, "
    "statements array<struct<subj: string, pred: string, obj: string, is_iri: boolean, datatype: string>>"
)
_FILES_PER_BATCH = 64


def parse_files(files_df: DataFrame) -> DataFrame:
    """Return one row per file with its distinct ``statements``, or with its parse error in ``problem``."""
    schema = StructType.fromDDL(_PARSED_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _FILES_PER_BATCH):
                parsed_rows = [
                    _parse_file(**row)
                    for row in batch.slice(start, _FILES_PER_BATCH).to_pylist()
                ]
                yield pa.RecordBatch.from_pylist(parsed_rows, arrow_schema)

    return files_df.select("file_id", "file_path", "body").mapInArrow(
        parse_batches, schema
    )


def extract_statements(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed files into one row per file and statement."""
    return parsed_df.select("file_id", F.inline("statements"))


def extract_parse_errors(parsed_df: DataFrame) -> DataFrame:
    """Return the files that failed to parse, with the reason."""
    failed_df = parsed_df.filter(F.col("problem").isNotNull())
    return failed_df.select("file_id", "file_path", F.col("problem").alias("reason"))


def _parse_file(file_id: int, file_path: str, body: str | None) -> dict:
    metadata = {"file_id": file_id, "file_path": file_path}
    if not body:
        return {**metadata, "problem": "the file is empty"}
    try:
        root = ElementTree.fromstring(body)
        if _name_to_iri(root.tag) != RDF + "RDF":
            return {**metadata, "problem": "the root element is not rdf:RDF"}
        # Scope blank node IDs by file hash, so they are unique across files and re-ingestion is idempotent.
        parser = _RdfXmlParser(
            hashlib.sha256(f"{file_path}\n{body}".encode()).hexdigest()[:24]
        )
        for element in root:
            parser.node(element, _resolve_base_iri(root, ""))
    except (ElementTree.ParseError, RecursionError, ValueError) as error:
        return {**metadata, "problem": f"the file is not readable XML: {error}"}
    return {**metadata, "statements": list(dict.fromkeys(parser.statements))}


def _name_to_iri(name: str) -> str:
    return name[1:].replace("}", "", 1) if name.startswith("{") else name


def _get_rdf_attribute(element: Element, name: str) -> str | None:
    return element.get(f"{{{RDF}}}{name}")


def _resolve_iri(base: str, iri: str) -> str:
    if _HAS_SCHEME.match(iri):
        return iri
    return urldefrag(base).url + iri if iri[:1] in ("", "#") else urljoin(base, iri)


def _resolve_base_iri(element: Element, parent_base: str) -> str:
    xml_base = element.get(f"{{{_XML}}}base")
    return parent_base if xml_base is None else _resolve_iri(parent_base, xml_base)


class _RdfXmlParser:
    """Recursive descent parser that collects statements from alternating node and property elements."""

    def __init__(self, scope: str):
        self.statements: list[tuple] = []
        self._blank_prefix = BLANK_PREFIX + scope
        self._blank_numbers = itertools.count()

    def node(self, element: Element, base: str) -> str:
        """Parse a node element into statements and return its IRI or blank node ID."""
        base = _resolve_base_iri(element, base)
        fragment = _get_rdf_attribute(element, "ID")
        subject = (
            _resolve_iri(base, f"#{fragment}")
            if fragment
            else self._named(element, "about", base)
        )
        subject = self._new_blank() if subject is None else subject
        if _name_to_iri(element.tag) != RDF + "Description":
            self._link(subject, RDF + "type", _name_to_iri(element.tag))
        self._describe(subject, element, base)
        return subject

    def _describe(self, subject: str, element: Element, base: str) -> None:
        for predicate, value in self._property_attributes(element).items():
            if predicate == RDF + "type":
                self._link(subject, predicate, _resolve_iri(base, value))
            else:
                self._literal(subject, predicate, value)
        li_counter = itertools.count(1)
        for child in element:
            predicate = (
                f"{RDF}_{next(li_counter)}"
                if _name_to_iri(child.tag) == RDF + "li"
                else _name_to_iri(child.tag)
            )
            self._property(subject, predicate, child, _resolve_base_iri(child, base))

    def _property(
        self, subject: str, predicate: str, element: Element, base: str
    ) -> None:
        parse_type = _get_rdf_attribute(element, "parseType")
        obj = self._named(element, "resource", base)
        if parse_type == "Collection":
            for item in element:
                list_node = self._new_blank()
                self._link(subject, predicate, list_node)
                self._link(list_node, RDF + "first", self.node(item, base))
                subject, predicate = list_node, RDF + "rest"
            self._link(subject, predicate, RDF + "nil")
        elif (
            parse_type == "Resource"
            or obj is not None
            or self._property_attributes(element)
        ):
            obj = self._new_blank() if obj is None else obj
            self._link(subject, predicate, obj)
            self._describe(obj, element, base)
        elif parse_type:
            markup = "".join(
                ElementTree.tostring(child, encoding="unicode") for child in element
            )
            self._literal(
                subject, predicate, (element.text or "") + markup, RDF + "XMLLiteral"
            )
        elif len(element):
            for child in element:
                self._link(subject, predicate, self.node(child, base))
        else:
            datatype = _get_rdf_attribute(element, "datatype")
            self._literal(
                subject,
                predicate,
                element.text or "",
                datatype and _resolve_iri(base, datatype),
            )

    @staticmethod
    def _property_attributes(element: Element) -> dict[str, str]:
        attributes = (
            (_name_to_iri(name), value)
            for name, value in element.items()
            if name.startswith("{")
        )
        return {
            iri: value
            for iri, value in attributes
            if iri not in _SYNTAX_ATTRIBUTES and _XML not in iri
        }

    def _named(self, element: Element, attribute: str, base: str) -> str | None:
        iri = _get_rdf_attribute(element, attribute)
        node_id = _get_rdf_attribute(element, "nodeID")
        if iri is not None:
            return _resolve_iri(base, iri)
        return None if node_id is None else f"{self._blank_prefix}-{node_id}"

    def _new_blank(self) -> str:
        return f"{self._blank_prefix}_{next(self._blank_numbers)}"

    def _link(self, subject: str, predicate: str, obj: str) -> None:
        self.statements.append((subject, predicate, obj, True, None))

    def _literal(
        self, subject: str, predicate: str, text: str, datatype: str | None = None
    ) -> None:
        self.statements.append(
            (subject, predicate, text, False, datatype or XSD + "string")
        )
