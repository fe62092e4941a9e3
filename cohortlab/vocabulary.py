"""Namespace IRIs and vocabulary constants for the knowledge graph."""

RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"
RDFS = "http://www.w3.org/2000/01/rdf-schema#"
OWL = "http://www.w3.org/2002/07/owl#"
XSD = "http://www.w3.org/2001/XMLSchema#"
SCREENING = "http://example.org/screening#"

BLANK_PREFIX = "_:"
STATEMENT_COLUMNS = ("subj", "pred", "obj", "is_iri", "datatype")

# Maps each kind of schema term to the OWL type that declares it.
TERM_KINDS = {
    "class": OWL + "Class",
    "object_property": OWL + "ObjectProperty",
    "data_property": OWL + "DatatypeProperty",
}
