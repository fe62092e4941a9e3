"""Readers and writers for tables, CSV datasets, uploaded files and RDF/XML."""
