"""Text corpus preparation for language-model training: labelling, filtering, deduplication, scoring and packing.

The operators read ``doc_id`` (an integer) and ``text`` and ignore all other columns, regardless of name.
"""
