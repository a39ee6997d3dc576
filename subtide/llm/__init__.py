"""Corpus preparation for language model training: filtering, deduplication, scoring and encoding.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Per-document operators
append columns to the input; cross-document operators return ``doc_id`` plus their output columns.
Nothing else in the library depends on this package.
"""
