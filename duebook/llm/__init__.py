"""Corpus preparation for language model training: deduplication, filtering, scoring, formatting and mixing.

Operators expect DataFrames with ``doc_id`` and ``text`` columns unless documented otherwise. The rest of the library
does not depend on this package.
"""
