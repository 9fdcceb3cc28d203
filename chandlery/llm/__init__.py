"""Text preprocessing for language model training: filtering, deduplication, mixing and packing.

A *documents* table has an integer ``doc_id`` and a ``text`` column. Either may contain nulls or
duplicates, and extra columns are allowed. Nothing else in the library depends on this package.
"""
