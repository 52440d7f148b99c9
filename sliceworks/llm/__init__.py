"""Operators that turn a table of documents into training data for language models.

They read the ``doc_id`` and ``text`` columns. Nothing else in the library depends on this package.
"""
