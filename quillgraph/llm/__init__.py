"""Operators that turn a table of documents into training data for language models.

A document table has an integer ``doc_id`` column and a ``text`` column; some operators also read ``lang``
and ``source``. Other columns are ignored unless explicitly requested, and an output column replaces an
input column of the same name. No other part of the library depends on this package.
"""
