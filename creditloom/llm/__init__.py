"""Operators that turn crawled documents into training data for a language model.

Inputs are DataFrames with a ``text`` column, plus an integer ``doc_id`` when the output needs to identify documents.
Nothing else in the library depends on this package.
"""
