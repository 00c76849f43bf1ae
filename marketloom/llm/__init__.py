"""Operators that turn a text corpus into training data for language models.

Nothing else in the library imports this package. Documents are DataFrames with an integer ``doc_id`` and a string
``text``. An operator that annotates rows preserves the other columns; a result column replaces an input column of
the same name.
"""
