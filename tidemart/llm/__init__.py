"""Operators that preprocess a text corpus for language model training.

Nothing else in the library imports this package. ``queries`` applies each operator to a stored table.
"""
