"""Scalar business rules of the warehouse, implemented as built-in Spark expressions.

Each function takes column names (or SQL expressions) as strings and returns a ``Column``. Invalid values
yield null instead of raising an error, regardless of the session time zone and ANSI mode.
"""
