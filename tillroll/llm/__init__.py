"""Operators that prepare text for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame with
a general interface, and next to it a ``(spark, root)`` query that applies it
to a whole table. Nothing else in the library imports this package.
"""
