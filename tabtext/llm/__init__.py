"""Operators that prepare text for training language models.

Each operator is a function from DataFrame to DataFrame over any table with an
id and a text column.  ``reports`` applies them to a folder of tables.
"""
