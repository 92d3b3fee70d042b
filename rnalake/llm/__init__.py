"""Operators that prepare text, vectors and web archives as language-model training data.

Each module holds one operator on DataFrames; ``queries`` applies them to a folder of
tables.  Nothing outside this package imports it.
"""
