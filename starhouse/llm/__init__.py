"""Operators for preparing language-model training data at scale.

Each module holds one operator over DataFrames; ``queries`` applies them to the
tables of a folder.  Nothing outside this package imports it.
"""
