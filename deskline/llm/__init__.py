"""Operators that prepare text corpora for training language models.

Each module holds one operator as a function of DataFrames; ``queries`` applies
them to whole stored tables.  Nothing else in the library imports this package.
"""
