"""Operators that prepare text corpora for training language models.

Each module holds one operator.  An operator takes DataFrames, reads only the
columns that its arguments name, and returns one row per input row or per
derived item, keyed by the row's id, so extra input columns never clash with
its results.  ``jobs`` applies the operators to stored tables.
"""
