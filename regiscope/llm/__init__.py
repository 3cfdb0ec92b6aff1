"""Operators that prepare text corpora for language-model training.

Each module holds one operator on DataFrames; ``jobs`` applies them to whole
tables. Nothing else in the package depends on this one.
"""
