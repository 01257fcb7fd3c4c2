"""Operators that prepare text corpora for language-model training.

Each module holds one operator on plain DataFrames; ``jobs`` applies them to the corpus tables.
Functions that run in Python on executors are shipped by value, so executors need numpy,
pandas, pyarrow and (for fingerprints) xxhash, but not this package.
"""

from barflow.shipping import ship_by_value

ship_by_value(__name__)
