"""Text corpus preprocessing for language model training.

Each operator is a module that takes and returns DataFrames, ``jobs`` applies them to stored tables, and ``support``
contains shared utilities. Nothing else in the library depends on this package.
"""
