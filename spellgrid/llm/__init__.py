"""Prepare text corpora for training language models.

Each operator has its own module, and ``queries`` applies the operators to the tables in a data
directory. Nothing else in the library imports this package.
"""
