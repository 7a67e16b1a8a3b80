"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface (DataFrame in, DataFrame out)
and the query that applies it to a folder of tables.
"""
