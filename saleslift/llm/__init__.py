"""Operators that prepare documents, pages and vectors for training language models.

Each module holds one operator as a function of DataFrames; ``jobs`` applies
them to the tables of a folder.  Nothing outside this package imports it.
"""
