"""Operators that prepare text, web pages and vectors for training language models.

Each module holds one operator: a function from DataFrames to a DataFrame, with its
parameters as arguments, and a short query that applies it to the tables of a data folder.
"""
