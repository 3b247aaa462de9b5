"""Preparing text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame.
``queries`` applies the operators to the tables of a data folder.
"""
