"""Operators for preparing text corpora as language-model training data.

Each module holds one operator as functions from DataFrames to DataFrames; ``queries``
applies them to whole landed tables.  Nothing outside this package imports it.
"""
