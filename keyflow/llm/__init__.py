"""Operators for preparing text corpora to train language models.

Every operator takes a DataFrame and column names and returns a DataFrame;
``jobs`` applies each to a folder of tables.
"""
