"""Preparation of text corpora for training: sharding, cleaning, deduplication, tokens.

Every operator takes DataFrames and column names and returns a DataFrame or a column
expression; :mod:`orgregistry.llm.jobs` applies them to the tables of one folder.
"""
