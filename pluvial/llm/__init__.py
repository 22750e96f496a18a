"""Preparation of text corpora for language-model training.

Each module holds one operator: it takes DataFrames, keeps its own general
interface, and ends with a function over the stored tables.  Nothing outside
this subpackage imports it.
"""
