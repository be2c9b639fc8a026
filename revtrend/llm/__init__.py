"""Preparation of text corpora for language-model training.

One module per operator. Each takes DataFrames and returns DataFrames; nothing else in the
library imports this package.
"""
