"""Preparing text corpora for language-model training.

Each module holds one operator over a table of texts. They take the names of
the id and text columns, keep every input row, and add results under column
names of the caller's choice.
"""
