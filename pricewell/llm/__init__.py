"""Operators for preparing text corpora for language-model training.

Each module holds one operator with its own general interface, and a function
of (spark, root) that applies it to the tables below ``root``. Operators take
and return DataFrames; extra columns pass through where whole rows are kept.
"""
