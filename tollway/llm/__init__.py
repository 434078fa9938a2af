"""Operators for preparing language-model training data.

Each module holds one operator over a table of documents or pages, plus the
``run_*`` query that applies it to a folder of tables. Operators add columns to
the table they are given; an input column that has the name of a new column is
replaced by it, and all others pass through.
"""
