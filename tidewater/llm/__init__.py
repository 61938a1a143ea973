"""Operators that prepare text for language-model training.

Each module holds one operator: it takes DataFrames, returns DataFrames and
keeps all per-document work on the executors.
"""
