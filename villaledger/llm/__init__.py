"""Operators that prepare text, pages and vectors for training language models.

Each takes and returns DataFrames and keeps every other column of its input.
Column names that end in an underscore are reserved for the operators' own use.
"""
