"""Operators that prepare text collections for training language models.

Each module holds one operator on DataFrames; ``jobs`` applies them to the stored tables.
Nothing outside this subpackage imports it.
"""
