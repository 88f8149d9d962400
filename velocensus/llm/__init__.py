"""Operators that prepare a text corpus for training language models.

Each takes DataFrames and returns one; ``queries`` applies them to the tables in an input directory.
Operators that add columns overwrite existing columns of the same name and preserve all others.
"""
