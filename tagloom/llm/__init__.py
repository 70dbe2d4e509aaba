"""Operators that prepare text for training language models.

Each module holds one operator on plain DataFrames; ``jobs`` applies them to the
tables of an input folder.
"""
