"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame and the names of its input columns. Other columns may have any name
and pass through unchanged, unless an output column with the same name replaces them.
"""
