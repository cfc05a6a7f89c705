"""Operators that prepare a text corpus for training language models.

Nothing else in shelftag depends on this package.
"""
