"""Operators that prepare a text corpus for training language models.

The package builds on the library's general helpers, and nothing else in the library depends on it.
"""
