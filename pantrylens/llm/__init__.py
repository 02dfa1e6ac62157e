"""Operators that turn a text corpus into training data for language models.

Each module contains one operator or building block, and `queries` applies the operators to a
directory of tables. Nothing else in the library depends on this package.
"""
