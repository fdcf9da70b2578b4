"""Operators that prepare training data for language models.

Each module holds one operator with its own interface; ``jobs`` applies
them to the tables of a folder.
"""
