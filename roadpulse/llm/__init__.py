"""Operators that prepare web-scale text and vectors for training language models.

Each module holds one operator with its own interface; `jobs` applies them to
the tables of a folder. Nothing outside this subpackage depends on it.
"""
