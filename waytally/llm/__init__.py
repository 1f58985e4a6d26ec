"""Operators that turn a text corpus into training data for language models.

Each module implements one DataFrame operator, and `jobs` applies them to the corpus tables. Operators read only
their documented columns, so extra columns never affect them, regardless of name. Nothing else in the library
depends on this package.
"""
