"""Operators that prepare a text corpus for training language models.

Each module holds one operator over any table with an id and a text column, and the query
that applies it to a folder of tables. Nothing else in the library imports this package.
"""
