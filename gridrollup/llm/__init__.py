"""Operators that turn a text corpus into language-model training data.

Each module holds one operator with its own interface; :mod:`.queries` applies
them to the corpus tables of a data folder.
"""
