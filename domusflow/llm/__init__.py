"""Operators that prepare a text corpus for language-model training.

Each module holds one operator with its own general interface; ``jobs`` runs
them over the tables of one folder.
"""
