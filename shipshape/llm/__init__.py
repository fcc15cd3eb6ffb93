"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames; ``queries`` binds them to the
``documents``, ``embeddings`` and ``conversations`` tables of a source folder.
"""
