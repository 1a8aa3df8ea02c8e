"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface; ``queries`` applies
them to the tables ``documents``, ``pages``, ``labels`` and ``benchmark``.
"""
