"""Operators that prepare text corpora for training language models.

Each module holds one operator over ``documents``, ``pages`` or ``embeddings``
and a function of ``(spark, folder)`` that applies it to a whole table.
"""
