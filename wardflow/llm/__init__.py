"""Operators that prepare text corpora for training language models.

Each module holds one operator over a DataFrame of documents (or embeddings) and the report job built
on it. Nothing outside this package imports it.
"""
