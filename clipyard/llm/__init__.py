"""Operators for preparing text and embedding tables as language-model training data.

Each module holds one operator (DataFrame in, DataFrame out) and the job that applies it to
the tables ``documents``, ``labels`` and ``embeddings`` of a folder. Shared helpers:
``textops`` (vectorised words and shingles of Arrow text), ``blocks`` (bounded groups),
``components`` (connected components).
"""
