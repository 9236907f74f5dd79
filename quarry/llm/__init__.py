"""Preparation of text, vectors and web pages for training language models.

Every module holds one operator on DataFrames; ``quarry.llm.jobs`` binds them to tables of ``documents``,
``pages`` and ``embeddings``. Nothing else in the library imports this subpackage.
"""
