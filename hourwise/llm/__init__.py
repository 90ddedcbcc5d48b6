"""Operators that prepare text for language-model training.

Each module holds one operator that takes and returns DataFrames of documents
(``doc_id``, ``text``, ``source``). :mod:`hourwise.llm.queries` binds them to a data folder.
"""
