"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents (``doc_id``,
``text``) or of vectors; ``quarry.llm.queries`` applies them to the tables of
a folder with production parameters.
"""
