"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames of documents, pages or vectors;
:mod:`cadenza.llm.queries` applies them to the tables of a folder.
"""
