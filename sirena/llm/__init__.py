"""Preparing text corpora for language-model training: one module per operator.

Every operator takes and returns DataFrames; ``jobs`` applies them to the
``documents`` and ``embeddings`` tables of a data folder.
"""
