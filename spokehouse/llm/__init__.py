"""Preparation of text corpora for language model training: filtering, deduplication, mixing and tokenization.

Nothing else in the library depends on this package. It requires the ``llm`` extra.
"""
