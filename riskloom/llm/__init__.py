"""Corpus preparation for language-model training: filtering, deduplication, tokenization and packing.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Null text is always treated as empty.
"""
