"""Preparing text corpora for language-model training: counting, cleaning, deduplicating, packing.

Each module holds one operator over a table of documents (doc_id, text, ...); `queries`
applies them to the tables of a data folder.
"""
