"""Preparing text corpora for language-model training: identification,
deduplication, decontamination, scoring, tokenising, packing and sharding.

Every operator takes a DataFrame of documents with a ``doc_id`` and a ``text``
column and ignores the names of all other columns.
"""
