"""Preparing text corpora for language-model training: sharding, deduplication, filtering, scoring and packing.

Every operator takes and returns DataFrames. Documents are rows with a
``doc_id`` and a ``text``; other columns pass through where an operator
returns documents. ``queries`` holds the jobs that run each operator over a
data folder.
"""
