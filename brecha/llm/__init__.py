"""Preparing text corpora for language-model training: quality rules, duplicate removal,
tokenization, packing, web archives and chat transcripts.

Operators take and return DataFrames; ``brecha.llm.jobs`` applies them to stored tables.
"""
