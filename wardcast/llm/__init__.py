"""Corpus preparation for LLM training: cleaning, deduplication, mixing and tokenisation.

The operators take and return DataFrames; ``jobs`` applies them to the tables in a data directory.
"""
