"""Preparing text corpora for language models: cleaning, deduplication, tokens, search and archives."""
