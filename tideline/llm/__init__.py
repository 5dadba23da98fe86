"""Operators that prepare text for training language models: tokenising, language
and quality scores, deduplication, secret scans, packing and exact vector search."""
