"""Operators for preparing text corpora: filtering, deduplication, tokenizing, packing and search."""
