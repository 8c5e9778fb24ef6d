"""Operators that prepare text corpora: filtering, deduplication, scoring, packing and token files."""
