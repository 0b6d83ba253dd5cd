"""Operators that prepare text for language-model training: deduplication, filtering, mixing, packing and storage."""
