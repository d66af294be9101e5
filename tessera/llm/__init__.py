"""Operators that prepare text for language-model training: scoring, filtering, deduplication, mixing."""
