"""Preparation of language-model training data: filtering, deduplication, formatting and packing."""
