"""Operators for preparing language-model training data: cleaning, deduplication, scoring, mixing, packing."""
