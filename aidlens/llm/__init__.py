"""Corpus preparation for language-model training: search, deduplication, cleaning, classification, packing."""
