"""Preparing text for language models: deduplication, scoring, classification, encoding, packing."""
